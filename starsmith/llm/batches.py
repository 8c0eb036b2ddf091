"""Executor-side utilities shared by the operators: Arrow batch iteration and word hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# An odd multiplier with well mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15
_ROWS_PER_BATCH = 512

# Variable-length lists of numbers, stored as (flattened values, offsets).
RaggedArray = tuple[np.ndarray, np.ndarray]


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's ``text`` exceeds ``max_bytes`` by at most one document."""
    for batch in batches:
        yield from slice_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever the cumulative row size crosses a multiple of ``limit``."""
    slice_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def values(column: pa.Array) -> Iterator:
    """Yield a column's values as Python objects, converting in chunks to limit memory use."""
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield from column.slice(start, _ROWS_PER_BATCH).to_pylist()


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, ...]]:
    """Group consecutive rows by the first column and yield each group as a tuple of columns."""
    for _, group_rows in groupby(rows(batches), itemgetter(0)):
        yield tuple(zip(*group_rows))


def rows_to_batches(
    records: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches."""
    for chunk in batched(records, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def to_binary_array(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row range in ``row_offsets``."""
    byte_offsets = (row_offsets * matrix.shape[1] * matrix.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers)


def hash_text_words(texts: Sequence[bytes]) -> RaggedArray:
    """Return a 32-bit hash of each word in each text, tokenized as in ``word_hashes``.

    A word of up to 16 bytes is identified by its length and its first and last eight bytes, so
    hashing is vectorized for those words.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    chars = np.frombuffer(joined, np.uint8)
    is_space = (chars == ord(" ")) | ((chars >= ord("\t")) & (chars <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = _splitmix64_finalize(
        uint64_windows[starts] << 8 * np.maximum(8 - lengths, 0).view(np.uint64)
    )
    hashes += lengths.view(np.uint64) * _MULTIPLIER
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] ^= uint64_windows[
        starts[over_8_bytes] + lengths[over_8_bytes] - 8
    ]
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), lengths[over_16_bytes].tolist())
    hashes[over_16_bytes] = hash_words(
        [joined[start : start + length] for start, length in spans]
    )
    offsets = np.searchsorted(
        starts, np.cumsum([1, *(len(text) + 1 for text in texts)])
    )
    return _splitmix64_finalize(hashes).astype("<u4"), offsets


def word_hashes(text: str) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and return a 64-bit hash per word."""
    return hash_words(text.encode().lower().split())


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, without normalization."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(
    words: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return a 64-bit hash per n-gram of ``length`` word hashes; empty if there are too few words.

    ``starts`` selects n-grams by start position.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(length, _MULTIPLIER, np.uint64))
    return (
        sliding_window_view(words.astype(np.uint64, copy=False), length)[starts]
        @ powers
    )


def sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so each output bit depends on every input bit."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes
