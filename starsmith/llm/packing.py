"""Pack documents into fixed-length token sequences, ordered by document id.

Spark range-partitions the corpus by id. Each task concatenates its documents and chooses the split
points between sequences. A split has no penalty at a document boundary, a small penalty at a
sentence boundary, and a larger one inside a long sentence; each pad token costs one. Dynamic
programming finds the minimum-cost splits in linear time.
"""

import os
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from starsmith.llm.batches import to_binary_array, slice_by_text_bytes
from starsmith.llm.corpus import select_id_and_text, map_partitions_to_rows

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary()}
)
_SENTENCE_TERMINATORS = (".", "!", "?")
_SLICE_BYTES = 1 << 18
# Arrow word arrays use far less memory than tokenizer encodings, so these slices can be larger.
_WORD_SLICE_BYTES = 1 << 23
_REMEMBERED_WORDS = 400_000
_WORDS_PER_BATCH = 256
# Lowercase letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = "".join(filter(str.islower, map(chr, range(0x500))))


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, with penalties measured in pad tokens.

    A task plans ``horizon`` tokens at a time and carries the last sequence over to the next plan.
    """

    window: int = 4096
    sentence_penalty: int = 32
    truncation_penalty: int = 128
    horizon: int = 1 << 21


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Each token is in exactly one piece.

    A document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A piece
    stores ``length`` tokens from ``start`` as little-endian 32-bit ``ids``, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids increase with document ids, with gaps
    between partitions.

    Null or empty text is encoded as just ``eos_id``, and long text spans multiple sequences. Every
    row is packed: null ids sort first, and duplicate ids are ordered by a hash of the text. Other
    columns are ignored, and empty input produces no pieces.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Each worker keeps its own copy of a broadcast, so tasks reuse the encoder and its word cache.
    encoder_cache = sc.broadcast({})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = _get_cached_encoder(encoder_cache.value, tokenizer_json.value, eos_id)
        first_sequence_id = TaskContext.get().partitionId() << 32
        packer = _Packer(
            config, encoder.ids_ending_in(*_SENTENCE_TERMINATORS), first_sequence_id
        )
        yield from packer.pieces(encoder.documents(chain([first_batch], batches)))

    sorted_df = (
        select_id_and_text(documents)
        .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .orderBy("doc_id", "tie", "origin")
    )
    return map_partitions_to_rows(sorted_df, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingConfig.window
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens`` and ``ids`` padded to ``window``."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        window * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the split points that minimize total padding and penalties.

    ``positions`` must be ascending, and the last one is always selected. Reaching position j from i
    costs cost(i) + window - (j - i) + penalty(j), so the best i is the one within a window of j
    that minimizes cost(i) + i. A monotonic queue tracks this sliding-window minimum.
    """
    queue = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        min_score, predecessors[position] = queue[0]
        score = min_score + window + penalty
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position))
    splits = [positions[-1]]
    while predecessors[splits[-1]]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


class _Encoder:
    """Encodes text as token ids.

    If the tokenizer marks word ends and ignores case and whitespace, token ids are cached per word.
    Splitting, lookup and concatenation run in Arrow, so only cache misses are handled in Python.
    """

    def __init__(self, tokenizer_json: str, eos_id: int):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._vocabulary = self._tokenizer.get_vocab()
        self._word_end = (
            getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        )
        self._end = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        # Case affects special token matching and whether a letter composes with a combining accent.
        self._case_matters = "|".join(
            [r"[a-z]\p{M}", *(re.escape(token.content) for token in special_tokens)]
        )
        self._word_ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._word_ends[self.ids_ending_in("")] = True
        combined_ids, *separate_ids = self._encode(["A \t\n b.", "a", "b", "."])
        self._by_word = bool(self._word_end) and combined_ids == b"".join(separate_ids)
        self._parted = self._parted_pairs() if self._by_word else None

    def ids_ending_in(self, *suffixes: str) -> list[int]:
        """Return the ids of word-final tokens that end with any of the given suffixes."""
        token_suffixes = tuple(suffix + self._word_end for suffix in suffixes)
        return [
            token_id
            for token, token_id in self._vocabulary.items()
            if token.endswith(token_suffixes)
        ]

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document's id and token ids, with the EOS token appended."""
        slices = slice_by_text_bytes(batches, _SLICE_BYTES)
        if self._by_word:
            slices = _coalesce_batches(slices, _WORD_SLICE_BYTES)
        for batch in slices:
            if self._by_word:
                encoded = self._encode_by_word(batch["text"])
            else:
                encoded = self._encode(batch["text"].to_pylist())
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield doc_id, np.frombuffer(ids + self._end, _TOKEN_ID_DTYPE)

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _parted_pairs(self) -> str | None:
        """Build a regex for letter-punctuation pairs that the tokenizer splits into separate words."""
        letters = "".join(
            letter for letter in _LETTERS if self._sets_apart(letter, ".")
        )
        delimiters = "".join(
            char for char in punctuation if self._sets_apart("a", char + "a")
        )
        return (
            f"([{letters}])([{re.escape(delimiters)}])"
            if letters and delimiters
            else None
        )

    def _sets_apart(self, left: str, right: str) -> bool:
        """Check that both strings produce tokens and encode the same concatenated or separately."""
        combined_ids, *separate_ids = self._encode([left + right, left, right])
        return all(separate_ids) and combined_ids == b"".join(separate_ids)

    def _encode_by_word(self, texts: pa.ChunkedArray) -> list[bytes]:
        words = self._words(texts.cast(pa.large_string()).combine_chunks())
        ids = pa.ListArray.from_arrays(words.offsets, self._look_up(words.flatten()))
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses.

        Dictionary encoding indexes words by first appearance, so cached words come first.
        """
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = self._known_ids
        if len(dict_encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._encode_new(dict_encoded.dictionary[num_cached:])]
            )
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        self._known_words = dict_encoded.dictionary[:_REMEMBERED_WORDS]
        self._known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(dict_encoded.indices[num_cached:])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Tokenize uncached words. Purely alphabetic words are joined and encoded together."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        strings = words.to_numpy(zero_copy_only=False)
        encoded_batches = [
            *map(self._encode_singly, batched(strings[~is_alpha], _WORDS_PER_BATCH)),
            *map(self._encode_joined, batched(strings[is_alpha], _WORDS_PER_BATCH)),
        ]
        return pa.concat_arrays(encoded_batches).take(
            np.argsort(np.argsort(is_alpha, kind="stable"))
        )

    def _encode_singly(self, words: Sequence[str]) -> pa.Array:
        return pa.array(self._encode(words), pa.large_binary())

    def _encode_joined(self, words: Sequence[str]) -> pa.Array:
        """Encode words as one string, which is twice as fast, and split at end-of-word tokens.

        Every word has at least one such token, so if the counts match, each has exactly one.
        Otherwise, fall back to encoding the words individually.
        """
        ids = np.frombuffer(self._encode([" ".join(words)])[0], _TOKEN_ID_DTYPE)
        end_offsets = np.flatnonzero(self._word_ends[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_singly(words)
        return to_binary_array(ids[:, None], np.append(0, end_offsets))

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into lowercase words, separating punctuation from a preceding letter.

        Texts whose tokenization may depend on case are only split on whitespace.
        """
        normalized = pc.ascii_lower(texts)
        if self._parted:
            normalized = pc.replace_substring_regex(normalized, self._parted, r"\1 \2")
        is_case_sensitive = pc.match_substring_regex(
            texts, self._case_matters, ignore_case=True
        )
        return pc.ascii_split_whitespace(
            pc.if_else(is_case_sensitive, texts, normalized)
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _get_cached_encoder(
    cache: dict[int, _Encoder], tokenizer_json: str, eos_id: int
) -> _Encoder:
    if eos_id not in cache:
        cache[eos_id] = _Encoder(tokenizer_json, eos_id)
    return cache[eos_id]


class _Packer:
    """Splits a stream of documents into pieces, buffering about ``horizon`` tokens at a time."""

    def __init__(
        self, config: PackingConfig, sentence_end_ids: list[int], first_sequence_id: int
    ):
        self._layout = config
        self._sentence_ends = sentence_end_ids
        self._sequence = first_sequence_id
        # Buffered documents as (document id, token ids, number of tokens already emitted).
        self._waiting: deque[tuple[int, np.ndarray, int]] = deque()

    def pieces(self, documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        """Yield the pieces of all documents in input order."""
        num_new_tokens = 0
        for doc_id, ids in documents:
            self._waiting.append((doc_id, ids, 0))
            num_new_tokens += len(ids)
            if num_new_tokens >= self._layout.horizon:
                yield from self._fill(self._plan()[:-1])
                num_new_tokens = 0
        if self._waiting:
            yield from self._fill(self._plan())

    def _plan(self) -> list[int]:
        """Return the optimal sequence lengths covering all buffered tokens."""
        config = self._layout
        pending_ids = [ids[num_emitted:] for _, ids, num_emitted in self._waiting]
        document_ends = np.cumsum([len(ids) for ids in pending_ids])
        penalties = np.full(document_ends[-1] + 1, -1, np.int32)
        is_sentence_end = np.isin(np.concatenate(pending_ids), self._sentence_ends)
        penalties[1:][is_sentence_end] = config.sentence_penalty
        penalties[[0, *document_ends]] = 0

        boundaries = np.flatnonzero(penalties >= 0)
        step = max(config.window // 32, 1)
        for gap_idx in np.flatnonzero(np.diff(boundaries) > step):
            penalties[boundaries[gap_idx] + step : boundaries[gap_idx + 1] : step] = (
                config.truncation_penalty
            )
        positions = np.flatnonzero(penalties >= 0)[1:]
        splits = find_optimal_splits(
            positions.tolist(), penalties[positions].tolist(), config.window
        )
        return np.diff(splits, prepend=0).tolist()

    def _fill(self, sequence_lengths: list[int]) -> Iterator[tuple]:
        for length in sequence_lengths:
            offset = 0
            while offset < length:
                doc_id, ids, start = self._waiting.popleft()
                piece = ids[start : start + length - offset]
                if start + len(piece) < len(ids):
                    self._waiting.appendleft((doc_id, ids, start + len(piece)))
                yield doc_id, start, len(piece), len(
                    ids
                ), self._sequence, offset, piece.tobytes()
                offset += len(piece)
            self._sequence += 1
