"""Find exact and near-duplicate passages that documents share with earlier documents.

Seeds are hashed word n-grams. Each occurrence of a seed is matched only with its first occurrence,
so the number of matches is linear, not quadratic, in the number of documents sharing a passage.
Matches between two documents are chained, and the words around each chain are aligned.

Every n-gram of ``seed_words`` words is a short seed. Short seeds find edited passages, but one with
three or more occurrences may first occur outside the passage. These common seeds also form two
kinds of long seed, which are matched with their own first occurrence:

* A window of ``min_words`` words whose short seeds are all common. This guarantees that every
  exact duplicate is found.
* A common seed paired with another repeated seed, about one minimum passage length apart. The key
  ignores the content and length of the gap, so the pair still matches after edits between them.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    desc,
    inline,
    monotonically_increasing_id,
    substring,
    zeroifnull,
)

from starsmith.llm.batches import (
    RaggedArray,
    to_binary_array,
    gram_hashes,
    slice_by_text_bytes,
    values,
    hash_text_words,
)
from starsmith.llm.chaining import (
    align_chains,
    collinear_chains,
    may_extend,
    max_extension_edits,
)
from starsmith.llm.corpus import (
    select_id_and_text,
    map_partitions_to_rows,
    deduplicate_by_id,
    stage,
    stage_result,
    unique_column_name,
)
from starsmith.llm.occurrences import (
    OCCURRENCE_COUNT_CAP,
    Occurrences,
    changes,
    decode_records,
    encode_records,
    with_first_occurrences,
)
from starsmith.operators.lookup import lookup

# Words are passed between stages as 32-bit hashes.
_WORD_DTYPE = np.dtype("<u4")
# Run-length encoded seed origins: ``words`` consecutive seeds that first occur in the same source
# document, at an offset of ``shift`` words from their own position.
_ORIGIN_DTYPE = np.dtype(
    [("source_id", "<i8"), ("shift", "<i4"), ("uses", "u1"), ("words", "<i4")]
)
_PACK_FIELDS = {
    "doc_id": pa.list_(pa.int64()),
    "words": pa.list_(pa.binary()),
    "keys": pa.int64(),
}
_TRACED_PACK_SCHEMA = pa.schema(
    _PACK_FIELDS | {"pack": pa.int64(), "origins": pa.binary()}
)
_PAIR_FIELDS = dict.fromkeys(("doc_id", "source_id"), pa.int64())
_BOUNDS_FIELDS = dict.fromkeys(
    ("start_word", "end_word", "source_start", "source_end"), pa.int32()
)
_CHAIN_SCHEMA = pa.schema(
    _PAIR_FIELDS | _BOUNDS_FIELDS | {"anchors": pa.binary(), "flanks": pa.binary()}
)
_PASSAGE_SCHEMA = pa.schema(_PAIR_FIELDS | _BOUNDS_FIELDS | {"identity": pa.float64()})
_PACK_BYTES = 1 << 20


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for duplicate passage detection.

    A passage has at least ``min_words`` words and at most 1 - ``identity`` edits per word. It is
    detected through unedited n-grams of ``seed_words`` words.
    """

    min_words: int = 50
    identity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.1

    def __post_init__(self):
        if self.min_words < self.seed_words:
            raise ValueError("a passage must be long enough to hold a seed")
        if not 0 < self.identity <= 1:
            raise ValueError("the identity must be above 0 and at most 1")

    @property
    def flank(self) -> int:
        """Number of words checked on each side of a short match to see if it can extend to a passage."""
        return self.min_words // 3 or 1

    @property
    def distances(self) -> range:
        """Allowed distances in the source between a minimum-length passage's first and last seed starts."""
        min_length = self.min_words * self.identity
        max_length = self.min_words / self.identity
        return range(
            max(math.ceil(min_length) - self.seed_words, 1),
            int(max_length) - self.seed_words + 1,
        )


def find_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that also occurs in a lower-numbered ``source_id``.

    The passage spans ``start_word`` to ``end_word`` (exclusive), and ``source_start`` to
    ``source_end`` in the source; ``identity`` is 1 for an exact duplicate. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased. Passages contained in another passage of the
    same document are dropped. For equal spans, the source with the highest identity is reported,
    with ties broken by the lowest id.

    Null and short texts have no passages. Rows are deduplicated by id, keeping the greatest text.
    Rows with a null id are dropped, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts_df = deduplicate_by_id(select_id_and_text(documents))

    def build_traced_packs() -> DataFrame:
        callbacks = partial(_extract_short_seeds, search), partial(
            _trace_seed_origins, search
        )
        return with_first_occurrences(
            stage(_build_packs(texts_df, search)), *callbacks, _TRACED_PACK_SCHEMA
        )

    def find_passages() -> DataFrame:
        packs_df = stage_result(spark, build_traced_packs)
        callbacks = partial(_extract_long_seeds, search), partial(_build_chains, search)
        chains_df = stage_result(
            spark, lambda: with_first_occurrences(packs_df, *callbacks, _CHAIN_SCHEMA)
        )
        words_df = packs_df.select(inline(arrays_zip("doc_id", "words")))
        return _drop_nested_passages(_align_passages(chains_df, words_df, search))

    return stage_result(spark, find_passages)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text``, keeping their first occurrences. No rows are dropped."""

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_remove_spans, values(texts), values(spans))), texts.type
        )

    spans_col = unique_column_name(documents, "cuts")
    spans = array_sort(collect_list(array("start_word", "end_word"))).alias(spans_col)
    joined_df = lookup(
        documents, stage(passages.groupBy("doc_id").agg(spans)), "doc_id"
    )
    return joined_df.withColumn("text", remove_spans_udf("text", spans_col)).drop(
        spans_col
    )


class _PackedWords:
    """The concatenated word hashes of all documents in a pack."""

    def __init__(self, pack: dict):
        self.hashes = np.frombuffer(b"".join(pack["words"]), _WORD_DTYPE)
        self._ids = np.array(pack["doc_id"])
        self._sizes = np.array(
            [len(words) // _WORD_DTYPE.itemsize for words in pack["words"]], np.int32
        )
        self._ends = np.cumsum(self._sizes, dtype=np.int32)

    @cached_property
    def doc_id(self) -> np.ndarray:
        """Document id of each word."""
        return np.repeat(self._ids, self._sizes)

    @cached_property
    def position(self) -> np.ndarray:
        """Position of each word within its document."""
        doc_starts = np.repeat(self._ends - self._sizes, self._sizes)
        return np.arange(len(doc_starts), dtype=np.int32) - doc_starts

    @cached_property
    def left(self) -> np.ndarray:
        """Number of words from each word (inclusive) to the end of its document."""
        return np.repeat(self._ends, self._sizes) - np.arange(
            len(self.hashes), dtype=np.int32
        )

    def place(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert pack indices to document ids and word positions."""
        return self.doc_id.take(indices), self.position.take(indices)

    def index(self, doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Convert document ids and word positions to pack indices."""
        return (self._ends - self._sizes)[np.searchsorted(self._ids, doc_id)] + position


class _SeedOrigins:
    """Run-length encoded origins of a pack's short seeds, with each run's bounds in the pack."""

    def __init__(self, pack: dict):
        self.runs = decode_records([pack["origins"]], _ORIGIN_DTYPE)
        self.ends = np.cumsum(self.runs["words"])
        self.starts = self.ends - self.runs["words"]

    def per_word(self, run_values: np.ndarray) -> np.ndarray:
        """Expand one value per run to one value per word."""
        return np.repeat(run_values, self.runs["words"])


def _build_packs(texts_df: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Hash words and group documents into packs: rows holding multiple documents, sorted by id.

    Documents shorter than ``min_words`` are skipped.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches, _PACK_BYTES):
            pack = {"doc_id": [], "words": [], "keys": 0}
            sorted_batch = batch.sort_by("doc_id")
            hashes, offsets = hash_text_words(
                sorted_batch["text"].cast(pa.large_binary()).to_pylist()
            )
            for doc_id, words in zip(
                values(sorted_batch["doc_id"]), np.split(hashes, offsets[1:-1])
            ):
                if len(words) >= search.min_words:
                    pack["doc_id"].append(doc_id)
                    pack["words"].append(words.tobytes())
                    pack["keys"] += len(words) - search.seed_words + 1
            if pack["keys"]:
                yield pa.RecordBatch.from_pylist([pack], pa.schema(_PACK_FIELDS))

    packs_df = texts_df.mapInArrow(
        pack_partition, "doc_id array<bigint>, words array<binary>, keys bigint"
    )
    return packs_df.withColumn("pack", monotonically_increasing_id())


def _extract_short_seeds(search: PassageSearchConfig, pack: dict) -> Occurrences:
    words = _PackedWords(pack)
    indices = np.flatnonzero(words.left >= search.seed_words)
    seeds = gram_hashes(words.hashes, search.seed_words).take(indices)
    return Occurrences(seeds, indices, np.zeros(len(indices), np.int32), words.place)


def _trace_seed_origins(
    search: PassageSearchConfig, pack: dict, seeds: Occurrences, firsts: np.ndarray
) -> pa.Table:
    """Return the pack with its short seeds' ``origins`` added and ``keys`` set to its long seed count."""
    words = _PackedWords(pack)
    source_id = words.doc_id.copy()
    source_pos = words.position.copy()
    counts = np.zeros(len(source_id), np.uint8)
    for word_values, name in (
        (source_id, "doc_id"),
        (source_pos, "position"),
        (counts, "uses"),
    ):
        word_values[seeds.at] = firsts[name]
    fields = source_id, source_pos - words.position, counts
    run_starts = np.flatnonzero(changes(*fields))
    origins = np.empty(len(run_starts), _ORIGIN_DTYPE)
    for name, field in zip(_ORIGIN_DTYPE.names, fields):
        origins[name] = field.take(run_starts)
    origins["words"] = np.diff(run_starts, append=len(source_id))
    pack = pack | {"origins": encode_records(origins)}
    seed_args = search, words, _SeedOrigins(pack)
    num_keys = len(_window_starts(*seed_args)) + int(_pair_ranges(*seed_args)[-1].sum())
    return pa.Table.from_pylist([pack | {"keys": num_keys}], _TRACED_PACK_SCHEMA)


def _extract_long_seeds(search: PassageSearchConfig, pack: dict) -> Occurrences:
    """Extract long seeds, skipping those whose short seeds already identify their first occurrence.

    The remaining long seeds all span multiple origin runs, so only run boundaries are searched.
    """
    words = _PackedWords(pack)
    origins = _SeedOrigins(pack)
    seed_groups = _common_windows(search, words, origins), _seed_pairs(
        search, words, origins
    )
    return Occurrences(*map(np.concatenate, zip(*seed_groups)), words.place)


def _common_windows(
    search: PassageSearchConfig, words: _PackedWords, origins: _SeedOrigins
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, pack index and distance (0) of each ``min_words`` window of common seeds."""
    indices = _window_starts(search, words, origins)
    return (
        gram_hashes(words.hashes, search.min_words, indices),
        indices,
        np.zeros(len(indices), np.int32),
    )


def _window_starts(
    search: PassageSearchConfig, words: _PackedWords, origins: _SeedOrigins
) -> np.ndarray:
    is_common = origins.runs["uses"] == OCCURRENCE_COUNT_CAP
    last_seed_offset = search.min_words - search.seed_words
    starts = origins.starts[is_common]
    ends = origins.ends[is_common]
    rare_starts = np.append(origins.starts[~is_common], len(words.hashes))
    next_rare = rare_starts[np.searchsorted(rare_starts, ends)]
    indices = _concat_ranges(
        np.maximum(starts, ends - last_seed_offset),
        np.minimum(ends, next_rare - last_seed_offset),
    )
    return indices[words.left.take(indices) >= search.min_words]


def _seed_pairs(
    search: PassageSearchConfig, words: _PackedWords, origins: _SeedOrigins
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, pack index and distance of each pair of short seeds."""
    indices, starts, sizes = _pair_ranges(search, words, origins)
    first_idx = np.repeat(indices, sizes)
    second_idx = _concat_ranges(starts, starts + sizes)
    seeds = np.zeros(len(words.hashes), np.uint64)
    needs_hash = np.zeros(len(words.hashes), bool)
    needs_hash[indices] = needs_hash[second_idx] = True
    seeds[needs_hash] = gram_hashes(
        words.hashes, search.seed_words, np.flatnonzero(needs_hash)
    )
    keys = seeds.byteswap().take(second_idx)
    keys += seeds.take(first_idx)
    return keys, first_idx, np.subtract(second_idx, first_idx, dtype=np.int32)


def _pair_ranges(
    search: PassageSearchConfig, words: _PackedWords, origins: _SeedOrigins
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (seed index, range start, range size) for each seed and each run it pairs with.

    Seeds are unique within a run, so iterating over run pairs preserves the order of equal keys.
    """
    is_repeated = origins.runs["uses"] > 1
    distances = search.distances
    source_id, shift, counts = (
        origins.runs[name][is_repeated] for name in ("source_id", "shift", "uses")
    )
    starts = origins.starts[is_repeated]
    ends = origins.ends[is_repeated]
    max_distance = distances.stop - 1
    low = np.searchsorted(ends, starts + distances.start, "right")
    high = np.searchsorted(starts, ends + max_distance)
    left_run = np.repeat(np.arange(len(low)), np.maximum(high - low, 0))
    right_run = _concat_ranges(low, high)
    origin_differs = (source_id[left_run] != source_id[right_run]) | (
        shift[left_run] != shift[right_run]
    )
    eligible = np.flatnonzero(
        origin_differs
        & (counts[left_run] + counts[right_run] >= OCCURRENCE_COUNT_CAP + 2)
    )
    left_run = left_run[eligible]
    right_run = right_run[eligible]

    low = np.maximum(starts[left_run], starts[right_run] - max_distance)
    high = np.minimum(ends[left_run], ends[right_run] - distances.start)
    indices = _concat_ranges(low, high)
    right_run = np.repeat(right_run, np.maximum(high - low, 0))
    first_idx = np.maximum(starts.take(right_run), indices + distances.start)
    last_idx = indices + np.minimum(
        words.left.take(indices) - search.seed_words, max_distance
    )
    return (
        indices,
        first_idx,
        np.maximum(np.minimum(ends.take(right_run), last_idx + 1) - first_idx, 0),
    )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)``."""
    sizes = np.maximum(ends - starts, 0)
    indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def _find_matches(
    search: PassageSearchConfig,
    pack: dict,
    words: _PackedWords,
    seeds: Occurrences,
    firsts: np.ndarray,
) -> Iterator[tuple]:
    """Yield matches with earlier documents as (pack indices, source ids, shifts, length)."""
    origins = _SeedOrigins(pack)
    source_id, shift = (
        origins.per_word(origins.runs[name]) for name in ("source_id", "shift")
    )
    indices = np.flatnonzero(source_id != words.doc_id)
    yield indices, source_id[indices], shift[indices], search.seed_words

    matched = np.flatnonzero(firsts["doc_id"] != words.doc_id.take(seeds.at))
    indices = seeds.at[matched]
    firsts = firsts.take(matched)
    long_source_id = firsts["doc_id"].copy()
    long_shift = firsts["position"] - words.position[indices]
    is_exact = (distance := seeds.distance[matched]) == 0
    yield indices[is_exact], long_source_id[is_exact], long_shift[
        is_exact
    ], search.min_words
    for start, seed_shift in (
        (indices, long_shift),
        (indices + distance, long_shift + firsts["distance"] - distance),
    ):
        new_idx = np.flatnonzero(
            ~is_exact
            & ((long_source_id != source_id[start]) | (seed_shift != shift[start]))
        )
        yield start[new_idx], long_source_id[new_idx], seed_shift[
            new_idx
        ], search.seed_words


def _merge_consecutive_matches(
    words: _PackedWords,
    indices: np.ndarray,
    source_id: np.ndarray,
    shift: np.ndarray,
    length: int,
) -> tuple[np.ndarray, ...]:
    """Merge equal-length matches that duplicate the previous match or start one word after it."""
    step = np.diff(indices, prepend=0)
    is_run_start = (
        changes(words.doc_id.take(indices), source_id, shift) | (step < 0) | (step > 1)
    )
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    return (
        indices[first],
        source_id[first],
        shift[first],
        indices[last] - indices[first] + length,
    )


def _merge_exact_runs(words: _PackedWords, matches: Iterable[tuple]) -> np.ndarray:
    """Merge overlapping or adjacent matches on the same alignment diagonal.

    Each output row is (document id, source id, document start, source start, length).
    """
    merged = (
        _merge_consecutive_matches(words, *match_group) for match_group in matches
    )
    indices, source_id, shift, length = map(np.concatenate, zip(*merged))
    order = np.lexsort((indices, shift, source_id, words.doc_id[indices]))
    indices, source_id, shift, length = (
        field[order] for field in (indices, source_id, shift, length)
    )
    doc_id = words.doc_id[indices]
    doc_pos = words.position[indices]

    diagonal = np.cumsum(changes(doc_id, source_id, shift)) << 32
    max_end = np.maximum.accumulate(diagonal + doc_pos + length)
    run_starts = np.flatnonzero(diagonal + doc_pos > np.r_[0, max_end][:-1])
    lengths = np.maximum.reduceat(doc_pos + length, run_starts) - doc_pos[run_starts]
    return np.column_stack(
        [
            *(
                field[run_starts]
                for field in (doc_id, source_id, doc_pos, doc_pos + shift)
            ),
            lengths,
        ]
    )


def _prune_periodic_runs(runs: np.ndarray, search: PassageSearchConfig) -> np.ndarray:
    """Keep only the first and last occurrence of a run within each block of ``min_words`` words.

    Periodic text repeats the same run throughout, and the first and last occurrences cover those in
    between. The result is sorted by document and source.
    """
    doc_id, source_id, doc_pos, source_pos, length = runs.T
    runs = runs[np.lexsort((doc_pos, length, source_pos, source_id, doc_id))]
    doc_id, source_id, doc_pos, source_pos, length = runs.T
    is_group_start = changes(
        doc_id, source_id, source_pos, length, doc_pos // search.min_words
    )
    return runs[is_group_start | np.roll(is_group_start, -1)]


def _build_chains(
    search: PassageSearchConfig, pack: dict, seeds: Occurrences, firsts: np.ndarray
) -> pa.Table:
    """Return one row per chain of matches, with the word range it may extend over in both documents.

    ``flanks`` holds the low byte of each word hash on either side of the first anchor, ordered
    outward from the anchor.
    """
    words = _PackedWords(pack)
    runs = _prune_periodic_runs(
        _merge_exact_runs(words, _find_matches(search, pack, words, seeds, firsts)),
        search,
    )
    anchors = runs[:, 2:]
    is_chain_start = changes(runs[:, 0], runs[:, 1])
    offsets = np.r_[np.flatnonzero(is_chain_start), len(runs)]
    for pair_idx in np.flatnonzero(np.diff(offsets) > 1):
        start_idx, end_idx = offsets[pair_idx : pair_idx + 2].tolist()
        for chain in collinear_chains(
            anchors[start_idx:end_idx].tolist(), search.gap_cost
        ):
            anchors[start_idx : start_idx + len(chain)], is_chain_start[start_idx] = (
                chain,
                True,
            )
            start_idx += len(chain)

    offsets = np.r_[np.flatnonzero(is_chain_start), len(runs)]
    margin = 2 * search.min_words
    first_run = runs[offsets[:-1]]
    last_run = runs[offsets[1:] - 1]
    starts = np.maximum(first_run[:, 2:4] - margin, 0)
    ends = last_run[:, 2:4] + last_run[:, 4:] + margin
    start_idx = words.index(first_run[:, 0], first_run[:, 2])[:, None]
    steps = np.arange(search.flank)
    flanks = words.hashes.take(
        np.hstack([start_idx - 1 - steps, start_idx + first_run[:, 4:] + steps]),
        mode="clip",
    )
    anchors[:, :2] -= np.repeat(starts, np.diff(offsets), axis=0)
    columns = [
        *(
            first_run[:, 0],
            first_run[:, 1],
            starts[:, 0],
            ends[:, 0],
            starts[:, 1],
            ends[:, 1],
        ),
        to_binary_array(anchors.astype("<i4"), offsets),
        to_binary_array(flanks.astype(np.uint8), np.arange(len(offsets))),
    ]
    return pa.table(columns, names=_CHAIN_SCHEMA.names).cast(_CHAIN_SCHEMA)


def _decode_uint32_arrays(column: pa.Array) -> RaggedArray:
    """Decode a binary column into a flat array of 32-bit integers and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = (
        np.frombuffer(offsets_buffer, np.int64, len(column) + 1, 8 * column.offset) // 4
    )
    return np.frombuffer(data_buffer, "<i4", offsets[-1]), offsets


def _prefilter_chains(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter out chains that alignment is guaranteed to reject.

    Most chains are one short, coincidental match, which must extend across a flank to be a passage.
    """
    max_edits = max_extension_edits(search.flank, search.identity)
    steps = np.arange(search.flank + max_edits)
    for batch in filter(len, batches):
        anchors, offsets = _decode_uint32_arrays(batch["anchors"])
        source_pos = anchors[offsets[:-1] + 1]
        length = anchors[offsets[:-1] + 2]
        is_candidate = (np.diff(offsets) > 3) | (
            length + 2 * (search.flank - 1) >= search.min_words
        )
        flanks = np.frombuffer(
            b"".join(batch["flanks"].to_numpy(zero_copy_only=False)), np.uint8
        )
        left_flank, right_flank = np.hsplit(flanks.reshape(len(batch), -1), 2)
        source_words, offsets = _decode_uint32_arrays(batch["source"])
        start_idx = (offsets[:-1] + source_pos)[:, None]
        for flank, source_idx in (
            (left_flank, start_idx - 1 - steps),
            (right_flank, start_idx + length[:, None] + steps),
        ):
            is_candidate |= may_extend(
                flank,
                source_words.take(source_idx, mode="clip").astype(np.uint8),
                max_edits,
            )
        yield batch.filter(is_candidate)


def _align_passages(
    chains_df: DataFrame, words_df: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    def slice_words(start_col: str, end_col: str) -> Column:
        word_bytes = _WORD_DTYPE.itemsize
        return substring(
            "words",
            col(start_col) * word_bytes + 1,
            (col(end_col) - col(start_col)) * word_bytes,
        )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            ragged_arrays = (
                _decode_uint32_arrays(batch[name])
                for name in ("own", "source", "anchors")
            )
            location_cols = *_PAIR_FIELDS, "start_word", "source_start"
            locations = np.column_stack(
                [batch[name].to_numpy() for name in location_cols]
            )
            for row_idx, alignment in align_chains(
                *ragged_arrays, search.min_words, search.identity
            ):
                doc_id, source_id, doc_pos, source_pos = locations[row_idx].tolist()
                bounds = (
                    offset + bound
                    for offset, bound in zip(
                        (doc_pos, doc_pos, source_pos, source_pos), alignment
                    )
                )
                yield doc_id, source_id, *bounds, alignment.identity

    chain_counts_df = chains_df.groupBy(col("source_id").alias("doc_id")).count()
    sources_df = stage(words_df.join(chain_counts_df.hint("shuffle_hash"), "doc_id"))
    joined_df = lookup(
        chains_df, sources_df, {"doc_id": "source_id"}, "inner", frequency="count"
    )
    joined_df = joined_df.select(
        *_CHAIN_SCHEMA.names, slice_words("source_start", "source_end").alias("source")
    )
    candidates_df = (
        joined_df.mapInArrow(partial(_prefilter_chains, search), joined_df.schema)
        .join(words_df.hint("merge"), "doc_id")
        .withColumn("own", slice_words("start_word", "end_word"))
        .select(*_PAIR_FIELDS, *_BOUNDS_FIELDS, "anchors", "own", "source")
    )
    return map_partitions_to_rows(candidates_df, align_partition, _PASSAGE_SCHEMA)


def _drop_nested_passages(passages_df: DataFrame) -> DataFrame:
    sort_keys = (
        "start_word",
        desc("end_word"),
        desc("identity"),
        "source_id",
        "source_start",
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_end_df = passages_df.withColumn(
        "reached", zeroifnull(F.max("end_word").over(preceding_rows))
    )
    return max_end_df.filter("end_word > reached").drop("reached")


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> str | None:
    if not text or not spans:
        return text
    word_offsets = [match.start() for match in re.finditer(r"\S+", text, re.ASCII)]
    word_offsets.append(len(text))
    parts, cursor = [], 0
    for span in spans:
        start, end = (
            word_offsets[min(word_idx, len(word_offsets) - 1)] for word_idx in span
        )
        parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
