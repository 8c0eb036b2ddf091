"""Find the first occurrence of each key, at a scale of about one key per word in the corpus.

Per-row overhead would far exceed the size of a key, so keys are shuffled in binary blocks. Each pack
of documents sends one candidate record per distinct key to that key's bucket, and the bucket returns
the global first occurrence of keys found in several packs. Deduplicating within each pack prevents
frequent keys from skewing a bucket.

As the bucket count grows, a pack has fewer records per bucket. To avoid tiny blocks, adjacent packs
are then grouped into a ``lot`` that shares blocks. A pack's ``slot`` is its index within the lot.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from starsmith.llm.batches import to_binary_array
from starsmith.llm.corpus import stage
from starsmith.operators.staging import union_all
from starsmith.session import get_shuffle_partitions

# Occurrence counts saturate at this value: one, two, or three and above.
OCCURRENCE_COUNT_CAP = 3

_LOCATION_FIELDS = [("doc_id", "<i8"), ("position", "<i4"), ("distance", "<i4")]
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [*_LOCATION_FIELDS, ("uses", "u1"), ("slot", "u1"), ("index", "<u4")]
)
_KEY_DTYPE = np.dtype("<u8")
_CANDIDATE_DTYPE = np.dtype([("key", _KEY_DTYPE), ("first", _FIRST_OCCURRENCE_DTYPE)])
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "lot": pa.int64(), "block": pa.binary()}
)
_KEYS_PER_BUCKET = 1 << 19
# Buckets are processed in passes, so only some candidates are on disk at a time. Each pass recomputes
# all keys, and with two passes the candidates already take less space than joining the results.
_MAX_PASSES = 2
# A lot gains one pack per _BUCKETS_PER_SLOT buckets, up to a key count that fits easily in one task.
_BUCKETS_PER_SLOT = 64
_KEYS_PER_LOT = 1 << 21
_LAST_SLOT = np.iinfo(_FIRST_OCCURRENCE_DTYPE["slot"]).max


class Occurrences(NamedTuple):
    """The key occurrences in a pack, with equal keys ordered by location.

    ``at`` is each key's starting word offset in the pack, and ``place`` maps offsets to ``doc_id``
    and position. For keys built from two word spans, ``distance`` is the second's offset from the first.
    """

    key: np.ndarray
    at: np.ndarray
    distance: np.ndarray
    place: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_first_occurrences(
    packs: DataFrame,
    keys_of: Callable[[dict], Occurrences],
    process_pack: Callable[[dict, Occurrences, np.ndarray], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``process_pack`` with each pack, its keys, and each key's first occurrence and ``uses``.

    Each row of ``packs`` needs a unique id in ``pack`` and the number of keys that ``keys_of``
    returns for it in ``keys``.
    """
    num_keys, num_packs = packs.agg(zeroifnull(F.sum("keys")), count("*")).first()
    buckets = num_keys // _KEYS_PER_BUCKET + 1
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    num_passes = min(
        buckets // get_shuffle_partitions(packs.sparkSession) + 1, _MAX_PASSES
    )
    num_slots = (
        min(
            buckets // _BUCKETS_PER_SLOT,
            _KEYS_PER_LOT * num_packs // (num_keys + 1),
            _LAST_SLOT,
        )
        + 1
    )
    packs = _assign_lots(packs, num_slots)

    def run_pass(pass_index: int) -> DataFrame:
        bucket_range = range(
            buckets * pass_index // num_passes, buckets * (pass_index + 1) // num_passes
        )
        candidates = packs.mapInArrow(
            partial(_emit_candidate_blocks, keys_of, buckets, bucket_range),
            block_schema,
        )
        return stage(
            candidates.groupBy("bucket").applyInArrow(
                _resolve_first_occurrences, block_schema
            )
        )

    def resolve_pack(pack: dict, global_firsts: np.ndarray) -> pa.Table:
        occurrences = keys_of(pack)
        first_indices, group_ids, counts = _group_equal_keys(occurrences.key)
        first_occurrences = np.zeros(len(first_indices), _FIRST_OCCURRENCE_DTYPE)
        _fill_occurrence_fields(
            first_occurrences,
            occurrences,
            first_indices,
            np.minimum(counts, OCCURRENCE_COUNT_CAP),
        )
        first_occurrences.put(group_ids.take(global_firsts["index"]), global_firsts)
        return process_pack(pack, occurrences, first_occurrences.take(group_ids))

    def resolve_lot(lot: pa.Table, resolved_blocks: pa.Table) -> pa.Table:
        global_firsts = decode_records(
            _blocks(resolved_blocks), _FIRST_OCCURRENCE_DTYPE
        )
        slots = global_firsts["slot"].copy()
        return pa.concat_tables(
            resolve_pack(pack, global_firsts.compress(slots == pack["slot"]))
            for pack in _iter_packs(lot.to_batches())
        )

    resolved_by_lot = union_all(map(run_pass, range(num_passes))).groupBy("lot")
    return (
        packs.groupBy("lot")
        .cogroup(resolved_by_lot)
        .applyInArrow(resolve_lot, from_arrow_schema(schema))
    )


def encode_records(records: np.ndarray) -> bytes:
    """Encode records as byte planes (all first bytes, then all second, etc.) to improve compression."""
    # Copy first: on a transposed view, tobytes would copy one byte at a time.
    return records.view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()


def decode_records(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decode zero or more encoded blocks into a single record array."""
    return _records(_concat_byte_planes(blocks, dtype), dtype)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_changed = np.ones(len(columns[0]), bool)
    is_changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_changed


def _assign_lots(packs: DataFrame, num_slots: int) -> DataFrame:
    """Add ``lot`` and ``slot`` columns. A pack over twice the per-slot key budget starts a new lot."""
    within_budget = col("keys") * num_slots <= 2 * _KEYS_PER_LOT
    slot = when(within_budget, col("pack") % num_slots).otherwise(0)
    return packs.withColumns({"lot": col("pack") - slot, "slot": slot})


def _iter_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _emit_candidate_blocks(
    keys_of: Callable[[dict], Occurrences],
    buckets: int,
    due: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each lot's candidate blocks for the buckets in ``due``. Keys are range-partitioned."""
    lower_bound, upper_bound = (
        -(-(bucket << 32) // buckets) << 32 for bucket in (due.start, due.stop)
    )

    def build_candidates(pack: dict) -> np.ndarray:
        occurrences = keys_of(pack)
        in_range_indices = np.flatnonzero(
            (occurrences.key >= lower_bound) & (occurrences.key <= upper_bound - 1)
        )
        order, sorted_keys = _stable_sort_keys(occurrences.key.take(in_range_indices))
        starts = np.flatnonzero(changes(sorted_keys))
        counts = np.zeros(len(in_range_indices), np.uint8)
        counts[order.take(starts)] = np.minimum(
            np.diff(starts, append=len(sorted_keys)), OCCURRENCE_COUNT_CAP
        )
        distinct_indices = np.flatnonzero(counts > 0)
        first_indices = in_range_indices.take(distinct_indices)
        records = np.empty(len(distinct_indices), _CANDIDATE_DTYPE)
        records["key"], records["first"]["slot"] = (
            occurrences.key.take(first_indices),
            pack["slot"],
        )
        _fill_occurrence_fields(
            records["first"], occurrences, first_indices, counts.take(distinct_indices)
        )
        # A byte view lets NumPy concatenate whole records instead of copying field by field.
        return records.view(np.uint8)

    for lot_id, lot_packs in groupby(_iter_packs(batches), itemgetter("lot")):
        candidates = np.concatenate(list(map(build_candidates, lot_packs))).view(
            _CANDIDATE_DTYPE
        )
        bucket_and_index = ((candidates["key"] >> 32) * buckets >> 32 << 32).view(
            np.int64
        )
        bucket_and_index |= np.arange(len(bucket_and_index))
        bucket_and_index.sort()
        candidates = candidates.take(bucket_and_index & 0xFFFFFFFF)
        bucket_ids, blocks = _encode_blocks_by_label(bucket_and_index >> 32, candidates)
        yield pa.record_batch(
            [bucket_ids, np.full(len(blocks), lot_id), blocks], schema=_BLOCK_SCHEMA
        )


def _resolve_first_occurrences(bucket: pa.Table) -> pa.Table:
    """Return the first occurrence and capped count for each candidate whose key is in several packs."""
    blocks = _blocks(bucket)
    planes = _concat_byte_planes(blocks, _CANDIDATE_DTYPE)
    lot_ids = np.repeat(
        bucket["lot"].to_numpy(),
        [len(block) // _CANDIDATE_DTYPE.itemsize for block in blocks],
    )
    order, sorted_keys = _stable_sort_keys(
        _records(planes[: _KEY_DTYPE.itemsize], _KEY_DTYPE)
    )
    is_group_start = changes(sorted_keys)
    duplicate_indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
    index_and_group = np.sort(
        order.take(duplicate_indices) << 32
        | np.cumsum(is_group_start.take(duplicate_indices)) - 1
    )
    candidate_indices = index_and_group >> 32
    group_ids = index_and_group & 0xFFFFFFFF
    candidates = _records(
        planes[_KEY_DTYPE.itemsize :].take(candidate_indices, axis=1),
        _FIRST_OCCURRENCE_DTYPE,
    )

    min_doc_ids = np.full(len(candidate_indices), np.iinfo(np.int64).max)
    first_by_group = np.zeros(len(candidate_indices), int)
    np.minimum.at(min_doc_ids, group_ids, doc_ids := candidates["doc_id"].copy())
    first_indices = np.flatnonzero(doc_ids == min_doc_ids[group_ids])
    first_by_group[group_ids[first_indices]] = first_indices
    resolved = candidates.take(first_by_group[group_ids])
    resolved["uses"] = np.minimum(
        np.bincount(group_ids, candidates["uses"]), OCCURRENCE_COUNT_CAP
    )[group_ids]
    resolved["slot"], resolved["index"] = candidates["slot"], candidates["index"]
    lot_ids, blocks = _encode_blocks_by_label(lot_ids[candidate_indices], resolved)
    return pa.table(
        [pa.nulls(len(blocks), pa.int64()), lot_ids, blocks], schema=_BLOCK_SCHEMA
    )


def _stable_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and the sorted keys.

    Sorting values is much faster than argsort, so each key's low bits are replaced with its index.
    A fallback sort corrects the order of keys that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    key_and_index = keys & ~index_mask
    key_and_index |= np.arange(len(keys), dtype=np.uint64)
    key_and_index.sort()
    key_and_index &= index_mask
    sorted_keys = keys.take(order := key_and_index.view(np.int64))
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fallback_order = np.argsort(sorted_keys, kind="stable")
        return order.take(fallback_order), sorted_keys.take(fallback_order)
    return order, sorted_keys


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal keys. Return each group's first index, each key's group id and the group sizes."""
    order, sorted_keys = _stable_sort_keys(keys)
    is_group_start = changes(sorted_keys)
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    starts = np.flatnonzero(is_group_start)
    return order.take(starts), group_ids, np.diff(starts, append=len(keys))


def _fill_occurrence_fields(
    out: np.ndarray,
    occurrences: Occurrences,
    first_indices: np.ndarray,
    counts: np.ndarray,
) -> None:
    out["doc_id"], out["position"] = occurrences.place(
        occurrences.at.take(first_indices)
    )
    out["distance"], out["uses"], out["index"] = (
        occurrences.distance.take(first_indices),
        counts,
        first_indices,
    )


def _encode_blocks_by_label(
    labels: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the label and encoded block for each run of equal labels. Encodes ``records`` in place."""
    offsets = np.append(np.flatnonzero(changes(labels)), len(labels))
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    for start, end in pairwise(offsets.tolist()):
        byte_matrix[start:end] = byte_matrix[start:end].T.reshape(-1, records.itemsize)
    return labels[offsets[:-1]], to_binary_array(byte_matrix, offsets).cast(pa.binary())


def _concat_byte_planes(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Concatenate encoded blocks into a matrix with one row per byte of ``dtype``."""
    planes = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in (b"", *blocks)
    ]
    return np.hstack(planes)


def _records(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(planes.T.copy(), dtype)


def _blocks(table: pa.Table) -> list[bytes]:
    return table["block"].to_pylist()
