"""Detect benchmark contamination in documents, tolerating word substitutions.

A spaced seed is a hash of the words selected by a fixed mask, so substitutions at ignored positions
do not affect it. Documents and benchmark items are hashed at every position and joined on the
seeds, and the words around each hit are then compared. Everything runs as Spark SQL expressions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starsmith.llm.corpus import select_id_and_text, null_to_empty, stage
from starsmith.operators.lookup import lookup, estimate_table_size

# Hits in the same block of this many item words are verified together.
_BLOCK_SIZE = 32


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration. An overlap is ``window`` words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a hashed word and 0 an ignored one. The masks must be lossless: for any set
    of substituted positions, some mask must fit in the window without hashing any of them.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {pos for pos, bit in enumerate(mask, shift) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` whose texts overlap.

    Words are lowercased runs of letters and digits. The overlaps lie between the document's word
    positions ``start_word`` and ``end_word`` (exclusive), and ``coverage`` is the fraction of the
    item's words that matched. An item with fewer words than a window requires must match in full,
    and items shorter than every mask are ignored as too short to indicate contamination.

    If the benchmark's seeds fit in ``broadcast_bytes``, the corpus is scanned once and only hits
    are shuffled. Null and empty texts never match, rows with the same id are grouped (including
    null ids), and other columns are ignored. The result is empty if either input is empty.
    """
    items = stage(
        benchmark.select("item_id", _words("text").alias("item_words"))
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )
    seed_index = _explode_seeds(items, "item_words", seeds)
    seed_index = stage(
        seed_index.select("seed", "item", col("position").alias("item_position"))
    )
    tokenized_docs = select_id_and_text(documents).select(
        "doc_id", _words("text").alias("words")
    )
    doc_seeds = _explode_seeds(tokenized_docs, "words", seeds)
    if estimate_table_size(seed_index)[1] <= broadcast_bytes:
        hits = doc_seeds.join(broadcast(seed_index), "seed")
    else:
        hit_positions = stage(
            lookup(doc_seeds.drop("words"), seed_index, "seed", "inner")
        )
        hits = lookup(
            hit_positions,
            tokenized_docs.distinct(),
            "doc_id",
            "inner",
            nulls_match=True,
        )
    hit_contexts = lookup(
        stage(_extract_hit_contexts(hits, seeds)), items, "item", "inner"
    )
    return _aggregate_overlaps(hit_contexts, seeds)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop each row whose own text overlaps a benchmark item, preserving all columns."""
    row_key = xxhash64("doc_id", "text")
    leaks = find_leaks(
        documents.select(row_key.alias("doc_id"), "text"), benchmark, seeds
    )
    contaminated_keys = stage(leaks.select("doc_id").distinct())
    return lookup(documents, contaminated_keys, {"doc_id": row_key}, "left_anti")


def _words(text_col: str) -> Column:
    return array_remove(
        split(lower(null_to_empty(text_col)), r"[^\p{L}\p{N}\p{M}]+"), ""
    )


def _explode_seeds(df: DataFrame, words_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Return one ``seed`` row for each ``position`` and each mask that fits at that position."""
    position = col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected = (
            get(words_col, position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            position + len(mask) <= size(words_col),
            xxhash64(lit(mask_index), *selected),
        )

    last_position = greatest(size(words_col) - min(map(len, seeds.masks)), lit(0))
    return (
        df.withColumn("position", explode(sequence(lit(0), last_position)))
        .withColumn(
            "seed",
            explode(array(*(hash_seed(*mask) for mask in enumerate(seeds.masks)))),
        )
        .filter(isnotnull("seed"))
    )


def _extract_hit_contexts(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Extract the document words around each block of hits, aligned to item position ``first``."""
    shift = col("position") - col("item_position")
    block_start = col("item_position") - col("item_position") % _BLOCK_SIZE
    context_start = greatest(block_start - seeds.window, -shift, lit(0))
    context_words = F.slice(
        "words", context_start + shift + 1, _BLOCK_SIZE + 2 * seeds.window
    )
    return hits.select(
        "doc_id",
        "item",
        shift.alias("shift"),
        context_start.alias("first"),
        context_words.alias("facing"),
    ).distinct()


def _aggregate_overlaps(hit_contexts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Aggregate the matching words from windows with enough matches, per document and item."""
    start, matches = col("first"), col("equal")
    match_positions = transform(
        "facing", lambda word, i: when(word == get("item_words", start + i), start + i)
    )
    min_matches = least(size("item_words"), lit(seeds.window - seeds.substitutions))
    windows = transform(
        matches,
        lambda pos, i: when(
            get(matches, i + min_matches - 1) - pos < seeds.window,
            F.slice(matches, i + 1, min_matches),
        ),
    )
    overlaps = (
        hit_contexts.withColumn("equal", array_compact(match_positions))
        .withColumn("matched", array_distinct(flatten(array_compact(windows))))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(array_min("matched") + col("shift")).alias("start_word"),
            F.max(array_max("matched") + col("shift") + 1).alias("end_word"),
            size(array_distinct(flatten(collect_set("matched")))).alias("covered"),
            F.max(size("item_words")).alias("item_length"),
        )
    )
    coverage = (col("covered") / col("item_length")).alias("coverage")
    return overlaps.filter("covered > 0").select(*overlaps.columns[:4], coverage)
