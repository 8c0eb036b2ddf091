"""Additive, order-independent fingerprints that can be updated without the original text.

A text is treated as a multiset of paragraphs (non-blank lines). Each paragraph is hashed to a wide
vector, and the fingerprint is the sum of these vectors modulo 2**32 (the lattice hash of Bellare
and Micciancio, "A new paradigm for collision-free hashing", 1997). The first lanes are uniformly
random and determine equality. The rest are a count sketch of the paragraph's shingles: each
three-word shingle adds +1 or -1 to one lane. The summed sketches estimate the similarity of two
texts, even if every paragraph was edited.

Only the hashing runs in Python; all fingerprint arithmetic uses Spark expressions.
"""

import hashlib
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from starsmith.llm.batches import gram_hashes, hash_words, values
from starsmith.llm.corpus import null_to_empty

_UNIFORM_LANES, _SKETCH_LANES = 32, 128
_LANES = _UNIFORM_LANES + _SKETCH_LANES
_MODULUS = 1 << 32
_PARAGRAPHS_PER_BATCH = 4096
_SHINGLE_SIZE = 3
# Sentinel tokens that never occur in UTF-8, repeated so that no shingle spans two paragraphs.
_PARAGRAPH_PADDING = b" \xff " * (_SHINGLE_SIZE - 1)


def fingerprint(text: Column | str) -> Column:
    """Compute a text's fingerprint as an array of lanes. Null or blank text gives all zeros."""

    @arrow_udf("array<bigint>")
    def sum_paragraphs(texts: pa.Array) -> pa.Array:
        lanes = (
            np.array([_compute_lanes(text) for text in values(texts)], np.int64).ravel()
            % _MODULUS
        )
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * _LANES, lanes)

    return sum_paragraphs(null_to_empty(text))


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full text.

    This needs no shuffle and depends only on the text, so ids may be null or duplicated.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def add_to_fingerprint(current: Column | str, paragraphs: Column | str) -> Column:
    """Return the fingerprint after inserting ``paragraphs`` at any position."""
    return zip_with(current, fingerprint(paragraphs), lambda a, b: (a + b) % _MODULUS)


def subtract_from_fingerprint(
    current: Column | str, paragraphs: Column | str
) -> Column:
    """Return the fingerprint after removing one occurrence of each of ``paragraphs``."""
    return zip_with(
        current, fingerprint(paragraphs), lambda a, b: pmod(a - b, lit(_MODULUS))
    )


def aggregate_fingerprints(df: DataFrame, *group_by: str) -> DataFrame:
    """Sum ``fingerprint`` per group, giving a single value for comparing whole shards."""
    lane_sums = (
        f"pmod(sum(decimal(fingerprint[{lane}])), {_MODULUS})" for lane in range(_LANES)
    )
    lanes_sql = ", ".join(f"bigint(zeroifnull({lane}))" for lane in lane_sums)
    return df.groupBy(*group_by).agg(expr(f"array({lanes_sql})").alias("fingerprint"))


def estimate_cosine_similarity(a: Column, b: Column) -> Column:
    """Estimate the cosine similarity of two texts' shingle counts, clamped to [0, 1].

    The standard error is below 0.09. Equal fingerprints give 1; empty vs. non-empty text gives 0.
    """

    def dot_product(left: Column, right: Column) -> Column:
        sketches = (
            F.slice(lanes, _UNIFORM_LANES + 1, _SKETCH_LANES) for lanes in (left, right)
        )
        terms = zip_with(
            *sketches, lambda x, y: _to_signed_int32(x) * _to_signed_int32(y)
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    cosine = try_divide(dot_product(a, b), sqrt(dot_product(a, a) * dot_product(b, b)))
    return when(a == b, 1.0).otherwise(least(greatest(cosine, lit(0.0)), lit(1.0)))


def format_fingerprint(lanes: Column | str) -> Column:
    """Format a fingerprint as comma-separated signed 32-bit integers."""
    return array_join(
        transform(lanes, lambda lane: _to_signed_int32(lane).cast("string")), ","
    )


def _to_signed_int32(lane: Column) -> Column:
    return shiftright(shiftleft(lane, 32), 32)


def _compute_lanes(text: str) -> np.ndarray:
    lanes = np.zeros(_LANES, np.int64)
    for paragraphs in batched(
        filter(bytes.strip, text.encode().splitlines()), _PARAGRAPHS_PER_BATCH
    ):
        lanes[:_UNIFORM_LANES] += _sum_paragraph_hashes(paragraphs)
        lanes[_UNIFORM_LANES:] += _sketch_shingles(paragraphs)
    return lanes


def _sum_paragraph_hashes(paragraphs: Sequence[bytes]) -> np.ndarray:
    digests = b"".join(
        [
            hashlib.shake_128(paragraph).digest(4 * _UNIFORM_LANES)
            for paragraph in paragraphs
        ]
    )
    return (
        np.frombuffer(digests, "<u4")
        .reshape(-1, _UNIFORM_LANES)
        .sum(axis=0, dtype=np.int64)
    )


def _sketch_shingles(paragraphs: Sequence[bytes]) -> np.ndarray:
    words = hash_words(_PARAGRAPH_PADDING.join([b"", *paragraphs, b""]).split())
    buckets = (gram_hashes(words, _SHINGLE_SIZE) >> 48).astype(np.intp) % (
        2 * _SKETCH_LANES
    )
    positive, negative = np.bincount(buckets, minlength=2 * _SKETCH_LANES).reshape(
        2, -1
    )
    return positive - negative
