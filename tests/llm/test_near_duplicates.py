"""Test near-duplicate clustering against brute force, and index recall within the Hamming radius."""

import random
from itertools import combinations

import numpy as np
import pytest

from starsmith.llm.hamming_index import HammingIndex, SignatureHasher
from starsmith.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, make_df, rows_of


def brute_force_clusters(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def generate_near_duplicates():
    """Repeatedly copy texts and replace a few words, so many pairs fall near the threshold."""
    rng, texts = random.Random(0), []
    for seed, num_variants in enumerate((120, 40, 10, 2, 2, 1)):
        variants = [generate_words(70, seed)]
        for _ in range(num_variants - 1):
            variants.append(list(rng.choice(variants[:25])))
            for i in rng.sample(range(70), rng.choice([0, 1, 1, 2, 3, 4, 5])):
                variants[-1][i] = rng.choice("xyz")
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("shingle_words", "block_nodes"), [(2, 8), (5, 256)])
def test_clusters_match_brute_force(spark, shingle_words, block_nodes):
    texts = generate_near_duplicates()
    config = SimilarityConfig(shingle_words, block_nodes=block_nodes)
    expected = brute_force_clusters(texts, shingle_words)
    assert 10 < sum(is_representative for *_, is_representative in expected) < 150
    assert_same_rows(
        near_duplicate_groups(documents(spark, texts.items()), config), expected
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a b c d e f"),
        (11, "A B C D E"),
        (12, "c d e f"),
        (13, "oNE"),
    ]
    texts = dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    expected = brute_force_clusters(texts, 2)
    assert {(11, 4, 10, False), (12, 3, 12, True), (13, 1, 3, False)} < set(expected)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(2)), expected
    )


def test_keeps_one_complete_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    expected_ids = [None, None, -(2**62), 1, 2, 3, 4, 5, 7, 2**62]
    assert rows_of(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "kept") for doc_id in expected_ids
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shape", [(3, 4, 1), (2, 5, 2), (4, 2, 0)])
def test_signatures_within_radius_match_on_exactly_one_key(spark, shape):
    index = HammingIndex(*shape)
    original = np.arange(index.length, dtype="<u2")
    signatures = [original.tobytes()] + [
        np.where(np.isin(original, positions), 999, original).astype("<u2").tobytes()
        for distance in (1, index.radius, index.radius + 1)
        for positions in combinations(original, distance)
    ]
    keys_by_signature = {signature: set() for signature in signatures}
    signatures_df = make_df(spark, "signature binary", zip(signatures))
    for signature, key in rows_of(index.with_keys(signatures_df)):
        keys_by_signature[signature].add(key)
    hasher = SignatureHasher(index)
    for signature in signatures:
        shared_keys = keys_by_signature[signature] & keys_by_signature[signatures[0]]
        match_count = sum(
            len(hasher.close_pairs([signature], signatures[:1], key))
            for key in shared_keys
        )
        assert match_count == (
            sum(np.frombuffer(signature, "<u2") != original) <= index.radius
        )


def test_rejects_threshold_too_low_for_index():
    assert HammingIndex().miss_probability(0.8) < 4e-6
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.6)
    SimilarityConfig(threshold=0.6, index=HammingIndex(chunks=40, chunk_length=3))
