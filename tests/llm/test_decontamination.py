"""Test that spaced seed matching finds exactly the same overlaps as a brute-force search."""

import random
from itertools import combinations

import pytest

from starsmith.llm.decontamination import SpacedSeeds, drop_contaminated, find_leaks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, make_df, rows_of


def benchmark(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def brute_force_overlap(doc_words, item_words):
    """Yield the document span and item coverage of 13-word windows with at least 11 matches.

    Items shorter than 11 words must match in full.
    """
    min_matches = min(len(item_words), 11)
    matched_pairs = set()
    for offset in range(-len(item_words), len(doc_words)):
        aligned_positions = [
            i for i in range(len(item_words)) if 0 <= i + offset < len(doc_words)
        ]
        match_positions = [
            i for i in aligned_positions if item_words[i] == doc_words[i + offset]
        ]
        for start in match_positions:
            if (
                len(window := [i for i in match_positions if start <= i < start + 13])
                >= min_matches
            ):
                matched_pairs |= {(i, i + offset) for i in window}
    if matched_pairs:
        item_positions, doc_positions = zip(*matched_pairs)
        yield min(doc_positions), max(doc_positions) + 1, len(
            set(item_positions)
        ) / len(item_words)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_find_leaks_matches_brute_force(spark, at_either_size, broadcast_bytes):
    rng = random.Random(0)
    items = [
        generate_words(length, seed) for seed, length in enumerate((7, 10, 13, 40, 150))
    ]
    texts = []
    for seed in range(100, 180):
        item, mutation_rate = rng.choice(items), rng.choice([0, 0.05, 0.15, 0.3])
        excerpt = [
            "x" if rng.random() < mutation_rate else word
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            generate_words(seed % 9, seed) + excerpt + generate_words(seed % 4, -seed)
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlap(words, item)
    ]
    corpus_df = documents(
        spark, enumerate(f"({', '.join(words).upper()})" for words in texts)
    )
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert 20 < len(expected) < len(texts)
    assert_same_rows(
        find_leaks(corpus_df, benchmark_df, broadcast_bytes=broadcast_bytes), expected
    )


def test_window_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_words(13, 0)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    ]
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, [(0, " ".join(item))])
    )
    assert rows_of(leaks_df.select("doc_id")) == list(zip(range(13 * 12 // 2)))


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))


def test_edge_case_rows_are_checked_independently_by_text(spark):
    leaked_rows = [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[-1]]
    items = [(None, text[-150:]) for _, text in leaked_rows] * 2 + [
        (1, None),
        (2, ""),
        (3, "One"),
    ]
    clean_df = drop_contaminated(
        make_edge_case_documents(spark), benchmark(spark, items)
    )
    assert clean_df.columns == make_edge_case_documents(spark).columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row not in leaked_rows],
    )
    leaks_df = find_leaks(make_edge_case_documents(spark), benchmark(spark, items))
    assert rows_of(leaks_df.select("doc_id")) == [(None,), (5,), (2**62,)]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(make_edge_case_documents(spark), benchmark(spark, [])).isEmpty()
    assert find_leaks(
        documents(spark, []), benchmark(spark, EDGE_CASE_ROWS[:3])
    ).isEmpty()
