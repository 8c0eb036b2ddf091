"""Test that fingerprints are additive and depend only on the multiset of paragraphs."""

from collections import Counter
from itertools import combinations

from starsmith.llm import fingerprints
from starsmith.llm.fingerprints import fingerprint, with_fingerprints
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import make_df, rows_of


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\n\n a",
        "b\r\n\na\n",
        "a\nb\nb",
        "a b",
        "a\nb" + "\nc" * 65_536,
    ]
    df = with_clashing_columns(documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)]))
    actual = rows_of(
        with_fingerprints(df).select(
            "text", fingerprints.format_fingerprint("fingerprint")
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + len(texts)
    counts_and_digests = [
        (Counter(filter(bytes.strip, (text or "").encode().splitlines())), digest)
        for text, digest in actual
    ]
    assert all(
        (a == b) == (x == y) for (a, x), (b, y) in combinations(counts_and_digests, 2)
    )


def test_adds_and_removes_paragraphs_incrementally(spark):
    cases = [("a\nb", "c\na", "a\na\nc\nb"), (None, "x", "x"), ("x", None, "x")]
    df = make_df(spark, "before string, added string, after string", cases)
    result_df = df.select(
        fingerprints.add_to_fingerprint(fingerprint("before"), "added")
        == fingerprint("after"),
        fingerprints.subtract_from_fingerprint(fingerprint("after"), "added")
        == fingerprint("before"),
    )
    assert rows_of(result_df) == [(True, True)] * 3


def test_aggregated_fingerprint_matches_concatenated_text(spark):
    df = with_fingerprints(
        documents(spark, [(1, "a\nb"), (1, "c"), (1, None), (2, "c\nb\na")])
    )
    (_, first), (_, second) = rows_of(fingerprints.aggregate_fingerprints(df, "doc_id"))
    assert first == second == df.filter("doc_id = 2").first().fingerprint
    empty_aggregate_df = fingerprints.aggregate_fingerprints(
        with_fingerprints(documents(spark, []))
    )
    assert set(empty_aggregate_df.first().fingerprint) == {0}


def test_similarity_approximates_paragraph_overlap(spark):
    lines = [f"{i} {word}" for i, word in enumerate(generate_words(400, 0))]
    texts = ["\n".join(lines[offset : offset + 200]) for offset in range(201)]
    cases = [(texts[0], text, 1 - offset / 200) for offset, text in enumerate(texts)]
    cases += [("", None, 1.0), ("", "a", 0.0)]
    df = make_df(spark, "a string, b string, share double", cases)
    results = rows_of(
        df.select(
            "share",
            fingerprints.estimate_cosine_similarity(fingerprint("a"), fingerprint("b")),
        )
    )
    assert all(
        0 <= similarity <= 1 and abs(similarity - overlap) <= 0.25
        for overlap, similarity in results
    )
    assert results[0] == (0, 0) and results[-2:] == [(1, 1)] * 2


def test_edited_paragraph_similarity_approximates_word_overlap(spark):
    words = generate_words(300, 1)
    replacements = generate_words(300, 2)
    cases = [
        (
            " ".join(words),
            " ".join(words[:prefix_len] + replacements[prefix_len:]),
            prefix_len / 300,
        )
        for prefix_len in range(0, 300, 10)
    ]
    df = make_df(spark, "a string, b string, share double", cases)
    a, b = fingerprint("a"), fingerprint("b")
    for overlap, similarity, is_equal in rows_of(
        df.select("share", fingerprints.estimate_cosine_similarity(a, b), a == b)
    ):
        assert abs(similarity - overlap) <= 0.25 and not is_equal
