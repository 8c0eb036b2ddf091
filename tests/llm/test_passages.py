"""Tests for detecting, aligning and removing exact and near-duplicate passages."""

import random
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from starsmith.llm.batches import gram_hashes, hash_text_words, word_hashes
from starsmith.llm.chaining import (
    align_chain,
    align_chains,
    collinear_chains,
    edit_distance,
    may_extend,
    max_extension_edits,
)
from starsmith.llm.occurrences import (
    _CANDIDATE_DTYPE,
    OCCURRENCE_COUNT_CAP,
    _assign_lots,
    _emit_candidate_blocks,
    _stable_sort_keys,
    _encode_blocks_by_label,
    changes,
    decode_records,
    encode_records,
)
from starsmith.llm.passages import (
    _ORIGIN_DTYPE,
    PassageSearchConfig,
    _extract_long_seeds,
    _extract_short_seeds,
    remove_passages,
    find_repeated_passages,
)
from starsmith.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, rows_of


def corpus(spark, texts):
    return documents(spark, enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_has_optimal_score(seed):
    rng, gap_cost = random.Random(seed), 0.2
    anchors = sorted(
        {(*rng.choices(range(40), k=2), rng.randrange(1, 9)) for _ in range(10)}
    )

    def score(chain):
        gaps = [b[side] - a[side] - a[2] for a, b in pairwise(chain) for side in (0, 1)]
        return (
            sum(a[2] for a in chain) - gap_cost * sum(gaps)
            if min(gaps, default=0) >= 0
            else 0
        )

    chains = list(collinear_chains(anchors, gap_cost))
    best_score = max(
        score(chain) for size in range(11) for chain in combinations(anchors, size)
    )
    assert score(chains[0]) == pytest.approx(best_score)
    assert sorted(sum(chains, [])) == anchors


def test_edit_distance_matches_known_values():
    cases = [
        (b"kitten", b"sitting", 3),
        (b"", b"abc", 3),
        (b"", b"", 0),
        (b"abcd", b"bcda", 2),
    ]
    assert all(edit_distance(list(a), list(b)) == distance for a, b, distance in cases)


def test_covers_all_exact_repeats_without_false_positives(spark, at_either_size):
    rng = random.Random(0)
    pool = generate_words(300, 0)
    # Every short seed in the pool first occurs in these documents, but only in short fragments.
    texts = [
        pool[pos : pos + 30] + generate_words(30, 1000 + pos)
        for pos in range(0, 280, 10)
    ]
    for seed in range(1, 60):
        start, edit_rate = rng.randrange(250), rng.choice([0, 0, 0.03])
        excerpt = pool[start : start + rng.randrange(35, 90)]
        excerpt = ["x" if rng.random() < edit_rate else word for word in excerpt]
        texts.append(
            generate_words(seed % 40, seed)
            + excerpt
            + ["echo"] * rng.choice([0, 0, 0, 70])
        )

    passages = find_repeated_passages(corpus(spark, texts))
    covered = set()
    for doc_id, source_id, start, end, *source_span, identity in rows_of(passages):
        target = texts[doc_id][start:end]
        source = texts[source_id][slice(*source_span)]
        assert source_id < doc_id and len(target) == end - start >= 50
        assert (
            0.8
            <= identity
            <= 1 - edit_distance(target, source) / max(len(target), len(source))
        )
        covered |= {(doc_id, pos) for pos in range(start, end)}
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in enumerate(texts):
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                repeated |= {(doc_id, word_pos) for word_pos in range(pos, pos + 50)}
    assert len(repeated) > 1000 and repeated <= covered


def test_removes_edited_passages_and_keeps_short_matches(spark):
    source = generate_words(200, 0)
    prefix = generate_words(30, 1)
    suffix = generate_words(30, 2)
    edited = [
        "x" if pos % 20 == 10 else word
        for pos, word in enumerate(source[:100])
        if pos != 41
    ]
    with_insertion = source[110:150] + generate_words(12, 3) + source[150:190]
    texts = [
        source,
        prefix + edited + suffix,
        with_insertion,
        source[20:69] + generate_words(30, 4),
    ]
    passages = find_repeated_passages(corpus(spark, texts))
    assert_same_rows(
        passages, [(1, 0, 30, 129, 0, 100, 0.94), (2, 0, 0, 92, 110, 190, 80 / 92)]
    )
    expected_df = corpus(spark, [source, prefix + suffix, [], texts[3]])
    assert_same_rows(remove_passages(corpus(spark, texts), passages), expected_df)


def replaced(words, interval):
    """Replace every ``interval``-th word with "x", leaving the last five words unchanged."""
    edit_positions = range(interval - 1, len(words) - 5, interval)
    return ["x" if pos in edit_positions else word for pos, word in enumerate(words)]


def test_densely_edited_passages_match_all_pairs_comparison(spark):
    sources = [generate_words(55 + seed % 6, seed) for seed in range(120)]
    texts = sources + [
        replaced(words, (6, 7, 8, 10)[n // 30]) for n, words in enumerate(sources)
    ]
    expected = [
        (doc_id, source_id, 0, len(target), 0, len(source), identity)
        for (source_id, source), (doc_id, target) in combinations(enumerate(texts), 2)
        if set(target) & set(source)
        and (
            identity := 1
            - edit_distance(target, source) / max(len(target), len(source))
        )
        >= 0.8
    ]
    passages = find_repeated_passages(corpus(spark, texts))
    assert passages.count() == len(expected) == 120
    assert_same_rows(passages, expected)


@pytest.mark.parametrize("scrap_words, scraps_until", [(30, 90), (49, 90), (30, 20)])
def test_edited_copies_match_source_despite_earlier_fragments(
    spark, scrap_words, scraps_until
):
    # Each synthetic edit returns the edited copy and the number of words changed.
    edits = [
        lambda words: (words[:45] + ["x"] + words[46:], 1),
        lambda words: (words[:45] + words[46:], 1),
        lambda words: (words[:45] + ["x"] * 12 + words[45:], 12),
        lambda words: (replaced(words, 6), 14),
        lambda words: (
            [word for pos, word in enumerate(words) if pos % 9 != 8 or pos > 81],
            9,
        ),
    ]
    texts, expected = [], []
    for seed, edit in enumerate(edits):
        source = generate_words(90, seed)
        for pos in range(0, scraps_until, 5):
            texts.append(
                source[pos : pos + scrap_words] + generate_words(50, 1000 + len(texts))
            )
        edited, num_edits = edit(source)
        identity = 1 - num_edits / max(len(edited), 90)
        expected.append((len(texts) + 1, len(texts), 0, len(edited), 0, 90, identity))
        texts += [source, edited]
    assert_same_rows(find_repeated_passages(corpus(spark, texts)), expected)


def test_extension_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    flank_size = 16
    num_extended = 0
    max_edits = max_extension_edits(flank_size, 0.8)
    for _ in range(2000):
        source = rng.sample(range(1000), 90)
        target = source.copy()
        for pos in rng.choices(range(5, 25), k=rng.randrange(14)):
            target[pos : pos + rng.randrange(2)] = [-1] * rng.randrange(2)
        if align_chain(target, source, [(0, 0, 5)], 50, 0.8):
            num_extended += 1
            assert may_extend(
                np.array([target[5 : 5 + flank_size]]),
                np.array([source[5:]]),
                max_edits,
            ).all()
    assert num_extended > 1000
    assert not may_extend(
        np.full((1, flank_size), -1), np.array([source]), max_edits
    ).any()


def make_traced_document(runs):
    """Build a one-document pack and per-word origins from (source, shift, uses, words) runs."""
    origins = np.array([*runs, (9, 0, 0, 4)], _ORIGIN_DTYPE)
    origins = origins[changes(origins["source_id"], origins["shift"], origins["uses"])]
    words = np.random.default_rng(0).integers(
        1 << 32, size=origins["words"].sum(), dtype="u4"
    )
    pack = {
        "doc_id": [9],
        "words": [words.tobytes()],
        "origins": encode_records(origins),
    }
    return pack, np.repeat(origins, origins["words"]).tolist()


@pytest.mark.parametrize("seed", range(10))
def test_long_seeds_from_run_boundaries_match_exhaustive_search(seed):
    rng = random.Random(seed)
    choices = ([1, 2], [0, 7], [1, 2, 3, 3], [1, 3, 20, 70])
    pack, origins = make_traced_document(
        [tuple(map(rng.choice, choices)) for _ in range(40)]
    )
    expected = []
    for pos, first in enumerate(origins):
        window = origins[pos : pos + 46]
        if {origin[2] for origin in window} == {OCCURRENCE_COUNT_CAP} and len(
            {origin[:2] for origin in window}
        ) > 1:
            expected.append((pos, 0))
        for distance, second in enumerate(origins[pos + 35 : pos + 58], 35):
            if (
                first[2] + second[2] >= OCCURRENCE_COUNT_CAP + 2
                and first[:2] != second[:2]
            ):
                expected.append((pos, distance))
    actual = _extract_long_seeds(PassageSearchConfig(), pack)
    assert (
        expected
        and sorted(zip(actual.at.tolist(), actual.distance.tolist())) == expected
    )


def test_words_far_from_run_boundaries_are_not_rehashed(monkeypatch):
    recorded_hashes = []

    def spy_gram_hashes(*args):
        recorded_hashes.append(gram_hashes(*args))
        return recorded_hashes[-1]

    monkeypatch.setattr("starsmith.llm.passages.gram_hashes", spy_gram_hashes)
    pack, _ = make_traced_document(
        [(1, 0, OCCURRENCE_COUNT_CAP, 5000), (2, 0, OCCURRENCE_COUNT_CAP, 5000)]
    )
    assert len(_extract_long_seeds(PassageSearchConfig(), pack).key) == 45 + sum(
        range(35, 58)
    )
    assert sum(map(len, recorded_hashes)) < 200


def test_stable_sort_orders_keys_differing_only_in_low_bits():
    keys = np.array([2**64 - 1, 3, 2**64 - 2, 1, 3, 2**40, 1], np.uint64)
    order, sorted_keys = _stable_sort_keys(keys)
    assert order.tolist() == [3, 6, 1, 4, 5, 2, 0] and sorted_keys.tolist() == sorted(
        keys.tolist()
    )


def test_batch_and_per_word_hashing_distinguish_the_same_words():
    # These synthetic words differ by a single byte or only in length.
    similar = [
        "a" * n + char + "a" * m
        for n in range(20)
        for m in range(20)
        for char in "aB\0"
    ]
    texts = ["", " ".join(similar), " \t", "\n".join(similar).swapcase()]
    texts += ["É é é\xa0é\x1fa\v\f\rA\b \x0e", ""]
    batch_hashes, offsets = hash_text_words([text.encode() for text in texts])
    hashes_per_text = list(map(word_hashes, texts))
    assert offsets.tolist() == np.cumsum([0, *map(len, hashes_per_text)]).tolist()
    hashes = np.concatenate(hashes_per_text)
    assert (
        len(set(zip(batch_hashes, hashes)))
        == len(set(batch_hashes))
        == len(set(hashes))
        < len(hashes)
    )


def as_lists(lists):
    flattened = list(map(np.ravel, lists))
    return np.concatenate(flattened), np.cumsum([0, *map(len, flattened)])


@pytest.mark.parametrize("identity", [0.6, 0.8, 1])
def test_batch_alignment_matches_per_chain_alignment(identity):
    rng, cases = random.Random(0), []
    for _ in range(300):
        source = rng.choices(
            range(rng.choice([2, 5, 1000])), k=rng.choice([5, 30, 90, 900])
        )
        target = []
        anchors = []
        edit_rate = rng.choice([0, 0.1, 0.2, 0.4])
        for pos, word in enumerate(source):
            if anchors and rng.random() < edit_rate:
                target += rng.choice([[], [-1], [-1, word]])
            else:
                anchors.append((len(target), pos, 1))
                target.append(word)
        cases.append(
            (target, source, sorted(set(rng.choices(anchors, k=rng.choice([1, 1, 4])))))
        )
    expected = [
        (n, passage)
        for n, case in enumerate(cases)
        for passage in align_chain(*case, 20, identity)
    ]
    assert len(expected) > 50
    assert list(align_chains(*map(as_lists, zip(*cases)), 20, identity)) == expected


def test_single_anchor_chains_are_extended_in_batch(monkeypatch):
    monkeypatch.delattr("starsmith.llm.chaining._extend")
    source = list(range(80))
    cases = [
        (source[:i] + [-1] + source[i + 1 :], source, [(0, 0, 5)])
        for i in range(10, 60)
    ]
    alignments = align_chains(*map(as_lists, zip(*cases)), 50, 0.8)
    assert list(alignments) == [(n, (0, 80, 0, 80, 1)) for n in range(50)]


def test_emits_one_block_per_lot_and_bucket():
    words = np.random.default_rng(0).integers(1 << 32, size=(6, 504), dtype="u4")
    packs = [
        {
            "doc_id": [n],
            "words": [doc_words.tobytes()],
            "pack": n,
            "lot": n - n % 3,
            "slot": n % 3,
        }
        for n, doc_words in enumerate(words)
    ]
    extract_seeds = partial(_extract_short_seeds, PassageSearchConfig())
    blocks = pa.Table.from_batches(
        _emit_candidate_blocks(
            extract_seeds, 8, range(8), [pa.RecordBatch.from_pylist(packs)]
        )
    )
    assert blocks["bucket"].to_pylist() == [*range(8)] * 2
    assert blocks["lot"].to_pylist() == [0] * 8 + [3] * 8
    candidates = decode_records(blocks["block"].to_pylist(), _CANDIDATE_DTYPE)["first"]
    expected = [(n, pos, n % 3) for n in range(6) for pos in range(500)]
    assert sorted(candidates[["doc_id", "position", "slot"]].tolist()) == expected


def test_oversized_pack_is_assigned_its_own_lot(spark):
    packs = spark.createDataFrame(
        enumerate([9, 10**7, 9, 9, 9]), "pack long, keys long"
    )
    expected = [(0, 0, 0), (1, 1, 0), (2, 0, 2), (3, 3, 0), (4, 3, 1)]
    assert_same_rows(_assign_lots(packs, 3).select("pack", "lot", "slot"), expected)


def test_blocks_of_any_size_are_encoded_in_place():
    labels = np.repeat(np.arange(40), np.arange(1, 41))
    records = np.frombuffer(
        random.Random(0).randbytes(len(labels) * _CANDIDATE_DTYPE.itemsize),
        _CANDIDATE_DTYPE,
    )
    block_labels, blocks = _encode_blocks_by_label(labels, records.copy())
    assert block_labels.tolist() == list(range(40))
    assert blocks.to_pylist() == [
        encode_records(records[labels == n]) for n in range(40)
    ]


def test_grouping_packs_into_lots_does_not_change_results(spark, monkeypatch):
    rng = random.Random(0)
    pool = generate_words(600, 0)
    texts = [
        pool[i : i + rng.choice([55, 70, 90, 400])]
        for i in rng.choices(range(500), k=80)
    ]
    expected = rows_of(find_repeated_passages(corpus(spark, texts)))
    for name, value in {
        "KEYS_PER_BUCKET": 500,
        "BUCKETS_PER_SLOT": 2,
        "KEYS_PER_LOT": 600,
    }.items():
        monkeypatch.setattr(f"starsmith.llm.occurrences._{name}", value)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(find_repeated_passages(corpus(spark, texts)), expected)
    assert len(expected) > 70


def test_frequent_passage_yields_one_row_per_duplicate(spark, as_if_large):
    texts = [[f"first{n}", *generate_words(60, 0), f"last{n}"] for n in range(500)]
    expected = [(n, 0, 1, 61, 1, 61, 1.0) for n in range(1, 500)]
    assert rows_of(find_repeated_passages(corpus(spark, texts))) == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    passages = find_repeated_passages(make_edge_case_documents(spark))
    assert rows_of(passages) == [(6, 4, 0, 80, 0, 80, 1.0)]
    deduplicated_df = remove_passages(make_edge_case_documents(spark), passages)
    assert deduplicated_df.columns == make_edge_case_documents(spark).columns
    expected = [
        (doc_id, "" if doc_id == 6 else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert find_repeated_passages(documents(spark, [])).isEmpty()
