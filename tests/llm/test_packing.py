"""Test that sequence packing preserves all tokens in order and chooses minimum-cost splits."""

import os
import random
import tracemalloc
import zlib
from itertools import accumulate, combinations, groupby, pairwise
from string import punctuation, whitespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from starsmith.llm import packing, queries
from starsmith.llm.corpus import read_corpus_table
from starsmith.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import largest_task_share, rows_of

END_ID = queries.END_ID


def encode_with_tokenizer(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, END_ID] for encoding in encodings]


def ids_of(binary):
    return np.frombuffer(binary, "<u4").tolist()


def load_encoder(tokenizer_path):
    return packing._Encoder(Tokenizer.from_file(tokenizer_path).to_str(), END_ID)


def encode_with_encoder(encoder, texts):
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(7)
    return [ids for _, ids in encoder.documents(batches)]


@pytest.mark.parametrize("seed", range(30))
def test_split_cost_matches_brute_force_minimum(seed):
    rng, window = random.Random(seed), 10
    positions = list(accumulate(rng.choices(range(1, 8), k=10)))
    penalties = {position: rng.choice([0, 0, 3, 15]) for position in positions}

    def compute_cost(splits):
        lengths = [end - start for start, end in pairwise([0, *splits])]
        padding = (
            window * len(splits) - sum(lengths) if max(lengths) <= window else np.inf
        )
        return padding + sum(map(penalties.get, splits))

    candidate_splits = (
        splits for size in range(10) for splits in combinations(positions[:-1], size)
    )
    actual_splits = find_optimal_splits(positions, list(penalties.values()), window)
    assert actual_splits[-1] == positions[-1]
    assert compute_cost(actual_splits) == min(
        compute_cost([*splits, positions[-1]]) for splits in candidate_splits
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_preserves_tokens_and_order_for_edge_case_rows(
    spark, at_either_size, vocabulary
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    config = PackingConfig(64, 4, 16, 1000)
    segments = pack_documents(
        make_edge_case_documents(spark), tokenizer_path, END_ID, config
    ).collect()
    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        offsets, lengths = zip(
            *((segment.offset, segment.length) for segment in sequence)
        )
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= config.window

    reconstructed = []
    for segment in segments:
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(ids_of(segment.ids))
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert tuple(doc_id for doc_id, _, _ in reconstructed) == doc_ids
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, ids in zip(doc_ids, encode_with_tokenizer(texts, tokenizer_path))
    ]
    assert rows_of(reconstructed) == rows_of(expected)


def test_splits_prefer_document_then_sentence_then_word_boundaries(spark):
    def get_sequence_lengths(*texts):
        docs_df = documents(spark, enumerate(texts))
        segments_df = pack_documents(
            docs_df, queries.tokenizer_file(), END_ID, PackingConfig(10, 1, 5)
        )
        sequences = rows_of(assemble_sequences(segments_df, pad_id=7, window=10))
        assert all(
            ids_of(ids)[length:] == [7] * (10 - length) for _, length, ids in sequences
        )
        return [length for _, length, _ in sequences]

    assert get_sequence_lengths("a b c d e f", "a b. c d e") == [7, 7]
    assert get_sequence_lengths("a b c d e f. a b c d e f g") == [7, 8]
    assert get_sequence_lengths("a " * 19) == [10, 10]


def test_duplicate_rows_are_distributed_across_tasks(spark, as_if_large):
    duplicates_df = documents(spark, [(1, generate_prose(20, 0))] * 400).repartition(8)
    assert (
        largest_task_share(
            pack_documents(duplicates_df, queries.tokenizer_file(), END_ID)
        )
        < 0.6
    )


def test_empty_input_returns_no_segments(spark):
    assert not pack_documents(
        documents(spark, []), queries.tokenizer_file(), END_ID
    ).collect()


def test_packed_corpus_matches_tokenizer_ids_with_little_padding(spark, medium_dir):
    corpus_df = read_corpus_table(spark, medium_dir, "documents")
    doc_ids, texts = zip(*rows_of(corpus_df.select("doc_id", "text")))
    token_ids_by_doc = dict(
        zip(doc_ids, encode_with_tokenizer(texts, queries.tokenizer_file()))
    )
    segments = queries.packed_sequences(spark, medium_dir).collect()
    for segment in segments:
        expected_ids = token_ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    total_tokens = sum(segment.length for segment in segments)
    assert total_tokens == sum(map(len, token_ids_by_doc.values()))
    assert total_tokens > 0.98 * 4096 * len(
        {segment.sequence_id for segment in segments}
    )


def test_encoder_is_cached_per_worker():
    tokenizer_json = Tokenizer(WordLevel({"?": 0}, "?")).to_str()
    encoder_cache = {}
    encoder = packing._get_cached_encoder(encoder_cache, tokenizer_json, END_ID)
    assert packing._get_cached_encoder(encoder_cache, tokenizer_json, END_ID) is encoder


def test_cached_words_do_not_allocate_python_objects():
    encoder = load_encoder(queries.tokenizer_file())
    texts = ["to be or not to be " * 50_000]
    encode_with_encoder(encoder, texts)
    tracemalloc.start()
    try:
        (ids,) = encode_with_encoder(encoder, texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(ids) == 300_001
    assert peak_bytes < 4 * ids.nbytes


@pytest.mark.parametrize("word", ["tea", "café", "чай"])
def test_word_is_tokenized_once_regardless_of_trailing_punctuation(word):
    encoder = load_encoder(queries.tokenizer_file())
    encoder._encode = Mock(wraps=encoder._encode)
    for char in punctuation:
        encode_with_encoder(encoder, [word + char])
    tokenizer_inputs = [
        text for call in encoder._encode.call_args_list for text in call.args[0]
    ]
    assert " ".join(tokenizer_inputs).count(word) == 1


def test_ids_match_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(packing, "_WORD_SLICE_BYTES", 2000)
    # Synthetic garbled text for fuzzing the encoder.
    fragments = [
        *punctuation,
        *whitespace,
        *"asStJWéÉßİıΣςя数1²\u030a\u030c\u0338\xa0\x85\x1c\x00",
    ]
    fragments += ["the", "It", "'s", "'ll", " "] * 8 + [
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    rng = random.Random(0)
    tokenizer_path = queries.tokenizer_file()
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)
    ] + ["J\u030c"]
    encoder = load_encoder(tokenizer_path)
    assert list(
        map(ids_of, encode_with_encoder(encoder, texts))
    ) == encode_with_tokenizer(texts, tokenizer_path)
    assert len(encoder._known_words) == 50


def test_does_not_split_on_punctuation_tokenizer_keeps_within_words(tmp_path):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer_path = str(tmp_path / "words.json")
    tokenizer.pre_tokenizer = Whitespace()
    tokenizer.save(tokenizer_path)
    texts = ["snake_case, kebab-case and trailing_ marks!"]
    assert list(
        map(ids_of, encode_with_encoder(load_encoder(tokenizer_path), texts))
    ) == encode_with_tokenizer(texts, tokenizer_path)
