"""Test exact token counts, probability normalization and gains over the unigram baseline."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from starsmith.llm import queries
from starsmith.llm.language_model import (
    LanguageModelConfig,
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from starsmith.llm.log_bilinear import LogBilinear, Trainer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_same_rows, rows_of


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_random_model(vocab_size=7):
    rng = np.random.default_rng(1)
    return LogBilinear(
        rng.dirichlet(np.ones(vocab_size)), rng.normal(size=(2 * vocab_size + 2, 4))
    )


@pytest.mark.parametrize("broadcast_tokens", [5, 1 << 18])
def test_edge_case_token_counts_are_exact_for_any_broadcast_limit(
    spark, broadcast_tokens
):
    counts = Counter(
        token
        for _, text in EDGE_CASE_ROWS[:9] + EDGE_CASE_ROWS[11:12]
        for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.1) / smoothed_total) for c in freqs),
        )
        for doc_id, freqs in (
            (row[0], [counts[t] for t in tokens(row[1])]) for row in EDGE_CASE_ROWS
        )
    ]
    train_df = documents(spark, EDGE_CASE_ROWS[:9] + EDGE_CASE_ROWS[11:12])
    model = train_language_model(
        train_df, LanguageModelConfig(broadcast_tokens=broadcast_tokens)
    )
    scores_df = score_documents(make_edge_case_documents(spark), model)
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert_same_rows(
        scores_df.filter("score < 0").drop("score", "perplexity"), expected
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS[:12], []])
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, training):
    model = train_language_model(
        documents(spark, training), LanguageModelConfig(broadcast_tokens=20)
    )
    save_language_model(model, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        save_language_model(model, str(tmp_path))
    docs_df = documents(spark, EDGE_CASE_ROWS[:12])
    loaded_model = load_language_model(spark, str(tmp_path))
    assert_same_rows(
        score_documents(docs_df, loaded_model), score_documents(docs_df, model)
    )


def test_next_symbol_probabilities_sum_to_one():
    contexts = np.repeat([[0, 0], [3, 6], [6, 3]], 7, axis=0)
    probabilities = np.exp(
        make_random_model().log_probabilities(contexts, np.tile(np.arange(7), 3))
    )
    assert probabilities.reshape(3, 7).sum(axis=1) == pytest.approx(1)


def test_precomputed_normalizers_match_per_context_normalization():
    network = make_random_model(300)
    rng = np.random.default_rng(3)
    contexts = rng.integers(0, 300, (2000, 2))
    symbols = rng.integers(0, 300, 2000)
    table_log_probs = network.log_probabilities(
        contexts, symbols, network.log_sum_table()
    )
    assert table_log_probs == pytest.approx(
        network.log_probabilities(contexts, symbols), abs=1e-9
    )


@pytest.mark.parametrize("symbols, context", [(7, 1), (7, 3), (3000, 2)])
def test_log_sum_table_requires_small_vocabulary_and_two_symbol_context(
    symbols, context
):
    assert (
        LogBilinear.untrained(np.full(symbols, 1 / symbols), context, 4).log_sum_table()
        is None
    )


def test_scoring_uses_precomputed_normalizers(spark, monkeypatch):
    docs_df = documents(spark, [(1, "one two three")])
    model = train_language_model(docs_df)
    score, log_normalizers = (
        score_documents(docs_df, model).first().score,
        model.network.log_sum_table(),
    )
    log_normalizers += math.log(10)
    monkeypatch.setattr(LogBilinear, "log_sum_table", lambda network: log_normalizers)
    assert score_documents(docs_df, model).first().score == pytest.approx(score - 4)


def test_document_probabilities_sum_to_one(spark):
    train_df = documents(spark, enumerate(["", "", "", "", "", "a", "b"] * 30))
    model = train_language_model(
        train_df, LanguageModelConfig(word_symbols=1, ending_symbols=1)
    )
    texts = [""]
    for text in texts:
        texts += [
            f"{text} {word}" for word in ("a", "b", "unseen") if len(text.split()) < 6
        ]
    scores_df = score_documents(documents(spark, enumerate(texts)), model).select(
        "score"
    )
    assert sum(10**score for (score,) in rows_of(scores_df)) == pytest.approx(
        1, abs=1e-3
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    network = make_random_model()
    rng = np.random.default_rng(2)
    contexts, symbols, noise = (
        rng.integers(0, 7, shape) for shape in ((6, 2), 6, (2, 3))
    )

    def compute_objective(weights):
        value = 0
        for i, (context, symbol) in enumerate(zip(contexts, symbols)):
            prediction = np.append(
                (weights[context] * weights[14:]).sum(axis=0)[:-1], 1
            )
            odds = np.exp(weights[7:14] @ prediction) / 3
            value += (
                np.log(odds / (1 + odds))[symbol] - np.log1p(odds[noise[i // 3]]).sum()
            )
        return value

    perturbations = 1e-6 * np.eye(network.weights.size).reshape(
        -1, *network.weights.shape
    )
    numerical_gradient = [
        (
            compute_objective(network.weights + delta)
            - compute_objective(network.weights)
        )
        / 1e-6
        for delta in perturbations
    ]
    assert network.gradient(contexts, symbols, noise).ravel() == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_network_learns_symbol_order_despite_uniform_counts():
    symbols = np.arange(200_000) % 5
    contexts = np.column_stack([np.roll(symbols, 1), np.roll(symbols, 2)])
    trainer = Trainer(LogBilinear.untrained(np.full(5, 0.2), 2, 8), rate=0.2, seed=0)
    trainer.learn(contexts, symbols)
    assert (
        np.exp(trainer.model.log_probabilities(contexts[:5], symbols[:5])).min() > 0.9
    )


def test_context_distinguishes_less_frequent_words_with_same_suffix(spark):
    frequent_words = " ".join(f"word{rank}" for rank in range(1500))
    original = "left walking right talking"
    swapped = "left talking right walking"
    model = train_language_model(
        documents(spark, enumerate([frequent_words, original] * 200 + [frequent_words]))
    )
    scores_df = score_documents(documents(spark, enumerate([original, swapped])), model)
    (_, original_score), (_, swapped_score) = rows_of(
        scores_df.select("doc_id", "score")
    )
    assert original_score > swapped_score + 0.1


def test_empty_corpus_returns_untrained_model(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    (row,) = score_documents(documents(spark, [(1, "new words")]), model).collect()
    assert row[:3] == (1, 3, 0) and row.score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        queries.language_model_scores(spark, medium_dir).filter("held_out").collect()
    )
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.15 * sum(row.n_tokens for row in held_out)
