"""Tests that the quality rule ensemble is sparse, generalises and scores every document."""

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from starsmith.llm import queries
from starsmith.llm.corpus import is_held_out, read_corpus_table
from starsmith.llm.quality import (
    drop_low_quality,
    text_statistics,
    train_quality_model,
    with_quality_score,
)
from starsmith.llm.rule_ensemble import RuleEnsemble, fit_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import make_df, get_physical_plan, rows_of

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_learns_conjunction_from_noisy_labels_and_scores_without_udf(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    true_labels = (features[:, 0] > 0.3) & (features[:, 2] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.05)).astype(int)
    model = fit_rules("abcd", features[:5000], noisy_labels[:5000])
    assert 0 < len(model.weights) < 20
    assert "a > 0." in model.describe()[0] and "c <= 0." in model.describe()[0]

    held_out_df = make_df(
        spark, "a double, b double, c double, d double", features[5000:].tolist()
    )
    scored_df = held_out_df.select(model.probability(struct(*"abcd")).alias("score"))
    assert "Python" not in get_physical_plan(scored_df)
    assert (
        np.mean((scored_df.toArrow()["score"].to_numpy() > 0.5) == true_labels[5000:])
        > 0.98
    )


@pytest.mark.parametrize("rows", [0, 500])
def test_model_round_trips_through_json(rows):
    features = np.random.default_rng(0).random((rows, 2))
    model = fit_rules("ab", features, (features[:, 0] > features[:, 1]).astype(int))
    assert bool(model.weights) == bool(rows)
    assert RuleEnsemble.from_json(model.to_json()) == model


def test_text_statistics_match_known_values(spark):
    text = "Go go on.\nGo go on.\n#1"
    actual = documents(spark, [(1, text)]).select(text_statistics("text")).first()[0]
    word_stats = (7, 16 / 7, 7 / 3, 1, 3 / 7, 2 / 7, 1 / 7)
    line_stats = (9 / 20, 2 / 3)
    char_stats = (2 / 7, 12 / 16, 2 / 16, 1 / 16, 1 / 16)
    assert tuple(actual) == pytest.approx(word_stats + line_stats + char_stats)


def test_distinct_word_share_is_stable_across_text_lengths(spark):
    words = np.random.default_rng(0).choice(generate_prose(5000, 0).split(), 100_000)
    docs_df = documents(
        spark, [(size, " ".join(words[:size])) for size in (500, 100_000)]
    )
    shares = rows_of(docs_df.select(text_statistics("text")["distinct_word_share"]))
    assert shares[0] == pytest.approx(shares[1], abs=0.03)


def test_handles_edge_case_rows_and_labels(spark):
    # The second half of this list is synthetic low-quality text.
    texts = [generate_prose(60, n) for n in range(30)]
    texts += [text.replace(" ", " $$ ") for text in texts]
    labels = [(n, int(n < 30)) for n in range(60)] + [
        (None, 1),
        (1, None),
        (40, 1),
        (999, 0),
    ]
    duplicated_df = documents(spark, [*enumerate(texts)] * 2)
    model = train_quality_model(duplicated_df, make_df(spark, LABEL_SCHEMA, labels))
    scores = dict(
        rows_of(
            with_quality_score(make_edge_case_documents(spark), model).select(
                "text", "score"
            )
        )
    )
    assert scores.keys() == {text for _, text in EDGE_CASE_ROWS}
    assert scores[None] == scores[""] and all(
        0 < score < 1 for score in scores.values()
    )

    mixed_df = make_edge_case_documents(spark).unionByName(
        documents(spark, [(9, texts[-1])]), True
    )
    filtered_df = drop_low_quality(mixed_df, model)
    assert filtered_df.columns == mixed_df.columns
    assert (
        rows_of(filtered_df.filter("doc_id IN (4, 9)").select("doc_id", "score"))
        == [(4, "score")] * 2
    )


def test_score_defaults_to_half_without_training_data(spark):
    model = train_quality_model(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert set(
        rows_of(
            with_quality_score(make_edge_case_documents(spark), model).select("score")
        )
    ) == {(0.5,)}
    assert with_quality_score(documents(spark, []), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97

    flipped_label = when(is_held_out(5), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    assert queries.train_corpus_quality_model(
        docs_df, str(tmp_path)
    ) == queries.train_corpus_quality_model(docs_df, medium_dir)
