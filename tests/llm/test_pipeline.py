"""End-to-end corpus pipeline tests. The low-quality text and email address are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from starsmith.llm.corpus import stage
from starsmith.llm.queries import END_ID, tokenizer_file
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose
from tests.support import make_df, rows_of

HIGH_QUALITY_DOCS = {n: generate_prose(120, 100 + n) for n in range(100, 140)}
LOW_QUALITY_DOCS = {
    n: generate_prose(120, 100 + n).upper().replace(" ", "!! ") for n in range(140, 170)
}
QUESTION = generate_prose(20, 99)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    injected_docs = {
        170: HIGH_QUALITY_DOCS[100],
        171: HIGH_QUALITY_DOCS[101] + " more",
        172: f"{generate_prose(108, 172)}\n{QUESTION}",
        173: f"{generate_prose(120, 173)} ada@example.org",
    }
    docs_df = documents(
        spark, (HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS | injected_docs).items()
    ).withColumn("n_chars", length("text"))
    labels = [
        (doc_id, int(doc_id in HIGH_QUALITY_DOCS))
        for doc_id in HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": docs_df,
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(spark, "item_id bigint, text string", [(0, QUESTION)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_packs_only_clean_deduplicated_documents_with_pii_redacted(spark, corpus_dir):
    tokens_by_doc = {}
    segments_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", "start", "ids"
    )
    for doc_id, _, ids in rows_of(segments_df):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = HIGH_QUALITY_DOCS | {173: f"{generate_prose(120, 173)} [EMAIL]"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END_ID] for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [0, 100])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, rows):
    docs_df = (
        make_edge_case_documents(spark)
        .withColumn("n_chars", lit(-1).cast("bigint"))
        .limit(rows)
    )
    expected_dtypes = docs_df.dtypes
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == expected_dtypes
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    segments_df = corpus_pipeline.pack(spark, docs_df, corpus_dir)
    assert segments_df.filter("start = 0").count() == docs_df.count() == min(rows, 10)
