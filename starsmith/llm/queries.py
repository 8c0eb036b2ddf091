"""Queries that run each operator on a directory of corpus tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
)

from starsmith.llm import language_model, near_duplicates, passages, quality
from starsmith.llm.corpus import is_held_out, read_corpus_table
from starsmith.llm.decontamination import find_leaks
from starsmith.llm.packing import pack_documents
from starsmith.llm.pii import with_pii_spans
from starsmith.llm.rule_ensemble import RuleEnsemble
from starsmith.llm.url_filter import classify_urls
from starsmith.llm.warc.pages import archive_pages, read_pages
from starsmith.storage.scratch import ScratchFolder

END_ID = 2
ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
# PII types with a fixed, pattern-defined format.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""

URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(_read_documents(spark, data_dir), tokenizer_file(), END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    documents = _read_documents(spark, data_dir)
    model = language_model.train_language_model(documents.filter(~is_held_out(10)))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return a summary of each page's record."""
    archive_dir = ScratchFolder(spark, "archives").path
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_exprs = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    pages = read_pages(spark, archive_dir, payload_exprs)
    return pages.select("page_id", *payload_exprs, "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain benchmark text, with the matched item and its position."""
    return find_leaks(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    documents = _read_documents(spark, data_dir)
    scored = quality.with_quality_score(
        documents, train_corpus_quality_model(documents, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), config
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for ``BASE_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_pii_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of at least 50 words that also appear in an earlier document."""
    return passages.find_repeated_passages(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's raw URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(pages, ALLOWED_URLS, BLOCKED_URLS, bare_hosts=False)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def train_corpus_quality_model(documents: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train a quality model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return quality.train_quality_model(documents, labels.filter(~is_held_out(5)))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing, by default under ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
