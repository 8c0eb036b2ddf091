"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import regexp_replace

from starsmith.llm import queries
from starsmith.llm.pii import redact_pii, with_pii_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_same_rows, rows_of


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
REDACTIONS = {
    "𝒜 Ada.B@mail.example.org.": "𝒜 [EMAIL].",
    "ada [at] example.org or bo(AT)example.net": "[EMAIL] or [EMAIL]",
    "192.0.2.7, not 192.0.2.256; 2001:db8::7: down": "[IP], not 192.0.2.256; [IPV6]: down",
    "4111 1111 1111 1111 and 4111-1111-1111-1112": "[CARD] and 4111-1111-1111-1112",
    "call +1 (555) 010-0199.": "call [PHONE].",
    "+1 (555) 010-0199 4111111111111111": "[PHONE] [CARD]",
    "192.0.2.7 4111 1111 1111 1111 12/30": "[IP] [CARD] 12/30",
    "ftp://ada:open-1@host/ http://example.org/a@b": "ftp://[LOGIN]@host/ http://example.org/a@b",
    'API_KEY = "made0up0value", token: short1': 'API_KEY = "[SECRET]", token: short1',
    f"AKIA{'MADEUP00' * 2} in ASIA": "[SECRET] in ASIA",
    "IBAN: GB82 WEST 1234 5698 7654 32 BIC": "IBAN: [ACCOUNT] BIC",
    "IBAN GB83WEST12345698765432": "IBAN GB83WEST12345698765432",
    "Account no. 12-345678 or account 7": "Account no. [ACCOUNT] or account 7",
    "root@192.0.2.7": "[EMAIL]",
    "At 10:30:15, std::vector took version 1.2.3": "At 10:30:15, std::vector took version 1.2.3",
}


def test_pii_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@...  --++()aZé𝒜\n_0019",
        "255",
        "256",
        "007.",
        "1.2.",
        "1.2.3.",
        "b.c",
    ]
    fragments += ["4" + "1" * 15, "4111 1111-1111 111", "555 0100"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)] + [None, ""]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in PATTERNS.items()
        ]
        serialized_spans = ",".join(sum(spans, []))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc_id, *map(len, spans), digest, serialized_spans))
    assert all(
        sum(row[col_index] for row in expected) > 100 for col_index in range(1, 5)
    )
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = regexp_replace("spans", ",?adjoining_.*", "")
    actual_df = queries.personal_data(spark, str(tmp_path)).withColumn(
        "spans", base_spans
    )
    assert_same_rows(actual_df, expected)


def test_redacts_exact_spans_and_ignores_near_misses(spark):
    redacted_df = redact_pii(documents(spark, enumerate(REDACTIONS)))
    assert rows_of(redacted_df) == list(enumerate(REDACTIONS.values()))


def test_edge_case_rows_without_pii_are_unchanged(spark):
    assert_same_rows(
        redact_pii(make_edge_case_documents(spark)), make_edge_case_documents(spark)
    )
    assert rows_of(with_pii_spans(make_edge_case_documents(spark)).select("pii")) == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert with_pii_spans(documents(spark, [])).isEmpty()


def test_long_runs_of_anchors_take_linear_time(spark):
    texts = [
        unit * 50_000 + " a@b.c"
        for unit in ("1", "1 ", "a@", "+1", "f:", "token=", "://a")
    ]
    actual_df = with_pii_spans(documents(spark, enumerate(texts))).select("pii.kind")
    assert rows_of(actual_df) == [(["email"],)] * len(texts)
