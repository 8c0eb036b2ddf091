"""Detect and redact personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass over the text finds all anchors: at-signs, digits, URL schemes and
keywords that precede an identifier. A parser then finds and validates the span around each anchor.
"""

import string
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from starsmith.llm import pii_parsers
from starsmith.llm.batches import values

# Each detector is a (PII kind, parser, lowercase anchors) tuple.
_DETECTORS: tuple[tuple[str, pii_parsers.Parser, Iterable[str]], ...] = (
    ("email", pii_parsers.email, ["@"]),
    ("ip", pii_parsers.ipv4, string.digits),
    ("card", pii_parsers.card, string.digits),
    ("phone", pii_parsers.phone, ["+"]),
    ("adjoining_card", pii_parsers.adjoining_card, string.digits),
    ("adjoining_phone", pii_parsers.adjoining_phone, ["+"]),
    ("masked_email", pii_parsers.email, ["[at]", "(at)", " [at] ", " (at) "]),
    ("ipv6", pii_parsers.ipv6, [":"]),
    ("login", pii_parsers.login, ["://"]),
    (
        "secret",
        pii_parsers.secret,
        ["password", "passwd", "secret", "token", "_key", "apikey"],
    ),
    (
        "prefixed_secret",
        pii_parsers.prefixed_secret,
        [*map(str.lower, pii_parsers.KEY_PREFIXES)],
    ),
    (
        "account",
        pii_parsers.account,
        ["iban", "account", "account no", "account number", "ssn"],
    ),
)
PII_KINDS = tuple(kind for kind, _, _ in _DETECTORS)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def with_pii_spans(documents: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the (``kind``, ``start``, ``end``) of each PII span in ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted in ``PII_KINDS`` order,
    then by start, and spans of the same kind never overlap. Null or empty text has no spans. No
    shuffle is needed and only ``text`` is read, so ids may be null or duplicated. An existing
    ``pii`` column is replaced.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [_find_spans(text or "", automaton) for text in values(texts)], _SPANS_TYPE
        )

    return documents.withColumn("pii", find_spans_udf("text"))


def redact_pii(documents: DataFrame) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """

    @arrow_udf("string")
    def redact_text_udf(texts: pa.Array) -> pa.Array:
        automaton = _build_automaton()
        return pa.array(
            [text and _redact_text(text, automaton) for text in values(texts)],
            texts.type,
        )

    return documents.withColumn("text", redact_text_udf("text"))


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and the indices of its detectors."""
    automaton = ahocorasick.Automaton()
    for detector_idx, (_, _, anchors) in enumerate(_DETECTORS):
        for anchor in anchors:
            _, detector_indices = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*detector_indices, detector_idx)))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    spans = []
    cursors = [0] * len(_DETECTORS)
    # Lowercase only ASCII letters so that character offsets are preserved.
    for last_idx, (length, detector_indices) in automaton.iter(
        text.encode().lower().decode()
    ):
        start = last_idx + 1 - length
        for detector_idx in detector_indices:
            if start >= cursors[detector_idx]:
                cursors[detector_idx], span = _DETECTORS[detector_idx][1](
                    text, start, last_idx + 1, cursors[detector_idx]
                )
                if span:
                    spans.append((detector_idx, *span))
    return [
        (PII_KINDS[detector_idx], start, end)
        for detector_idx, start, end in sorted(spans)
    ]


def _redact_text(text: str, automaton: ahocorasick.Automaton) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        _find_spans(text, automaton), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.split('_')[-1].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
