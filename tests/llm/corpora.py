"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Possible input column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "words",
        "position",
        "seed",
        "key",
        "node",
        "count",
        "row",
        "tie",
        "signature",
        "cuts",
    ),
    *(
        "score",
        "statistics",
        "pii",
        "fingerprint",
        "component_id",
        "kept",
        "start",
        "a.b",
    ),
    *("host", "rule", "judgement", "payload", "digest", "original"),
)


def generate_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 9)))
        for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: int) -> str:
    """Generate random text with nine words per sentence and three sentences per line."""
    sentence_endings = {8: ". ", 17: ". ", 26: ".\n"}
    words = generate_words(num_words, seed)
    return "".join(
        word + sentence_endings.get(i % 27, " ") for i, word in enumerate(words)
    ).strip()


SPECIAL_TOKENS = "<|endoftext|> <|ENDOFTEXT|> <END>"
# Covers null and duplicate IDs; null, blank, very long and duplicate texts; and unusual characters.
EDGE_CASE_ROWS = [
    (None, generate_prose(70, 1)),
    (None, None),
    (-(2**62), ""),
    (1, None),
    (2, " \t\n\x0b\x0c\r"),
    (3, "One"),
    (4, generate_prose(80, 2)),
    (4, generate_prose(80, 2)),
    (5, generate_prose(60, 3)),
    (5, generate_prose(60, 4)),
    (6, generate_prose(80, 2)),
    (
        7,
        "ÉTÉ Été\u00a0x 𝒜da e\u0301 \u0301a İ ΟΔΟΣ 数据。\x00 it's\x1c12 "
        + SPECIAL_TOKENS,
    ),
    (2**62, generate_prose(30_000, 5)),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
