"""Test column functions against Python reference implementations. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsmith.functions import codes
from starsmith.functions.amounts import (
    amounts_are_consistent,
    repaired_price,
    repaired_sales,
)
from starsmith.functions.dates import age_on, month_label, within_past_years
from starsmith.functions.parsing import compact_date, iso_date, whole_number
from starsmith.session import settings
from tests.awkward import COMPACT_DATES, ISO_DATES, NUMBERS
from tests.support import assert_same_rows, make_df, rows_of


def null_on_overflow(value, bits=32):
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_integer(text, bits):
    return (
        null_on_overflow(int(text), bits)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text or "")
        else None
    )


def parse_date(text, pattern):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def generate_malformed_strings():
    rng = random.Random(0)
    samples = [
        *NUMBERS,
        *COMPACT_DATES,
        *ISO_DATES,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    for year, month, day in product(
        (0, 1, 1900, 2000, 2023, 9999), range(14), range(33)
    ):
        samples += [f"{year:04}{month:02}{day:02}", f"{year:04}-{month:02}-{day:02}"]
    for _ in range(3000):
        text = rng.choice(["20240131", "2024-01-31", "20240105", "-12", "7"])
        pos = rng.randrange(len(text) + 1)
        char = rng.choice(["", *"019 +-.eT\t\n\0\x7f\xa0"])
        samples.append(text[:pos] + char + text[pos + rng.randrange(2) :])
    return samples


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_accept_valid_strings_and_reject_malformed_ones(spark, ansi):
    samples = generate_malformed_strings()
    expected = [
        (
            text,
            parse_integer(text, 32),
            parse_integer(text, 64),
            parse_date(text, r" *(\d{4})-(\d\d)-(\d\d) *"),
            parse_date(text, r"(\d{4})(\d\d)(\d\d) *"),
        )
        for text in samples
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = make_df(spark, "t string", zip(samples)).select(
            "t",
            whole_number("t"),
            whole_number("t", "bigint"),
            iso_date("t"),
            compact_date("t"),
        )
        assert_same_rows(parsed_df, expected)


def test_amount_repairs_use_original_values_and_return_null_on_overflow(spark):
    def build_expected_row(s, q, p):
        computed_sales = None if None in (q, p) else q * abs(p)
        needs_repair = s is None or s <= 0 or computed_sales not in (None, s)
        unit_price = None if s is None or not q else int(abs(s) / q)
        price = unit_price if p is None or p <= 0 else p
        is_consistent = None not in (s, q, p) and min(s, q, p) > 0 and s == q * p
        return (
            s,
            q,
            p,
            null_on_overflow(computed_sales if needs_repair else s),
            null_on_overflow(price),
            is_consistent,
        )

    input_rows = list(
        product([None, 0, 1, -1, 2, -7, 14, 100, 2**31 - 1, -(2**31)], repeat=3)
    )
    columns = [col(name) for name in "sqp"]
    result_df = make_df(spark, "s int, q int, p int", input_rows).select(
        "*",
        repaired_sales(*columns),
        repaired_price(*columns),
        amounts_are_consistent(*columns),
    )
    assert_same_rows(result_df, [build_expected_row(*row) for row in input_rows])


def test_code_lookup_ignores_case_and_spaces_but_not_tabs(spark):
    expected = [
        (None, "n/a", "n/a"),
        ("  ", "n/a", "n/a"),
        (" de ", "Germany", "Germany"),
        ("uSa", "United States", "United States"),
        ("\tDE", "n/a", "\tDE"),
        (" france", "n/a", "france"),
    ]
    result_df = make_df(spark, "code string", [row[:1] for row in expected]).select(
        "code",
        codes.code_to_label("code", codes.COUNTRIES),
        codes.code_to_label("code", codes.COUNTRIES, keep_unlisted=True),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("hour", "earliest"), [(0, date(1926, 6, 30)), (12, date(1926, 7, 1))]
)
def test_within_past_years_includes_cutoff_date_only_at_midnight(spark, hour, earliest):
    dates = [
        date(year, *day) for year in (1926, 2026) for day in ((6, 29), (6, 30), (7, 1))
    ]
    is_in_range = within_past_years(col("day"), 100, datetime(2026, 6, 30, hour))
    valid_df = make_df(spark, "day date", zip(dates)).filter(is_in_range)
    assert rows_of(valid_df.select(F.min("day"), F.max("day"))) == [
        (earliest, date(2026, 6, 30))
    ]


def test_age_counts_completed_years_and_month_label_zero_pads_year(spark):
    expected = [
        (date(2000, 2, 28), 25, "2000-02"),
        (date(2000, 2, 29), 24, "2000-02"),
        (date(25, 12, 31), 1999, "0025-12"),
    ]
    dates_df = make_df(spark, "day date", [row[:1] for row in expected])
    result_df = dates_df.select(
        "day", age_on("day", date(2025, 2, 28)), month_label("day")
    )
    assert_same_rows(result_df, expected)
