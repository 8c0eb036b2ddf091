"""Tests comparing point-in-time joins with a brute-force search of the validity periods."""

import random
from datetime import date, timedelta

import pytest

from starsmith.operators.periods import join_point_in_time, resolve_overlaps
from tests.support import assert_same_rows, make_df

PERIOD_SCHEMA = "key string, valid_from date, valid_to date, version int"
KEYS = ["busy", "busy", "busy", "a", "b", None]
DAYS = [None, *(date(2024, 1, 1) + timedelta(days) for days in range(60))]
ROWS = [(key, day) for key in {*KEYS, "unknown"} for day in DAYS]


def generate_random_periods():
    """Generate validity periods, including overlaps, duplicates and null or inverted bounds."""
    rng, periods = random.Random(0), []
    for version in range(70):
        start = rng.choice(DAYS)
        end = (
            start + timedelta(rng.randrange(-2, 6)) if start and version % 17 else None
        )
        periods.append((rng.choice(KEYS), start, end, version))
    return periods + periods[:5]


def get_versions_as_of(key, day):
    return [
        version
        for period_key, start, end, version in generate_random_periods()
        if key and key == period_key and day and start and start <= day <= (end or day)
    ]


@pytest.mark.parametrize("starts_per_era", [1, 9, 1000])
def test_point_in_time_join_matches_all_periods_containing_date(spark, starts_per_era):
    left_df = make_df(spark, "key string, day date", ROWS)
    periods_df = make_df(spark, PERIOD_SCHEMA, generate_random_periods())
    joined_df = join_point_in_time(left_df, periods_df, "key", "day", starts_per_era)
    expected = [
        (*row, version)
        for row in ROWS
        for version in get_versions_as_of(*row) or [None]
    ]
    assert_same_rows(joined_df.select("key", "day", "version"), expected)


def test_resolve_overlaps_keeps_highest_version_per_key_and_date(spark):
    resolved_df = resolve_overlaps(
        make_df(spark, PERIOD_SCHEMA, generate_random_periods()), "key", ["version"]
    )
    joined_df = join_point_in_time(
        make_df(spark, "key string, day date", ROWS), resolved_df, "key", "day"
    )
    expected = [(*row, max(get_versions_as_of(*row), default=None)) for row in ROWS]
    assert_same_rows(joined_df.select("key", "day", "version"), expected)
