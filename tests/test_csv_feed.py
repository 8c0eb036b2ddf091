"""Edge cases in CSV feed parsing. All test data, including the malformed lines, is synthetic."""

import gzip

import pytest

from starsmith.schemas import BRONZE, DELIVERY_LINES, LOCATIONS, PRODUCTS
from starsmith.session import settings
from starsmith.sources.csv_feed import CsvRules, ParsedFeed, parse_lines, read_lines
from starsmith.sources.delivery import get_feed_folders, land_delivery
from tests.support import assert_same_rows, make_df, rows_of


def parse_locations_feed(spark, path, rules=CsvRules()):
    return ParsedFeed(read_lines(spark.read, str(path)), LOCATIONS, rules)


def generate_csv_lines(bad_line_numbers):
    return [
        "cid,cntry",
        *("cut" if n in bad_line_numbers else f"K{n},DE" for n in range(2, 601)),
    ]


def test_skips_only_first_line_as_header_and_preserves_raw_text(spark, tmp_path):
    text = f"\ufeffcid,cntry\r\n a , b \r\n\r\ncid,cntry\n,\nx\ry,z\n{'é' * 51},\nlast,{'é' * 50}"
    (tmp_path / "a b+c%.csv").write_bytes(text.encode())
    parsed = parse_locations_feed(spark, tmp_path)
    valid_rows = [
        (" a ", " b "),
        ("cid", "cntry"),
        (None, None),
        ("x\ry", "z"),
        ("last", "é" * 50),
    ]
    assert_same_rows(parsed.rows(), valid_rows)
    assert rows_of(parsed.rejects().select("line_no", "reason", "field_count")) == [
        (3, "field_count", 1),
        (7, "too_long", 2),
    ]
    file_audit_df = parsed.files().drop("file_uri")
    assert rows_of(file_audit_df) == [(LOCATIONS, "a b+c%.csv", "loaded", 7, 2, 5)]


def test_bad_line_limit_applies_per_file_across_partitions(spark, tmp_path):
    at_limit = range(50, 550, 50)
    over_limit = range(50, 600, 50)
    (tmp_path / "ten.csv").write_text("\n".join(generate_csv_lines(at_limit)))
    (tmp_path / "eleven.csv").write_text("\n".join(generate_csv_lines(over_limit)))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"cid,cntry\nK0,US\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        parsed = parse_locations_feed(spark, tmp_path)
    assert rows_of(parsed.files().drop("feed", "file_uri")) == [
        ("eleven.csv", "refused", 599, 11, 0),
        ("packed.csv.gz", "loaded", 1, 0, 1),
        ("ten.csv", "loaded", 599, 10, 589),
    ]
    rejects = [
        *(("eleven.csv", n) for n in over_limit),
        *(("ten.csv", n) for n in at_limit),
    ]
    assert rows_of(parsed.rejects().select("file_name", "line_no")) == rejects
    valid_rows = [(f"K{n}", "DE") for n in range(2, 601) if n not in at_limit]
    assert_same_rows(parsed.rows(), [*valid_rows, ("K0", "US")])


def test_file_is_accepted_when_bad_line_limit_is_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(generate_csv_lines(range(2, 600))))
    assert rows_of(
        parse_locations_feed(spark, tmp_path, CsvRules(max_bad_lines=None)).rows()
    ) == [("K600", "DE")]


def test_chunked_delivery_preserves_file_name_and_line_numbers(spark, tmp_path):
    file_name = "März/100% =+*~!.csv"
    bad_line_numbers = (2, 100, 101, 600)
    lines = [
        (LOCATIONS, file_name, n, text)
        for n, text in enumerate(generate_csv_lines(bad_line_numbers), 1)
    ]
    land_delivery(
        make_df(spark, DELIVERY_LINES, reversed(lines)), str(tmp_path), piece_lines=100
    )
    parsed = parse_locations_feed(spark, get_feed_folders(str(tmp_path))[LOCATIONS])
    assert len(list(tmp_path.rglob("*.txt"))) == 6
    assert rows_of(parsed.files().drop("file_uri")) == [
        (LOCATIONS, file_name, "loaded", 599, 4, 595)
    ]
    assert rows_of(parsed.rejects().select("line_no")) == list(zip(bad_line_numbers))


@pytest.mark.parametrize(
    ("field", "value", "reason"),
    [
        ('"Tent, red"', "Tent, red", None),
        ('"28"" wheel"', '28" wheel', None),
        ('28" wheel', '28" wheel', None),
        (' "padded"', ' "padded"', None),
        ('""', None, None),
        (f'"{"x" * 50}"', "x" * 50, None),
        ('"open', None, "bad_quoting"),
        ('"closed" early', None, "bad_quoting"),
        ("one,two", "one", "field_count"),
    ],
)
def test_quoted_fields(spark, field, value, reason):
    lines_df = make_df(spark, "line_text string", [(f'"7",KEY,{field},1,R,,\r',)])
    parsed_df = parse_lines(lines_df, BRONZE[PRODUCTS], quoted=True)
    assert rows_of(parsed_df.select("prd_id", "prd_nm", "reason")) == [
        (7, value, reason)
    ]
