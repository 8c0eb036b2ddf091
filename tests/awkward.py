"""Source extracts with frequent edge cases: ties, duplicates, nulls, hot keys and malformed text.

All names and values, including the corrupted ones, are synthetic test data.
"""

import random
from datetime import date, timedelta

from starsmith import schemas

LONG_TEXT = "é" * 51
NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "+3",
        " 7 ",
        "007",
        "-4",
        "1.5",
        "1e2",
        "n/a",
        "1 2",
        "+",
        "--1",
    ),
    *(
        "\t5",
        "5\n",
        "5\r",
        "٣",
        "2147483647",
        "-2147483648",
        "2147483648",
        "46341",
        "0" * 60 + "2",
    ),
]
COMPACT_DATES = [
    *(
        None,
        "",
        "0",
        "00000000",
        "-2024010",
        "+2024011",
        "32154",
        "2024011",
        "202401011",
    ),
    *(
        "20240229",
        "20230229",
        "20241301",
        "20240100",
        "00000101",
        "20240105 ",
        " 20240105",
    ),
    *(
        " 2024010",
        "2024011\t",
        "2024011T",
        "20240105\n",
        "2024-1-1",
        "2024-01-05",
        "２０２４０１０５",
    ),
]
ISO_DATES = [
    *(
        None,
        "",
        "soon",
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05 ",
        "2024-01-05\n",
    ),
    *("2024-01-05 10:00", "20240105", "0000-01-01", "1500-03-01", "9999-12-31"),
]
FIRST_NAMES = [
    "Ana",
    "Anna",
    " Ana ",
    "ANA",
    "Bo",
    "Zoë",
    "\tZoe",
    "",
    None,
    "𝒜da",
    "ﬁn",
    LONG_TEXT,
]
LAST_NAMES = [
    "Berg",
    "Bergh",
    "Burgh ",
    "Li",
    "Østerlund",
    "Osterlund",
    "  ",
    None,
    "李",
]
CODES = ["S", "M", "F", "R", "T", " m ", "s", "f ", "\tM", "", "X", None]
GENDERS = ["F", "male ", " Female", "M", "MALE", "", "?", None]
COUNTRIES = [
    "DE",
    "de ",
    "Germany",
    "US",
    " usa",
    "France",
    "\tDE",
    "",
    "  ",
    None,
    "n/a",
]
BIRTHDATES = [
    "1926-06-30",
    "1926-07-01",
    "1944-12-31",
    "1945-01-01",
    "2026-06-30",
    "2026-07-01",
]
CATEGORY_ROWS = [
    ("AA_BB", "Bikes", "Road", "Yes"),
    ("AA_BB", "Bikes", "Road", "Yes"),
    ("CC_DD ", " Camping", "Tents ", "no"),
    ("EE_FF", None, None, None),
    ("GG_HH", "Camping", "  ", "No"),
    (None, "Lost", "Lost", "No"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = random.Random(seed)

    def sample_value(default, edge_cases, default_prob=0.8):
        return default if rng.random() < default_prob else rng.choice(edge_cases)

    def sample_date(span_days):
        return date(2023, 11, 1) + timedelta(rng.randrange(span_days))

    def sample_customer_id():
        return sample_value(
            rng.choice([1, rng.randrange(70), rng.randrange(70)]),
            [None, -5, 2**40],
            0.9,
        )

    def sample_customer_number(customer_id):
        return sample_value(
            f"KU{customer_id}",
            [
                f" KU{customer_id} ",
                f"ku{customer_id}",
                "KU2",
                "",
                *([None] * (seed % 2)),
            ],
            0.85,
        )

    def sample_product_key():
        key = f"P-{rng.choice([0, rng.randrange(8), rng.randrange(25)])}"
        return sample_value(key, [f"{key} ", f" {key}", key.lower(), ""], 0.9)

    def make_customer_record():
        customer_id = sample_customer_id()
        create_date = sample_value(sample_date(6).isoformat(), ISO_DATES)
        names = sample_value("Ana", FIRST_NAMES, 0.4), sample_value(
            "Berg", LAST_NAMES, 0.4
        )
        return (
            customer_id,
            sample_customer_number(customer_id),
            *names,
            sample_value("S", CODES),
            sample_value("F", CODES, 0.5),
            create_date,
        )

    def make_product_version():
        category_code = rng.choice(
            ["AA-BB", "AA_BB", "CC-DD", "EE-FF", "GG-HH", "GG-HH", "ZZ-ZZ"]
        )
        return (
            sample_value(rng.randrange(150), [None, 2**40, 7]),
            sample_value(
                f"{category_code}-{sample_product_key()}", [None, "AA-B", "AA-BB-"], 0.9
            ),
            rng.choice(["Tent", "Tent ", " Bike", None, LONG_TEXT]),
            sample_value(str(rng.randrange(9)), NUMBERS, 0.6),
            rng.choice(CODES),
            sample_value(
                (date(2023, 10, 1) + timedelta(50 * rng.randrange(9))).isoformat(),
                ISO_DATES,
            ),
            sample_value(sample_date(500).isoformat(), ISO_DATES, 0.4),
        )

    def make_order_line():
        quantity = rng.randrange(1, 4)
        price = rng.choice([2, 9, 10, 11, 40])
        order_date = sample_date(450)
        dates = (order_date + timedelta(days) for days in (0, rng.randrange(-1, 12), 7))
        order_number = f"SO{rng.choice([0, rng.randrange(15), rng.randrange(150)])}"
        return (
            sample_value(order_number, [None, f"{order_number} ", "", LONG_TEXT], 0.93),
            sample_value(sample_product_key(), [None, "NO-SUCH"], 0.95),
            sample_value(
                str(sample_customer_id()), [*NUMBERS, "75", "80", "999", str(2**63)]
            ),
            *(
                sample_value(value.strftime("%Y%m%d"), COMPACT_DATES, 0.85)
                for value in dates
            ),
            *(
                sample_value(str(value), NUMBERS)
                for value in (quantity * price, quantity, price)
            ),
        )

    def make_demographic_record():
        cid = rng.choice(["NAS", "nas", "", "NAS "]) + (
            sample_customer_number(rng.randrange(80)) or ""
        )
        birthdate = sample_value(
            rng.choice(["1980-06-30", "1980-07-01"]), BIRTHDATES + ISO_DATES, 0.65
        )
        return (
            sample_value(cid, [None, " NASKU3", "NAS"], 0.93),
            birthdate,
            rng.choice(GENDERS),
        )

    def make_location_record():
        cid = sample_value(f"KU-{rng.randrange(80)}", [None, "-K-U-2 ", "-"], 0.93)
        return cid, sample_value("DE", COUNTRIES, 0.5)

    def generate_with_duplicates(make_row, num_rows):
        rows = [make_row() for _ in range(num_rows)]
        return rows + rng.choices(rows, k=num_rows // 8)

    def add_extract_date(rows):
        return [(*row, date(2025, 1, rng.randrange(1, 6))) for row in rows]

    tables = {
        schemas.CUSTOMERS: generate_with_duplicates(make_customer_record, 200),
        schemas.PRODUCTS: generate_with_duplicates(make_product_version, 90),
        schemas.SALES: generate_with_duplicates(make_order_line, 700),
        schemas.DEMOGRAPHICS: generate_with_duplicates(make_demographic_record, 100),
        schemas.LOCATIONS: generate_with_duplicates(make_location_record, 100),
        schemas.CATEGORIES: CATEGORY_ROWS,
    }
    new_customers = [
        (new_id, *make_customer_record()[1:]) for new_id in (75, 80, 80, -9, 2**50)
    ]
    tables |= {
        schemas.CUSTOMER_CHANGES: add_extract_date(
            generate_with_duplicates(make_customer_record, 90) + new_customers
        ),
        schemas.PRODUCT_CHANGES: add_extract_date(
            generate_with_duplicates(make_product_version, 70)
        ),
        schemas.SALES_CHANGES: add_extract_date(
            generate_with_duplicates(make_order_line, 200)
        ),
        schemas.DELIVERY_LINES: _generate_delivery_lines(tables, rng),
    }

    def make_deletion_record():
        feed = sample_value(rng.choice(list(schemas.BRONZE)), ["unknown_feed"], 0.95)
        make_erp_record = (
            make_location_record
            if feed == schemas.LOCATIONS
            else make_demographic_record
        )
        category_id = rng.choice(["CC_DD", " EE_FF", "gg_hh", None])
        keys = (
            sample_customer_id(),
            make_product_version()[0],
            *make_order_line()[:2],
            make_erp_record()[0],
            category_id,
        )
        return feed, *keys

    category_changes = [
        ("CC_DD", "Outdoor", "Tents", "No"),
        (" ZZ_ZZ", "Kites", None, "No"),
    ]
    erp_changes = {
        schemas.DEMOGRAPHICS: generate_with_duplicates(make_demographic_record, 50),
        schemas.LOCATIONS: generate_with_duplicates(make_location_record, 50),
        schemas.CATEGORIES: [
            *category_changes * 3,
            ("aa_bb", "bikes", "road", "yes"),
            CATEGORY_ROWS[-1],
        ],
    }
    tables |= {
        schemas.CHANGE_FEEDS[source]: add_extract_date(rows)
        for source, rows in erp_changes.items()
    }
    return tables | {
        schemas.DELETIONS: add_extract_date(
            generate_with_duplicates(make_deletion_record, 160)
        )
    }


def _generate_delivery_lines(
    tables: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    malformed_lines = [
        "",
        "\r",
        "\r\r",
        ",",
        "cut,line",
        "," * 12,
        '"open,a,b,c,d,e,f',
        "\ufeffid,a,b,c,d,e,f",
    ]
    quoted_lines = [
        '1,"a,b","say ""hi""","",5"x,,',
        '"2",k,"n"x,1,R,,',
        '" 3 ",k,"""",1,R,,""',
        "\t4,,,,,,",
    ]
    lines = [("unknown_feed", "a.csv", 1, "id"), ("unknown_feed", "a.csv", 2, "1")]
    for feed, rows in tables.items():
        valid_lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        valid_lines = [line for line in valid_lines if "\n" not in line]
        empty_record = "," * (len(rows[0]) - 1)
        files = {
            "plain.csv": rng.choices(valid_lines, k=30) + quoted_lines,
            "März 100%+/=.csv": [
                f"{line}\r"
                for line in [*rng.choices(valid_lines, k=20), f"{empty_record}\r"]
            ],
            "007": ["x"] * 10 + [empty_record, empty_record + "𝒜" * 50],
            "_refused.csv": [empty_record, *malformed_lines, *(["x"] * 6)],
            "": [],
        }
        for file_name, file_lines in files.items():
            header = rng.choice(
                ["", "\ufeff" + ",".join(schemas.BRONZE[feed].names), valid_lines[0]]
            )
            lines += [
                (feed, file_name, line_number, text)
                for line_number, text in enumerate([header, *file_lines], 1)
            ]
        lines += [
            (feed, "headless.csv", 2, "\ufeff" + empty_record),
            (feed, "headless.csv", 3, valid_lines[0]),
        ]
    rng.shuffle(lines)
    return lines
