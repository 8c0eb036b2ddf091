"""Tests that trie-based URL filtering agrees with brute-force rule matching."""

import random

import pytest

from starsmith.llm import queries
from starsmith.llm.url_filter import classify_urls
from tests.llm.corpora import with_clashing_columns
from tests.llm.statements import assert_matches_page_sql
from tests.support import assert_same_rows, make_df, rows_of

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.net",
        "http://a.net?x=/",
        "http://NET/#a",
    ),
    *(
        "http://A.Example.NET/en/",
        "http://example.net/en",
        "http://badexample.com/de/1",
    ),
    *(
        "x://É.org/fr/\n?u=http://b.net/",
        "http://a.net:80/",
        "http://" + "a." * 50_000 + "net/",
    ),
]


def test_longest_matching_rule_takes_precedence(spark):
    rng = random.Random(0)

    def generate_host_path(depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, depth)))
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/y"], k=rng.randrange(depth))
        )

    rules = [
        (*generate_host_path(3), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    host_paths = [generate_host_path(5) for _ in range(1500)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (len(domain + prefix), verdict, -len(domain), domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((host, path, rule, verdict))
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(None, f"http://{host.upper()}{path}?x") for host, path in host_paths],
    )
    allowlist, blocklist = (
        [h + p for h, p, v in rules if v == verdict] for verdict in ("allow", "block")
    )
    classified_df = classify_urls(
        with_clashing_columns(pages_df), allowlist, blocklist, default="block"
    )
    assert_same_rows(classified_df.select("host", "path", "rule", "verdict"), expected)


def test_port_or_userinfo_does_not_bypass_blocklist(spark):
    urls = ["http://a.net:8080/", "http://good.org@a.net./", "http://a.net@good.org/"]
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)), block=["A.net"]
    )
    verdicts = rows_of(classified_df.select("page_id", "verdict"))
    assert verdicts == [(0, "block"), (1, "block"), (2, "allow")]


def test_rejects_rules_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="bytes"):
        classify_urls(
            make_df(spark, PAGE_SCHEMA, []),
            block=map(str, range(100)),
            max_trie_bytes=500,
        )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []])
def test_verdicts_match_reference_sql(spark, tmp_path, urls):
    pages_df = make_df(spark, PAGE_SCHEMA, enumerate(urls))
    assert_matches_page_sql(
        queries.url_verdicts, queries.URL_VERDICTS_SQL, pages_df, tmp_path
    )
