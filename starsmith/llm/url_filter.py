"""Allow or block URLs using a broadcast trie of rules, where the longest matching rule wins.

The trie is keyed first by host labels in reverse order, so a rule for a domain also covers its
subdomains, and then by path segments. Classifying a URL therefore takes only a few lookups,
regardless of the number of rules.
"""

import pickle
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from starsmith.llm.batches import values
from starsmith.llm.corpus import null_to_empty, unique_column_name

ALLOW, BLOCK = "allow", "block"

# Sentinel keys for a host's path trie and a node's rules. They can't clash with labels or segments.
_PATHS, _RULES = 0, 1
_VERDICT_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def classify_urls(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_trie_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    A rule is a host and a path prefix, such as ``example.com/de/``; a host alone matches every
    path. Block rules win ties in length. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Hosts are lowercased (ASCII only), and ``bare_hosts`` also strips the user info,
    port and trailing dot. A URL that is null or has no ``://`` gets an empty host and path.

    Needs no shuffle, so ids may be null or duplicated. Existing columns with the four output names
    are replaced. Raises ``ValueError`` rather than broadcast a trie larger than ``max_trie_bytes``.
    """
    trie = _build_trie({ALLOW: allow, BLOCK: block})
    if len(pickle.dumps(trie)) > max_trie_bytes:
        raise ValueError(f"the rules take more than {max_trie_bytes} bytes")
    trie_bc = pages.sparkSession.sparkContext.broadcast(trie)

    @arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def classify_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best_matches = [
            max(
                _iter_matching_rules(trie_bc.value, host, path),
                key=_precedence,
                default=(None, default),
            )
            for host, path in zip(values(hosts), values(paths))
        ]
        return pa.array(best_matches, _VERDICT_TYPE)

    host, path = (
        regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    match_col = unique_column_name(pages, "judgement")
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn(match_col, classify_udf("host", "path"))
        .withColumns({name: col(match_col)[name] for name in _VERDICT_TYPE.names})
        .drop(match_col)
    )


def _build_trie(rules: dict[str, Iterable[str]]) -> dict:
    """Build the trie, keying each rule by the length and text of its last (partial) segment."""
    trie: dict = {}
    for verdict, patterns in rules.items():
        for pattern in patterns:
            host, slash, path = pattern.partition("/")
            if not host:
                raise ValueError(f"the rule {pattern!r} names no host")
            *segments, last_segment = (slash + path).split("/")
            labels = host.encode().lower().decode().split(".")
            node = trie
            for key in (
                *reversed(labels),
                _PATHS,
                *segments,
                _RULES,
                len(last_segment),
            ):
                node = node.setdefault(key, {})
            node[last_segment] = pattern, verdict
    return trie


def _iter_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple[str, str]]:
    """Yield ``(pattern, verdict)`` for every rule that matches the host and path."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if not (trie := trie.get(label)):
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if not node:
                break
            for prefix_length, rules in node.get(_RULES, {}).items():
                if segment[:prefix_length] in rules:
                    yield rules[segment[:prefix_length]]
            node = node.get(segment)


def _precedence(rule: tuple[str, str]) -> tuple[int, bool]:
    pattern, verdict = rule
    return len(pattern), verdict == BLOCK
