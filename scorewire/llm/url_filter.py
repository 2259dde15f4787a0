"""URL allowlist and blocklist filtering by longest match in a broadcast trie.

A rule has a `host`, a `path` and a `verdict`. It matches URLs on that host or any of its
subdomains whose path starts with the rule's path.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    translate,
)

from scorewire.llm.tasks import (
    Columns,
    BroadcastObject,
    to_utf8_bytes,
    with_computed_columns,
)
from scorewire.operators.joins import fits_broadcast, salted_join
from scorewire.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
_ROOT = 0


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    def precedence(self) -> tuple[int, int, bool]:
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


class RuleTrie:
    """A trie of rules keyed by host labels in reverse order, then by path segments.

    The *tail* of a rule, the part after its last slash, matches any segment that starts with it.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._steps: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], Rule] = {}
        self._tail_lengths: dict[int, tuple[int, ...]] = {}
        for rule in sorted(rules, key=Rule.precedence):
            *segments, tail = rule.path.split("/")
            node = _ROOT
            for edge in (
                *reversed(rule.host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = self._steps.setdefault((node, edge), len(self._steps) + 1)
            self._rules[node, tail] = rule
            self._tail_lengths[node] = tuple(
                {*self._tail_lengths.get(node, ()), len(tail)}
            )

    def longest(self, host: str, path: str) -> Rule | None:
        return max(
            self._fitting(host, path.split("/")), key=Rule.precedence, default=None
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        domain_node = _ROOT
        for label in reversed(host.split(".")):
            domain_node = node = self._steps.get((domain_node, label))
            if domain_node is None:
                return
            for segment in segments:
                for length in self._tail_lengths.get(node, ()):
                    if rule := self._rules.get((node, segment[:length])):
                        yield rule
                node = self._steps.get((node, f"{segment}/"))
                if node is None:
                    break


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its best matching `rule`, and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    `bare_hosts` also strips the userinfo, port and trailing dot, which would prevent a match.
    The path runs up to the next `?` or `#`. Both are empty if the URL is null, empty or has no `://`.

    The longest rule takes precedence; ties go to the longer host, then to a block rule. If no rule
    matches, `rule` is null and the verdict is `default`. Rules without a host or a valid verdict
    are ignored, and a rule without a path matches every path. Each row, including duplicates, is
    classified independently on its full URL. Empty input returns no rows.

    If the rules are too large to broadcast, falls back to a join that gives the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    url = coalesce(to_utf8_bytes("url").cast("string"), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pages.drop("rule", "verdict").withColumns(
        {
            "host": (
                regexp_replace(host, _HOST_STRIP_PATTERN, "") if bare_hosts else host
            ),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    matched = (_match_in_trie if fits_broadcast(rules) else _match_by_join)(
        parsed, rules
    )
    return matched.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_in_trie(located: DataFrame, rules: DataFrame) -> DataFrame:
    trie = BroadcastObject(
        located.sparkSession, RuleTrie(Rule(*row) for row in rules.collect())
    )

    def match_rules(paths: pa.Array, hosts: pa.Array) -> Columns:
        matches = list(map(trie.get().longest, hosts.to_pylist(), paths.to_pylist()))
        return {
            "rule": pa.array(
                [rule and rule.host + rule.path for rule in matches], pa.string()
            ),
            "verdict": pa.array(
                [rule and rule.verdict for rule in matches], pa.string()
            ),
        }

    return with_computed_columns(
        located, match_rules, "rule string, verdict string", located.path, located.host
    )


def _match_by_join(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to rules on their host suffixes and on path prefixes of the lengths the rules use."""
    pages = materialize(
        located.select(
            struct("*").alias("page"), monotonically_increasing_id().alias("row_no")
        )
    )
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    label_counts = sequence(
        lit(1), least(size(split("page.host", r"\.")), lit(max_labels))
    )
    domains = pages.select(
        "row_no", "page.host", "page.path", explode(label_counts).alias("labels")
    )
    domains = domains.withColumn("host", expr("substring_index(host, '.', -labels)"))
    path_lengths = rules.select("host", F.length("path").alias("length")).distinct()
    path_prefixes = materialize(
        salted_join(domains, path_lengths, ["host"], ["row_no"])
        .filter(col("length") <= F.length("path"))
        .select("row_no", "host", left("path", "length").alias("path"))
    )
    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    best_matches = (
        salted_join(path_prefixes, rules.distinct(), ["host", "path"], ["row_no"])
        .groupBy("row_no")
        .agg(F.max(precedence).alias("best"))
    )
    return pages.join(best_matches, "row_no", "left").select(
        "page.*", "best.rule", "best.verdict"
    )
