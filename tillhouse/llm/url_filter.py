"""URL allowlists and blocklists, applied with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and strings that share a prefix
form one interval in sort order. These intervals are either nested or disjoint, so one sweep over
the sorted URLs and interval endpoints finds each URL's rules. Paths are matched the same way within
each rule host. Neither side is broadcast, so a list may be as large as the crawl.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import ascii_lower, bind, or_empty
from tillhouse.llm.rows import with_lookup_columns
from tillhouse.llm.storage import materialize_table, workspace
from tillhouse.operators.frames import explode_records, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import PreviousNonNull, RunningSum, sort_into_slices

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for its matches.
_HIGH_SENTINEL = b"\xff"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    verdict: str


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a rules DataFrame for `with_verdicts` from one or more `Rule` objects."""
    records = [
        {name: F.lit(value) for name, value in rule._asdict().items()} for rule in rules
    ]
    return spark.range(1, numPartitions=1).select(explode_records(records))


def extract_host(url: Column | str) -> Column:
    """Extract the text between the first `://` and the path, lowercasing ASCII letters."""
    return ascii_lower(F.regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def with_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    `rules` has the columns of `Rule`. The matching rule with the longest combined host and path
    takes precedence, with ties broken by the longer host. If none matches, `rule` is null and the
    verdict is `default`. A null URL, or one without `://`, has an empty host and path. Duplicate
    rows get the same verdict.

    A rule without a host is ignored, and one without a path matches every path. A rule blocks
    unless all its rows are 'allow', so null, misspelt or conflicting verdicts fail closed.
    """
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    with workspace(pages.sparkSession) as materialize:
        canonical_rules = materialize(_canonicalise_rules(rules))
        urls = materialize(parsed.select("host", "path").distinct())
        probes = materialize(
            lookup(urls, _match_host_suffixes(urls, canonical_rules), "host", "inner")
        )
        verdicts = materialize_table(_select_winning_rules(probes, canonical_rules))
    return with_lookup_columns(
        parsed,
        verdicts,
        {"host": F.col("host"), "path": F.col("path")},
        lambda match: {
            "rule": match.rule,
            "verdict": F.coalesce(match.verdict, F.lit(default)),
        },
    )


def _reverse_host(host: Column) -> Column:
    """Reverse the host's labels, e.g. 'blog.example.org' becomes 'org.example.blog.'."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules, keying each by its reversed host (`site`) and path (`prefix`)."""
    all_allow = F.bool_and(F.col("verdict").eqNullSafe(ALLOW))
    merged = (
        rules.filter(F.col("host").isNotNull())
        .groupBy(
            ascii_lower(F.col("host")).alias("host"), or_empty("path").alias("prefix")
        )
        .agg(F.when(all_allow, ALLOW).otherwise(BLOCK).alias("verdict"))
    )
    site = _reverse_host(F.col("host"))
    rule = F.concat("host", "prefix")
    return merged.select(site.alias("site"), "prefix", rule.alias("rule"), "verdict")


def _match_host_suffixes(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each matched `host` to `sites`: the longest matching rule host and its parent domains."""
    tld = F.substring_index("key", ".", 1)
    hosts = (
        urls.select("host").distinct().withColumn("key", _reverse_host(F.col("host")))
    )
    sites = rules.select(F.col("site").alias("key")).distinct()
    matches = _match_longest_prefix(
        hosts.withColumn("group", tld), sites.withColumn("group", tld)
    )

    def build_prefixes(labels: Column) -> Column:
        return F.transform(
            labels, lambda _, i: F.array_join(F.slice(labels, 1, i + 1), "")
        )

    labels = F.regexp_extract_all("prefix", F.lit(r"[^.]*\."), 0)
    return matches.select("host", bind(labels, build_prefixes).alias("sites"))


def _select_winning_rules(probes: DataFrame, rules: DataFrame) -> DataFrame:
    """Select the best rule for each `host` and `path` that matches a rule on any of its `sites`."""
    matches = _match_longest_prefix(
        probes.select(
            "host", F.col("path").alias("key"), F.explode("sites").alias("group")
        ),
        rules.select(F.col("site").alias("group"), F.col("prefix").alias("key")),
    ).withColumnsRenamed({"group": "site", "key": "path"})
    precedence = F.struct(F.length("rule"), F.length("site"), "rule", "verdict")
    candidates = lookup(matches, rules, ["site", "prefix"], "inner")
    best_rules = candidates.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_rules.select("host", "path", "best.rule", "best.verdict")


def _match_longest_prefix(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add the longest `prefix` matching each probe's `key` in its `group`; drop unmatched probes.

    The sweep pushes a prefix at the start of its interval and pops it at the end. The stack height
    is a running sum, and the top of the stack is the prefix last pushed at that height.
    The sorted events are processed in slices, so a group may be of any size.
    """
    key = F.col("key")
    point = F.col("key").cast("binary")
    push = {"point": point, "step": F.lit(1), "pushed": key}
    pop = {
        "point": F.concat(point, F.lit(_HIGH_SENTINEL)),
        "step": F.lit(-1),
        "pushed": F.lit(None),
    }
    events = union_by_name(
        [
            prefixes.select("group", explode_records([push, pop])),
            probes.withColumns({"point": point, "step": F.lit(0)}),
        ]
    )
    # A push event has a null host, so it sorts before the probes at the same point.
    sweep = (
        sort_into_slices(events, ["group"], ["point", "host"])
        .with_measures(height=RunningSum(F.col("step")))
        .with_measures(prefix=PreviousNonNull(F.col("pushed"), per=("height",)))
    )
    is_matched_probe = (F.col("step") == 0) & F.col("prefix").isNotNull()
    return sweep.rows.filter(is_matched_probe).select(*probes.columns, "prefix")
