"""Per-site line deduplication to remove recurring boilerplate such as menus, footers and notices.

Lines are trimmed of ASCII whitespace and compared by 64-bit hash. Aggregations and joins use only
hashes and line numbers, so the full texts are shuffled only once, and not by site alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero
from tillhouse.llm.expressions import WORD_PATTERN, bind, digest, lines
from tillhouse.llm.rows import with_lookup_columns
from tillhouse.llm.storage import materialize_table
from tillhouse.operators.joins import lookup

MAX_SHARE = 0.01
MIN_PAGES = 3


def line_hashes(text: Column | str) -> Column:
    """Return an array with the hash of each trimmed line, or null for blank lines."""

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(string.whitespace))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    return F.transform(lines(text), hash_line)


def find_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find `line` hashes on more than `max_share` of a `site`'s pages and on at least `min_pages`.

    `min_pages` keeps small sites from losing lines that appear only once or twice. `n_pages` counts
    each page containing the line once, and `share` is that count as a fraction of the site's pages.
    """
    pages = docs.select(F.col(site).alias("site"), "text")
    distinct_hashes = F.array_distinct(F.array_compact(line_hashes("text")))
    frequent_lines = (
        pages.select("site", F.explode(distinct_hashes).alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    site_totals = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    line_shares = lookup(
        frequent_lines, site_totals, "site", "inner", nulls_match=True
    ).select(
        "site",
        "line",
        "n_pages",
        (F.col("n_pages") / F.col("site_pages")).alias("share"),
    )
    return line_shares.filter(F.col("share") > max_share)


def strip_boilerplate(
    docs: DataFrame,
    site: str = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
    may_empty: bool = True,
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Lines are identified by `find_boilerplate_lines`. `site` names the column with the page's host or
    source; rows where it is null form one site. Every row counts as a page, including duplicates and
    null texts, and no rows are dropped: a page with only boilerplate becomes empty, and a null text
    stays null with zero lines. Blank lines and lines on exactly `max_share` of the pages are kept.

    Every line of a heavily duplicated page qualifies as boilerplate. If `may_empty` is false, a page
    that would lose all its words is left unchanged, so that a later step can keep one copy.
    """
    boilerplate = materialize_table(
        find_boilerplate_lines(docs, site, max_share, min_pages).select("site", "line")
    )
    page_keys = {"site": F.col(site), "digest": digest("text")}
    numbered_lines = docs.select(
        *(key.alias(name) for name, key in page_keys.items()), "text"
    ).select(*page_keys, F.posexplode(line_hashes("text")).alias("number", "line"))
    lines_to_drop = (
        lookup(numbered_lines, boilerplate, ["site", "line"], "semi", nulls_match=True)
        .groupBy(*page_keys)
        .agg(F.collect_set("number").alias("numbers"))
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        stripped = bind(
            lines("text"), lambda text_lines: _drop_lines(text_lines, matched.numbers)
        )
        should_strip = matched.isNotNull() & (
            F.lit(may_empty) | stripped.rlike(WORD_PATTERN)
        )
        return {
            "text": F.when(should_strip, stripped).otherwise(F.col("text")),
            "n_lines": or_zero(F.array_size(lines("text"))).cast("long"),
            "n_dropped": or_zero(F.when(should_strip, F.size(matched.numbers))).cast(
                "long"
            ),
        }

    return with_lookup_columns(docs, lines_to_drop, page_keys, build_output_columns)


def _drop_lines(text_lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.size(text_lines) - 1), drop_indices
    )
    return F.array_join(F.transform(keep_indices, lambda i: text_lines[i]), "\n")
