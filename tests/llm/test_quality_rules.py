"""Test quality counts against a Python reference, and cutoffs against the false rejection bound."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    LABEL_SCHEMA,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_low_quality_text,
    create_docs_with_ids,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.quality_rules import (
    COUNT_COLUMNS,
    RULES,
    calibrate_cutoffs,
    binomial_critical_value,
    with_quality_counts,
    with_verdicts,
)

TEXT_WITH_LANG_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def compute_expected_counts(text: str | None) -> dict:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "n_stutters": sum(a == b for a, b in pairwise(words)),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_counts_match_reference(spark):
    rng = random.Random(7)
    passage = generate_text(rng, 15)
    long_text = generate_text(rng, 100_000)
    at_threshold = f"{passage} a {generate_text(rng, 68)} b {passage}"
    fragments = ["a ", "a ", "a ", "É\n", "\n", "😀#", "\t\v", "\u00a0", "<>\r\n"]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_text(rng, 19),
        generate_text(rng, 20),
    ]
    texts += [
        at_threshold,
        at_threshold.replace(" a ", " "),
        f"{long_text} {long_text[:500]}",
    ]
    texts += ["".join(rng.choices(fragments, k=150)) for _ in range(100)]
    actual = collect_records(
        with_quality_counts(create_docs_with_ids(spark, texts)), "doc_id"
    )
    assert actual == [
        {"doc_id": n, "text": t} | compute_expected_counts(t)
        for n, t in enumerate(texts)
    ]
    assert [row["base_failed"] for row in actual[5:9]] == [True, False, False, True]


def test_binomial_critical_value_is_exact(spark):
    def exact_critical_value(n):
        terms = (math.comb(n, k) * 19 ** (n - k) for k in range(n // 20 + 1))
        return bisect_right(list(accumulate(terms)), 20**n // 80)

    sizes = [0, 1, 85, 86, 500, 20_000]
    sizes_df = table(spark, [(n,) for n in sizes], "n long")
    critical_values = sizes_df.withColumn(
        "depth", binomial_critical_value(F.col("n"), 0.05, 0.0125)
    )
    assert collect_as_map(critical_values, "n", "depth") == {
        n: exact_critical_value(n) for n in sizes
    }
    assert (exact_critical_value(85), exact_critical_value(86)) == (0, 1)


def test_false_rejection_rate_is_bounded_per_stratum(spread_out):
    # Good and bad documents have the same signal distributions, and most are bad. Each rule thus
    # takes its strictest allowed cutoff, and its actual false rejection rate is the fraction of
    # signal values above that cutoff.
    signals = {
        numerator: F.pmod(F.xxhash64("id", F.lit(numerator)), 1000)
        for numerator, _ in RULES.values()
    }
    counts = (
        dict.fromkeys(COUNT_COLUMNS, F.lit(1000))
        | signals
        | {"base_failed": F.lit(False)}
    )
    counts_df = spread_out.range(120_000).withColumns(counts | {"doc_id": F.col("id")})
    labels = counts_df.selectExpr("doc_id", "int(id % 3 = 0) AS quality")
    cutoffs = calibrate_cutoffs(
        counts_df.withColumn("lang", F.col("id") % 20), labels, max_false_rejection=0.1
    )
    pass_rates = dict.fromkeys(range(20), 1.0)
    for row in collect_records(cutoffs):
        pass_rates[row["stratum"]] *= (row["cutoff"] + 1) / 1000
    assert 0.9 <= min(pass_rates.values()) and max(pass_rates.values()) <= 0.96


def test_rejects_held_out_low_quality_docs_in_strata_with_enough_labels(spark):
    rng = random.Random(7)
    is_good = [n % 4 > 0 for n in range(1000)]
    texts = [
        generate_text(rng, 40) if good else generate_low_quality_text(rng, 40, n)
        for n, good in enumerate(is_good)
    ]
    rows = [(n, text, "rare" if n < 40 else None) for n, text in enumerate(texts)]
    rows += [
        (None, texts[0], None),
        (None, texts[1], "unseen"),
        (1000, None, None),
        *rows[:40] * 9,
    ]
    labels = [(n, int(is_good[n]), 0) for n in range(600)] + [
        (600, None, 0),
        (41, 0, 0),
    ]
    counts_df = with_quality_counts(
        add_conflicting_columns(
            table(spark, rows, TEXT_WITH_LANG_SCHEMA), "kept", "stratum"
        )
    )
    actual = collect_records(
        with_verdicts(
            counts_df, calibrate_cutoffs(counts_df, table(spark, labels, LABEL_SCHEMA))
        )
    )
    verdicts = {
        (row["doc_id"], row["lang"]): (row["kept"], row["failed_rules"])
        for row in actual
    }
    assert len(actual) == len(rows)
    assert [verdicts[n, None][0] for n in range(600, 1000)] == is_good[600:]
    assert {verdicts[n, "rare"][0] for n in range(40)} == {True}
    assert verdicts[None, None] == (False, ["capitals"])
    assert (verdicts[None, "unseen"], verdicts[1000, None]) == ((True, []), (False, []))
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(("cutoff", "failed"), [(250, []), (249, ["symbols"])])
def test_signal_equal_to_cutoff_passes(spark, cutoff, failed):
    cutoffs = table(
        spark, [("en", "symbols", cutoff)], "stratum string, rule string, cutoff long"
    )
    counts_df = with_quality_counts(
        table(spark, [(1, "abc#", "en")], TEXT_WITH_LANG_SCHEMA)
    )
    assert with_verdicts(counts_df, cutoffs).first().failed_rules == failed


def test_empty_input(spark):
    counts_df = with_quality_counts(table(spark, [], TEXT_WITH_LANG_SCHEMA))
    assert (
        collect_records(
            with_verdicts(
                counts_df, calibrate_cutoffs(counts_df, table(spark, [], LABEL_SCHEMA))
            )
        )
        == []
    )
