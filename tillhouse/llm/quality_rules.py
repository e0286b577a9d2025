"""Quality filter rules with cutoffs calibrated to bound the false rejection rate.

Two base rules are fixed. The others each compare one signal with a cutoff that is calibrated per
stratum on labelled documents, so that with the stated confidence they together reject at most a
given fraction of the good documents, in all strata simultaneously.

The guarantee is a distribution-free tolerance region (Tukey, "Non-parametric estimation II", 1947).
If the rules together cut no deeper than the m most extreme of n good examples, the probability that
they reject more than a fraction `a` of all good documents is at most P(Binomial(n, a) < m). The
largest m that this exact bound allows is the rejection budget, which is split among the rules. That
corrects for testing multiple rules and cutoffs; a Bonferroni correction covers the strata.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    bind,
    lines,
    or_empty,
    integer_divide,
    shingle_hashes,
    total,
    words,
)
from tillhouse.llm.rows import with_lookup_columns, with_derived_columns
from tillhouse.llm.storage import materialize_table, workspace
from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# Each rule's signal is a ratio of two counts, and higher is worse. If a stratum has too few labels
# to calibrate all rules, the earlier ones take priority.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "stutters": ("n_stutters", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

# Signals and cutoffs are integer thousandths, which limits the candidate cutoffs per rule.
_SIGNAL_SCALE = 1000


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, computed over the full text (all 0 if null), and `base_failed`.

    `word_chars` counts the code points in words, `n_symbols` those among `#*$%&|<>` and
    `n_capitals` the upper-case letters. `n_lines` counts non-blank lines, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts the words covered by an 8-gram that
    occurs more than once, and `n_stutters` the words that equal the previous word. A text fails
    the base rules if it has under 20 words, or if over 30% of them are in repeated 8-grams.
    """
    text = or_empty("text")

    def count_matching_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def compute_counts(tokens: Column, nonblank_lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": F.size(nonblank_lines),
            "n_dup_lines": F.size(nonblank_lines)
            - F.size(F.array_distinct(nonblank_lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    def derive_columns(counts: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
        )
        failed = (counts.n_words < MIN_WORDS) | is_repetitive
        return {name: counts[name] for name in COUNT_COLUMNS} | {"base_failed": failed}

    nonblank_lines = F.filter(lines(text), lambda line: line.rlike(WORD_PATTERN))
    counts = bind(
        words(text),
        lambda tokens: bind(nonblank_lines, lambda x: compute_counts(tokens, x)),
    )
    return with_derived_columns(docs, counts, derive_columns)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts; for the rest, the n-grams themselves are sorted and compared.
    """

    def build_ngram(_: Column, start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(tokens, start + 1, REPEAT_WINDOW))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                F.get(ngrams, i - 1).words, F.get(ngrams, i + 1).words
            )

        return F.sort_array(F.filter(ngrams, has_duplicate).start)

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    def count_repeats(hashes: Column) -> Column:
        ngrams = F.sort_array(F.transform(hashes, build_ngram))
        has_dup_hash = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_dup_hash, bind(bind(ngrams, find_repeat_starts), count_covered)
        ).otherwise(0)

    return bind(shingle_hashes(tokens, REPEAT_WINDOW), count_repeats)


def _signal_level(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return integer_divide(
        _SIGNAL_SCALE * F.col(numerator), F.greatest(F.col(denominator), F.lit(1))
    )


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose a `cutoff`, in thousandths, for each `stratum` and `rule` that can meet the bound.

    `counts_df` comes from `with_quality_counts`. `labels` gives the `quality` (1 for good) of a
    random sample of its documents by `doc_id`; null and conflicting labels are ignored, and
    duplicate documents count once. The false rejection bound applies to good documents that pass
    the base rules. Null is treated as a stratum of its own.

    Among the cutoffs that meet the bound, each rule takes the one with the fewest errors on the
    labels, preferring the most permissive on ties, placed halfway to the next labelled document.
    Rules that would not reduce errors are omitted, as are strata with too few labels.
    `good_rejected` and `bad_rejected` count the labelled documents above the cutoff.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "The false rejection rate must lie in (0, 1), the confidence in (0.5, 1)"
        )
    with workspace(counts_df.sparkSession) as materialize:
        levels = materialize(_count_labels_by_level(counts_df, labels, stratum))
        strata = (
            levels.filter(F.col("place") == 0)
            .groupBy("stratum")
            .agg(F.sum("good").alias("n"))
        )
        alpha = (1 - confidence) / max(strata.count(), 1)
        budget = binomial_critical_value(F.col("n"), max_false_rejection, alpha)
        budgets = strata.select("stratum", budget.alias("depth"))
        return materialize_table(
            _select_best_cutoffs(lookup(levels, budgets, "stratum", nulls_match=True))
        )


def _count_labels_by_level(
    counts_df: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count the `good` and `bad` labelled documents per stratum, rule and signal `level`."""
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
    )
    passed_df = counts_df.filter(~F.col("base_failed")).select(
        "doc_id",
        F.col(stratum).alias("stratum"),
        *(_signal_level(rule).alias(rule) for rule in RULES),
    )
    signals = [
        {"rule": F.lit(rule), "place": F.lit(rule_index), "level": F.col(rule)}
        for rule_index, rule in enumerate(RULES)
    ]
    is_good = F.col("quality") == 1
    return (
        lookup(passed_df, consistent_labels, "doc_id", "inner")
        .distinct()
        .select("stratum", "quality", explode_records(signals))
        .groupBy("stratum", "rule", "place", "level")
        .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    )


def binomial_critical_value(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest m with P(Binomial(`n`, `rate`) < m) <= `alpha`, for `alpha` below 0.5.

    The CDF is summed term by term. Terms are kept in log space because the first ones underflow.
    """
    log_odds = math.log(rate) - math.log1p(-rate)

    def make_state(log_term: Column, tail: Column, critical_value: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            tail.alias("tail"),
            critical_value.alias("depth"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc.tail + F.exp(acc.log_term)
        next_term = acc.log_term + F.log((n - k) / (k + 1)) + log_odds
        return make_state(next_term, tail, acc.depth + (tail <= alpha).cast("long"))

    initial_state = make_state(n * math.log1p(-rate), F.lit(0.0), F.lit(0).cast("long"))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(n * rate)), initial_state, add_term
    ).depth


def _select_best_cutoffs(levels: DataFrame) -> DataFrame:
    by_level_desc = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    higher_levels = by_level_desc.rowsBetween(Window.unboundedPreceding, -1)
    candidates = levels.withColumns(
        {
            "cutoff": integer_divide(
                F.col("level") + F.lag("level").over(by_level_desc) - 1, 2
            ),
            "good_rejected": F.sum("good").over(higher_levels),
            "bad_rejected": F.sum("bad").over(higher_levels),
        }
    )
    rule_budget = integer_divide(
        F.col("depth") + len(RULES) - 1 - F.col("place"), len(RULES)
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    return (
        candidates.filter((F.col("good_rejected") < rule_budget) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(
            F.max(F.struct(gain, "cutoff", "good_rejected", "bad_rejected")).alias(
                "best"
            )
        )
        .select(
            "stratum", "rule", "best.cutoff", "best.good_rejected", "best.bad_rejected"
        )
    )


def with_verdicts(
    counts_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `failed_rules`, the rules whose signal exceeds their cutoff, and the `kept` flag.

    A row is kept if it passes both these and the base rules. A signal equal to its cutoff passes,
    as does one without a cutoff. Each row is evaluated independently, regardless of its id.
    """
    cutoff_aggs = [
        F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule)
        for rule in RULES
    ]

    def derive_columns(rule_cutoffs: Column) -> dict[str, Column]:
        failed = F.array_compact(
            F.array(*(F.when(_signal_level(r) > rule_cutoffs[r], r) for r in RULES))
        )
        return {
            "failed_rules": failed,
            "kept": ~F.col("base_failed") & (F.size(failed) == 0),
        }

    stratum_cutoffs = materialize_table(cutoffs.groupBy("stratum").agg(*cutoff_aggs))
    return with_lookup_columns(
        counts_df, stratum_cutoffs, {"stratum": F.col(stratum)}, derive_columns
    )
