"""Queries that apply each operator to a full corpus table, returning one row per input row.

The corpus directory holds `documents.parquet` (doc_id, text, lang, source, n_chars),
`labels.parquet` (doc_id, quality, toxic) for a subset of those documents, and `pages.parquet`
(page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality_rules, url_filter
from tillhouse.llm.boilerplate import strip_boilerplate
from tillhouse.llm.fingerprints import Sketcher
from tillhouse.llm.importance import resample_by_quality
from tillhouse.llm.jaccard import with_component_ids
from tillhouse.llm.licences import with_licences
from tillhouse.llm.mixing import plan_mix, assign_weights_round_robin
from tillhouse.llm.notices import LICENCE_NAME_NOTICES
from tillhouse.llm.repeats import remove_repeated_substrings
from tillhouse.llm.storage import materialize_table
from tillhouse.llm.tokens import Tokenizer
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_sketches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    sketches = Sketcher().with_fingerprints(read_table(spark, corpus_dir, "documents"))
    return sketches.select("doc_id", "sketch", "n_shingles")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    pages = read_table(spark, corpus_dir, "pages")
    verdicts = url_filter.with_verdicts(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the boilerplate lines that recur across its source."""
    stripped_df = strip_boilerplate(read_table(spark, corpus_dir, "documents"))
    return stripped_df.select("doc_id", "source", "n_lines", "n_dropped", "text")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and checksum."""
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mix_usage(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled per document by a mix with round-robin source weights 1, 2 and 3."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    usage = plan_mix(docs, assign_weights_round_robin(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_sample(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's similarity to those labelled clean, its toxicity and `kept` flag."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    scored_df = resample_by_quality(docs, labels)
    return scored_df.select("doc_id", "log_weight", "sample_rank", "kept", "toxicity")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality counts and its verdict under rules calibrated per language."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "lang", "text")
    counts_df = materialize_table(quality_rules.with_quality_counts(docs).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        counts_df, read_table(spark, corpus_dir, "labels")
    )
    return quality_rules.with_verdicts(counts_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def encoded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    encoded_df = Tokenizer(spark).with_tokens(
        read_table(spark, corpus_dir, "documents")
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trips")


def licence_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences each document declares. The base columns cover those named explicitly."""
    scanned_df = with_licences(read_table(spark, corpus_dir, "documents"))
    name_matches = F.filter(
        "matches", lambda match: match.notice < len(LICENCE_NAME_NOTICES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).alias("first_word"),
        F.array_max(name_matches.start).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    clustered_df = with_component_ids(docs, shingle_words=3, threshold=0.9)
    return clustered_df.select("doc_id", "n_shingles", "component_id")
