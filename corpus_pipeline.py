"""Turn raw documents into token ids: filter, clean, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns and keeps `n_chars` up to date.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cli import main
from tillhouse.llm.boilerplate import strip_boilerplate
from tillhouse.llm.importance import resample_by_quality
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import plan_mix, assign_weights_round_robin
from tillhouse.llm.queries import read_table
from tillhouse.llm.rows import pack_passthrough_columns, unpack_passthrough_columns
from tillhouse.llm.storage import materialize_table
from tillhouse.llm.tokens import Tokenizer

# Columns the stages read or modify. The rest are packed so they cannot clash with operator columns.
_REQUIRED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def _restore_document_schema(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    updated_df = result_df.withColumn("n_chars", F.length("text").cast("long"))
    return unpack_passthrough_columns(updated_df, docs, _REQUIRED_COLUMNS)


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by their similarity to those labelled clean."""
    scored_df = resample_by_quality(
        pack_passthrough_columns(docs, _REQUIRED_COLUMNS),
        read_table(spark, sf_dir, "labels"),
    )
    return _restore_document_schema(scored_df.filter("kept"), docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat frequently within a source, without dropping any documents.

    A document made up entirely of such lines is left unchanged so the next stage can keep one copy.
    """
    return _restore_document_schema(
        strip_boilerplate(
            pack_passthrough_columns(docs, _REQUIRED_COLUMNS), may_empty=False
        ),
        docs,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2 and 3, returning one row per sampled copy."""
    mix = plan_mix(
        pack_passthrough_columns(docs, _REQUIRED_COLUMNS),
        assign_weights_round_robin(docs),
    )
    return _restore_document_schema(mix.documents(), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, validated by a round-trip decode."""
    return Tokenizer(spark).with_tokens(docs).drop("text")


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", remove_boilerplate),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def training_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the token ids of the filtered, deduplicated and mixed corpus."""
    return run(spark, corpus_dir)


if __name__ == "__main__":
    sys.exit(main(jobs={"training_tokens": training_tokens}))
