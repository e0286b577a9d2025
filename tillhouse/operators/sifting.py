"""Bloom filtering that isolates the few rows that need a shuffle, so the rest can skip it.

Keys are represented by their 64-bit hash, in the `code` column. Hashes only select candidate
rows for an exact check, so collisions add a little work but never change a result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
# The false positive rate is about 10% at 25 million keys.
_FILTER_WORDS = 1 << 21


def hash_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hash of each row's key as `code`."""
    return df.select(F.xxhash64(key).alias("code"))


def find_duplicate_hashes(df: DataFrame, key: str, threshold: int = 1) -> DataFrame:
    """Return the hashes (`code`) with more than `threshold` rows, covering every key that frequent."""
    return (
        hash_keys(df, key)
        .groupBy("code")
        .count()
        .filter(F.col("count") > threshold)
        .select("code")
    )


def bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for `key_hash`."""
    # Avoid `pmod`: it is nullable, and the null check that Spark adds prevents shuffle reuse.
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    mask = F.lit(0)
    for shift in (32, 40, 48):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return word_index, mask


def split_by_bloom_filter(
    df: DataFrame, hashes_by_column: Mapping[str, DataFrame], also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and candidate matches, without shuffling it.

    `hashes_by_column` maps each column to the key hashes to match in it. Rows that satisfy `also`
    are always candidates. Both inputs must be deterministic, as they are read more than once.
    """
    flagged = df.withColumn(
        "_doubtful", F.lit(False) if also is None else also.eqNullSafe(True)
    )
    word_index, mask = bloom_word_and_mask(F.col("_code"))
    for key, hashes in hashes_by_column.items():
        bloom_filter = (
            hashes.toDF("_code")
            .groupBy(word_index.alias("_word"))
            .agg(F.bit_or(mask).alias("_bits"))
        )
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        flagged = (
            flagged.withColumn("_code", F.xxhash64(key))
            .join(F.broadcast(bloom_filter), F.col("_word") == word_index, "left")
            .select(
                *df.columns, (F.col("_doubtful") | might_contain).alias("_doubtful")
            )
        )
    is_candidate = F.col("_doubtful")
    return tuple(
        flagged.filter(condition).drop("_doubtful")
        for condition in (~is_candidate, is_candidate)
    )
