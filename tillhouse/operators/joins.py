"""Join operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.sifting import (
    hash_keys,
    bloom_word_and_mask,
    split_by_bloom_filter,
)
from tillhouse.session import get_shuffle_partitions

# Target number of left-side rows per key in each tile (salt bucket) of `tiled_join`.
_TILE_ROWS = 256


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `rows` to `table` in a way that lets Spark split the skewed keys of `rows`.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join
    read directly from a shuffle. A table that was just grouped or deduplicated by the join key
    does not: its partitioning is reused, and a skewed key stays in one task. A null-safe
    comparison hashes differently from a grouping, which forces separate shuffles for the join.
    Spark still broadcasts the table automatically if it turns out to be small.

    If both sides have one row per key, prefer a plain join: it saves a shuffle.
    Null keys match nothing unless `nulls_match` is set.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    if not nulls_match:
        for key in join_keys:
            table = table.filter(F.col(key).isNotNull())
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def sparse_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Perform a left `lookup` where few `rows` match, shuffling only the candidate matches.

    Spark detects that a computed table is small only after it has shuffled `rows` as well.
    """
    # Using the same null filter as `lookup` lets Spark compute the table only once.
    unmatched, candidates = split_by_bloom_filter(
        rows, {key: hash_keys(table.filter(F.col(key).isNotNull()), key)}
    )
    return union_by_name([lookup(candidates, table, key), unmatched])


def semi_join(
    rows: DataFrame,
    other_df: DataFrame,
    on: str | Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the `rows` whose join key exists in `other_df`, which may contain duplicate keys."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return lookup(
        rows,
        other_df.select(*join_keys).distinct(),
        join_keys,
        "semi",
        nulls_match=nulls_match,
    )


def bloom_semi_join(
    rows: DataFrame,
    batch: DataFrame,
    on: str | Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a `semi_join` of a large table against a `batch` that matches a small part of it.

    The table is prefiltered with a broadcast Bloom filter of the batch's keys, so shuffle size
    scales with the batch even when there are too many keys to broadcast directly.
    """
    word_index, bit_mask = bloom_word_and_mask(
        F.xxhash64(*([on] if isinstance(on, str) else on))
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    candidates = rows.join(F.broadcast(bloom_filter), might_contain, "semi")
    return semi_join(candidates, batch, on, nulls_match=nulls_match)


def with_key_count(
    rows: DataFrame, on: Sequence[str], count_column: str, at_least: int = 1
) -> DataFrame:
    """Add each key's row count as `count_column`, dropping keys with fewer than `at_least` rows."""
    counts = rows.groupBy(*on).agg(F.count("*").alias(count_column))
    return lookup(rows, counts.filter(F.col(count_column) >= at_least), on, "inner")


def flag_matched_keys(
    rows: DataFrame, parent_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` indicating whether the row's key exists in `parent_df`."""
    parent_keys = parent_df.select(key).distinct().withColumn(flag_column, F.lit(True))
    return lookup(rows, parent_keys, key).fillna(False, flag_column)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Perform a salted inner join for keys that may produce far more rows than they read.

    AQE sizes a partition by its input, so it would leave a high-fan-out key in one task. On both
    sides, `size_column` must hold the key's right-side row count. A large key's left rows are
    hashed into tiles (salt buckets), and its right rows are replicated to each non-empty tile.
    """
    num_tiles = F.ceil(F.col(size_column) / _TILE_ROWS)
    is_large = F.col(size_column) > _TILE_ROWS
    salted_left = left.withColumn("_tile", F.pmod(F.xxhash64(*left.columns), num_tiles))
    non_empty_tiles = salted_left.filter(is_large).select(key, "_tile").distinct()
    single_tile_right = right.filter(~is_large).withColumn("_tile", F.lit(0))
    replicated_right = union_by_name(
        [single_tile_right, right.filter(is_large).join(non_empty_tiles, key)]
    ).drop(size_column)
    # The explicit repartition and merge hint stop Spark coalescing or broadcasting the small tiles.
    repartitioned_left = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), key, "_tile"
    )
    return repartitioned_left.join(replicated_right.hint("merge"), [key, "_tile"]).drop(
        "_tile"
    )
