"""Rank each order's categories by revenue and determine its primary category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, to_cents
from tillhouse.models.staging import StagedTables

# Columns required by `summarise_order_contents`, plus the line id to distinguish similar lines.
CONTENT_COLUMNS = ("order_line_id", "order_id", "category", "quantity", "line_total")


def _aggregate_by_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id", "category").agg(
        F.sum(to_cents("line_total")).alias("cents"),
        F.sum("quantity").alias("items"),
        F.count("*").alias("lines"),
    )


def _category_sort_key() -> Column:
    """Sorts an order's categories: unknown revenue, then greater revenue, then name, null last."""
    return F.struct(-F.col("cents"), F.isnull("category"), "category")


def rank_categories(lines: DataFrame) -> DataFrame:
    """Rank each order's categories by revenue, with the primary category at rank 1."""
    rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy(_category_sort_key())
    )
    return _aggregate_by_category(lines).select(
        "order_id",
        "category",
        from_cents("cents").alias("category_revenue"),
        rank.alias("rn"),
    )


def summarise_order_contents(lines: DataFrame) -> DataFrame:
    """Roll up per-category aggregates into each order's totals and primary category."""
    return (
        _aggregate_by_category(lines.filter(F.col("order_id").isNotNull()))
        .groupBy("order_id")
        .agg(
            from_cents(F.sum("cents")).alias("order_total"),
            F.sum("items").alias("total_items"),
            F.sum("lines").alias("total_lines"),
            F.min(_category_sort_key())["category"].alias("primary_category"),
        )
    )


def order_category_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all categories of each order, ranked by revenue."""
    return rank_categories(StagedTables(spark, source_dir).lines)


def top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's primary category and that category's revenue."""
    ranking = order_category_ranking(spark, source_dir)
    return ranking.filter(F.col("order_id").isNotNull() & (F.col("rn") == 1))
