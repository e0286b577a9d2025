"""Identity resolution: find accounts that may belong to the same person.

These jobs avoid pairwise account comparisons. Accounts are joined only on keys that already imply
a match, so cost stays linear even for a skewed value, such as a city or placeholder email shared
by a third of all accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import match_key
from tillhouse.models.orders import deduplicate_customers
from tillhouse.models.staging import StagedTables
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup, tiled_join, semi_join
from tillhouse.session import scratch_table

_NAME_AND_CITY = ("first_name", "last_name", "city")


def find_duplicate_emails(customers: DataFrame) -> DataFrame:
    """Return accounts that share an email across all countries, flagging the oldest to keep."""
    with_email = customers.filter(F.col("email") != "")
    accounts = deduplicate_customers(with_email, "email", "country", "registered_at")
    sort_key = F.struct(F.col("registered_at").isNull(), "registered_at", "customer_id")
    duplicates = (
        accounts.groupBy("email")
        .agg(
            F.count("*").alias("accounts"),
            F.min(sort_key)["customer_id"].alias("kept_customer_id"),
        )
        .filter(F.col("accounts") > 1)
    )
    return (
        lookup(accounts, duplicates, "email", "inner")
        .drop("registered_at")
        .withColumn("is_kept", F.col("customer_id") == F.col("kept_customer_id"))
    )


def _normalize_match_columns(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {name: match_key(name) for name in ("email", *_NAME_AND_CITY)}
    )


def _build_edges_by_key(accounts: DataFrame, *keys: str) -> DataFrame:
    """Link each account to the lowest customer_id sharing its `keys`: n - 1 edges per group of n."""
    keyed = accounts.select("customer_id", *keys).dropna()
    min_id = F.min("customer_id")
    max_id = F.max("customer_id")
    groups = keyed.groupBy(*keys).agg(
        min_id.alias("first"), (min_id < max_id).alias("is_shared")
    )
    return lookup(keyed, groups.filter("is_shared"), keys, "inner").select(
        "customer_id", "first"
    )


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by email, or by name and city.

    Text is trimmed and lowercased for matching. The cluster id is its lowest customer_id.
    """
    accounts = _normalize_match_columns(customers)
    edges = union_by_name(
        [
            _build_edges_by_key(accounts, "email"),
            _build_edges_by_key(accounts, *_NAME_AND_CITY),
        ]
    )
    non_roots = connected_components(edges).toDF("customer_id", "cluster_id")
    sizes = non_roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = sizes.withColumn("customer_id", F.col("cluster_id"))
    clustered = union_by_name([lookup(non_roots, sizes, "cluster_id"), roots])
    return (
        deduplicate_customers(customers)
        .join(clustered, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
        .fillna(1, "cluster_size")
    )


def _find_names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return id pairs (`name_a`, `name_b`) at edit distance 1 within a country and city.

    Two names differ by a substitution if they match after removing the same position from both,
    and by an insertion if removing one character from the longer gives the shorter. Each name is
    therefore expanded into patterns with a wildcard substituted or inserted, used as join keys.
    """

    def build_patterns(skip_chars: int) -> DataFrame:
        position = F.explode(F.sequence(F.lit(0), F.length("name") - skip_chars)).alias(
            "position"
        )
        prefix = F.left("name", "position")
        suffix = F.substr("name", F.col("position") + 1 + skip_chars)
        return names.select("*", position).select(
            F.xxhash64("country", "city", prefix, suffix).alias("pattern"),
            "name_id",
            F.lit(skip_chars == 0).alias("is_shorter"),
        )

    substitutions = build_patterns(skip_chars=1)
    left = substitutions.select("pattern", F.col("name_id").alias("name_a"))
    right = union_by_name(
        [substitutions, build_patterns(skip_chars=0)]
    ).withColumnRenamed("name_id", "name_b")
    # Force a sort-merge join: Spark underestimates the exploded size and might broadcast it.
    candidates = (
        left.join(right.hint("merge"), "pattern")
        .filter(F.col("is_shorter") | (F.col("name_a") < F.col("name_b")))
        .select("name_a", "name_b")
        .distinct()
    )

    # Patterns are hashed to avoid shuffling long names, so verify candidates in case of collisions.
    for side in ("a", "b"):
        key = f"name_{side}"
        details = F.struct("country", "city", "name")
        candidates = candidates.join(
            names.select(F.col("name_id").alias(key), details.alias(side)), key
        )
    a, b = F.col("a"), F.col("b")
    same_location = (a["country"] == b["country"]) & (a["city"] == b["city"])
    return candidates.filter(
        same_location & (F.levenshtein(a["name"], b["name"], 1) == 1)
    ).drop("a", "b")


def find_similar_accounts(customers: DataFrame) -> DataFrame:
    """Return account pairs in the same country and city with full names within edit distance 1.

    Matching runs on distinct names; the matches are then expanded into account pairs.
    """
    name_keys = ["country", "city", "name"]
    normalized = _normalize_match_columns(customers).dropna(
        subset=["country", *_NAME_AND_CITY]
    )
    full_name = F.concat_ws(" ", "first_name", "last_name").alias("name")
    accounts = scratch_table(
        deduplicate_customers(normalized, "country", "city", full_name, "email")
    )
    name_counts = accounts.groupBy(*name_keys).agg(F.count("*").alias("holders"))
    names = scratch_table(
        name_counts.withColumn("name_id", F.monotonically_increasing_id())
    )
    exact_matches = names.filter(F.col("holders") > 1).selectExpr(
        "name_id AS name_a", "name_id AS name_b"
    )
    matches = scratch_table(
        union_by_name([exact_matches, _find_names_one_edit_apart(names)])
    )
    matched_ids = matches.select(
        F.explode(F.array("name_a", "name_b")).alias("name_id")
    )
    matched_names = semi_join(names, matched_ids, "name_id")
    matched_accounts = scratch_table(
        lookup(accounts, matched_names, name_keys, "inner")
    )

    def get_account_columns(side: str) -> list[Column]:
        details = F.struct("customer_id", "email")
        return [F.col("name_id").alias(f"name_{side}"), details.alias(side)]

    sizes = matched_accounts.selectExpr("name_id AS name_b", "holders").distinct()
    left = matched_accounts.select(*get_account_columns("a")).join(
        lookup(matches, sizes, "name_b", "inner"), "name_a"
    )
    pairs = tiled_join(
        left,
        matched_accounts.select(*get_account_columns("b"), "holders"),
        "name_b",
        "holders",
    )

    a, b = F.col("a"), F.col("b")
    names_differ = F.col("name_a") != F.col("name_b")
    return pairs.filter(names_differ | (a.customer_id < b.customer_id)).select(
        F.least(a.customer_id, b.customer_id).alias("customer_a"),
        F.greatest(a.customer_id, b.customer_id).alias("customer_b"),
        names_differ.cast("int").alias("distance"),
        F.coalesce(a.email == b.email, F.lit(False)).alias("same_email"),
    )


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts that violate email uniqueness and identify the one to keep."""
    return find_duplicate_emails(StagedTables(spark, source_dir).customers)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the accounts of people who registered more than once, so that they count as one."""
    return cluster_accounts(StagedTables(spark, source_dir).customers)


def near_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List account pairs in the same city with near-identical names, for manual review."""
    return find_similar_accounts(StagedTables(spark, source_dir).customers)
