"""The stored origin-destination pair table: drift against fresh counts and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.ranking import sorted_positions

PAIR = ["from_stage", "to_stage"]


def od_store_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Pairs only stored, only fresh, or both, with stored and fresh counts and the change.

    The store is first reduced to one row per exact pair (its count summed
    and its rows counted), then fully outer-joined with the fresh pairs.
    """
    grouped = stored.groupBy(*PAIR).agg(
        F.sum(F.col("passenger_count").cast("bigint")).alias("stored_count"),
        F.count(F.lit(1)).cast("int").alias("store_rows"),
    )
    both = grouped.join(fresh.select(*PAIR, F.col("passenger_count").alias("fresh_count")), PAIR, "full")
    zero = F.lit(0).cast("bigint")
    return both.select(
        *PAIR,
        "stored_count",
        F.coalesce("store_rows", F.lit(0)).alias("store_rows"),
        "fresh_count",
        (F.coalesce("fresh_count", zero) - F.coalesce("stored_count", zero)).alias("change"),
    )


def upsert_pairs(stored: DataFrame, fresh: DataFrame, max_id: int) -> DataFrame:
    """The store after an upsert of fresh counts.

    Stored rows of a fresh pair take its count and keep their id (a pair
    stored twice is updated in both rows); fresh pairs not stored are added
    once with ids after ``max_id``, numbered in pair order so that a rerun
    gives the same ids; other stored rows stay as they are.
    """
    counts = fresh.select(*PAIR, F.col("passenger_count").cast("bigint").alias("_fresh"))
    updated = stored.join(counts, PAIR, "left").select(
        "id", *PAIR, F.coalesce("_fresh", F.col("passenger_count").cast("bigint")).alias("passenger_count")
    )
    new_pairs = counts.join(stored.select(*PAIR).distinct(), PAIR, "left_anti")
    ranked = sorted_positions(new_pairs, [F.col(c) for c in PAIR], "_pos")
    added = ranked.select(
        (F.lit(max_id) + F.col("_pos") + 1).cast("bigint").alias("id"), *PAIR,
        F.col("_fresh").alias("passenger_count"),
    )
    return updated.unionByName(added)
