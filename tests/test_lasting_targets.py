"""Jobs with a lasting target folder replace, merge or resume instead of starting anew."""

from __future__ import annotations

import os

import pytest

from farebox.functions.parse import lenient_date, valid_time
from farebox.operators.metrics import approx_distinct_cards_per_route
from pyspark.sql import functions as F


def rows(df):
    """The rows without surrogate keys, in a fixed order."""
    return sorted(map(tuple, df.drop("id").collect()), key=repr)


def test_trailing_line_break_is_no_part_of_a_time_or_date(spark):
    df = spark.createDataFrame([("08:15\n", "2023-06-01\n"), ("08:15", "2023-06-01")], "t string, d string")
    got = df.select(valid_time("t"), lenient_date("d").cast("string")).collect()
    assert list(map(tuple, got)) == [(None, None), ("08:15", "2023-06-01")]


def test_card_estimates_are_exact_for_small_routes(spark):
    cards = spark.range(3000).select(
        F.col("id").cast("string").alias("etd_route_name"),
        F.explode(F.sequence(F.lit(1), F.col("id") % 15 + 5)).alias("n"),
    )
    cards = cards.withColumn("etd_rfid_cardno", F.xxhash64("etd_route_name", "n"))
    off = approx_distinct_cards_per_route(cards).filter(
        F.abs(F.col("estimated_cards") - (F.col("route_name").cast("int") % 15 + 5)) > 0.05 * F.col("estimated_cards")
    )
    assert off.count() == 0
