"""Results written out by hand for small tables, all made up for the test: NULL keys, ties, gaps and empty sums."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.parse import lenient_date
from farebox.operators import choices, flows, forecast, series

TICKETS = [
    ("1", "2023-06-01", "R1", "ALPHA", "BETA", 2, 1, 10.0),
    ("1", "2023-06-01", "R1", "ALPHA", "BETA", 2, 1, 12.0),
    ("2", "2023-06-04", "R1", "ALPHA", "GAMMA", 1, None, 5.0),
    ("3", "2023-06-02", "R2", "BETA", "ALPHA", 1, 0, 0.0),
    (None, "2023-06-02", "R2", "DELTA", "BETA", 3, 0, 15.0),
    ("8", None, "R2", "BETA", "GAMMA", None, None, 10.0),
]


def day(n: int) -> dt.date:
    return dt.date(2023, 6, n)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def clean(spark):
    table = spark.createDataFrame(
        TICKETS,
        "etd_ticket_no string, etd_ticket_date string, etd_route_name string, etd_from_stage_name string, "
        "etd_to_stage_name string, etd_adult int, etd_child int, etd_kms double",
    )
    return table.withColumn("etd_kms", F.col("etd_kms").cast("decimal(18,4)")).withColumn("etd_amount", F.lit(1).cast("decimal(18,4)"))


def test_stage_activity(clean):
    assert rows(flows.stage_activity(clean).select("stage", "boardings", "alightings", "boarding_passengers", "alighting_passengers")) == {
        ("ALPHA", 3, 1, 7, 1), ("BETA", 2, 3, 1, 9), ("GAMMA", 0, 2, 0, 1), ("DELTA", 1, 0, 3, 0),
    }


def test_pair_counts_by_date_and_route(clean):
    by_date = flows.od_counts_by(clean, lenient_date("etd_ticket_date"), "ticket_date")
    assert rows(by_date) == {
        (day(1), "ALPHA", "BETA", 2), (day(4), "ALPHA", "GAMMA", 1), (day(2), "BETA", "ALPHA", 1),
        (day(2), "DELTA", "BETA", 0), (None, "BETA", "GAMMA", 1),
    }
    assert rows(flows.od_counts_by(clean, F.col("etd_route_name"), "route_name")) == {
        ("R1", "ALPHA", "BETA", 2), ("R1", "ALPHA", "GAMMA", 1), ("R2", "BETA", "ALPHA", 1),
        ("R2", "DELTA", "BETA", 0), ("R2", "BETA", "GAMMA", 1),
    }


def test_distance_spread(clean):
    found = {(r["from_stage"], r["to_stage"]): (r["rows"], float(r["min_kms"]), float(r["max_kms"]), r["mean_kms"], float(r["spread"]))
             for r in flows.od_distance_spread(clean).collect()}
    assert found["ALPHA", "BETA"] == (2, 10.0, 12.0, 11.0, 2.0) and found["BETA", "ALPHA"] == (1, 0.0, 0.0, 0.0, 0.0)


def test_top_destinations_break_ties_by_name(spark):
    pairs = spark.createDataFrame([("A", "Y", 2), ("A", "X", 2), ("A", "Z", 1), ("B", "X", 5)], "from_stage string, to_stage string, passenger_count bigint")
    assert rows(flows.od_top_destinations_per_origin(pairs, 2)) == {("A", 1, "X", 2), ("A", 2, "Y", 2), ("B", 1, "X", 5)}
    assert [tuple(r) for r in flows.od_top_pairs(pairs, 3).orderBy("rank").collect()] == [(1, "B", "X", 5), (2, "A", "X", 2), (3, "A", "Y", 2)]


def test_wide_matrix_refuses_too_many_columns(clean, monkeypatch):
    counts = flows.od_counts(clean)
    pivoted = flows.od_wide(counts)
    monkeypatch.setattr(flows, "WIDE_MAX_COLUMNS", 2)
    wide = flows.od_wide(counts)
    assert len(wide.columns) > 3 and wide.columns == pivoted.columns
    assert wide.collect() == pivoted.collect()


def test_choices(clean):
    found = choices.distinct_choices(clean)
    assert rows(found) == {("ALPHA",), ("BETA",), ("DELTA",)}
    assert rows(choices.default_choice(found)) == {("ALPHA",)}


def test_daily_series_profiles_and_status(clean):
    filled = series.filled_daily_series(clean)
    assert rows(filled) == {
        ("R1", day(1), 6, True), ("R1", day(2), 0, False), ("R1", day(3), 0, False), ("R1", day(4), 1, True), ("R2", day(2), 4, True),
    }
    assert rows(series.rolling_week_passengers(filled)) == {
        ("R1", day(1), 6, 1), ("R1", day(2), 6, 2), ("R1", day(3), 6, 3), ("R1", day(4), 7, 4), ("R2", day(2), 4, 1),
    }
    # 1 June 2023 was a Thursday.
    assert rows(series.weekday_profile(filled)) == {("R1", 4, 1, 6.0), ("R1", 5, 1, 0.0), ("R1", 6, 1, 0.0), ("R1", 7, 1, 1.0), ("R2", 5, 1, 4.0)}
    assert rows(series.series_status(filled, "route_name", "ticket_date")) == {
        ("R1", day(1), day(4), 4, 2, 2, "too_short"), ("R2", day(2), day(2), 1, 1, 0, "too_short"),
    }


def test_hours_and_peaks(spark):
    table = spark.createDataFrame(
        [("R1", "08:15", 2, None), ("R1", "08:59", None, None), ("R1", "09:00", 1, 1), ("R1", "8:15", 5, 5),
         ("R1", "08:15\n", 5, 5), (None, "08:00", 1, 1), ("R2", "23:59", None, None)],
        "etd_route_name string, etd_ticket_time string, etd_adult int, etd_child int",
    )
    hourly = series.hourly_boarding_profile(table)
    assert rows(hourly) == {("R1", 8, 2, 2), ("R1", 9, 1, 2), ("R2", 23, 1, 0)}
    assert rows(series.peak_hour_per_route(hourly)) == {("R1", 8, 2, 2, 0.5), ("R2", 23, 0, 1, None)}


def test_dates(clean):
    assert rows(series.parse_ticket_date(clean).select("ticket_date").distinct()) == {(day(1),), (day(2),), (day(4),), (None,)}
    daily = series.daily_route_totals(clean)
    assert rows(forecast.forecast_dates(daily, steps=2)) == {("R1", 1, day(5)), ("R1", 2, day(6)), ("R2", 1, day(3)), ("R2", 2, day(4))}
