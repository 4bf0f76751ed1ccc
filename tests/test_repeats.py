"""Dropping repeated rows: which rows stay, and how little of them is moved."""

from __future__ import annotations

from collections import Counter

import pytest

from farebox.operators import clean
from farebox.plans import flows, metrics, stages

ROWS = [("a", None, "x"), (None, "a", "x"), ("a", "", "x"), ("", "a", "x"), ("a", None, "x"), (None, None, None), (None, None, None), ("ab", "c", "x"), ("a", "bc", "x")]


@pytest.mark.parametrize("most", [clean.REPEATED_MAX_ROWS, 0])
def test_rows_equal_on_every_column_stay_once(spark, monkeypatch, most):
    monkeypatch.setattr(clean, "REPEATED_MAX_ROWS", most)
    df = spark.createDataFrame(ROWS, "p string, q string, r string")
    for distinct in (clean.drop_duplicate_rows, clean.distinct_whole_rows):
        assert Counter(tuple(r) for r in distinct(df).collect()) == Counter(set(ROWS))


def test_repeat_check_moves_only_used_columns(spark, sf0001):
    plan = metrics.operating_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("etd_bus_no" in line for line in moved)


@pytest.mark.parametrize(
    "job",
    [flows.od_counts_by_route, flows.od_distance_spread, flows.od_passengers, metrics.fare_shortfalls, metrics.waybill_collections, stages.route_load_profile],
    ids=lambda job: job.__name__,
)
def test_jobs_on_few_columns_move_no_whole_rows(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_row0" in plan and "Exchange hashpartitioning(etd_final_depot_name" not in plan
