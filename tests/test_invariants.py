"""Laws every result obeys, whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from farebox.operators import flows, metrics, series
from farebox.operators.clean import clean_tickets
from farebox.plans.common import clean_from
from farebox.sources.tables import read_raw_tickets


def test_load_factor_identity(spark, sf001):
    for r in metrics.metrics_by_route(clean_from(spark, sf001)).collect():
        if r["total_kms"] > 0:
            assert r["load_factor"] == pytest.approx(r["earning_per_km"] / (1.5 * 40))
        else:
            assert r["load_factor"] == 0.0 and r["earning_per_km"] == 0.0


def test_matrix_laws(spark, sf001):
    clean = clean_from(spark, sf001)
    dense = flows.od_normalized(flows.od_counts(clean))
    r = dense.agg(F.sum("tickets"), F.min("scaled"), F.max("scaled"), F.count(F.lit(1))).first()
    assert r[0] == clean.filter("etd_ticket_no IS NOT NULL").count()
    assert r[1] == 0.0 and r[2] == 1.0
    n_o = clean.select("etd_from_stage_name").distinct().count()
    n_d = clean.select("etd_to_stage_name").distinct().count()
    assert r[3] == n_o * n_d


def test_gap_fill_keeps_totals(spark, sf001):
    clean = clean_from(spark, sf001)
    daily = series.daily_route_totals(clean).groupBy("route_name").agg(F.sum("passengers").alias("p"))
    filled = series.filled_daily_series(clean).groupBy("route_name").agg(F.sum("passengers").alias("p"))
    assert rows_of([r.asDict() for r in daily.collect()], ["route_name", "p"]) == rows_of(
        [r.asDict() for r in filled.collect()], ["route_name", "p"]
    )


def test_repartitioning_changes_nothing(spark, sf0001):
    raw = read_raw_tickets(spark, sf0001)
    a = flows.od_counts(clean_tickets(raw))
    b = flows.od_counts(clean_tickets(raw.repartition(13, "etd_route_name")))
    cols = ["from_stage", "to_stage", "tickets"]
    assert rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.collect()], cols)
    m1 = metrics.operating_totals(clean_tickets(raw)).first()
    m2 = metrics.operating_totals(clean_tickets(raw.repartition(5))).first()
    assert m1 == m2
