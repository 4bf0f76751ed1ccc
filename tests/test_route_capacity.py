"""Capacity-kilometres per trip, from a worked example and against the SQL."""

from __future__ import annotations

from conftest import assert_same_rows, duck_for

from farebox.operators.metrics import route_capacity_km
from farebox.plans import metrics


def test_usual_length_of_each_trip(spark):
    rows = [(1, 1, 7, 25), (1, 1, 7, 25), (1, 1, 8, 12), (1, 1, None, None), (1, 2, 3, 10), (1, 2, 4, 12), (2, 1, None, -5), (None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "etd_waybill_no int, etd_trip_no int, etd_route_no int, etd_route_kms int")
    got = sorted(map(tuple, route_capacity_km(df).collect()))
    assert got == [(1, 1, 7, 25, 1000.0), (1, 2, 4, 12, 480.0), (2, 1, None, None, None)]


def test_matches_sql(spark, sf001):
    got = metrics.route_capacity_km(spark, sf001)
    assert dict(got.dtypes)["route_kms"] == "int"
    assert_same_rows(got, duck_for(sf001), metrics.ROUTE_CAPACITY_KM_SQL)
