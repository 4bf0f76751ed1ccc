"""The eleven-row example: every cleaning rule, the metrics, the matrix and the series.

The rows are made up for the test; each one exercises one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.operators import flows, metrics, series
from farebox.operators.clean import clean_tickets

COLUMNS = [
    "etd_ticket_no", "etd_ticket_date", "etd_route_name", "etd_from_stage_name", "etd_to_stage_name",
    "etd_adult", "etd_child", "etd_amount", "etd_kms",
]
ROWS = [
    ("1", "2023-06-01", "R1", "ALPHA", "BETA", "2", "1", "30", "10"),
    ("1", "2023-06-01", "R1", "ALPHA", "BETA", "2", "1", "30", "10"),  # exact repeat: dropped
    ("1", "2023-06-01", "R1", " alpha ", "BETA", "2", "1", "30", "10"),  # equal only after trim: kept
    ("2", "2023-06-04", "R1", "ALPHA", "GAMMA", "1", None, "15", "5"),  # NULL children
    ("3", "2023-06-02", "R2", "BETA", "ALPHA", "1", "0", "0", "0"),  # zero amount and km: kept
    ("X", "2023-06-02", "R2", "DELTA", "BETA", "3", "0", "45", "15"),  # junk ticket number: kept
    (None, "2023-06-02", "R2", "BETA", "ALPHA", "1", "0", "10", "5"),  # missing ticket number
    ("5", "2023-06-02", "R2", "BETA", None, "1", "0", "10", "5"),  # missing destination
    ("6", "2023-06-02", "R2", "BETA", "ALPHA", "1", "0", "-10", "5"),  # negative amount
    ("7", "2023-06-02", "R2", "BETA", "ALPHA", "1", "0", "10", "abc"),  # junk km
    ("8", None, "R2", "BETA", "GAMMA", "1", "1", "30", "10"),  # NULL date
]


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    return clean_tickets(raw).cache()


def test_row_counts(clean):
    assert clean.count() == 6
    assert clean.filter("etd_ticket_no IS NOT NULL").count() == 5


def test_metrics(clean):
    r = metrics.operating_totals(clean).first()
    assert r["total_amount"] == Decimal("150")
    assert r["total_kms"] == Decimal("50")
    assert r["passenger_kilometers"] == pytest.approx(100)
    assert r["capacity_kilometers"] == pytest.approx(2000)
    assert r["earning_per_km"] == pytest.approx(3.0)
    assert r["load_factor"] == pytest.approx(0.05)


def test_empty_and_zero_distance(spark, clean):
    empty = metrics.operating_totals(clean.limit(0)).first()
    assert (empty["total_amount"], empty["earning_per_km"], empty["load_factor"]) == (0, 0.0, 0.0)
    zero = metrics.operating_totals(clean.filter("etd_kms = 0")).first()
    assert zero["earning_per_km"] == 0.0 and zero["load_factor"] == 0.0


def test_dense_matrix(clean):
    counts = flows.od_counts(clean)
    cells = {(r["from_stage"], r["to_stage"]): (r["tickets"], r["scaled"]) for r in flows.od_normalized(counts).collect()}
    assert cells == {
        ("ALPHA", "ALPHA"): (0, 0.0), ("ALPHA", "BETA"): (2, 1.0), ("ALPHA", "GAMMA"): (1, 0.5),
        ("BETA", "ALPHA"): (1, 0.5), ("BETA", "BETA"): (0, 0.0), ("BETA", "GAMMA"): (1, 0.5),
        ("DELTA", "ALPHA"): (0, 0.0), ("DELTA", "BETA"): (0, 0.0), ("DELTA", "GAMMA"): (0, 0.0),
    }


def test_daily_series(clean):
    filled = series.filled_daily_series(clean).orderBy("route_name", "ticket_date").collect()
    got = [(r["route_name"], r["ticket_date"], r["passengers"], r["observed"]) for r in filled]
    d = dt.date
    assert got == [
        ("R1", d(2023, 6, 1), 6, True), ("R1", d(2023, 6, 2), 0, False), ("R1", d(2023, 6, 3), 0, False),
        ("R1", d(2023, 6, 4), 1, True), ("R2", d(2023, 6, 2), 4, True),
    ]


def test_per_ticket_total_propagates_null(clean):
    got = sorted(
        (r["etd_ticket_no"] or -1, r["total_passengers"])
        for r in metrics.with_total_passengers(clean).collect()
    )
    assert (2, None) in got


def test_repeats_expand_in_chunks(spark, monkeypatch):
    from farebox.operators import clean as clean_ops

    monkeypatch.setattr(clean_ops, "COPY_CHUNK", 3)
    # Made-up rows: one repeated ten times, one twice, one once, one incomplete.
    rows = [("1", "5", "1", "A", "B")] * 10 + [("2", "5", "1", "A", "B")] * 2 + [("3", "5", "1", "A", "B")]
    rows += [(None, "5", "1", "A", "B")]
    cols = ["etd_ticket_no", "etd_amount", "etd_kms", "etd_from_stage_name", "etd_to_stage_name"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {
        (r["etd_ticket_no"], r["reject_reason"]): r["count"]
        for r in clean_ops.rejected_tickets(df).groupBy("etd_ticket_no", "reject_reason").count().collect()
    }
    assert got == {("1", "duplicate"): 9, ("2", "duplicate"): 1, (None, "incomplete"): 1}


def test_long_spans_fill_in_chunks(spark, monkeypatch):
    from farebox.operators import series as series_ops

    monkeypatch.setattr(series_ops, "DAY_CHUNK", 7)
    daily = spark.createDataFrame(
        [("R", dt.date(2023, 6, 1), 5), ("R", dt.date(2023, 7, 15), 2), ("S", dt.date(2023, 6, 3), 1)],
        "route_name string, ticket_date date, passengers long",
    )
    filled = series_ops.fill_daily_gaps(daily).collect()
    r = sorted(x["ticket_date"] for x in filled if x["route_name"] == "R")
    assert len(r) == 45 and r[0] == dt.date(2023, 6, 1) and r[-1] == dt.date(2023, 7, 15)
    assert len(set(r)) == 45
    assert sum(x["passengers"] for x in filled) == 8 and sum(x["observed"] for x in filled) == 3
