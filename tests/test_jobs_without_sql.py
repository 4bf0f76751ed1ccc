"""Jobs whose result plain SQL cannot state, checked against brute-force versions."""

from __future__ import annotations

import numpy as np
import pytest
from farebox.plans import flows, metrics, report, series
from farebox.plans.common import clean_from


@pytest.fixture(scope="module")
def clean_pdf(spark, sf001):
    return clean_from(spark, sf001).toPandas()


def test_approx_distinct_cards_within_five_percent(spark, sf001, clean_pdf):
    got = {r["route_name"]: r["estimated_cards"] for r in metrics.approx_distinct_cards_per_route(spark, sf001).collect()}
    exact = clean_pdf.dropna(subset=["etd_route_name"]).groupby("etd_route_name")["etd_rfid_cardno"].nunique()
    assert set(got) == set(exact.index)
    for route, n in exact.items():
        assert abs(got[route] - n) <= 0.05 * n


def test_approx_fare_quantiles_within_rank_error(spark, sf001, clean_pdf):
    rows = metrics.approx_fare_quantiles_per_route(spark, sf001).collect()
    have = clean_pdf.dropna(subset=["etd_route_name", "etd_amount"])
    for r in rows:
        amounts = np.sort(have.loc[have.etd_route_name == r["route_name"], "etd_amount"].astype(float).to_numpy())
        n = len(amounts)
        assert r["n"] == n
        for q, value in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
            lo = np.searchsorted(amounts, value, side="left") + 1
            hi = np.searchsorted(amounts, value, side="right")
            target = q * n
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_wide_matrix_equals_pandas_pivot(spark, sf001, clean_pdf):
    wide = flows.od_wide(spark, sf001).toPandas().set_index("from_stage")
    have = clean_pdf
    pivot = have.pivot_table(
        index="etd_from_stage_name", columns="etd_to_stage_name", values="etd_ticket_no", aggfunc="count", fill_value=0
    )
    pivot = pivot.sort_index().sort_index(axis=1)
    assert list(wide.index) == list(pivot.index)
    assert list(wide.columns) == list(pivot.columns)
    assert (wide.to_numpy() == pivot.to_numpy()).all()


def _route_series(spark, tables_dir):
    pdf = series.route_days_filled(spark, tables_dir).toPandas()
    return {r: g.sort_values("service_date") for r, g in pdf.groupby("route")}


def test_report_sections(spark, sf0001):
    clean = clean_from(spark, sf0001)
    sections = report.transit_report(clean)
    m = sections["metrics"].first()
    want = metrics.operating_metrics_report(spark, sf0001).first()
    assert m.asDict() == pytest.approx(want.asDict())
    assert sections["od_block"].count() == flows.od_heatmap_block(spark, sf0001).count()
    status = sections["forecast_status"].first()
    assert status["status"] in ("ok", "no_data")
    assert sections["forecast"].count() == (30 if status["status"] == "ok" else 0)
    flat = report.transit_report_job(spark, sf0001)
    assert set(r[0] for r in flat.select("section").distinct().collect()) >= {"metric", "od_block", "route_choice"}
    unknown = report.transit_report(clean, route="NO SUCH ROUTE")
    assert unknown["forecast_status"].first()["status"] == "no_data"
    assert unknown["forecast"].count() == 0
