"""Physical plans: no cartesian products, no row-at-a-time Python, filters and pruning in the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from farebox.operators.clean import type_kept_rows
from farebox.plans import flows, metrics, series
from farebox.sources.tables import read_raw_tickets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_required_columns_filtered_in_scan(spark, sf0001):
    plan = formatted(spark, metrics.operating_totals(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for c in ("etd_ticket_no", "etd_amount", "etd_kms", "etd_from_stage_name", "etd_to_stage_name"):
        assert f"IsNotNull({c})" in pushed


def test_stored_series_read_only_needed_columns(spark, sf0001):
    plan = formatted(spark, series.series_status(spark, sf0001))
    assert "ReadSchema: struct<route:string,service_date:date,passengers:bigint>" in plan


def test_route_filter_reaches_the_scan(spark, sf0001):
    from farebox.operators.series import select_route
    from farebox.sources.tables import read_table

    df = select_route(read_table(spark, sf0001, "route_days"), "R1", "route").select("service_date")
    plan = formatted(spark, df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(route,R1)" in pushed


def test_request_blocks_broadcast_their_small_sides(spark, sf0001):
    plan = formatted(spark, flows.od_block_per_request(spark, sf0001))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3


def test_typing_all_columns_is_compiled(spark, sf0001):
    """The JVM compiles no method above 8000 bytes; it would interpret it for every row."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = type_kept_rows(read_raw_tickets(spark, sf0001))._jdf.queryExecution().explainString(mode)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
