"""The dashboard as one batch job: choices, metrics, the matrix block and a forecast.

The raw export is scanned and cleaned once; the clean rows are computed
into the shared checkpoint folder and every section reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.forecast import forecast_series
from farebox.operators import flows
from farebox.operators import metrics
from farebox.operators import series
from farebox.plans.common import materialize, report_clean


def transit_report(
    clean: DataFrame,
    route: str | None = None,
    start_row: int = 0,
    end_row: int = 20,
    start_col: int = 0,
    end_col: int = 20,
    steps: int = 30,
) -> dict[str, DataFrame]:
    """The report's sections from a (materialised) clean ticket table.

    ``route`` is a route name matched exactly; without one, the smallest
    route name is used. The forecast section is empty and its status
    'no_data' when the route has no daily series.
    """
    choices = clean.select(F.col("etd_route_name").alias("route_name")).filter(
        F.col("route_name").isNotNull()
    ).distinct()
    if route is None:
        route = choices.agg(F.min("route_name")).first()[0]
    counts = materialize(flows.od_counts(clean))
    block = flows.od_slice(counts, start_row, end_row, start_col, end_col)
    route_series = series.select_route(series.daily_route_totals(clean), [route] if route is not None else [])
    forecast = forecast_series(route_series, steps)
    status = series.route_data_status(
        route_series, clean.sparkSession.createDataFrame([(route,)], "route_name string")
    )
    return {
        "route_choices": choices,
        "metrics": metrics.operating_metrics(clean),
        "od_block": block.select("row_pos", "col_pos", "from_stage", "to_stage", "tickets", "scaled"),
        "forecast": forecast,
        "forecast_status": status,
    }


def flatten_report(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections as one long table ``(section, item, value)`` of text."""
    parts = [
        sections["route_choices"].select(F.lit("route_choice").alias("section"), F.col("route_name").alias("item"),
                                         F.lit(None).cast("string").alias("value")),
        sections["metrics"].select(
            F.lit("metric").alias("section"),
            F.explode(F.map_from_arrays(
                F.array(*[F.lit(c) for c in ("load_factor", "passenger_kilometers", "capacity_kilometers", "earning_per_km")]),
                F.array(*[F.col(c).cast("string") for c in ("load_factor", "passenger_kilometers", "capacity_kilometers", "earning_per_km")]),
            )).alias("item", "value"),
        ),
        sections["od_block"].select(
            F.lit("od_block").alias("section"),
            F.concat_ws("|", "row_pos", "col_pos", "from_stage", "to_stage", "tickets").alias("item"),
            F.col("scaled").cast("string").alias("value"),
        ),
        sections["forecast"].select(
            F.lit("forecast").alias("section"),
            F.concat_ws("|", "route_name", "step", "forecast_date").alias("item"),
            F.col("forecast").cast("string").alias("value"),
        ),
        sections["forecast_status"].select(
            F.lit("forecast_status").alias("section"), F.col("route_name").alias("item"),
            F.concat_ws("|", "status", "n_days").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transit_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole report for the default route and block, flattened to one table."""
    clean = report_clean(spark, tables_dir)
    return flatten_report(transit_report(clean))
