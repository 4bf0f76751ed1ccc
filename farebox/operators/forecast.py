"""Route passenger forecasts from clean tickets, end to end, and the chart's data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import arima
from farebox.operators.series import daily_route_totals, select_route

HORIZON = 30


def forecast_dates(series: DataFrame, key: str = "route_name", date: str = "ticket_date", steps: int = HORIZON) -> DataFrame:
    """Consecutive days after each series' last observation: ``(key, step, forecast_date)``."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    last = series.groupBy(key).agg(F.max(date).alias("_last"))
    return last.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps)))).select(
        key, F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias("forecast_date")
    )


def forecast_series(daily: DataFrame, steps: int = HORIZON) -> DataFrame:
    """Fits every route of a daily ticket series, gaps filled or not, and forecasts ``steps`` days with status."""
    models = arima.fit_arima(daily, "route_name", "ticket_date", "passengers")
    return arima.forecast_arima(models, "route_name", steps)


def forecast_passengers(clean: DataFrame, routes=None, steps: int = HORIZON) -> DataFrame:
    """Daily passenger forecasts for the given routes (all routes by default) from clean tickets.

    Route names match exactly. The routes are selected before the series
    are built, so only their tickets are aggregated and fitted.
    """
    if routes is not None:
        clean = select_route(clean, [routes] if isinstance(routes, str) else list(routes), "etd_route_name")
    return forecast_series(daily_route_totals(clean), steps)


def history_with_forecast(filled: DataFrame, forecasts: DataFrame, start=None, end=None) -> DataFrame:
    """The forecast chart's data: ``(route_name, day, kind, value)``, history then forecast.

    Optional ``start`` and ``end`` dates bound the days shown.
    """
    history = filled.select(
        "route_name", F.col("ticket_date").alias("day"), F.lit("history").alias("kind"),
        F.col("passengers").cast("double").alias("value"),
    )
    future = forecasts.select(
        "route_name", F.col("forecast_date").alias("day"), F.lit("forecast").alias("kind"),
        F.col("forecast").alias("value"),
    )
    out = history.unionByName(future)
    if start is not None:
        out = out.filter(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("day") <= F.lit(end).cast("date"))
    return out


# Two-sided standard normal quantiles for 80% and 95% intervals.
Z80 = 1.2815515655446004
Z95 = 1.959963984540054


def forecast_intervals(models: DataFrame, key: str = "route_name", steps: int = HORIZON) -> DataFrame:
    """Forecasts with 80% and 95% prediction intervals from each route's fitted model.

    The h-step error variance of ARIMA(1,1,1) is ``sigma2 * sum_{j<h} psi_j^2``
    with psi weights ``psi_j = a - c * phi^j``, ``c = (phi + theta) / (1 - phi)``
    and ``a = 1 + c``; the sum has the closed form used here, so every row
    is a column expression. This is the large-sample variance (it leaves
    out the finite-sample factor of the first innovation, which tends to 1).
    Routes without a fit (too short or constant) get NULL bounds.
    """
    base = arima.forecast_arima(models, key, steps, keep=("phi", "theta", "sigma2"))
    phi, theta, h = F.col("phi"), F.col("theta"), F.col("step").cast("double")
    c = (phi + theta) / (F.lit(1.0) - phi)
    a = F.lit(1.0) + c
    total = (
        h * a * a
        - F.lit(2.0) * a * c * (F.lit(1.0) - F.pow(phi, h)) / (F.lit(1.0) - phi)
        + c * c * (F.lit(1.0) - F.pow(phi, F.lit(2.0) * h)) / (F.lit(1.0) - phi * phi)
    )
    sd = F.sqrt(F.col("sigma2") * total)
    return base.select(
        key, "step", "forecast_date", "forecast",
        (F.col("forecast") - F.lit(Z80) * sd).alias("lower_80"),
        (F.col("forecast") + F.lit(Z80) * sd).alias("upper_80"),
        (F.col("forecast") - F.lit(Z95) * sd).alias("lower_95"),
        (F.col("forecast") + F.lit(Z95) * sd).alias("upper_95"),
        "status",
    )
