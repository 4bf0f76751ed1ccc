"""Forecasts of the whole origin-destination matrix.

Forecasting every pair alone fails, as most pairs have few passengers a day.
Origins and destinations are forecast instead, and the matrix is scaled until
it agrees with both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.parse import lenient_date
from farebox.operators import arima
from farebox.operators.flows import DESTINATION, ORIGIN
from farebox.operators.forecast import HORIZON
from farebox.operators.series import passengers_sum
from farebox.operators.sizing import broadcast_bounded
from farebox.sources.sinks import materialize

BALANCING_ROUNDS = 20


def pair_days(clean: DataFrame) -> DataFrame:
    """Passengers and tickets per pair of stages and service day."""
    return (
        clean.withColumn("day", lenient_date("etd_ticket_date"))
        .filter("day is not null")
        .groupBy(F.col(ORIGIN).alias("from_stage"), F.col(DESTINATION).alias("to_stage"), "day")
        .agg(passengers_sum().alias("passengers"), F.count(F.lit(1)).alias("tickets"))
    )


def busiest_month(days: DataFrame):
    """The first day of the month with most tickets, the later month on a tie; None without tickets."""
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("tickets").alias("n"))
    busiest = months.orderBy(F.desc("n"), F.desc("month")).first()
    return busiest["month"] if busiest else None


def stage_targets(days: DataFrame, stage: str, month, steps: int = HORIZON) -> DataFrame:
    """``target``: the passengers forecast for every value of ``stage`` over the next ``steps`` days, at least 0.

    ``days`` holds one month; days without tickets count as 0, up to both
    ends of the month.
    """
    first = F.trunc(F.lit(month).cast("date"), "month")
    edges = F.explode(F.array(first, F.last_day(first))).alias("day")
    quiet = days.select(stage).distinct().select(stage, edges, F.lit(0).cast("bigint").alias("passengers"))
    daily = days.select(stage, "day", "passengers").unionByName(quiet).groupBy(stage, "day").agg(F.sum("passengers").alias("passengers"))
    steps_ahead = arima.forecast_arima(arima.fit_arima(daily, stage, "day", "passengers"), stage, steps)
    return steps_ahead.groupBy(stage).agg(F.greatest(F.sum("forecast"), F.lit(0.0)).alias("target"))


def balance(pairs: DataFrame, origins: DataFrame, destinations: DataFrame, rounds: int = BALANCING_ROUNDS) -> DataFrame:
    """``pairs`` with ``forecast``: passengers scaled in turn to the ``target`` of their origin and of their destination.

    Only one factor for each stage changes from round to round, so the pairs
    are read where they lie and what moves is one sum for each stage. A stage
    whose pairs don't sum to more than 0 keeps its factor.
    """
    sides = {side: materialize(t.withColumn("factor", F.lit(1.0))) for side, t in (("from_stage", origins), ("to_stage", destinations))}
    sizes = {side: t.count() for side, t in sides.items()}

    def scaled(side: str) -> DataFrame:
        return broadcast_bounded(sides[side].select(side, F.col("factor").alias(f"_{side}")), sizes[side])

    for _ in range(rounds):
        for side, other in (("from_stage", "to_stage"), ("to_stage", "from_stage")):
            sums = pairs.join(scaled(other), other).groupBy(side).agg(F.sum(F.col("passengers") * F.col(f"_{other}")).alias("_sum"))
            factor = F.when(F.col("_sum") * F.col("factor") > 0, F.col("target") / F.col("_sum")).otherwise(F.col("factor"))
            sides[side] = materialize(sums.join(broadcast_bounded(sides[side], sizes[side]), side).select(side, "target", factor.alias("factor")))
    both = pairs.join(scaled("from_stage"), "from_stage").join(scaled("to_stage"), "to_stage")
    return both.select(*pairs.columns, (F.col("passengers") * F.col("_from_stage") * F.col("_to_stage")).alias("forecast"))


def od_growth_forecast(clean: DataFrame, month=None, steps: int = HORIZON) -> DataFrame:
    """Passengers per pair of stages in ``month`` and their ``forecast`` for the ``steps`` days after it.

    ``month`` is any day of it, by default of the month with most tickets.
    Destinations are scaled to the origins' total, so that both can be met.
    """
    days = materialize(pair_days(clean))
    month = month or busiest_month(days)
    days = days.filter(F.trunc("day", "month") == F.trunc(F.lit(month).cast("date"), "month"))
    pairs = materialize(days.groupBy("from_stage", "to_stage").agg(F.sum("passengers").alias("passengers")))
    origins, destinations = (materialize(stage_targets(days, side, month, steps)) for side in ("from_stage", "to_stage"))
    leaving, arriving = (t.agg(F.sum("target")).first()[0] or 0.0 for t in (origins, destinations))
    if arriving > 0:
        destinations = destinations.withColumn("target", F.col("target") * F.lit(leaving / arriving))
    return balance(pairs, origins, destinations)
