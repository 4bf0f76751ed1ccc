"""Daily passenger series per route and the profiles built on them.

Tickets are first summed per route and day, so every later step works on
route-days (a few hundred per route and year) rather than ticket rows. A
route that carries a third of all tickets is still just one series here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.parse import lenient_date, valid_time
from farebox.operators.sizing import broadcast_bounded
from farebox.sources.schema import TOTAL_TYPE


def parse_ticket_date(df: DataFrame, column: str = "etd_ticket_date", name: str = "ticket_date") -> DataFrame:
    """Adds the service date parsed from exact ``yyyy-MM-dd`` text; other text is NULL."""
    return df.withColumn(name, lenient_date(column))


def select_route(df: DataFrame, routes, column: str = "route_name") -> DataFrame:
    """Rows of the given route name(s), matched exactly (case and spaces count)."""
    if isinstance(routes, str):
        return df.filter(F.col(column) == F.lit(routes))
    return df.filter(F.col(column).isin(list(routes)))


def daily_route_totals(df: DataFrame) -> DataFrame:
    """Adults, children, revenue and passengers per exact route name and service day.

    Rows without a route or a parseable date are left out. Each column is
    summed on its own, NULLs skipped and an empty sum 0, and passengers is
    the sum of adults plus the sum of children: a ticket with NULL children
    still adds its adults.
    """
    zero = F.lit(0).cast("bigint")
    return (
        df.select(
            F.col("etd_route_name").alias("route_name"),
            lenient_date("etd_ticket_date").alias("ticket_date"),
            F.col("etd_adult").cast("bigint").alias("adult"),
            F.col("etd_child").cast("bigint").alias("child"),
            "etd_amount",
        )
        .filter(F.col("route_name").isNotNull() & F.col("ticket_date").isNotNull())
        .groupBy("route_name", "ticket_date")
        .agg(
            F.coalesce(F.sum("adult"), zero).alias("adults"),
            F.coalesce(F.sum("child"), zero).alias("children"),
            F.coalesce(F.sum("etd_amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount"),
        )
        .transform(daily_passengers)
    )


def daily_passengers(totals: DataFrame) -> DataFrame:
    """Passengers per route-day: summed adults plus summed children."""
    return totals.withColumn("passengers", F.col("adults") + F.col("children"))


DAY_CHUNK = 4096


def fill_daily_gaps(
    daily: DataFrame,
    key: str = "route_name",
    date: str = "ticket_date",
    value: str = "passengers",
    start=None,
    end=None,
) -> DataFrame:
    """Every day from each series' own first date to its last, 0 on missing days.

    Days are generated per series with ``sequence`` over its span and the
    observed values joined back on (series, day), so the work is the length
    of the spans. ``observed`` is false on filled days. Optional ``start``
    and ``end`` dates bound the span, which keeps a stray year from
    stretching a series by centuries.
    """
    spans = daily.groupBy(key).agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    if start is not None:
        spans = spans.withColumn("_first", F.greatest("_first", F.lit(start).cast("date")))
    if end is not None:
        spans = spans.withColumn("_last", F.least("_last", F.lit(end).cast("date")))
    # Spans are cut into chunks of DAY_CHUNK days that are spread over the
    # cluster before they are expanded, so a span stretched over centuries
    # is expanded by many tasks.
    n_days = F.datediff("_last", "_first") + 1
    chunks = (
        spans.filter(F.col("_first") <= F.col("_last"))
        .withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((n_days - 1) / DAY_CHUNK).cast("int"))))
        .repartition(F.col(key), F.col("_c"))
        .withColumn("_from", F.date_add("_first", F.col("_c") * DAY_CHUNK))
        .withColumn("_to", F.least(F.col("_last"), F.date_add("_from", DAY_CHUNK - 1)))
    )
    days = chunks.select(key, F.explode(F.sequence("_from", "_to", F.expr("interval 1 day"))).alias(date))
    seen = daily.select(key, date, F.col(value).alias("_v"))
    return days.join(seen, [key, date], "left").select(
        key,
        date,
        F.coalesce("_v", F.lit(0).cast("bigint")).alias(value),
        F.col("_v").isNotNull().alias("observed"),
    )


def filled_daily_series(df: DataFrame) -> DataFrame:
    """Each route's gap-filled daily passenger series from clean tickets."""
    return fill_daily_gaps(daily_route_totals(df))


def rolling_week_passengers(filled: DataFrame) -> DataFrame:
    """Seven-day rolling passenger totals per route over the gap-filled series.

    A range frame over the day number covers the six days before each day
    and the day itself; ``days_in_window`` is short at a series' start.
    """
    day_no = F.datediff("ticket_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("route_name").orderBy("_day").rangeBetween(-6, 0)
    return (
        filled.withColumn("_day", day_no)
        .select(
            "route_name",
            "ticket_date",
            F.sum("passengers").over(w).cast("bigint").alias("passengers_7d"),
            F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
        )
    )


def weekday_profile(filled: DataFrame) -> DataFrame:
    """Mean daily passengers per route and ISO weekday (1 Monday .. 7 Sunday), filled zeros included."""
    weekday = ((F.dayofweek("ticket_date") + 5) % 7 + 1).cast("int")
    return (
        filled.groupBy("route_name", weekday.alias("weekday"))
        .agg(F.count(F.lit(1)).cast("int").alias("days"), F.avg(F.col("passengers").cast("double")).alias("mean_passengers"))
    )


def passengers_sum() -> Column:
    """Summed adults plus summed children of clean tickets, NULLs skipped."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.sum(F.col("etd_adult").cast("bigint")), zero) + F.coalesce(
        F.sum(F.col("etd_child").cast("bigint")), zero
    )


def hourly_boarding_profile(df: DataFrame) -> DataFrame:
    """Tickets and passengers per route and hour of issue (valid ``HH:mm`` times only)."""
    hour = F.substring(valid_time("etd_ticket_time"), 1, 2).cast("int")
    return (
        df.withColumn("hour", hour)
        .filter(F.col("etd_route_name").isNotNull() & F.col("hour").isNotNull())
        .groupBy(F.col("etd_route_name").alias("route_name"), "hour")
        .agg(F.count(F.lit(1)).alias("tickets"), passengers_sum().alias("passengers"))
    )


def peak_hour_per_route(hourly: DataFrame) -> DataFrame:
    """Each route's busiest hour by passengers (earliest on ties) and its share of the day.

    ``max_by`` over a (passengers, earlier hour) key picks the peak in one
    grouped aggregate with map-side partial results.
    """
    key = F.struct(F.col("passengers"), (-F.col("hour")).alias("_neg_hour"))
    best = F.max_by(F.struct("hour", "passengers", "tickets"), key)
    out = hourly.groupBy("route_name").agg(best.alias("_b"), F.sum("passengers").alias("_total"))
    return out.select(
        "route_name",
        F.col("_b.hour").alias("hour"),
        F.col("_b.passengers").alias("passengers"),
        F.col("_b.tickets").alias("tickets"),
        F.when(F.col("_total") > 0, F.col("_b.passengers").cast("double") / F.col("_total").cast("double")).alias(
            "share"
        ),
    )


SERIES_TOO_SHORT = "too_short"
SERIES_CONSTANT = "constant"
SERIES_OK = "ok"
MIN_SERIES_DAYS = 5


def series_status(filled: DataFrame, key: str = "route", date: str = "service_date", value: str = "passengers") -> DataFrame:
    """Span, observed and missing days, and whether each gap-filled series can be forecast.

    Status is ``too_short`` under five days, ``constant`` when every value
    (filled zeros included) is equal, else ``ok``.
    """
    agg = filled.groupBy(key).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.count(F.when(F.col("observed"), 1)).cast("int").alias("observed_days"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    )
    status = (
        F.when(F.col("n_days") < MIN_SERIES_DAYS, SERIES_TOO_SHORT)
        .when(F.col("_lo") == F.col("_hi"), SERIES_CONSTANT)
        .otherwise(SERIES_OK)
    )
    return agg.select(
        key, "first_date", "last_date", "n_days", "observed_days",
        (F.col("n_days") - F.col("observed_days")).alias("missing_days"), status.alias("status"),
    )


def route_data_status(
    daily: DataFrame, requested: DataFrame, key: str = "route_name", date: str = "ticket_date"
) -> DataFrame:
    """For requested routes, the days from first to last of the series and 'ok' or 'no_data'.

    The series side is reduced to one row per route before the join, so the
    join is between two route lists.
    """
    days = daily.groupBy(key).agg((F.datediff(F.max(date), F.min(date)) + 1).alias("_n"))
    # One row per route; many requests may name the same route.
    return requested.join(broadcast_bounded(days, days.count()), key, "left").withColumns(
        {
            "n_days": F.coalesce("_n", F.lit(0)),
            "status": F.when(F.coalesce("_n", F.lit(0)) > 0, "ok").otherwise("no_data"),
        }
    ).drop("_n")
