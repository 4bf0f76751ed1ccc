"""Daily series jobs: route-day totals, gap-filled series, profiles and request status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import series as ops
from farebox.plans.common import clean_from, report_clean
from farebox.plans.duck import as_date, with_clean
from farebox.sources.tables import read_table


def daily_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_route_totals(clean_from(spark, tables_dir))


def filled_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.filled_daily_series(clean_from(spark, tables_dir))


def rolling_week_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rolling_week_passengers(filled_daily_series(spark, tables_dir))


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_profile(filled_daily_series(spark, tables_dir))


def hourly_boarding_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_boarding_profile(clean_from(spark, tables_dir))


def peak_hour_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.peak_hour_per_route(hourly_boarding_profile(spark, tables_dir))


def route_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily passenger table, one row per route and observed day."""
    return read_table(spark, tables_dir, "route_days").dropDuplicates(["route", "service_date"])


def route_days_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily passenger table with gaps filled with 0."""
    return ops.fill_daily_gaps(route_days(spark, tables_dir), "route", "service_date", "passengers")


def series_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.series_status(route_days_filled(spark, tables_dir))


def resolved_requests(spark: SparkSession, tables_dir: str, clean: DataFrame) -> DataFrame:
    """One row per request id with the route it names exactly, or the smallest route when it names none.

    The smallest route name is one value, read once from the clean table.
    """
    default = clean.agg(F.min("etd_route_name")).first()[0]
    requests = read_table(spark, tables_dir, "report_requests").dropDuplicates(["request_id"])
    return requests.select(
        "request_id", F.coalesce(F.col("route_name"), F.lit(default).cast("string")).alias("route_name")
    )


def route_status_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, its route and whether that route has a daily series to forecast."""
    clean = report_clean(spark, tables_dir)
    status = ops.route_data_status(ops.daily_route_totals(clean), resolved_requests(spark, tables_dir, clean))
    return status.select("request_id", "route_name", "n_days", "status")


_DAILY = f"""
, daily AS (
  SELECT etd_route_name AS route_name, {as_date('etd_ticket_date')} AS ticket_date,
         coalesce(sum(etd_adult), 0)::BIGINT AS adults, coalesce(sum(etd_child), 0)::BIGINT AS children,
         coalesce(sum(etd_amount), 0)::DECIMAL(28,4) AS amount
  FROM clean
  WHERE etd_route_name IS NOT NULL AND {as_date('etd_ticket_date')} IS NOT NULL
  GROUP BY 1, 2
)
, filled AS (
  SELECT s.route_name, g.d::DATE AS ticket_date, coalesce(d.adults + d.children, 0)::BIGINT AS passengers,
         d.route_name IS NOT NULL AS observed
  FROM (SELECT route_name, min(ticket_date) AS lo, max(ticket_date) AS hi FROM daily GROUP BY 1) s,
       generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
  LEFT JOIN daily d ON d.route_name = s.route_name AND d.ticket_date = g.d::DATE
)
"""

# Adults, children, revenue and passengers per route and day.
DAILY_ROUTE_TOTALS_SQL = with_clean(_DAILY + "SELECT *, (adults + children)::BIGINT AS passengers FROM daily")

# Gap-filled daily passenger series.
FILLED_DAILY_SERIES_SQL = with_clean(_DAILY + "SELECT * FROM filled")

# Seven-day rolling passengers.
ROLLING_WEEK_PASSENGERS_SQL = with_clean(
    _DAILY
    + """
SELECT route_name, ticket_date,
       sum(passengers) OVER w::BIGINT AS passengers_7d, (count(*) OVER w)::INTEGER AS days_in_window
FROM filled
WINDOW w AS (PARTITION BY route_name ORDER BY ticket_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
)

# Mean passengers per route and ISO weekday.
WEEKDAY_PROFILE_SQL = with_clean(
    _DAILY
    + """
SELECT route_name, isodow(ticket_date)::INTEGER AS weekday, count(*)::INTEGER AS days,
       avg(passengers::DOUBLE) AS mean_passengers
FROM filled GROUP BY 1, 2
"""
)

_HOURLY = """
, hourly AS (
  SELECT etd_route_name AS route_name, substr(etd_ticket_time, 1, 2)::INTEGER AS hour, count(*)::BIGINT AS tickets,
         (coalesce(sum(etd_adult), 0) + coalesce(sum(etd_child), 0))::BIGINT AS passengers
  FROM clean
  WHERE etd_route_name IS NOT NULL AND regexp_full_match(etd_ticket_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
  GROUP BY 1, 2
)
"""

# Tickets and passengers per route and hour.
HOURLY_BOARDING_PROFILE_SQL = with_clean(_HOURLY + "SELECT * FROM hourly")

# Each route's busiest hour.
PEAK_HOUR_PER_ROUTE_SQL = with_clean(
    _HOURLY
    + """
SELECT route_name, hour, passengers, tickets,
       CASE WHEN total > 0 THEN passengers::DOUBLE / total END AS share
FROM (
  SELECT *, row_number() OVER (PARTITION BY route_name ORDER BY passengers DESC, hour) AS rn,
         sum(passengers) OVER (PARTITION BY route_name) AS total
  FROM hourly
) WHERE rn = 1
"""
)

# Span, missing days and forecast status of each stored series.
SERIES_STATUS_SQL = """
WITH d AS (SELECT DISTINCT route, service_date, passengers FROM route_days),
s AS (SELECT route, min(service_date) AS first_date, max(service_date) AS last_date,
             count(*) AS observed_days, min(passengers) AS lo, max(passengers) AS hi FROM d GROUP BY route)
SELECT route, first_date, last_date, (last_date - first_date + 1)::INTEGER AS n_days,
       observed_days::INTEGER AS observed_days,
       (last_date - first_date + 1 - observed_days)::INTEGER AS missing_days,
       CASE WHEN last_date - first_date + 1 < 5 THEN 'too_short'
            WHEN lo = hi AND (observed_days = last_date - first_date + 1 OR lo = 0) THEN 'constant'
            ELSE 'ok' END AS status
FROM s
"""

# Each request's route and whether it has a series.
ROUTE_STATUS_PER_REQUEST_SQL = with_clean(
    _DAILY
    + """
, req AS (SELECT DISTINCT ON (request_id) request_id, route_name FROM report_requests)
, resolved AS (
  SELECT request_id, coalesce(route_name, (SELECT min(etd_route_name) FROM clean)) AS route_name FROM req
)
, n AS (SELECT route_name, count(*) AS n FROM filled GROUP BY 1)
SELECT r.request_id, r.route_name, coalesce(n.n, 0)::INTEGER AS n_days,
       CASE WHEN coalesce(n.n, 0) > 0 THEN 'ok' ELSE 'no_data' END AS status
FROM resolved r LEFT JOIN n ON n.route_name = r.route_name
"""
)
