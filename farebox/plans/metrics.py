"""Operating metric jobs and the lists a report offers for selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import metrics as ops
from farebox.operators.choices import default_choice, distinct_choices
from farebox.plans.common import clean_from
from farebox.plans.duck import as_date, with_clean


def operating_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.operating_metrics(clean_from(spark, tables_dir))


def operating_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.operating_totals(clean_from(spark, tables_dir))


def metrics_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metrics_by_route(clean_from(spark, tables_dir))


def metrics_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metrics_by_date(clean_from(spark, tables_dir))


def metrics_rollup_depot_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.metrics_rollup_depot_route(clean_from(spark, tables_dir))


def ticket_mix_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ticket_mix_cube(clean_from(spark, tables_dir))


def waybill_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.waybill_collections(clean_from(spark, tables_dir))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trip_summary(clean_from(spark, tables_dir))


def route_capacity_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.route_capacity_km(clean_from(spark, tables_dir))


def occupancy_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How full the buses of each route are, and what passengers pay per kilometre."""
    return ops.occupancy_by_route(clean_from(spark, tables_dir))


def fare_shortfalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue control: tickets sold below the usual fare, per conductor."""
    return ops.fare_shortfalls(clean_from(spark, tables_dir))


def card_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.card_usage(clean_from(spark, tables_dir))


def approx_distinct_cards_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_cards_per_route(clean_from(spark, tables_dir))


def approx_fare_quantiles_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_fare_quantiles_per_route(clean_from(spark, tables_dir))


def origin_stage_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_choices(clean_from(spark, tables_dir))


def default_stage_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return default_choice(origin_stage_choices(spark, tables_dir))


def route_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_choices(clean_from(spark, tables_dir), "etd_route_name", "route_name")


_RATIOS = """
  total_amount::DOUBLE / 1.5 AS passenger_kilometers,
  total_kms::DOUBLE * 40 AS capacity_kilometers,
  CASE WHEN total_kms > 0 THEN total_amount::DOUBLE / total_kms::DOUBLE ELSE 0.0 END AS earning_per_km,
  CASE WHEN total_kms::DOUBLE * 40 > 0 THEN (total_amount::DOUBLE / 1.5) / (total_kms::DOUBLE * 40) ELSE 0.0 END
    AS load_factor
"""

_SUMS = """
  coalesce(sum(etd_amount), 0)::DECIMAL(28,4) AS total_amount,
  coalesce(sum(etd_kms), 0)::DECIMAL(28,4) AS total_kms
"""

# Whole-table sums and metrics.
OPERATING_TOTALS_SQL = with_clean(f"SELECT total_amount, total_kms, {_RATIOS} FROM (SELECT {_SUMS} FROM clean)")

# The dashboard's four metrics.
OPERATING_METRICS_REPORT_SQL = with_clean(
    f"SELECT load_factor, passenger_kilometers, capacity_kilometers, earning_per_km FROM "
    f"(SELECT {_RATIOS} FROM (SELECT {_SUMS} FROM clean))"
)

# Metrics per route.
METRICS_BY_ROUTE_SQL = with_clean(
    f"SELECT route_name, tickets, total_amount, total_kms, {_RATIOS} FROM "
    f"(SELECT etd_route_name AS route_name, count(*)::BIGINT AS tickets, {_SUMS} FROM clean GROUP BY 1)"
)

# Metrics per service date.
METRICS_BY_DATE_SQL = with_clean(
    f"SELECT ticket_date, tickets, total_amount, total_kms, {_RATIOS} FROM "
    f"(SELECT {as_date('etd_ticket_date')} AS ticket_date, count(*)::BIGINT AS tickets, {_SUMS} FROM clean GROUP BY 1)"
)

# Metrics per depot and route, per depot, and overall.
METRICS_ROLLUP_DEPOT_ROUTE_SQL = with_clean(
    f"""
SELECT CASE g WHEN 0 THEN 'route' WHEN 1 THEN 'depot' ELSE 'all' END AS level,
       depot_name, route_name, tickets, total_amount, total_kms, {_RATIOS}
FROM (
  SELECT etd_final_depot_name AS depot_name, etd_route_name AS route_name, count(*)::BIGINT AS tickets, {_SUMS},
         grouping(etd_final_depot_name, etd_route_name) AS g
  FROM clean GROUP BY ROLLUP (etd_final_depot_name, etd_route_name)
) t
"""
)

_PASSENGERS = "(coalesce(sum(etd_adult), 0) + coalesce(sum(etd_child), 0))::BIGINT"

# Tickets, passengers and revenue by ticket type and payment mode, every subtotal.
TICKET_MIX_CUBE_SQL = with_clean(
    f"""
SELECT CASE grouping(etd_ticket_name, etd_cash_or_card) WHEN 0 THEN 'both' WHEN 1 THEN 'ticket_name'
            WHEN 2 THEN 'cash_or_card' ELSE 'none' END AS grouped_by,
       etd_ticket_name AS ticket_name, etd_cash_or_card AS cash_or_card, count(*)::BIGINT AS tickets,
       {_PASSENGERS} AS passengers, coalesce(sum(etd_amount), 0)::DECIMAL(28,4) AS amount
FROM clean GROUP BY CUBE (etd_ticket_name, etd_cash_or_card)
"""
)

# Takings per waybill by payment mode.
WAYBILL_COLLECTIONS_SQL = with_clean(
    f"""
SELECT etd_waybill_no AS waybill_no, count(*)::BIGINT AS tickets, {_PASSENGERS} AS passengers,
       coalesce(sum(etd_amount) FILTER (WHERE etd_cash_or_card = 0), 0)::DECIMAL(28,4) AS cash_amount,
       coalesce(sum(etd_amount) FILTER (WHERE etd_cash_or_card = 1), 0)::DECIMAL(28,4) AS card_amount,
       coalesce(sum(etd_amount) FILTER (WHERE etd_cash_or_card IS NULL OR etd_cash_or_card NOT IN (0, 1)), 0)
         ::DECIMAL(28,4) AS other_amount
FROM clean GROUP BY 1
"""
)

# One line per bus trip.
TRIP_SUMMARY_SQL = with_clean(
    f"""
SELECT etd_waybill_no AS waybill_no, etd_trip_no AS trip_no, count(*)::BIGINT AS tickets,
       {_PASSENGERS} AS passengers, coalesce(sum(etd_amount), 0)::DECIMAL(28,4) AS amount,
       min(t) AS first_time, max(t) AS last_time
FROM (SELECT *, CASE WHEN regexp_full_match(etd_ticket_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
                     THEN etd_ticket_time END AS t FROM clean)
WHERE etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
GROUP BY 1, 2
"""
)

# Route length times seats per trip; the usual length, the larger on a tie.
ROUTE_CAPACITY_KM_SQL = with_clean(
    """
, trip AS (
  SELECT etd_waybill_no AS waybill_no, etd_trip_no AS trip_no, etd_route_no AS route_no, etd_route_kms AS kms
  FROM clean WHERE etd_waybill_no IS NOT NULL AND etd_trip_no IS NOT NULL
),
no AS (SELECT waybill_no, trip_no, route_no, count(*) AS n FROM trip WHERE route_no IS NOT NULL GROUP BY ALL),
len AS (SELECT waybill_no, trip_no, kms, count(*) AS n FROM trip WHERE kms >= 0 GROUP BY ALL),
best_no AS (SELECT waybill_no, trip_no, max((n, route_no)) AS m FROM no GROUP BY ALL),
best_len AS (SELECT waybill_no, trip_no, max((n, kms)) AS m FROM len GROUP BY ALL)
SELECT waybill_no, trip_no, best_no.m[2] AS route_no, best_len.m[2] AS route_kms,
       (best_len.m[2] * 40)::DOUBLE AS capacity_km
FROM (SELECT DISTINCT waybill_no, trip_no FROM trip)
LEFT JOIN best_no USING (waybill_no, trip_no) LEFT JOIN best_len USING (waybill_no, trip_no)
"""
)

# Seat occupancy and fare per passenger-kilometre of each route.
OCCUPANCY_BY_ROUTE_SQL = (
    ROUTE_CAPACITY_KM_SQL.replace("SELECT waybill_no, trip_no, best_no.m[2]", ", trips AS (SELECT waybill_no, trip_no, best_no.m[2]")
    + """
), carried AS (
  SELECT etd_waybill_no AS waybill_no, etd_trip_no AS trip_no,
         sum((etd_adult::BIGINT + etd_child) * etd_kms::DOUBLE) AS km, sum(etd_amount) AS amount
  FROM clean WHERE etd_adult IS NOT NULL AND etd_child IS NOT NULL AND etd_kms IS NOT NULL GROUP BY ALL
), sums AS (
  SELECT route_no, count(*)::BIGINT AS trips, coalesce(sum(km), 0) AS passenger_km, sum(capacity_km) AS capacity_km,
         coalesce(sum(amount), 0)::DECIMAL(28,4) AS amount
  FROM trips LEFT JOIN carried USING (waybill_no, trip_no) WHERE capacity_km IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN capacity_km > 0 THEN passenger_km / capacity_km ELSE 0 END AS load_factor,
       CASE WHEN passenger_km > 0 THEN amount::DOUBLE / passenger_km ELSE 0 END AS fare_per_km
FROM sums
"""
)

# Tickets below the usual fare of their ride, per conductor.
FARE_SHORTFALLS_SQL = with_clean(
    """
, used AS (
  SELECT etd_cond_no AS cond_no, etd_amount AS fare,
         (etd_route_no, etd_from_stage_name, etd_to_stage_name, coalesce('=' || etd_bus_type_name, ''), etd_ticket_name, etd_adult, etd_child) AS ride
  FROM clean WHERE etd_route_no IS NOT NULL AND etd_adult IS NOT NULL AND etd_child IS NOT NULL
    AND etd_amount IS NOT NULL AND etd_ticket_name IS NOT NULL
), usual AS (
  SELECT ride, fare AS usual FROM (SELECT ride, fare, count(*) AS n FROM used GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY ride ORDER BY n DESC, fare) = 1
)
SELECT cond_no, count(*)::BIGINT AS tickets, count(*) FILTER (fare < usual)::BIGINT AS short_tickets,
       coalesce(sum(usual - fare) FILTER (fare < usual), 0)::DECIMAL(28,4) AS shortfall
FROM used JOIN usual USING (ride) GROUP BY 1
"""
)

# Usage per smart card.
CARD_USAGE_SQL = with_clean(
    f"""
SELECT etd_rfid_cardno AS card_no, count(*)::BIGINT AS tickets, count(DISTINCT etd_route_name)::BIGINT AS routes,
       coalesce(sum(etd_amount), 0)::DECIMAL(28,4) AS amount,
       min({as_date('etd_ticket_date')}) AS first_date, max({as_date('etd_ticket_date')}) AS last_date
FROM clean WHERE etd_rfid_cardno IS NOT NULL GROUP BY 1
"""
)

# Distinct normalised origin stages.
ORIGIN_STAGE_CHOICES_SQL = with_clean("SELECT DISTINCT etd_from_stage_name AS from_stage FROM clean")

# The smallest origin stage.
DEFAULT_STAGE_CHOICE_SQL = with_clean(
    "SELECT min(etd_from_stage_name) AS from_stage FROM clean HAVING count(*) > 0"
)

# Distinct route names, exactly as written.
ROUTE_CHOICES_SQL = with_clean(
    "SELECT DISTINCT etd_route_name AS route_name FROM clean WHERE etd_route_name IS NOT NULL"
)
