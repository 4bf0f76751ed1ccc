"""Origin-destination jobs: pair tables, the dense matrix, its blocks and the browser table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import run_dir
from farebox.functions.parse import lenient_date, valid_time
from farebox.operators import flows as ops
from farebox.plans.common import clean_from, materialize
from farebox.plans.duck import as_date, with_clean
from farebox.sources.releases import publish
from farebox.sources.sinks import export_od_json, write_od_pairs
from farebox.sources.tables import read_table

# The dashboard's default heatmap block and the browser table's settings.
DEFAULT_BLOCK = (0, 20, 0, 20)
TABLE_PAGE_FROM_TEXT = "central"
TABLE_PAGE_TO_TEXT = ""
TABLE_PAGE = 1
TABLE_PAGE_SIZE = 10


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket counts per observed pair of clean tickets, computed once into the shared folder.

    The pair table is bounded by stages squared, so keeping it is cheap,
    and the matrix jobs read it several times.
    """
    return materialize(ops.od_counts(clean_from(spark, tables_dir)))


def pairs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_pairs(clean_from(spark, tables_dir))


def od_pairs_export(spark: SparkSession, tables_dir: str, to: str | None = None) -> DataFrame:
    """Builds the pair table, stores it as Parquet and as JSON records for a browser table.

    With ``to`` both become the current release in that folder, at the same moment.
    """
    pairs = materialize(pairs_table(spark, tables_dir))
    tables = {"od_pairs": lambda folder: write_od_pairs(pairs, folder), "od_pairs_json": lambda folder: export_od_json(pairs, folder)}
    publish(spark, to or run_dir(spark, "od_pairs_export"), tables)
    return pairs


def od_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_normalized(pair_counts(spark, tables_dir))


def od_heatmap_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    r0, r1, c0, c1 = DEFAULT_BLOCK
    return ops.od_slice(pair_counts(spark, tables_dir), r0, r1, c0, c1).select(
        "row_pos", "col_pos", "from_stage", "to_stage", "tickets", "scaled"
    )


def od_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_wide(pair_counts(spark, tables_dir))


def od_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_passengers(clean_from(spark, tables_dir))


def od_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_top_pairs(pairs_table(spark, tables_dir), 10)


def od_top_destinations_per_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_top_destinations_per_origin(pairs_table(spark, tables_dir), 3)


def od_reverse_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_reverse_balance(pairs_table(spark, tables_dir))


def stage_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stage_activity(clean_from(spark, tables_dir))


def od_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_counts_by(clean_from(spark, tables_dir), lenient_date("etd_ticket_date"), "ticket_date")


def od_counts_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_counts_by(clean_from(spark, tables_dir), F.col("etd_route_name"), "route_name")


def od_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair ticket counts per hour of issue, for tickets with a valid ``HH:mm`` time."""
    hour = F.substring(valid_time("etd_ticket_time"), 1, 2).cast("int")
    return ops.od_counts_by(clean_from(spark, tables_dir), hour, "hour").filter(F.col("hour").isNotNull())


def od_distance_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.od_distance_spread(clean_from(spark, tables_dir))


def od_table_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (0-based) of the pair table searched for origins with 'central', by count descending."""
    found = ops.od_search(pairs_table(spark, tables_dir), TABLE_PAGE_FROM_TEXT, TABLE_PAGE_TO_TEXT)
    return ops.od_page(found, TABLE_PAGE, TABLE_PAGE_SIZE, "passenger_count", descending=True)


BOUND_TEXT = r"^[+-]?[0-9]+\z"


def request_bounds(requests: DataFrame) -> DataFrame:
    """One row per request id with its four block bounds read from the typed text.

    NULL bounds take the dashboard's defaults. Other text, trimmed of spaces,
    must be an optional sign and digits; a request with any other bound gets
    no block. Huge values are kept as doubles, since slicing clamps them.
    """
    defaults = dict(zip(("start_row", "end_row", "start_col", "end_col"), DEFAULT_BLOCK))
    one = requests.dropDuplicates(["request_id"])
    exprs, valid = {}, F.lit(True)
    for c, d in defaults.items():
        t = F.trim(F.col(c))
        valid = valid & (F.col(c).isNull() | t.rlike(BOUND_TEXT))
        exprs[c] = F.when(F.col(c).isNull(), F.lit(float(d))).otherwise(t.try_cast("double"))
    return one.filter(valid).select(
        "request_id",
        exprs["start_row"].alias("_sr"),
        exprs["end_row"].alias("_er"),
        exprs["start_col"].alias("_sc"),
        exprs["end_col"].alias("_ec"),
    )


def od_block_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every report submission, the cells of the matrix block its bounds select."""
    counts = pair_counts(spark, tables_dir)
    bounds = request_bounds(read_table(spark, tables_dir, "report_requests"))
    return ops.od_blocks(counts, bounds).select(
        "request_id", "row_pos", "col_pos", "from_stage", "to_stage", "tickets", "scaled"
    )


# Ticket counts per observed pair.
OD_PAIRS_EXPORT_SQL = with_clean(
    """
SELECT etd_from_stage_name AS from_stage, etd_to_stage_name AS to_stage,
       count(etd_ticket_no)::BIGINT AS passenger_count
FROM clean GROUP BY 1, 2
"""
)

_DENSE = """
, counts AS (SELECT etd_from_stage_name AS f, etd_to_stage_name AS t, count(etd_ticket_no) AS n FROM clean GROUP BY 1, 2)
, origins AS (SELECT f, (row_number() OVER (ORDER BY f) - 1)::INTEGER AS row_pos FROM (SELECT DISTINCT f FROM counts))
, dests AS (SELECT t, (row_number() OVER (ORDER BY t) - 1)::INTEGER AS col_pos FROM (SELECT DISTINCT t FROM counts))
, grid AS (
  SELECT o.row_pos, d.col_pos, o.f AS from_stage, d.t AS to_stage, coalesce(c.n, 0)::BIGINT AS tickets
  FROM origins o CROSS JOIN dests d LEFT JOIN counts c ON c.f = o.f AND c.t = d.t
)
, scaled AS (
  SELECT *, CASE WHEN max(tickets) OVER () > min(tickets) OVER ()
            THEN (tickets - min(tickets) OVER ())::DOUBLE / (max(tickets) OVER () - min(tickets) OVER ()) END AS scaled
  FROM grid
)
"""

# The full dense matrix with scaled values.
OD_NORMALIZED_SQL = with_clean(_DENSE + "SELECT from_stage, to_stage, tickets, scaled FROM scaled")

# The dashboard's default 20 x 20 block of the scaled matrix.
OD_HEATMAP_BLOCK_SQL = with_clean(
    _DENSE
    + "SELECT row_pos, col_pos, from_stage, to_stage, tickets, scaled FROM scaled WHERE row_pos < 20 AND col_pos < 20"
)

# People and tickets per observed pair.
OD_PASSENGERS_SQL = with_clean(
    """
SELECT etd_from_stage_name AS from_stage, etd_to_stage_name AS to_stage,
       (coalesce(sum(etd_adult), 0) + coalesce(sum(etd_child), 0))::BIGINT AS passengers,
       count(etd_ticket_no)::BIGINT AS tickets
FROM clean GROUP BY 1, 2
"""
)

_PAIRS = """
, pairs AS (SELECT etd_from_stage_name AS from_stage, etd_to_stage_name AS to_stage,
                   count(etd_ticket_no)::BIGINT AS passenger_count FROM clean GROUP BY 1, 2)
"""

# The ten busiest pairs.
OD_TOP_PAIRS_SQL = with_clean(
    _PAIRS
    + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY passenger_count DESC, from_stage, to_stage)::INTEGER AS rank,
         from_stage, to_stage, passenger_count FROM pairs) WHERE rank <= 10
"""
)

# Each origin's three most frequent destinations.
OD_TOP_DESTINATIONS_PER_ORIGIN_SQL = with_clean(
    _PAIRS
    + """
SELECT from_stage, rank, to_stage, passenger_count FROM (
  SELECT *, row_number() OVER (PARTITION BY from_stage ORDER BY passenger_count DESC, to_stage)::INTEGER AS rank
  FROM pairs) WHERE rank <= 3
"""
)

# Tickets each way between unordered pairs of different stages.
OD_REVERSE_BALANCE_SQL = with_clean(
    _PAIRS
    + """
SELECT least(from_stage, to_stage) AS stage_a, greatest(from_stage, to_stage) AS stage_b,
       coalesce(sum(passenger_count) FILTER (WHERE from_stage < to_stage), 0)::BIGINT AS a_to_b,
       coalesce(sum(passenger_count) FILTER (WHERE from_stage > to_stage), 0)::BIGINT AS b_to_a,
       (a_to_b - b_to_a)::BIGINT AS imbalance
FROM pairs WHERE from_stage <> to_stage GROUP BY 1, 2
"""
)

# Boardings and alightings per stage.
STAGE_ACTIVITY_SQL = with_clean(
    """
SELECT stage, count(*) FILTER (WHERE boarding)::BIGINT AS boardings,
       count(*) FILTER (WHERE NOT boarding)::BIGINT AS alightings,
       (coalesce(sum(etd_adult) FILTER (WHERE boarding), 0) + coalesce(sum(etd_child) FILTER (WHERE boarding), 0))::BIGINT
         AS boarding_passengers,
       (coalesce(sum(etd_adult) FILTER (WHERE NOT boarding), 0)
        + coalesce(sum(etd_child) FILTER (WHERE NOT boarding), 0))::BIGINT AS alighting_passengers
FROM (
  SELECT etd_from_stage_name AS stage, true AS boarding, etd_adult, etd_child FROM clean
  UNION ALL
  SELECT etd_to_stage_name, false, etd_adult, etd_child FROM clean
) GROUP BY stage
"""
)

# Pair counts per service date.
OD_COUNTS_BY_DATE_SQL = with_clean(
    f"""
SELECT {as_date('etd_ticket_date')} AS ticket_date, etd_from_stage_name AS from_stage,
       etd_to_stage_name AS to_stage, count(etd_ticket_no)::BIGINT AS tickets
FROM clean GROUP BY 1, 2, 3
"""
)

# Pair counts per route.
OD_COUNTS_BY_ROUTE_SQL = with_clean(
    """
SELECT etd_route_name AS route_name, etd_from_stage_name AS from_stage,
       etd_to_stage_name AS to_stage, count(etd_ticket_no)::BIGINT AS tickets
FROM clean GROUP BY 1, 2, 3
"""
)

# Pair counts per hour of issue.
OD_COUNTS_BY_HOUR_SQL = with_clean(
    """
SELECT substr(etd_ticket_time, 1, 2)::INTEGER AS hour, etd_from_stage_name AS from_stage,
       etd_to_stage_name AS to_stage, count(etd_ticket_no)::BIGINT AS tickets
FROM clean WHERE regexp_full_match(etd_ticket_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY 1, 2, 3
"""
)

# Distance spread per pair.
OD_DISTANCE_SPREAD_SQL = with_clean(
    """
SELECT etd_from_stage_name AS from_stage, etd_to_stage_name AS to_stage, count(*)::BIGINT AS rows,
       min(etd_kms) AS min_kms, max(etd_kms) AS max_kms, avg(etd_kms::DOUBLE) AS mean_kms,
       (max(etd_kms) - min(etd_kms))::DECIMAL(18,4) AS spread
FROM clean GROUP BY 1, 2
"""
)

# Page 1 of the pair table searched for 'central' origins, by count descending.
OD_TABLE_PAGE_SQL = with_clean(
    _PAIRS
    + """
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY passenger_count DESC, from_stage, to_stage) - 1)::INTEGER AS position,
         from_stage, to_stage, passenger_count
  FROM pairs WHERE contains(lower(from_stage), 'central')
) WHERE position BETWEEN 10 AND 19
"""
)

# Each request's block of the scaled matrix.
OD_BLOCK_PER_REQUEST_SQL = with_clean(
    _DENSE
    + """
, n AS (SELECT (SELECT count(*) FROM origins) AS nr, (SELECT count(*) FROM dests) AS nc)
, req AS (
  SELECT DISTINCT ON (request_id) request_id,
         CASE WHEN start_row IS NULL THEN 0 ELSE TRY_CAST(trim(start_row, ' ') AS DOUBLE) END AS sr,
         CASE WHEN end_row IS NULL THEN 20 ELSE TRY_CAST(trim(end_row, ' ') AS DOUBLE) END AS er,
         CASE WHEN start_col IS NULL THEN 0 ELSE TRY_CAST(trim(start_col, ' ') AS DOUBLE) END AS sc,
         CASE WHEN end_col IS NULL THEN 20 ELSE TRY_CAST(trim(end_col, ' ') AS DOUBLE) END AS ec
  FROM report_requests
  WHERE (start_row IS NULL OR regexp_full_match(trim(start_row, ' '), '[+-]?[0-9]+'))
    AND (end_row IS NULL OR regexp_full_match(trim(end_row, ' '), '[+-]?[0-9]+'))
    AND (start_col IS NULL OR regexp_full_match(trim(start_col, ' '), '[+-]?[0-9]+'))
    AND (end_col IS NULL OR regexp_full_match(trim(end_col, ' '), '[+-]?[0-9]+'))
)
, b AS (
  SELECT request_id,
    least(greatest(CASE WHEN sr < 0 THEN sr + nr ELSE sr END, 0), nr) AS r0,
    least(greatest(CASE WHEN er < 0 THEN er + nr ELSE er END, 0), nr) AS r1,
    least(greatest(CASE WHEN sc < 0 THEN sc + nc ELSE sc END, 0), nc) AS c0,
    least(greatest(CASE WHEN ec < 0 THEN ec + nc ELSE ec END, 0), nc) AS c1
  FROM req, n
)
SELECT b.request_id, s.row_pos, s.col_pos, s.from_stage, s.to_stage, s.tickets, s.scaled
FROM b JOIN scaled s ON s.row_pos >= b.r0 AND s.row_pos < b.r1 AND s.col_pos >= b.c0 AND s.col_pos < b.c1
"""
)
