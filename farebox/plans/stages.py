"""Jobs over stages: their names, positions and connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.config import run_dir
from farebox.operators import loads, network
from farebox.operators import stages as ops
from farebox.plans.common import clean_from, materialize
from farebox.plans.duck import as_int, with_clean
from farebox.sources.releases import publish, read_release
from farebox.sources.schema import RAW_COLUMNS
from farebox.sources.tables import read_table


def resolve_stage_names(spark: SparkSession, tables_dir: str, to: str | None = None) -> DataFrame:
    """Clean tickets in which every stage code has one name; the stage master behind it is published.

    With ``to`` the master becomes the current release in that folder, as table ``stage_master``.
    """
    clean = materialize(clean_from(spark, tables_dir, whole=True))
    path = to or run_dir(spark, "resolve_stage_names")
    publish(spark, path, {"stage_master": ops.stage_master(clean)})
    return ops.resolve_stage_names(clean, read_release(spark, path, "stage_master"))


def fewest_changes(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The fewest changes of route from ``start``, by default the busiest origin, to every stage."""
    return network.fewest_changes(materialize(network.served_stages(clean_from(spark, tables_dir))), start)


def od_flow_map(spark: SparkSession, tables_dir: str, to: str | None = None) -> DataFrame:
    """Passenger flows between the stages of the master table, with their positions.

    Clean tickets with an end that the master lacks are published as table
    ``unplaced_tickets``, in the folder ``to`` if it is given.
    """
    stages = read_table(spark, tables_dir, "stages")
    placed = materialize(ops.place_tickets(clean_from(spark, tables_dir, whole=True), stages))
    unplaced = placed.filter("from_code is null or to_code is null").select(*RAW_COLUMNS)
    publish(spark, to or run_dir(spark, "od_flow_map"), {"unplaced_tickets": unplaced})
    return ops.flow_map(placed, stages)


def route_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers aboard between neighbouring stops of every route and direction."""
    return loads.route_load_profile(clean_from(spark, tables_dir))


def _resolved(column: str) -> str:
    for end in ops.ENDS:
        if column == f"etd_{end}_stage_name":
            return f"coalesce({end}_stage.stage_name, {column}) AS {column}"
    return column


# Clean tickets with the usual name of each stage code.
RESOLVE_STAGE_NAMES_SQL = with_clean(
    f"""
, named AS (
  SELECT trim(etd_from_stage_ucode, ' ') AS code, etd_from_stage_name AS stage_name FROM clean
  UNION ALL SELECT trim(etd_to_stage_ucode, ' '), etd_to_stage_name FROM clean
), counted AS (
  SELECT code, stage_name, count(*) AS n FROM named WHERE code <> '' GROUP BY ALL
), master AS (
  SELECT code, stage_name FROM counted QUALIFY row_number() OVER (PARTITION BY code ORDER BY stage_name = '', n DESC, stage_name) = 1
)
SELECT {', '.join(map(_resolved, RAW_COLUMNS))}
FROM clean
LEFT JOIN master from_stage ON trim(etd_from_stage_ucode, ' ') = from_stage.code
LEFT JOIN master to_stage ON trim(etd_to_stage_ucode, ' ') = to_stage.code
"""
)


def _placed(end: str) -> str:
    return f"coalesce({end}_known.stage_code, {end}_named.stage_code)"


def _joined(end: str) -> str:
    return f"""LEFT JOIN stages {end}_known ON {end}_known.stage_code = {as_int(f'etd_{end}_stage_ucode', 'BIGINT')}
LEFT JOIN named {end}_named ON {end}_named.stage_name = upper(trim(etd_{end}_stage_name, ' '))"""


# Passengers and distance between stages of the master table.
OD_FLOW_MAP_SQL = with_clean(
    f"""
, named AS (
  SELECT upper(trim(stage_name, ' ')) AS stage_name, min(stage_code) AS stage_code FROM stages GROUP BY 1 HAVING count(*) = 1
), flows AS (
  SELECT {_placed('from')} AS from_code, {_placed('to')} AS to_code,
         (coalesce(sum(etd_adult), 0) + coalesce(sum(etd_child), 0))::BIGINT AS passengers
  FROM clean {_joined('from')} {_joined('to')}
  GROUP BY 1, 2
)
SELECT from_code, to_code, a.stage_name AS from_name, b.stage_name AS to_name, a.latitude AS from_latitude, a.longitude AS from_longitude,
       b.latitude AS to_latitude, b.longitude AS to_longitude, passengers,
       2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS km
FROM flows JOIN stages a ON a.stage_code = from_code JOIN stages b ON b.stage_code = to_code
"""
)
