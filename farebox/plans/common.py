"""Shared steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.clean import clean_tickets
from farebox.sources.sinks import materialize
from farebox.sources.tables import read_raw_tickets


def raw_tickets(spark: SparkSession, tables_dir: str, name: str = "tickets") -> DataFrame:
    return read_raw_tickets(spark, tables_dir, name)


def clean_from(spark: SparkSession, tables_dir: str, name: str = "tickets", whole: bool = False) -> DataFrame:
    """The clean ticket table of a table folder's raw export; ``whole`` is for uses of every column."""
    return clean_tickets(raw_tickets(spark, tables_dir, name), whole)


# Clean columns the report, series and forecast jobs read.
REPORT_COLUMNS = (
    "etd_ticket_no",
    "etd_ticket_date",
    "etd_route_name",
    "etd_from_stage_name",
    "etd_to_stage_name",
    "etd_adult",
    "etd_child",
    "etd_amount",
    "etd_kms",
)


def report_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean rows, narrowed to the report's columns and computed once into the shared folder.

    Narrowing happens after cleaning (the repeat check needs every raw
    column) and before the checkpoint, so only these columns are written.
    """
    return materialize(clean_from(spark, tables_dir).select(*REPORT_COLUMNS))
