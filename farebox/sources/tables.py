"""Readers for the ticket export and the tables around the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.schema import RAW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables (any Hadoop URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tickets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV ticket export with every column as text.

    Column names come from the header and nothing is inferred, so no value
    is changed on the way in. CSV rules apply: an empty field is NULL, while
    ``NA``, ``null`` and a lone space stay text.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def read_tickets(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Reads a ticket export (headed CSV by default, or Parquet) as the 37 text columns."""
    df = read_tickets_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    return as_raw_tickets(df)


def as_raw_tickets(df: DataFrame) -> DataFrame:
    """Projects a ticket export onto the 37 export columns, in file order, as text."""
    have = set(df.columns)
    missing = [c for c in RAW_COLUMNS if c not in have]
    if missing:
        raise ValueError(f"ticket export lacks columns: {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def read_raw_tickets(spark: SparkSession, tables_dir: str, name: str = "tickets") -> DataFrame:
    """The raw ticket export stored as a Parquet table, all 37 columns as text."""
    return as_raw_tickets(read_table(spark, tables_dir, name))
