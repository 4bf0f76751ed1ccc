"""Writers for the clean table, the pair table and its browser export, and for results that are read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import run_dir


def write_clean_tickets(df: DataFrame, path: str, fmt: str = "csv", partition_by: str | None = None) -> None:
    """Writes the clean rows as a headed CSV dataset (or Parquet), replacing any earlier one.

    CSV drops the distinction between an empty string and NULL on reading
    back; use ``fmt="parquet"`` where the round trip must be lossless.
    ``partition_by`` (``"etd_ticket_date"``, say) lays the files out by that
    column, so later reads of a few days prune the rest; rows are first
    rebalanced on it, which splits a busy day over several files.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_od_pairs(pairs: DataFrame, path: str) -> None:
    """Stores the origin-destination pair table as Parquet, replacing the earlier one."""
    pairs.write.mode("overwrite").parquet(path)


def od_json_records(pairs: DataFrame) -> DataFrame:
    """One JSON text per pair with the keys a browser pair table reads.

    Keys are ``etd_from_stage_name``, ``etd_to_stage_name`` and ``"0"`` (the
    ticket count).
    """
    return pairs.select(
        F.to_json(
            F.struct(
                F.col("from_stage").alias("etd_from_stage_name"),
                F.col("to_stage").alias("etd_to_stage_name"),
                F.col("passenger_count").alias("0"),
            )
        ).alias("value")
    )


def export_od_json(pairs: DataFrame, path: str) -> None:
    """Writes one JSON record per pair (JSON lines), replacing the earlier export."""
    od_json_records(pairs).write.mode("overwrite").text(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Writes rejected raw rows with their reason, partitioned by reason."""
    rejected.write.mode("overwrite").partitionBy("reject_reason").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as Parquet to the shared folder and reads it back.

    Later reads start from these files and prune their columns, so a lost
    executor costs a re-read, not a re-run of the scan and shuffles behind them.
    """
    path = run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
