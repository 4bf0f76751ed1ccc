"""Data-quality checks on clean tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.clean import row_hash


def repeated_ticket_numbers(df: DataFrame) -> DataFrame:
    """Ticket numbers issued more than once on the same waybill.

    ``rows`` counts the clean rows of each (waybill, ticket number) and
    ``distinct_rows`` the distinct rows among them over all clean columns,
    compared by hash as in ``drop_duplicate_rows``.
    Two grouped aggregates, the first collapsing equal rows map-side, so a
    busy waybill is never gathered in one task.
    """
    keyed = df.filter(F.col("etd_waybill_no").isNotNull() & F.col("etd_ticket_no").isNotNull())
    row = [row_hash(df.columns, seed).alias(f"_row{seed}") for seed in range(2)]
    per_row = keyed.groupBy("etd_waybill_no", "etd_ticket_no", *row).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(F.col("etd_waybill_no").alias("waybill_no"), F.col("etd_ticket_no").alias("ticket_no"))
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def stage_code_name_conflicts(df: DataFrame) -> DataFrame:
    """Stage codes that appear with more than one normalised stage name.

    Origin and destination (code, name) pairs are pooled and made distinct
    first, so each code's group holds only its distinct names.
    """
    pairs = df.select(
        F.explode(
            F.array(
                F.struct(F.trim("etd_from_stage_ucode").alias("code"), F.col("etd_from_stage_name").alias("name")),
                F.struct(F.trim("etd_to_stage_ucode").alias("code"), F.col("etd_to_stage_name").alias("name")),
            )
        ).alias("p")
    ).select("p.code", "p.name")
    return (
        pairs.filter(F.col("code").isNotNull())
        .distinct()
        .groupBy(F.col("code").alias("stage_ucode"))
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
        .withColumn("n_names", F.size("names").cast("int"))
        .filter(F.col("n_names") > 1)
    )
