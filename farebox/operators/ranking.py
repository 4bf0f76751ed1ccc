"""0-based positions in a global sort order, computed without gathering rows in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.config import shared_dir

_ROW_BITS = 33


def sorted_positions(df: DataFrame, keys: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``keys`` with each row's 0-based position in that order.

    The sort is range-partitioned and then checkpointed, so partition
    boundaries stay fixed; the rows per partition are counted (one number
    per partition), turned into offsets, and each row's position is its
    partition's offset plus its index inside the partition. Every step is
    distributed; only the per-partition counts reach the driver.
    """
    shared_dir(df.sparkSession)
    frozen = df.orderBy(*keys).checkpoint(eager=True)
    tagged = frozen.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return frozen.withColumn(name, F.lit(None).cast("int")).limit(0)
    pids = sorted(counts)
    offsets = dict(zip(pids, [0] + list(accumulate(counts[p] for p in pids))[:-1]))
    offset = F.element_at(
        F.create_map(*[x for p in pids for x in (F.lit(p), F.lit(offsets[p]))]), F.col("_pid")
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return tagged.withColumn(name, (offset + within).cast("bigint")).drop("_pid", "_mid")
