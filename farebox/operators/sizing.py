"""Broadcasting only sides whose row count is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join broadcasts (about 60 MB of pair rows).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_bounded(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its ``rows`` (known or measured) are within ``max_rows``.

    Used where the other side of a join can hold one key very many times
    (every report request asks for the first matrix positions, say): a
    broadcast side keeps such keys from landing in one task. Above the
    bound the join is left to Spark, whose adaptive execution splits
    skewed partitions.
    """
    return F.broadcast(df) if rows <= max_rows else df
