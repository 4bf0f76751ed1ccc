"""Origin-destination flows between stages.

The matrix is kept long, ``(from_stage, to_stage, tickets)``, and only the
pairs that occur are ever counted. The dense grid, its positions and its
min-max scaling are derived from two small facts per axis (the sorted
distinct stages and their number) plus one global aggregate, so the ticket
rows are shuffled once, by the grouped count with map-side partial
aggregation.

Axes are sorted by Unicode code point (Spark compares strings as UTF-8
bytes, which orders them the same way) and built separately, so the
matrix need not be square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.text import contains_all_words
from farebox.operators.ranking import sorted_positions
from farebox.operators.sizing import broadcast_bounded

ORIGIN = "etd_from_stage_name"
DESTINATION = "etd_to_stage_name"


def od_counts(df: DataFrame, origin: str = ORIGIN, destination: str = DESTINATION) -> DataFrame:
    """Ticket count per observed directed stage pair.

    Counts non-NULL ticket numbers: tickets, not people, and a pair whose
    ticket numbers are all NULL stays with 0.
    """
    return df.groupBy(F.col(origin).alias("from_stage"), F.col(destination).alias("to_stage")).agg(
        F.count("etd_ticket_no").alias("tickets")
    )


def od_pairs(df: DataFrame, measure: str = "tickets") -> DataFrame:
    """The pair table ``(from_stage, to_stage, passenger_count)``.

    ``measure="tickets"`` counts tickets with a number; ``"passengers"``
    sums adults and children, each sum skipping NULLs.
    """
    if measure == "tickets":
        return od_counts(df).withColumnRenamed("tickets", "passenger_count")
    if measure == "passengers":
        return od_passengers(df).select("from_stage", "to_stage", F.col("passengers").alias("passenger_count"))
    raise ValueError(f"unknown measure: {measure}")


def od_passengers(df: DataFrame) -> DataFrame:
    """People and tickets per observed pair: ``sum(adult) + sum(child)`` and the ticket count."""
    zero = F.lit(0).cast("bigint")
    return df.groupBy(F.col(ORIGIN).alias("from_stage"), F.col(DESTINATION).alias("to_stage")).agg(
        (
            F.coalesce(F.sum(F.col("etd_adult").cast("bigint")), zero)
            + F.coalesce(F.sum(F.col("etd_child").cast("bigint")), zero)
        ).alias("passengers"),
        F.count("etd_ticket_no").alias("tickets"),
    )


def axis_positions(stages: DataFrame, name: str, pos: str) -> DataFrame:
    """0-based positions of the distinct values of one axis, in code point order."""
    ranked = sorted_positions(stages.select(name).distinct(), [F.col(name)], pos)
    return ranked.select(name, F.col(pos).cast("int").alias(pos))


def od_axes(counts: DataFrame, n_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Positioned origin and destination axes of a pair-count table.

    Both axes are numbered by one sort over (axis, stage); destinations'
    positions are then shifted down by the number of origins.
    """
    both = (
        counts.select(F.lit(0).alias("axis"), F.col("from_stage").alias("stage"))
        .unionByName(counts.select(F.lit(1).alias("axis"), F.col("to_stage").alias("stage")))
        .distinct()
    )
    ranked = sorted_positions(both, [F.col("axis"), F.col("stage")], "pos")
    if n_rows is None:
        n_rows = ranked.filter("axis = 0").count()
    origins = ranked.filter("axis = 0").select(F.col("stage").alias("from_stage"), F.col("pos").cast("int").alias("row_pos"))
    destinations = ranked.filter("axis = 1").select(
        F.col("stage").alias("to_stage"), (F.col("pos") - F.lit(n_rows)).cast("int").alias("col_pos")
    )
    return origins, destinations


class GridScale:
    """Axis lengths and the minimum and maximum over the whole dense grid.

    The grid's zeros count, so the minimum is 0 whenever fewer pairs are
    observed than the grid has cells; the full grid is never built for it.
    These are four numbers read from one aggregate over the pair counts.
    """

    def __init__(self, n_rows: int, n_cols: int, grid_min: int, grid_max: int, n_pairs: int = 0):
        self.n_rows, self.n_cols, self.grid_min, self.grid_max = n_rows, n_cols, grid_min, grid_max
        self.n_pairs = n_pairs

    @classmethod
    def of(cls, counts: DataFrame) -> "GridScale":
        r = counts.agg(
            F.count_distinct("from_stage").alias("n_rows"),
            F.count_distinct("to_stage").alias("n_cols"),
            F.count(F.lit(1)).alias("n_pairs"),
            F.min("tickets").alias("lo"),
            F.max("tickets").alias("hi"),
        ).first()
        n_rows, n_cols = int(r["n_rows"]), int(r["n_cols"])
        if r["n_pairs"] == 0:
            return cls(0, 0, 0, 0)
        full = r["n_pairs"] >= n_rows * n_cols
        return cls(n_rows, n_cols, int(r["lo"]) if full else 0, int(r["hi"]), int(r["n_pairs"]))


def scaled(tickets: Column, lo: int, hi: int) -> Column:
    """Min-max scaling, NULL when every cell is equal."""
    if hi <= lo:
        return F.lit(None).cast("double")
    return (tickets - F.lit(lo)).cast("double") / F.lit(float(hi - lo))


CELLS_PER_PARTITION = 1 << 20
CELLS_PER_STRIP = 1 << 16
MAX_PARTITIONS = 10_000
# Most observed pairs, about 24 bytes each, that are broadcast as lines of the grid.
LINES_MAX_PAIRS = 4_000_000


def _lines(counts: DataFrame, origins: DataFrame, destinations: DataFrame, scale: GridScale) -> DataFrame:
    """One row per origin with its observed cells in order of position.

    ``seen`` has each cell's position, its count and the position seen
    before it (-1 at first); ``last`` is the position of the last one.
    """
    zero = F.lit(0).cast("bigint")
    before = F.lag("col_pos", 1, -1).over(Window.partitionBy("from_stage").orderBy("col_pos"))
    cell = F.struct("col_pos", before.alias("before"), F.coalesce("tickets", zero).alias("tickets"))
    return (
        counts.join(broadcast_bounded(destinations, scale.n_cols), "to_stage")
        .select("from_stage", "col_pos", cell.alias("cell"))
        .groupBy("from_stage")
        .agg(F.array_sort(F.collect_list("cell")).alias("seen"), F.max("col_pos").alias("last"))
        .join(broadcast_bounded(origins, scale.n_rows), "from_stage")
    )


def _line_tickets() -> Column:
    """The counts of a line's cells from ``c0`` up to ``c1``, zeros filled, built in one walk over ``seen``."""
    zero = F.lit(0).cast("bigint")
    c0, c1 = F.col("c0"), F.col("c1")

    def zeros(after: Column, until: Column) -> Column:
        return F.array_repeat(zero, F.greatest(F.lit(0), F.least(until, c1) - F.greatest(after + 1, c0)))

    def one(cell: Column) -> Column:
        inside = (cell["col_pos"] >= c0) & (cell["col_pos"] < c1)
        return F.concat(zeros(cell["before"], cell["col_pos"]), F.array_repeat(cell["tickets"], inside.cast("int")))

    return F.concat(F.flatten(F.transform("seen", one)), zeros(F.col("last"), c1))


def _strips(blocks: DataFrame) -> DataFrame:
    """Cuts blocks into strips of whole rows with about ``CELLS_PER_STRIP`` cells each, or one row if that has more."""
    height = F.greatest(F.lit(1), F.floor(F.lit(CELLS_PER_STRIP) / (F.col("c1") - F.col("c0")))).cast("int")
    tops = F.sequence(F.col("r0"), F.greatest("r0", F.col("r1") - 1), height)
    return (
        blocks.withColumn("_height", height)
        .withColumn("_top", F.explode(tops))
        .withColumns({"r0": F.col("_top"), "r1": F.least("r1", F.col("_top") + F.col("_height"))})
        .drop("_height", "_top")
    )


def _block_cells(counts: DataFrame, blocks: DataFrame, scale: GridScale) -> DataFrame:
    """Expands ``blocks`` (rows with bounds r0, r1, c0, c1) into named cells with their counts.

    Each block row is exploded into its row positions and joined to the
    line of that origin, which gives all its cells in the block at once: cells
    never cross the network. The block rows' cell count is measured first,
    and the (block, row) pairs are spread so that no task expands more than
    about ``CELLS_PER_PARTITION`` cells, however large the grid.
    """
    origins, destinations = od_axes(counts, scale.n_rows)
    blocks = blocks.filter((F.col("r0") < F.col("r1")) & (F.col("c0") < F.col("c1")))
    cells = blocks.agg(F.sum((F.col("r1") - F.col("r0")).cast("bigint") * (F.col("c1") - F.col("c0")))).first()[0] or 0
    parts = min(MAX_PARTITIONS, max(1, -(-int(cells) // CELLS_PER_PARTITION)))
    if parts > 1:
        blocks = _strips(blocks).repartition(parts)
    rows = blocks.withColumn("row_pos", F.explode(F.sequence("r0", F.col("r1") - 1)))
    # Many blocks share the first positions, so the lines (as large as the
    # observed pairs) and the axes, counts known, are broadcast when small.
    return (
        rows.join(broadcast_bounded(_lines(counts, origins, destinations, scale), scale.n_pairs, LINES_MAX_PAIRS), "row_pos")
        .select(*rows.columns, "from_stage", F.posexplode(_line_tickets()).alias("_at", "tickets"))
        .withColumn("col_pos", F.col("c0") + F.col("_at"))
        .drop("_at")
        .join(broadcast_bounded(destinations, scale.n_cols), "col_pos")
    )


def od_dense(counts: DataFrame, scale: GridScale | None = None) -> DataFrame:
    """Every origin with every destination, 0 where unseen, with positions and scaled values.

    ``counts`` is a pair-count table; materialise it (``checkpoint``) first
    when it comes from a large scan, since it is read three times.
    """
    scale = scale or GridScale.of(counts)
    return od_blocks(counts, counts.sparkSession.range(1).select(
        F.lit(0).alias("_sr"), F.lit(scale.n_rows).alias("_er"),
        F.lit(0).alias("_sc"), F.lit(scale.n_cols).alias("_ec"),
    ), scale)


def od_normalize(cells: DataFrame, scale: GridScale | None = None) -> DataFrame:
    """Adds ``scaled = (tickets - min) / (max - min)`` to a dense cell table, NULL when all are equal.

    ``cells`` holds every cell of the grid, zeros filled (as ``od_dense``
    gives); without ``scale`` its minimum and maximum are read from it.
    """
    if scale is None:
        r = cells.agg(F.min("tickets").alias("lo"), F.max("tickets").alias("hi")).first()
        lo, hi = (r["lo"] or 0), (r["hi"] or 0)
    else:
        lo, hi = scale.grid_min, scale.grid_max
    return cells.withColumn("scaled", scaled(F.col("tickets"), int(lo), int(hi)))


def od_normalized(counts: DataFrame, scale: GridScale | None = None) -> DataFrame:
    """The full dense matrix in long form with counts and min-max scaled values."""
    return od_dense(counts, scale).select("from_stage", "to_stage", "tickets", "scaled")


def resolve_bounds(start: Column, end: Column, length: int) -> tuple[Column, Column]:
    """Half-open slice bounds with negative positions counted from the end, clamped."""
    n = F.lit(length)

    def one(b: Column) -> Column:
        b = F.when(b < 0, b + n).otherwise(b)
        return F.least(F.greatest(b, F.lit(0)), n).cast("int")

    return one(start), one(end)


def od_slice(
    counts: DataFrame,
    start_row: int = 0,
    end_row: int = 20,
    start_col: int = 0,
    end_col: int = 20,
    scale: GridScale | None = None,
) -> DataFrame:
    """The heatmap's data: a positional block of the scaled dense matrix.

    Bounds are 0-based and half-open, with negative values counted from the
    end and clamped, as list slicing does. Only the block's cells are built;
    the scaling still uses the minimum and maximum of the whole grid.
    """
    bounds = counts.sparkSession.range(1).select(
        F.lit(start_row).alias("_sr"), F.lit(end_row).alias("_er"),
        F.lit(start_col).alias("_sc"), F.lit(end_col).alias("_ec"),
    )
    return od_blocks(counts, bounds, scale)


def od_blocks(counts: DataFrame, bounds: DataFrame, scale: GridScale | None = None) -> DataFrame:
    """Cells of blocks given as rows of ``_sr, _er, _sc, _ec`` bounds (bigint, NULL-free).

    Extra columns of ``bounds`` (a request id, say) are carried to every
    cell of that row's block.
    """
    scale = scale or GridScale.of(counts)
    r0, r1 = resolve_bounds(F.col("_sr"), F.col("_er"), scale.n_rows)
    c0, c1 = resolve_bounds(F.col("_sc"), F.col("_ec"), scale.n_cols)
    blocks = bounds.withColumns({"r0": r0, "r1": r1, "c0": c0, "c1": c1}).drop("_sr", "_er", "_sc", "_ec")
    extra = [c for c in blocks.columns if c not in ("r0", "r1", "c0", "c1")]
    return _block_cells(counts, blocks, scale).select(
        "from_stage", "to_stage", "col_pos", "row_pos", *extra, "tickets",
        scaled(F.col("tickets"), scale.grid_min, scale.grid_max).alias("scaled"),
    )


# Most destinations that Spark's pivot turns into columns; more are laid out in Arrow batches.
WIDE_MAX_COLUMNS = 10_000


def od_wide(counts: DataFrame, destinations: list[str] | None = None) -> DataFrame:
    """One row per origin of ``od_counts`` and one column per destination, zeros filled, both sorted.

    The destinations become the output schema: pass them, or they are read
    from ``counts``, which should then be materialised. Column names are the
    stage names as they are, dots included.
    """
    if destinations is None:
        destinations = [r[0] for r in counts.select("to_stage").distinct().orderBy("to_stage").collect()]
    if len(destinations) > WIDE_MAX_COLUMNS:
        return _very_wide(counts, destinations)
    wide = counts.groupBy("from_stage").pivot("to_stage", destinations).agg(F.first("tickets"))
    zero = F.lit(0).cast("bigint")
    return wide.select(
        "from_stage", *[F.coalesce(F.col("`" + d.replace("`", "``") + "`"), zero).alias(d) for d in destinations]
    ).orderBy("from_stage")


def _very_wide(counts: DataFrame, destinations: list[str]) -> DataFrame:
    """``od_wide`` for any number of columns: origins are sorted with their observed cells only, then filled in."""
    names = ["from_stage", *destinations]
    rows_at_once = max(1, CELLS_PER_PARTITION // len(destinations))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {stage: k for k, stage in enumerate(destinations)}
        for batch in batches:
            for first in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(first, rows_at_once)
                cells = np.zeros((len(at), part.num_rows), "int64")
                for row, seen in enumerate(part.column("seen").to_pylist()):
                    for cell in seen:
                        if cell["to_stage"] in at:
                            cells[at[cell["to_stage"]], row] = cell["tickets"] or 0
                yield pa.RecordBatch.from_arrays([part.column("from_stage"), *map(pa.array, cells)], names=names)

    origins = counts.groupBy("from_stage").agg(F.collect_list(F.struct("to_stage", "tickets")).alias("seen"))
    parts = min(MAX_PARTITIONS, -(-origins.count() // rows_at_once) or 1)
    schema = T.StructType([T.StructField("from_stage", T.StringType()), *[T.StructField(d, T.LongType()) for d in destinations]])
    return origins.repartitionByRange(parts, "from_stage").sortWithinPartitions("from_stage").mapInArrow(fill, schema)


def od_search(pairs: DataFrame, from_text: str = "", to_text: str = "") -> DataFrame:
    """Pairs whose origin contains every word of ``from_text`` and destination every word of ``to_text``."""
    return pairs.filter(contains_all_words("from_stage", from_text) & contains_all_words("to_stage", to_text))


SORT_COLUMNS = ("from_stage", "to_stage", "passenger_count")


def od_sort_keys(by: str = "from_stage", descending: bool = False) -> list[Column]:
    """Sort order of the pair table: the chosen column, then the pair as tie-break."""
    if by not in SORT_COLUMNS:
        raise ValueError(f"cannot sort pairs by {by}")
    key = F.col(by).desc() if descending else F.col(by).asc()
    return [key, F.col("from_stage").asc(), F.col("to_stage").asc()]


def od_sort(pairs: DataFrame, by: str = "from_stage", descending: bool = False) -> DataFrame:
    """The pair table ordered by one of its columns, ties broken by the pair, with 0-based positions."""
    ranked = sorted_positions(pairs, od_sort_keys(by, descending))
    return ranked.select(F.col("position").cast("int"), "from_stage", "to_stage", "passenger_count")


def od_page(
    pairs: DataFrame, page: int = 0, size: int = 10, by: str = "from_stage", descending: bool = False
) -> DataFrame:
    """One page of the sorted pair table with each row's 0-based position.

    Positions come from the distributed sort of ``od_sort``, so a deep page
    gathers no more rows in one task than the first.
    """
    if page < 0 or size < 1:
        raise ValueError("page must be >= 0 and size >= 1")
    first = page * size
    return od_sort(pairs, by, descending).filter(F.col("position").between(first, first + size - 1))


def od_top_pairs(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pairs by count, ties by the pair, ranked from 1.

    Spark keeps the first ``k`` rows per partition and merges them; only
    these ``k`` rows are then numbered.
    """
    keys = od_sort_keys("passenger_count", descending=True)
    rank = F.row_number().over(Window.orderBy(*keys)).alias("rank")
    return pairs.orderBy(*keys).limit(k).select(rank, "from_stage", "to_stage", "passenger_count")


def od_top_destinations_per_origin(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Each origin's ``k`` most frequent destinations, ties by destination name."""
    w = Window.partitionBy("from_stage").orderBy(F.col("passenger_count").desc(), F.col("to_stage").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("from_stage", "rank", "to_stage", "passenger_count")
    )


def od_reverse_balance(pairs: DataFrame) -> DataFrame:
    """Tickets each way between every unordered pair of different stages.

    Each directed pair is keyed by its unordered pair and folded with one
    grouped aggregate, so no join of the pair table with itself is needed.
    """
    a = F.least("from_stage", "to_stage")
    b = F.greatest("from_stage", "to_stage")
    forward = F.col("from_stage") < F.col("to_stage")
    zero = F.lit(0).cast("bigint")
    return (
        pairs.filter(F.col("from_stage") != F.col("to_stage"))
        .groupBy(a.alias("stage_a"), b.alias("stage_b"))
        .agg(
            F.coalesce(F.sum(F.when(forward, F.col("passenger_count"))), zero).cast("bigint").alias("a_to_b"),
            F.coalesce(F.sum(F.when(~forward, F.col("passenger_count"))), zero).cast("bigint").alias("b_to_a"),
        )
        .withColumn("imbalance", F.col("a_to_b") - F.col("b_to_a"))
    )


def stage_activity(df: DataFrame) -> DataFrame:
    """Boardings and alightings per stage, in tickets and passengers.

    Tickets are summed per stage pair first. Each pair then counts once as
    boardings at its origin and once as alightings at its destination.
    """
    pairs = df.groupBy(ORIGIN, DESTINATION).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(F.col("etd_adult").cast("bigint")).alias("adult"),
        F.sum(F.col("etd_child").cast("bigint")).alias("child"),
    )
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(ORIGIN).alias("stage"), F.lit(True).alias("boarding")),
                F.struct(F.col(DESTINATION).alias("stage"), F.lit(False).alias("boarding")),
            )
        ).alias("s"),
        "tickets",
        "adult",
        "child",
    ).select("s.stage", "s.boarding", "tickets", "adult", "child")
    zero = F.lit(0).cast("bigint")
    on = F.col("boarding")

    def people(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("adult"))), zero) + F.coalesce(
            F.sum(F.when(side, F.col("child"))), zero
        )

    return sides.groupBy("stage").agg(
        F.coalesce(F.sum(F.when(on, F.col("tickets"))), zero).alias("boardings"),
        F.coalesce(F.sum(F.when(~on, F.col("tickets"))), zero).alias("alightings"),
        people(on).alias("boarding_passengers"),
        people(~on).alias("alighting_passengers"),
    )


def od_counts_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Pair ticket counts per value of ``key`` (a date or a route, say)."""
    return df.groupBy(key.alias(name), F.col(ORIGIN).alias("from_stage"), F.col(DESTINATION).alias("to_stage")).agg(
        F.count("etd_ticket_no").alias("tickets")
    )


def od_distance_spread(df: DataFrame) -> DataFrame:
    """Smallest, largest and mean recorded distance per stage pair, and their spread."""
    return (
        df.groupBy(F.col(ORIGIN).alias("from_stage"), F.col(DESTINATION).alias("to_stage"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("etd_kms").alias("min_kms"),
            F.max("etd_kms").alias("max_kms"),
            F.avg(F.col("etd_kms").cast("double")).alias("mean_kms"),
        )
        .withColumn("spread", (F.col("max_kms") - F.col("min_kms")).cast("decimal(18,4)"))
    )
