"""Mixing sources to target weights along a low-discrepancy schedule.

The n-th slot of the schedule looks at the point frac(n * golden ratio) on
the line of cumulative source weights and belongs to the source it falls in.
Any stretch of the schedule so holds the sources close to their weights.
A source's r-th slot takes the r-th block of equally many words of its
shuffled documents; after the last block it begins again.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from farebox.llm.tables import column, kept, row_key, whole_row
from farebox.operators.sizing import broadcast_bounded

GOLDEN = 0.6180339887498949
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 1024
# Rows that one window of running sums or ranks holds, on average.
GROUP_ROWS = 100_000
# Cells that the line of weights is cut into to find a point's source.
CELLS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words. None takes more than ``most`` times its
    size; the excess goes to the others by weight. With sources sorted by
    the level at which they are full, the common level is that of the first
    source that is not full at it. The windows see one row per source.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("_full", most * F.col("source_size") / F.col("weight"))
    by_full = W.orderBy("_full", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    before = by_full.rowsBetween(W.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(by_full.rowsBetween(W.currentRow, W.unboundedFollowing))
    levels = weighted.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"]
    target = F.least(most * F.col("source_size"), F.coalesce(F.col("weight") * common, most * F.col("source_size")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def _offsets(rows: DataFrame, keys: list[str], part: str, amount: Column) -> DataFrame:
    """Per ``keys`` and ``part``: the sum of ``amount`` over all smaller parts of the same keys."""
    sums = rows.groupBy(*keys, part).agg(F.sum(amount).alias("_sum"))
    before = W.partitionBy(*keys).orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    return sums.select(*keys, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source``, ``rank`` among the source's slots, ``block`` and ``words``.

    The r-th slot of a source takes its block r modulo the number of its
    blocks; the last slot takes only the words its target still lacks.
    Low discrepancy leaves a source at most a few slots short of its target
    or beyond it: slots beyond are left out and missing ones follow at the
    end. Ranks count within stretches of slots plus the counts of earlier
    stretches, so many tasks rank a source that has most of the slots.
    """
    goal, size = F.round("target").cast("bigint"), F.col("source_size")
    line = (
        targets.filter("target >= 0.5")
        .withColumns({"_goal": goal, "_high": F.sum("target").over(W.orderBy(F.col("source").asc_nulls_last()))})
        .withColumn("_low", F.col("_high") - F.col("target"))
        .withColumn("_blocks", F.ceil(size / block_words))
        .withColumn("_rest", F.col("_goal") % size)
        .withColumn("_needed", F.floor(F.col("_goal") / size) * F.col("_blocks") + F.ceil(F.col("_rest") / block_words))
    )
    total = line.agg(F.max("_high")).first()[0] or 0.0
    cell = F.least(F.floor(F.col("_x") / F.lit(total or 1.0) * CELLS), F.lit(CELLS - 1))
    points = line.sparkSession.range(ceil(total / block_words)).select(
        F.col("id").alias("slot"), ((F.col("id") * F.lit(GOLDEN)) % 1.0 * F.lit(total)).alias("_x")
    )
    cells = line.select(
        "source",
        "_low",
        "_high",
        F.explode(F.sequence(*[cell_of.cast("bigint") for cell_of in (F.least(F.floor(F.col(c) / F.lit(total or 1.0) * CELLS), F.lit(CELLS - 1)) for c in ("_low", "_high"))])).alias("_cell"),
    )
    hit = (
        points.withColumn("_cell", cell)
        .join(cells, "_cell")
        .filter("_x >= _low and _x < _high")
        .select("slot", "source", F.floor(F.col("slot") / GROUP_ROWS).alias("_part"))
    )
    ahead = _offsets(hit, ["source"], "_part", F.lit(1))
    ranked = (
        hit.withColumn("_within", F.row_number().over(W.partitionBy("source", "_part").orderBy("slot")) - 1)
        .join(ahead.withColumnsRenamed({"source": "_s", "_part": "_p"}), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        .select("slot", "source", (F.col("_within") + F.col("_offset")).alias("rank"))
    )
    reached = ranked.groupBy(F.col("source").alias("_s")).agg(F.max("rank").alias("_last"))
    missing = (
        line.join(reached, F.col("source").eqNullSafe(F.col("_s")), "left")
        .withColumn("_next", F.coalesce(F.col("_last") + 1, F.lit(0)))
        .filter("_next < _needed")
        .select(F.lit(None).cast("bigint").alias("slot"), "source", F.explode(F.expr("sequence(_next, _needed - 1)")).alias("rank"))
    )
    needs = line.select(F.col("source").alias("_s"), "_needed", "_blocks", "_rest")
    last = (F.col("rank") == F.col("_needed") - 1) & (F.col("_rest") > 0)
    return (
        ranked.unionByName(missing)
        .join(needs, F.col("source").eqNullSafe(F.col("_s")))
        .filter("rank < _needed")
        .select(
            "slot",
            "source",
            "rank",
            (F.col("rank") % F.col("_blocks")).alias("block"),
            F.when(last, (F.col("_rest") - 1) % block_words + 1).otherwise(block_words).alias("words"),
        )
    )


def laid_out(docs: DataFrame, parts: int, seed: int = 0) -> DataFrame:
    """Adds ``first``: the words of the same source before each document once its documents are shuffled.

    ``docs`` has ``row`` (a key), ``source`` and ``size``. Documents are
    ordered by hash in ``parts`` ranges of it, each summed on its own.
    """
    order = F.xxhash64("row", F.lit(seed))
    spread = docs.withColumn("_order", order).withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(parts)))
    running = W.partitionBy("source", "_part").orderBy("_order", "row", "size").rowsBetween(W.unboundedPreceding, -1)
    ahead = _offsets(spread, ["source"], "_part", F.col("size")).withColumnsRenamed({"source": "_source", "_part": "_p"})
    return (
        spread.withColumn("_running", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .join(ahead, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
        .withColumn("first", F.col("_running") + F.col("_offset"))
        .drop("_order", "_part", "_running", "_offset", "_source", "_p")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: id, ``row``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``row`` is a hash of the whole input row, by which callers find it again.
    A source's last slot takes only what its target still lacks, so the words
    taken meet the target to within one word. Documents without words take
    part with 0. The same input gives the same mix.
    """
    sized = kept(
        docs.select(
            column(id_col), column(source_col).alias("source"), word_count(column(text_col)).alias("size"), row_key(docs).alias("row")
        ),
        "mix-sizes",
    )
    targets = kept(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    uses = (
        schedule(targets, block_words)
        .groupBy(F.col("source").alias("_s"), F.col("block").alias("_b"))
        .agg(F.sum((F.col("words") == block_words).cast("int")).alias("_whole"), F.max(F.when(F.col("words") < block_words, F.col("words"))).alias("_cut"))
    )
    same = F.col("source").eqNullSafe(F.col("_s"))
    parts = ceil(sized.count() / GROUP_ROWS) or 1
    pieces = (
        laid_out(sized, parts, seed)
        .filter("size > 0")
        .withColumn("block", F.explode(F.expr(f"sequence(first div {block_words}, (first + size - 1) div {block_words})")))
        .withColumn("_from", F.greatest(F.col("first") - F.col("block") * block_words, F.lit(0)))
        .withColumn("_to", F.least(F.col("first") + F.col("size") - F.col("block") * block_words, F.lit(block_words)))
    )
    whole = F.coalesce("_whole", F.lit(0)) * (F.col("_to") - F.col("_from"))
    cut = F.greatest(F.least("_to", F.coalesce("_cut", F.lit(0))) - F.col("_from"), F.lit(0))
    taken = (
        pieces.join(uses, same & (F.col("block") == F.col("_b")), "left")
        .groupBy(id_col, "source", "row", "size", "first")
        .agg(F.sum(whole + cut).cast("bigint").alias("taken"))
        .drop("first")
    )
    empty = sized.filter("size = 0").select(id_col, "source", "row", "size", F.lit(0).cast("bigint").alias("taken"))
    full = targets.withColumnRenamed("source", "_s")
    return (
        taken.unionByName(empty)
        .join(broadcast_bounded(full, targets.count()), same)
        .select(id_col, "row", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with their own columns: each as often as the mix takes it.

    Documents stay whole: one that the mix takes in part counts if at least
    half of its words are taken, which touches at most two documents of a
    source. Rows repeated in full share what was taken of all of them.
    """
    plan = mix_sources(docs, **options).withColumn("_times", F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    times = plan.filter("_times > 0").groupBy(F.col("row").alias("_of")).agg(F.max("_times").alias("_times"))
    return (
        docs.select(whole_row(docs).alias("_row"), row_key(docs).alias("_key"))
        .join(times, F.col("_key") == F.col("_of"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select("_row.*")
    )
