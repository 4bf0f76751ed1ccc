"""Exact duplicates, found by length first, then by a prefix, and only then by the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import column, kept, whole_row
from farebox.operators.sizing import broadcast_bounded

PREFIX_CHARS = 128


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of two or more rows with equal texts: ``digest``, ``keep_id``, ``group_size``.

    Lengths that only one text has are ruled out first, then pairs of length
    and prefix hash. The whole text is hashed only for rows that are still in
    question. Counts aggregate before they shuffle, and texts never move
    while the surviving keys are few enough to broadcast (beyond that bound
    Spark joins by shuffle). ``keep_id`` is the smallest id; null ids lose
    to any other, and a group of null ids alone keeps null.
    """
    text = normalised(column(text_col))
    rows = docs.select(column(id_col).alias("_id"), text.alias("_text")).select(
        "_id", "_text", F.length("_text").alias("_len"), F.xxhash64(F.substring("_text", 1, PREFIX_CHARS)).alias("_prefix")
    )
    prefixes = kept(rows.groupBy("_len", "_prefix").agg(F.count(F.lit(1)).alias("_n")), "exact-prefixes")
    lengths = prefixes.groupBy("_len").agg(F.sum("_n").alias("_m")).filter("_m > 1").select("_len")
    alike = kept(prefixes.filter("_n > 1").join(lengths, "_len", "left_semi").select("_len", "_prefix"), "exact-alike")
    return (
        rows.join(broadcast_bounded(alike, alike.count()), ["_len", "_prefix"], "left_semi")
        .select("_id", F.sha2(F.col("_text").cast("binary"), 256).alias("digest"))
        .groupBy("digest")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays. If that very row is
    repeated, one of its copies stays. Null and empty texts are equal. Rows
    repeated in full are counted before they are matched, so a text that a
    third of all rows share costs its group one row per id.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    ids = (
        docs.select(F.col(id_col), text_digest(F.col(text_col)).alias("text_sha256"))
        .groupBy(id_col, "text_sha256")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    matched = ids.join(groups, F.col("text_sha256") == F.col("digest"), "left")
    keep = F.when(F.col("digest").isNull(), F.col(id_col)).otherwise(F.col("keep_id"))
    return matched.select(
        id_col,
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
        "text_sha256",
    ).select(
        id_col,
        "keep_id",
        "group_size",
        (F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Texts in no group pass straight through; only rows of a group are
    matched with the one that stays.
    """
    groups = kept(duplicate_groups(docs, id_col, text_col), "exact-groups")
    marked = docs.select(whole_row(docs).alias("_row"), column(id_col).alias("_id"), text_digest(column(text_col)).alias("_digest")).join(
        broadcast_bounded(groups, groups.count()), F.col("_digest") == F.col("digest"), "left"
    )
    single = marked.filter(F.col("digest").isNull()).select("_row.*")
    stays = marked.filter(F.col("digest").isNotNull() & F.col("_id").eqNullSafe(F.col("keep_id")))
    return single.unionByName(stays.dropDuplicates(["_digest"]).select("_row.*"))
