"""Reading tables, keeping intermediate ones, and matching rows again by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.config import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later steps read the files, so a lost executor costs a re-read, and
    readers prune columns.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text; with the row's id it finds the row again without moving the text."""
    return F.xxhash64(text)


def column(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col(f"`{name}`")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, which keeps their names apart from any others."""
    return F.struct(*map(column, df.columns))


def row_key(df: DataFrame) -> Column:
    """A 64-bit key of all columns of a row; maps, which Spark doesn't hash, count as their JSON text."""
    hashable = [F.to_json(F.struct(column(f.name))) if "map<" in f.dataType.simpleString() else column(f.name) for f in df.schema]
    return F.xxhash64(*hashable)


def learning_sample(rows: DataFrame, order: Column, most: int) -> DataFrame:
    """At most about ``most`` rows of ``rows``: those with the smallest hash of ``order``.

    The cut-off is found on the hashes alone, so no text moves to find it.
    Rows that tie at the cut-off all stay.
    """
    ranked = rows.withColumn("_h", F.xxhash64(order, F.lit(17)))
    cut = ranked.select("_h").orderBy("_h").limit(most).agg(F.max("_h")).first()[0]
    return ranked.filter(F.col("_h") <= F.lit(cut)).drop("_h") if cut is not None else ranked.drop("_h")
