"""Cleaning and totals over a stream of ticket export rows.

Rows may arrive in any number of micro-batches and in any order. Cleaning
is the batch cleaning applied to the stream: its repeat check is Spark's
streaming ``dropDuplicates`` over two hashes of all raw columns, whose state
remembers every distinct row seen, so a row equal to one of an earlier batch
is dropped. There is no watermark, because late rows must still count; the
state therefore lives on disk, in the RocksDB state store.

Aggregates are kept exactly once with ``foreachBatch``: each micro-batch
writes its partial sums under its own batch id, overwriting that folder,
so a replayed batch rewrites the same rows and the totals, which are the
sums over all batch folders, never count a row twice. The checkpoint
folder records progress; restarting with it resumes after the last
committed batch. After each batch ``compact_partials`` folds its sums into a
versioned table with one row per key, so readers always find current totals,
however many batches have run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farebox.functions.parse import lenient_date
from farebox.operators.clean import clean_tickets, kept_raw_rows, type_kept_rows
from farebox.operators.flows import od_counts
from farebox.operators.metrics import metric_columns
from farebox.sources import stores
from farebox.sources.schema import RAW_SCHEMA, TOTAL_TYPE
from farebox.sources.sinks import materialize

BATCH = "batch_id"
# The clean columns that each of the streamed totals is made from; no others are kept for it.
OD_COLUMNS = ("etd_ticket_no", "etd_from_stage_name", "etd_to_stage_name")
DAILY_COLUMNS = ("etd_route_name", "etd_ticket_date", "etd_adult", "etd_child", "etd_amount")
MEASURED_COLUMNS = ("etd_amount", "etd_kms")
TOTALLED_COLUMNS = tuple(dict.fromkeys(OD_COLUMNS + DAILY_COLUMNS + MEASURED_COLUMNS))


def read_ticket_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw ticket rows (37 text columns) from the Parquet files of ``path``.

    ``path`` is a folder of files (which may keep growing), a glob, or a
    single file; a single file is read through its folder with a file-name
    filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*RAW_SCHEMA.fieldNames())


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def clean_ticket_stream(raw: DataFrame) -> DataFrame:
    """Clean rows of a raw ticket stream, repeats across batches dropped."""
    return clean_tickets(raw)


_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows held would look each new row up once more.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available(writer: DataStreamWriter, checkpoint: str, spark: SparkSession) -> None:
    """Processes everything available now, batch by batch, then stops. The query's state lives on disk."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        # A query keeps the settings with which it starts.
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def stream_clean_table(raw: DataFrame, out: str, checkpoint: str) -> None:
    """Appends each batch's clean rows to the Parquet table at ``out`` (exactly once via the sink log)."""
    writer = clean_ticket_stream(raw).writeStream.format("parquet").option("path", out).outputMode("append")
    run_available(writer, checkpoint, raw.sparkSession)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Writes one batch's rows to its own folder, replacing a replayed attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")


def stream_partials(
    raw: DataFrame, out: str, checkpoint: str, partial: Callable[[DataFrame], DataFrame],
    after_batch: Callable[[], object] | None = None, columns: tuple[str, ...] = TOTALLED_COLUMNS,
) -> None:
    """Cleans the stream and stores ``partial(clean rows of the batch)`` per batch, then calls ``after_batch``.

    Of the clean rows, ``partial`` gets the ``columns`` named; the others are neither moved nor typed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(partial(batch), out, batch_id)
        if after_batch:
            after_batch()

    clean = clean_ticket_stream(raw).select(*columns)
    run_available(clean.writeStream.foreachBatch(handle), checkpoint, raw.sparkSession)


def read_partials(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All batches' partial rows (an empty table before the first batch)."""
    return spark.read.schema(schema).parquet(out) if _exists(spark, out) else spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# Partial and final aggregates of the streamed jobs.

def od_partial(clean: DataFrame) -> DataFrame:
    return od_counts(clean)


OD_PARTIAL_SCHEMA = "from_stage string, to_stage string, tickets bigint"


def od_final(partials: DataFrame) -> DataFrame:
    return partials.groupBy("from_stage", "to_stage").agg(F.sum("tickets").cast("bigint").alias("passenger_count"))


def _daily_sums(clean: DataFrame, *by: str) -> DataFrame:
    """Sums per route and day, and per ``by``."""
    return (
        clean.select(
            *by,
            F.col("etd_route_name").alias("route_name"),
            lenient_date("etd_ticket_date").alias("ticket_date"),
            F.col("etd_adult").cast("bigint").alias("adult"),
            F.col("etd_child").cast("bigint").alias("child"),
            "etd_amount",
        )
        .groupBy(*by, "route_name", "ticket_date")
        .agg(
            F.sum("adult").alias("adults"),
            F.sum("child").alias("children"),
            F.sum("etd_amount").cast(TOTAL_TYPE).alias("amount"),
        )
    )


def _of_known_days(sums: DataFrame) -> DataFrame:
    return sums.filter(F.col("route_name").isNotNull() & F.col("ticket_date").isNotNull())


def daily_partial(clean: DataFrame) -> DataFrame:
    """Route-day sums of one batch; additive across batches."""
    return _of_known_days(_daily_sums(clean))


DAILY_PARTIAL_SCHEMA = "route_name string, ticket_date date, adults bigint, children bigint, amount decimal(28,4)"


def daily_final(partials: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return (
        partials.groupBy("route_name", "ticket_date")
        .agg(
            F.coalesce(F.sum("adults"), zero).cast("bigint").alias("adults"),
            F.coalesce(F.sum("children"), zero).cast("bigint").alias("children"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("amount"),
        )
        .withColumn("passengers", F.col("adults") + F.col("children"))
    )


def totals_partial(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.sum("etd_amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.sum("etd_kms").cast(TOTAL_TYPE).alias("total_kms"),
    )


TOTALS_PARTIAL_SCHEMA = "total_amount decimal(28,4), total_kms decimal(28,4)"


def totals_final(partials: DataFrame) -> DataFrame:
    sums = partials.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
        F.coalesce(F.sum("total_kms"), F.lit(0)).cast(TOTAL_TYPE).alias("total_kms"),
    )
    return sums.select("total_amount", "total_kms", *metric_columns())


LATENESS_DAYS = 3


def is_late(days: int = LATENESS_DAYS) -> F.Column:
    """A row is late when its upload date is unreadable or more than ``days`` after its service date."""
    upload = lenient_date("etd_last_upd_date")
    lag = F.date_diff(upload, lenient_date("etd_ticket_date"))
    return upload.isNull() | F.coalesce(lag > days, F.lit(False))


def stream_totals_with_lateness(raw: DataFrame, out: str, side: str, checkpoint: str, days: int = LATENESS_DAYS) -> None:
    """Route-day partial totals of rows on time; late rows go, unchanged, to the side table.

    Only late rows keep all their columns through the repeat check; of the
    others no more is moved and typed than their totals need. The batch is
    then summed by ``_late`` too, which is NULL for rows on time. Late rows
    differ in it, so each stays a group of its own, and both tables are
    written from these few groups.
    """
    late = F.when(is_late(days), F.struct(*raw.columns)).alias("_late")
    kept = kept_raw_rows(raw, carried=[late, *map(F.col, DAILY_COLUMNS)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = materialize(_daily_sums(type_kept_rows(batch), "_late"))
        write_batch(type_kept_rows(sums.filter("_late is not null").select("_late.*")), side, batch_id)
        write_batch(_of_known_days(sums.filter("_late is null").drop("_late")), out, batch_id)

    run_available(kept.writeStream.foreachBatch(handle), checkpoint, raw.sparkSession)


def _partials_with_batch(spark: SparkSession, out: str, schema: str) -> DataFrame:
    with_batch = f"{schema}, {BATCH} bigint"
    if not _exists(spark, out):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(out)


def compact_partials(
    spark: SparkSession, out: str, snapshot: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Folds every batch's partial rows into a snapshot version named by the last batch folded.

    ``fold`` sums partial rows into one row per key with the same columns.
    The snapshot is append-only (a new version each time), so a failed
    compaction leaves the previous one intact; readers use
    ``read_compacted``. Returns the batch id folded up to, or None when
    there is nothing to fold.
    """
    parts = _partials_with_batch(spark, out, schema)
    upto = parts.agg(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    done = stores.current_version(spark, snapshot)
    if done is not None and done >= upto:
        return done
    base = stores.read_current(spark, snapshot, schema)
    newer = parts.filter(F.col(BATCH) > (-1 if done is None else done)).drop(BATCH)
    stores.write_version(fold(base.unionByName(newer)), snapshot, int(upto))
    return int(upto)


def read_compacted(spark: SparkSession, out: str, snapshot: str, schema: str) -> DataFrame:
    """Partial rows as of now: the newest snapshot plus the batches written after it."""
    done = stores.current_version(spark, snapshot)
    base = stores.read_current(spark, snapshot, schema)
    parts = _partials_with_batch(spark, out, schema)
    return base.unionByName(parts.filter(F.col(BATCH) > (-1 if done is None else done)).drop(BATCH))


def fold_od(partials: DataFrame) -> DataFrame:
    return partials.groupBy("from_stage", "to_stage").agg(F.sum("tickets").cast("bigint").alias("tickets"))


def fold_daily(partials: DataFrame) -> DataFrame:
    return partials.groupBy("route_name", "ticket_date").agg(
        F.sum("adults").cast("bigint").alias("adults"),
        F.sum("children").cast("bigint").alias("children"),
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
    )


def fold_totals(partials: DataFrame) -> DataFrame:
    return partials.agg(
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"), F.sum("total_kms").cast(TOTAL_TYPE).alias("total_kms")
    )
