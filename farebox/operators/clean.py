"""Cleaning the raw ticket export.

The order of the steps matters: the NULL check and the duplicate check run
on the raw text, before any cast or trim. A junk ticket number therefore passes the NULL
check, becomes NULL when typed, and the row stays; ``' alpha '`` and
``'ALPHA'`` are two different rows for the duplicate check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parse import (
    lenient_date,
    lenient_decimal,
    lenient_double,
    lenient_int,
    valid_time,
)
from farebox.functions.text import normalize_stage
from farebox.sources.sinks import materialize
from farebox.sources.schema import (
    CLEAN_INTEGER_COLUMNS,
    DATE_COLUMNS,
    DECLARED_INTEGER_COLUMNS,
    LONG_COLUMNS,
    MEASURE_COLUMNS,
    RAW_COLUMNS,
    REQUIRED_COLUMNS,
    STAGE_COLUMNS,
    TIME_COLUMNS,
    declared_kind,
)

NON_NEGATIVE_COLUMNS = ("etd_amount", "etd_kms")


def _present(df: DataFrame, cols) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def drop_incomplete(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Drops rows where any required column is NULL; a lone space is not NULL.

    Written as a conjunction of ``IS NOT NULL`` tests (not ``dropna``) so
    that Spark pushes them into the Parquet scan.
    """
    cols = _present(df, required)
    if not cols:
        return df
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def row_hash(cols: list[str], seed: int = 0) -> Column:
    """A 64-bit hash over columns that tells NULL from text and one column from the next."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def drop_duplicate_rows(df: DataFrame, carried: list[Column] | None = None) -> DataFrame:
    """Keeps one row of each set of rows equal on every column, NULLs equal.

    Never narrow the columns first: two exports of one ticket that differ
    anywhere are two rows. Rows are compared by two 64-bit hashes over all
    columns (a billion different rows hold an equal pair with a chance of
    about 1e-21), so only the columns that are used afterwards cross the
    network, and a stream remembers 16 bytes a row. ``carried``, computed
    before rows move, replaces the columns of the rows kept.
    """
    keys = {f"_row{seed}": row_hash(df.columns, seed) for seed in range(2)}
    hashed = df.withColumns(keys)
    if carried:
        hashed = hashed.select(*keys, *carried)
    return hashed.dropDuplicates(list(keys)).drop(*keys)


# Most hashes of repeated rows, 8 bytes each, that a join broadcasts.
REPEATED_MAX_ROWS = 5_000_000


def distinct_whole_rows(df: DataFrame) -> DataFrame:
    """The rows of ``drop_duplicate_rows`` for uses that need every column.

    A first pass finds the row hashes that occur more than once. Rows with
    any other hash have no copy and stay where they are; only the rest cross
    the network, where they are compared column by column. If more than
    ``REPEATED_MAX_ROWS`` hashes are repeated, all rows do.
    """
    hashed = df.withColumn("_row", row_hash(df.columns))
    repeated = materialize(hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_row"))
    if repeated.count() > REPEATED_MAX_ROWS:
        return df.dropDuplicates()
    alone = hashed.join(F.broadcast(repeated), "_row", "left_anti")
    copied = materialize(hashed.join(F.broadcast(repeated), "_row", "left_semi").dropDuplicates())
    return alone.unionByName(copied).drop("_row")


def non_negative_condition(cols=NON_NEGATIVE_COLUMNS) -> Column:
    """Every measure reads as a number >= 0; NaN passes, unreadable text fails."""
    return reduce(lambda a, b: a & b, [lenient_double(c) >= 0 for c in cols])


def filter_non_negative(df: DataFrame, cols=NON_NEGATIVE_COLUMNS) -> DataFrame:
    """Keeps rows whose amount and distance read as numbers >= 0 (NaN passes)."""
    cols = _present(df, cols)
    if not cols:
        return df
    return df.filter(F.coalesce(non_negative_condition(cols), F.lit(False)))


def cast_integers(df: DataFrame, cols=CLEAN_INTEGER_COLUMNS) -> DataFrame:
    """Types integer text; the card number is 64-bit, out-of-range values NULL."""
    return df.withColumns(
        {c: lenient_int(c, "bigint" if c in LONG_COLUMNS else "int") for c in _present(df, cols)}
    )


def cast_measures(df: DataFrame, cols=MEASURE_COLUMNS) -> DataFrame:
    """Types money and distance as decimal(18,4); NaN, Infinity and junk are NULL."""
    return df.withColumns({c: lenient_decimal(c) for c in _present(df, cols)})


def normalize_stage_names(df: DataFrame, cols=STAGE_COLUMNS) -> DataFrame:
    """Trims spaces from and upper-cases both stage names (route names stay)."""
    return df.withColumns({c: normalize_stage(c) for c in _present(df, cols)})


def kept_raw_rows(raw: DataFrame, whole: bool = False, carried: list[Column] | None = None) -> DataFrame:
    """Distinct raw rows that pass cleaning's filters, still as text.

    Equal rows have equal measures, so these may be checked before the repeats.
    ``whole`` is for uses of every column (see ``distinct_whole_rows``),
    ``carried`` for uses of few (see ``drop_duplicate_rows``).
    """
    complete = drop_incomplete(raw)
    if whole:
        return filter_non_negative(distinct_whole_rows(complete))
    return drop_duplicate_rows(filter_non_negative(complete), carried)


def type_kept_rows(kept: DataFrame) -> DataFrame:
    """Types kept raw rows into clean rows."""
    return kept.transform(cast_integers).transform(cast_measures).transform(normalize_stage_names)


def clean_tickets(raw: DataFrame, whole: bool = False) -> DataFrame:
    """The clean ticket table: complete, distinct, non-negative, typed rows.

    Rows missing a required value, exact repeats over all raw columns, and
    negative or unreadable amounts and distances are dropped; then the
    numeric columns are typed and the stage names normalised. Dates, times and
    stage codes stay text. Output rows may repeat, since distinct raw rows
    can type to equal rows. ``whole`` is for uses of every column.
    """
    return type_kept_rows(kept_raw_rows(raw, whole))


def declared_schema() -> dict[str, str]:
    """The export's declared kind of every column: integer, number, date, time or string."""
    return {c: declared_kind(c) for c in RAW_COLUMNS}


_KIND_PARSERS = {
    "integer": lambda c: lenient_int(c),
    "long": lambda c: lenient_int(c, "bigint"),
    "number": lenient_decimal,
    "date": lenient_date,
    "time": valid_time,
}


def apply_declared_schema(df: DataFrame, schema: dict[str, str] | None = None) -> DataFrame:
    """Types columns by a declared schema of ``column -> kind``, dropping no row.

    Kinds are ``integer`` (int), ``long`` (bigint), ``number``
    (decimal(18,4)), ``date``, ``time`` (validated ``HH:mm`` text) and
    ``string`` (unchanged). Text that does not read as its kind becomes
    NULL. Without a schema, the export's own declared schema is used, with
    the card number typed as a 64-bit integer.
    """
    if schema is None:
        schema = {c: ("long" if c in LONG_COLUMNS else k) for c, k in declared_schema().items()}
    unknown = {k for k in schema.values()} - set(_KIND_PARSERS) - {"string"}
    if unknown:
        raise ValueError(f"unknown kinds: {sorted(unknown)}")
    have = set(df.columns)
    return df.withColumns({c: _KIND_PARSERS[k](c) for c, k in schema.items() if c in have and k != "string"})


def typed_tickets(raw: DataFrame) -> DataFrame:
    """Types every raw row by the declared schema of the export, dropping none.

    All integer fields (the stage codes too) become int, the card number
    bigint, numbers decimal(18,4), dates date and the time a validated
    ``HH:mm`` text. Text fields are unchanged, spaces and case included.
    """
    return apply_declared_schema(raw)


def distinct_raw_tickets(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row over all columns, text unchanged."""
    return distinct_whole_rows(raw)


REJECT_INCOMPLETE = "incomplete"
COPY_CHUNK = 1 << 16
REJECT_DUPLICATE = "duplicate"
REJECT_INVALID_MEASURE = "invalid_measure"


def rejected_tickets(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning removes, with the rule that removed it.

    ``incomplete`` rows miss a required value; ``duplicate`` rows are the
    copies beyond the first of each set of equal complete rows (k equal rows
    give k - 1); ``invalid_measure`` rows are the remaining distinct rows
    whose amount or distance is unreadable or negative. Clean rows plus
    these rows give back every raw row.

    One grouped aggregate over all columns counts the copies of each row
    (copies collapse map-side), and every reason follows from these groups,
    so the source is read once. Rows are then expanded again in two steps:
    first one row per chunk of up to ``COPY_CHUNK`` copies, spread over the
    cluster, then the copies inside each chunk. A row repeated billions of
    times is expanded by many tasks, not one.
    """
    cols = list(raw.columns)
    required = _present(raw, REQUIRED_COLUMNS)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required], F.lit(True))
    valid = F.coalesce(non_negative_condition(_present(raw, NON_NEGATIVE_COLUMNS)), F.lit(False))
    copies = F.col("_copies")

    def rejects(reason: str, rows: Column) -> Column:
        return F.struct(F.lit(reason).alias("reject_reason"), rows.cast("bigint").alias("_rows"))

    reasons = F.array(
        rejects(REJECT_INCOMPLETE, F.when(complete, 0).otherwise(copies)),
        rejects(REJECT_DUPLICATE, F.when(complete, copies - 1).otherwise(0)),
        rejects(REJECT_INVALID_MEASURE, F.when(complete & ~valid, 1).otherwise(0)),
    )
    chunk = F.lit(COPY_CHUNK).cast("bigint")
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select(*cols, F.inline(reasons))
        .filter("_rows > 0")
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_rows") - 1) / chunk))))
        .repartition(F.col("_chunk"), F.xxhash64(*cols))
        .withColumn("_size", F.least(chunk, F.col("_rows") - F.col("_chunk") * chunk))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))))
        .select(*cols, "reject_reason")
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Row counts through cleaning: raw, complete, distinct, clean, with ticket no.

    One grouped aggregate over all raw columns (copies collapse map-side)
    gives each distinct raw row with its number of copies; one global
    aggregate over those groups then yields every count in a single pass.
    """
    cols = list(raw.columns)
    required = _present(raw, REQUIRED_COLUMNS)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required], F.lit(True))
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    measure_cols = _present(raw, NON_NEGATIVE_COLUMNS)
    keep = complete & F.coalesce(non_negative_condition(measure_cols), F.lit(False))
    has_ticket = lenient_int("etd_ticket_no").isNotNull()
    zero = F.lit(0).cast("bigint")
    return groups.agg(
        F.coalesce(F.sum("_copies"), zero).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(complete, F.col("_copies"))), zero).cast("bigint").alias("complete_rows"),
        F.count(F.when(complete, 1)).alias("distinct_rows"),
        F.count(F.when(keep, 1)).alias("clean_rows"),
        F.count(F.when(keep & has_ticket, 1)).alias("clean_with_ticket_no"),
    )


def _typed_expr(c: str) -> Column:
    if c in DECLARED_INTEGER_COLUMNS:
        return lenient_int(c, "bigint" if c in LONG_COLUMNS else "int")
    if c in MEASURE_COLUMNS:
        return lenient_decimal(c)
    if c in DATE_COLUMNS:
        return lenient_date(c)
    return valid_time(c)


TYPED_FIELDS = tuple(
    c
    for c in RAW_COLUMNS
    if c in DECLARED_INTEGER_COLUMNS or c in MEASURE_COLUMNS or c in DATE_COLUMNS or c in TIME_COLUMNS
)


def declared_type_violations(raw: DataFrame) -> DataFrame:
    """Per typed field of the declared schema: present values and values that fail to type.

    A value violates its declared type when it is present but typing gives
    NULL, so ``'12.7'`` in an integer field is not a violation while ``' '``
    and ``'1e2'`` are. One pass over the raw rows computes every count; the
    single result row is then unpivoted to one row per field.
    """
    fields = _present(raw, TYPED_FIELDS)
    aggs = []
    for c in fields:
        aggs.append(F.count(F.col(c)).alias(f"nn_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & _typed_expr(c).isNull(), 1)).alias(f"bad_{c}"))
    counts = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', '{declared_kind(c)}', `nn_{c}`, `bad_{c}`" for c in fields)
    return counts.selectExpr(
        f"stack({len(fields)}, {stack}) as (column_name, declared, non_null, violations)"
    ).select("column_name", "declared", F.col("non_null").cast("bigint"), F.col("violations").cast("bigint"))
