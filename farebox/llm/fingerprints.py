"""Document fingerprints that add up: a multiset hash of paragraphs.

Every paragraph is hashed to a wide vector of whole numbers, and a document's
fingerprint is the sum of these vectors modulo a power of two. The order of
paragraphs so makes no difference, and a fingerprint is updated by adding the
vector of an inserted paragraph or subtracting that of a deleted one.

A vector has two parts. ``EXACT`` numbers are hashed from the paragraph as a
whole; they differ with any change. The others count, for each bit of the
hashes of its runs of five words, set bits against unset ones. Texts that
share most of these runs have close sums, which makes fingerprints comparable.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, SIGNS = 8, 64
BITS = 32
SHINGLE = 5
# Hashes that are counted together, in counters of four bits, which seven can't overflow.
TOGETHER = 7
_WHITE = r"[\x20\x09-\x0D]+"
_LOW = (1 << BITS) - 1
_FOURTHS = 0x1111111111111111


def _modulo(total: Column) -> Column:
    return total.bitwiseAND(F.lit(_LOW).cast("bigint"))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``fingerprint``, an array of numbers below 2**32.

    Paragraphs are what stands between line breaks; empty ones count for
    nothing, and a text without any, null included, has zeros only. A
    paragraph counts as often as it occurs. Rows repeated in full are summed
    together and then divided by their number, so none is lost. Only sums
    move between tasks, never texts.
    """
    whole = [f"_whole{k}" for k in range(EXACT // 2)]
    paragraphs = docs.select(
        F.col(id_col).alias("_id"),
        F.xxhash64(text_col).alias("_key"),
        F.posexplode_outer(F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\n"), lambda p: p != "")).alias("_p", "_paragraph"),
    )
    words = paragraphs.select(
        "_id",
        "_key",
        "_p",
        *[F.when(F.col("_paragraph").isNull(), 0).otherwise(F.xxhash64(F.lit(k), "_paragraph")).alias(name) for k, name in enumerate(whole)],
        F.transform(F.split(F.trim("_paragraph"), _WHITE), lambda w: F.xxhash64(w)).alias("_words"),
    )
    groups = F.transform(F.sequence(F.lit(1), F.size("_words"), F.lit(TOGETHER)), lambda i: F.slice("_words", i, TOGETHER + SHINGLE - 1))
    rows = words.select("_id", "_key", "_p", *whole, F.posexplode_outer(groups).alias("_g", "_group"))

    def run(i: int) -> Column:
        # At the end of a paragraph runs are shorter: the hash passes over missing words.
        members = [F.get("_group", F.lit(i + j)) for j in range(SHINGLE)]
        return F.when(members[0].isNotNull(), F.xxhash64(*members)).otherwise(0)

    rows = rows.withColumns({f"_run{i}": run(i) for i in range(TOGETHER)})
    counters = {
        f"_bits{bit}": reduce(add, (F.shiftrightunsigned(f"_run{i}", bit).bitwiseAND(F.lit(_FOURTHS)) for i in range(TOGETHER))) for bit in range(4)
    }
    first = F.coalesce("_g", F.lit(0)) == 0
    sums = (
        rows.withColumns(counters)
        .groupBy("_id", "_key")
        .agg(
            F.sum((first & (F.coalesce("_p", F.lit(0)) == 0)).cast("int")).alias("_copies"),
            F.sum(F.when(F.col("_group").isNull(), 0).otherwise(F.least(F.size("_group"), F.lit(TOGETHER)))).alias("_runs"),
            F.array(
                *[F.sum(F.when(first, half).otherwise(0)) for name in whole for half in (_modulo(F.col(name)), F.shiftrightunsigned(name, BITS))]
            ).alias("_exact"),
            # Two counters at a time, one in either half of a number.
            F.array(*[F.sum(F.shiftrightunsigned(c, 4 * i).bitwiseAND(F.lit(15 << BITS | 15))) for c in counters for i in range(8)]).alias("_set"),
        )
    )
    set_bits = F.flatten(F.transform("_set", lambda x: F.array(_modulo(x), F.shiftrightunsigned(x, BITS))))
    totals = F.concat("_exact", F.transform(set_bits, lambda x: x * 2 - F.col("_runs")))
    each = F.transform(totals, lambda x: _modulo(F.call_function("div", x, F.col("_copies"))))
    return sums.select(
        F.col("_id").alias(id_col), each.alias("fingerprint"), F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    ).drop("_copy")


def added(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: _modulo(x + y))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``, which it must hold."""
    return F.zip_with(a, b, lambda x, y: _modulo(x - y))


def likeness(a: Column, b: Column) -> Column:
    """About the share of five-word runs that two documents have in common, from 0 to 1; 1 for equal fingerprints.

    The squared length of a sum of signs is about the number of runs in it,
    so that of the difference is about the number of runs not shared.
    """

    def squared(vector: Column) -> Column:
        signed = F.transform(F.slice(vector, EXACT + 1, SIGNS), lambda x: F.when(x > _LOW // 2, x - _LOW - 1).otherwise(x).cast("double"))
        return F.aggregate(signed, F.lit(0.0), lambda total, x: total + x * x)

    both = squared(a) + squared(b)
    share = F.when(both > 0, 1 - squared(removed(a, b)) / both).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def as_text(fingerprint: Column) -> Column:
    """The numbers of a fingerprint as hexadecimal digits, eight for each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), BITS // 4, "0")), "")
