"""Edge values of the text parsers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from farebox.functions.parse import lenient_date, lenient_decimal, lenient_double, lenient_int, valid_time
from farebox.functions.text import contains_all_words, normalize_stage

# text, integer, passes the non-negative check, decimal(18,4)
CASES = [
    (" 12 ", 12, True, Decimal("12.0000")),
    ("12.7", 12, True, Decimal("12.7000")),
    ("-12.7", -12, False, Decimal("-12.7000")),
    (".5", None, True, Decimal("0.5000")),
    ("1e2", None, True, Decimal("100.0000")),
    ("3000000000", None, True, Decimal("3000000000.0000")),
    ("abc", None, None, None),
    ("1,200", None, None, None),
    ("NaN", None, True, None),
    ("Infinity", None, True, None),
    ("-0.001", 0, False, Decimal("-0.0010")),
    ("12d", None, None, None),
    ("12.5.0", None, None, None),
    (" ", None, None, None),
    ("1.23455", 1, True, Decimal("1.2346")),
    ("+7", 7, True, Decimal("7.0000")),
    ("\t3.2", 3, True, Decimal("3.2000")),
]


def test_number_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    got = df.select(
        "s",
        lenient_int("s").alias("i"),
        (lenient_double("s") >= 0).alias("ok"),
        lenient_decimal("s").alias("d"),
    ).collect()
    by_text = {r["s"]: r for r in got}
    for text, i, ok, d in CASES:
        r = by_text[text]
        assert r["i"] == i, text
        assert r["ok"] == ok, text
        assert r["d"] == d, text


def test_card_numbers_are_64_bit(spark):
    df = spark.createDataFrame([("4000000000",), ("99999999999999999999",)], "s string")
    got = [r[0] for r in df.select(lenient_int("s", "bigint")).collect()]
    assert got == [4000000000, None]


def test_dates_and_times(spark):
    rows = [
        ("2023-06-01", dt.date(2023, 6, 1), "08:59", "08:59"),
        ("2023-02-30", None, "24:00", None),
        ("2203-06-01", dt.date(2203, 6, 1), "7:05", None),
        ("01-06-2023", None, "23:59", "23:59"),
        ("2023/06/01", None, "12:60", None),
        ("2023-06-01 10:00", None, None, None),
    ]
    df = spark.createDataFrame([(r[0], r[2]) for r in rows], "d string, t string")
    got = df.select(lenient_date("d").alias("d"), valid_time("t").alias("t")).collect()
    for r, (_, d, _, t) in zip(got, rows):
        assert r["d"] == d
        assert r["t"] == t


def test_stage_names_trim_only_spaces(spark):
    df = spark.createDataFrame([(" alpha ",), ("beta\t",), ("   ",), ("st. elmar",)], "s string")
    got = [r[0] for r in df.select(normalize_stage("s")).collect()]
    assert got == ["ALPHA", "BETA\t", "", "ST. ELMAR"]


@pytest.mark.parametrize(
    "text, expected",
    [("", [True, True, True]), ("central", [True, False, True]), ("BUS term", [True, False, False])],
)
def test_word_search(spark, text, expected):
    df = spark.createDataFrame([("CENTRAL BUS TERMINAL",), ("CITY HALL",), ("OLD CENTRAL",)], "s string")
    assert [r[0] for r in df.select(contains_all_words("s", text)).collect()] == expected


def test_apply_declared_schema(spark):
    from farebox.operators.clean import apply_declared_schema

    df = spark.createDataFrame([("12.7", "2023-06-01", "x", "08:30", " 5 ")], "a string, b string, c string, d string, e string")
    r = apply_declared_schema(df, {"a": "integer", "b": "date", "c": "string", "d": "time", "e": "number"}).first()
    assert (r["a"], r["b"], r["c"], r["d"], str(r["e"])) == (12, dt.date(2023, 6, 1), "x", "08:30", "5.0000")
    with pytest.raises(ValueError):
        apply_declared_schema(df, {"a": "float"})
