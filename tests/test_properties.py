"""Cleaning, pair counts and daily totals against a plain pandas statement of the rules.

Rows are generated from small pools of made-up values, junk included, so
that repeats, NULLs, padding and case variants meet often.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.clean import clean_tickets
from farebox.operators.flows import od_counts
from farebox.operators.series import daily_route_totals

COLUMNS = ["etd_ticket_no", "etd_ticket_date", "etd_route_name", "etd_from_stage_name", "etd_to_stage_name",
           "etd_adult", "etd_child", "etd_amount", "etd_kms"]
POOLS = {
    "etd_ticket_no": ["1", "2", " 3 ", "4.7", "x", "-2", None],
    "etd_ticket_date": ["2023-06-01", "2023-06-03", "2023-06-04", "01-06-2023", None],
    "etd_route_name": ["R1", "R1 ", "r1", "R2", None],
    "etd_from_stage_name": ["a", " a ", "A", "b", "b\t", "", " ", None],
    "etd_to_stage_name": ["a", "B", " b", "c.d", None],
    "etd_adult": ["1", "2", "0", None, "x"],
    "etd_child": ["0", "1", None, "2.5"],
    "etd_amount": ["10", "0", "-1", "NaN", "1e1", "abc", None, " 5.25 ", "-0.001", "Infinity"],
    "etd_kms": ["3", "0", "-2", "2.5", "n/a", None, "1e0"],
}
INT_RE = re.compile(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$")
NUM_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SPECIAL_RE = re.compile(r"^[+-]?(nan|inf|infinity)$", re.IGNORECASE)
DATE_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")

rows_strategy = st.lists(
    st.tuples(*[st.sampled_from(POOLS[c]) for c in COLUMNS]), min_size=0, max_size=40
)


def to_int(s):
    m = INT_RE.match(s) if s is not None else None
    return int(m.group(1)) if m else None


def to_double(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUM_RE.match(t) or SPECIAL_RE.match(t) else None


def to_decimal(s):
    if s is None or not NUM_RE.match(s.strip()):
        return None
    return Decimal(s.strip()).quantize(Decimal("0.0001"))


def brute_clean(rows):
    df = pd.DataFrame(rows, columns=COLUMNS, dtype=object)
    df = df.dropna(subset=["etd_ticket_no", "etd_amount", "etd_kms", "etd_from_stage_name", "etd_to_stage_name"])
    df = df.drop_duplicates()

    def ok(s):
        v = to_double(s)
        return v is not None and (v != v or v >= 0)

    df = df[df.etd_amount.map(ok) & df.etd_kms.map(ok)]
    out = pd.DataFrame({
        "ticket_no": df.etd_ticket_no.map(to_int),
        "date": df.etd_ticket_date,
        "route": df.etd_route_name,
        "origin": df.etd_from_stage_name.map(lambda s: s.strip(" ").upper()),
        "dest": df.etd_to_stage_name.map(lambda s: s.strip(" ").upper()),
        "adult": df.etd_adult.map(to_int),
        "child": df.etd_child.map(to_int),
        "amount": df.etd_amount.map(to_decimal),
    })
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_cleaning_counts_and_totals(spark, rows):
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))
    clean = clean_tickets(raw).cache()
    want = brute_clean(rows)
    assert clean.count() == len(want)

    got_pairs = {(r["from_stage"], r["to_stage"]): r["tickets"] for r in od_counts(clean).collect()}
    want_pairs = want.groupby(["origin", "dest"], dropna=False)["ticket_no"].count().to_dict()
    assert got_pairs == want_pairs

    got_days = {
        (r["route_name"], r["ticket_date"].isoformat()): (r["adults"], r["children"], r["amount"], r["passengers"])
        for r in daily_route_totals(clean).collect()
    }
    keep = want[want.route.notna() & want.date.map(lambda d: d is not None and bool(DATE_RE.match(d)))]
    want_days = {}
    for (route, date), g in keep.groupby(["route", "date"]):
        adults = int(sum(v for v in g.adult if v is not None and v == v))
        children = int(sum(v for v in g.child if v is not None and v == v))
        amount = sum((v for v in g.amount if v is not None), Decimal(0))
        want_days[(route, date)] = (adults, children, amount, adults + children)
    assert got_days == want_days
    clean.unpersist()
