"""Stored tables: merges and upserts that a rerun does not change."""

from __future__ import annotations

import tempfile

from conftest import rows_of
from farebox.operators import store


def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], sorted(df.columns))


def test_drift_against_fresh(spark):
    stored = spark.createDataFrame(
        [(1, "A", "B", 5), (2, "A", "B", 7), (3, "Q", "R", 1)], "id long, from_stage string, to_stage string, passenger_count int"
    )
    fresh = spark.createDataFrame([("A", "B", 10), ("C", "D", 3)], "from_stage string, to_stage string, passenger_count long")
    got = {(r["from_stage"], r["to_stage"]): r for r in store.od_store_drift(stored, fresh).collect()}
    assert (got[("A", "B")]["stored_count"], got[("A", "B")]["store_rows"], got[("A", "B")]["change"]) == (12, 2, -2)
    assert got[("Q", "R")]["fresh_count"] is None and got[("Q", "R")]["change"] == -1
    assert got[("C", "D")]["stored_count"] is None and got[("C", "D")]["store_rows"] == 0
