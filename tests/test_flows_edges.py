"""Matrix shapes, slicing bounds and table paging, against a brute-force pandas version.

All rows are made up for the test.
"""

from __future__ import annotations

import pandas as pd
import pytest

from farebox.operators import flows


def counts_df(spark, cells):
    return spark.createDataFrame(cells, "from_stage string, to_stage string, tickets long")


def brute_dense(cells):
    df = pd.DataFrame(cells, columns=["f", "t", "n"])
    grid = df.pivot_table(index="f", columns="t", values="n", aggfunc="sum", fill_value=0)
    grid = grid.sort_index().sort_index(axis=1)
    lo, hi = grid.min().min(), grid.max().max()
    scaled = (grid - lo) / (hi - lo) if hi > lo else grid * float("nan")
    return grid, scaled


def check_block(spark, cells, r0, r1, c0, c1):
    grid, scaled = brute_dense(cells)
    want = {}
    rows, cols = list(grid.index), list(grid.columns)
    for i in range(len(rows))[r0:r1]:
        for j in range(len(cols))[c0:c1]:
            s = scaled.iloc[i, j]
            want[(i, j)] = (rows[i], cols[j], int(grid.iloc[i, j]), None if pd.isna(s) else round(float(s), 12))
    got = {
        (r["row_pos"], r["col_pos"]): (r["from_stage"], r["to_stage"], r["tickets"],
                                       None if r["scaled"] is None else round(r["scaled"], 12))
        for r in flows.od_slice(counts_df(spark, cells), r0, r1, c0, c1).collect()
    }
    assert got == want


SPARSE = [("A", "B", 3), ("A", "C", 1), ("B", "A", 2), ("C.1", "C", 7), ("B", "B", 0)]
FULL = [("A", "A", 2), ("A", "B", 5), ("B", "A", 3), ("B", "B", 4)]


@pytest.mark.parametrize(
    "bounds",
    [(0, 20, 0, 20), (1, 3, 0, 2), (-2, 10, -1, 5), (3, 1, 0, 5), (0, -1, -10, -1), (100, 200, 0, 5), (-100, 100, 0, 0)],
)
def test_slices_match_list_slicing(spark, bounds):
    check_block(spark, SPARSE, *bounds)


def test_full_matrix_minimum_above_zero(spark):
    check_block(spark, FULL, 0, 20, 0, 20)
    cells = {(r["from_stage"], r["to_stage"]): r["scaled"] for r in flows.od_normalized(counts_df(spark, FULL)).collect()}
    assert cells[("A", "A")] == 0.0 and cells[("A", "B")] == 1.0


def test_one_cell_matrix_has_null_scale(spark):
    got = flows.od_normalized(counts_df(spark, [("A", "A", 4)])).collect()
    assert [(r["tickets"], r["scaled"]) for r in got] == [(4, None)]


def test_non_square_and_invariants(spark):
    cells = [("A", "X", 1), ("A", "Y", 2), ("B", "Z", 3)]
    dense = flows.od_normalized(counts_df(spark, cells)).collect()
    assert len(dense) == 2 * 3
    assert sum(r["tickets"] for r in dense) == 6
    assert all(0.0 <= r["scaled"] <= 1.0 for r in dense)


def test_wide_keeps_dotted_names(spark):
    raw = spark.createDataFrame(
        [("1", "ST. ELMAR", "A.B"), ("2", "ST. ELMAR", "C"), ("3", "C", "A.B"), ("4", "C", "Q`R")],
        "etd_ticket_no string, etd_from_stage_name string, etd_to_stage_name string",
    )
    wide = flows.od_wide(flows.od_counts(raw)).collect()
    assert [r.asDict() for r in wide] == [
        {"from_stage": "C", "A.B": 1, "C": 0, "Q`R": 1},
        {"from_stage": "ST. ELMAR", "A.B": 1, "C": 1, "Q`R": 0},
    ]


def test_pages_are_stable_and_complete(spark):
    pairs = spark.createDataFrame(
        [(f"S{i % 7}", f"T{i % 5}", i % 3) for i in range(35)], "from_stage string, to_stage string, passenger_count long"
    ).dropDuplicates(["from_stage", "to_stage"])
    n = pairs.count()
    seen = []
    for page in range(5):
        seen += [(r["position"], r["from_stage"], r["to_stage"]) for r in
                 flows.od_page(pairs, page, 10, "passenger_count", True).collect()]
    assert [p for p, _, _ in sorted(seen)] == list(range(n))
    assert len({(f, t) for _, f, t in seen}) == n
    top = flows.od_top_pairs(pairs, 3).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_reverse_balance(spark):
    pairs = spark.createDataFrame(
        [("A", "B", 5), ("B", "A", 2), ("C", "A", 1), ("A", "A", 9)], "from_stage string, to_stage string, passenger_count long"
    )
    got = {(r["stage_a"], r["stage_b"]): (r["a_to_b"], r["b_to_a"], r["imbalance"]) for r in
           flows.od_reverse_balance(pairs).collect()}
    assert got == {("A", "B"): (5, 2, 3), ("A", "C"): (0, 1, -1)}


def test_sort_positions_are_global_and_distributed(spark):
    pairs = spark.createDataFrame(
        [(f"S{i % 97:03d}", f"T{i % 89:03d}", (i * 37) % 11) for i in range(3000)],
        "from_stage string, to_stage string, passenger_count long",
    ).dropDuplicates(["from_stage", "to_stage"]).repartition(7)
    got = flows.od_sort(pairs, "passenger_count", descending=True).toPandas().sort_values("position")
    want = pairs.toPandas().sort_values(["passenger_count", "from_stage", "to_stage"], ascending=[False, True, True])
    assert list(got.position) == list(range(len(want)))
    assert list(zip(got.from_stage, got.to_stage)) == list(zip(want.from_stage, want.to_stage))


def test_normalize_a_dense_table(spark):
    dense = flows.od_dense(counts_df(spark, SPARSE)).drop("scaled")
    got = {(r["from_stage"], r["to_stage"]): r["scaled"] for r in flows.od_normalize(dense).collect()}
    want = {(r["from_stage"], r["to_stage"]): r["scaled"] for r in flows.od_normalized(counts_df(spark, SPARSE)).collect()}
    assert got == want


def test_dense_cells_are_not_joined_by_name(spark):
    counts = spark.createDataFrame([("A", "X", 2), ("A", "Z", 1), ("B", "Y", 5), ("C", "Z", None)], "from_stage string, to_stage string, tickets bigint")
    scale = flows.GridScale.of(counts)
    scale.n_pairs = 10**9
    dense = flows.od_dense(counts, scale)
    joins = [line for line in dense._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("from_stage" in line and "to_stage" in line for line in joins)
    found = {(r["from_stage"], r["to_stage"]): (r["row_pos"], r["col_pos"], r["tickets"]) for r in dense.collect()}
    seen = {("A", "X"): 2, ("A", "Z"): 1, ("B", "Y"): 5}
    assert found == {(o, d): (i, j, seen.get((o, d), 0)) for i, o in enumerate("ABC") for j, d in enumerate("XYZ")}


def test_large_blocks_are_spread_in_strips(spark, monkeypatch):
    """Strips cover each block's rows once, and far fewer of them than rows cross the network."""
    blocks = spark.createDataFrame([(1, 0, 40_000, 0, 20), (2, 5, 8, 0, 1 << 20), (3, 7, 8, 2, 3)], "id int, r0 int, r1 int, c0 int, c1 int")
    strips = flows._strips(blocks).orderBy("id", "r0").collect()
    for block in blocks.collect():
        mine = [s for s in strips if s["id"] == block["id"]]
        assert [r for s in mine for r in range(s["r0"], s["r1"])] == list(range(block["r0"], block["r1"]))
        assert all((s["c0"], s["c1"]) == (block["c0"], block["c1"]) for s in mine)
    assert len(strips) == 13 + 3 + 1
    monkeypatch.setattr(flows, "CELLS_PER_PARTITION", 2)
    monkeypatch.setattr(flows, "CELLS_PER_STRIP", 3)
    check_block(spark, SPARSE, 0, 3, 0, 3)
