"""Changes, level breaks and travel habits against plain searches over small made-up tables."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from farebox.operators.breaks import cheapest_split, series_breaks
from farebox.operators.network import fewest_changes, served_stages


def test_fewest_changes(spark):
    chance = random.Random(3)
    serves = {route: chance.sample(range(60), 3) for route in range(25)} | {30: [70, 71]}
    rows = [(route, f"S{a}", f"S{b}") for route, stages in serves.items() for a, b in combinations(stages, 2)]
    rows += [(None, "S1", "S99"), (1, "", f"S{serves[1][0]}")]
    served = served_stages(spark.createDataFrame(rows, "etd_route_no int, etd_from_stage_name string, etd_to_stage_name string"))
    start = f"S{serves[0][0]}"
    want, frontier, changes = {start: 0}, {start}, 0
    while frontier:
        near = {f"S{s}" for stages in serves.values() if frontier & {f"S{s}" for s in stages} for s in stages} - set(want)
        want |= dict.fromkeys(near, changes)
        frontier, changes = near, changes + 1
    found = {r["stage"]: r["changes"] for r in fewest_changes(served, start).collect()}
    assert found == {f"S{s}": want.get(f"S{s}") for stages in serves.values() for s in stages}
    assert None in found.values() and max(want.values()) > 1
    busiest = min(served.groupBy("stage").sum("tickets").collect(), key=lambda r: (-r[1], r[0]))["stage"]
    assert fewest_changes(served).filter(f"changes = 0 and stage = '{busiest}'").count() == 1
    assert fewest_changes(served.limit(0)).count() == 0


def every_split(n, least):
    yield [0]
    for first in range(least, n - least + 1):
        for rest in every_split(n - first, least):
            yield [0, *(first + r for r in rest)]


@pytest.mark.parametrize("least", [2, 3])
def test_splits_are_the_cheapest(least):
    rng = np.random.default_rng(least)
    for _ in range(60):
        n = int(rng.integers(1, 13))
        y = rng.integers(0, 4, size=n).astype(float) + np.where(np.arange(n) > n // 2, rng.integers(0, 12), 0)

        def cost(starts):
            noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0
            runs = [y[a:b] for a, b in zip(starts, [*starts[1:], n])]
            return round(sum(((r - r.mean()) ** 2).sum() for r in runs) + 2 * noise * np.log(n) * (len(runs) - 1), 7)

        splits = every_split(n, least) if n >= 2 * least else [[0]]
        assert cheapest_split(y, least) == min(splits, key=lambda s: (cost(s), len(s), s))


def test_breaks_cover_the_span(spark):
    days = [("a", f"2023-01-{d:02}", 10 if d < 15 else 90) for d in range(1, 31) if d != 3] + [("b", "2023-01-05", None), ("c", "2023-01-01", 4), ("c", "2023-03-01", 4)]
    rows = series_breaks(spark.createDataFrame(days, "route string, d string, passengers int").selectExpr("route", "date(d) service_date", "passengers")).collect()
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["route"], r["start_date"])):
        by[r["route"]].append((str(r["start_date"]), str(r["end_date"]), r["days"]))
    assert by["a"] == [("2023-01-01", "2023-01-14", 14), ("2023-01-15", "2023-01-30", 16)]
    assert by["b"] == [("2023-01-05", "2023-01-05", 1)] and sum(r[2] for r in by["c"]) == 60
