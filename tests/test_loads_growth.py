"""Load profiles and matrix forecasts against dense calculations over small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from farebox.operators.loads import route_load_profile

RIDES = "etd_route_no int, etd_trip_direction string, etd_from_stage_name string, etd_to_stage_name string, etd_kms string, etd_adult int, etd_child int"


def plain_profile(rides):
    """The profile of one route's rides by dense least squares and a look at every ride for every stop."""
    stages = sorted({s for r in rides for s in r[2:4]})
    rises = np.zeros((len(rides), len(stages)))
    linked = {s: {s} for s in stages}
    for row, (_, direction, a, b, *_rest) in zip(rises, rides):
        row[stages.index(a)] += -1 if direction == "UP" else 1
        row[stages.index(b)] += 1 if direction == "UP" else -1
        whole = linked[a] | linked[b]
        linked.update(dict.fromkeys(whole, whole))
    place = dict(zip(stages, np.linalg.lstsq(rises, np.array([float(r[4]) for r in rides]), rcond=None)[0]))
    rows = set()
    for group in {tuple(sorted(g)) for g in linked.values()}:
        stops = []
        for stage in sorted(group, key=place.get):
            if stops and place[stage] - place[stops[-1][-1]] < 0.05 - 1e-7:
                stops[-1].append(stage)
            else:
                stops.append([stage])
        at = {s: k for k, stop in enumerate(stops) for s in stop}
        for k in range(len(stops) - 1):
            for direction in ("UP", "DOWN"):
                over = [r for r in rides if r[1] == direction and r[2] in at and min(at[r[2]], at[r[3]]) <= k < max(at[r[2]], at[r[3]])]
                km = round(place[stops[k][0]] - place[stops[0][0]], 5) + 0.0
                rows.add((rides[0][0], direction, min(stops[k]), min(stops[k + 1]), km, sum((r[5] or 0) + (r[6] or 0) for r in over)))
    return rows


def test_load_profile(spark):
    chance, rides = random.Random(4), defaultdict(list)
    for route in range(12):
        for _ in range(chance.choice([1, 5, 60])):
            line = chance.choice(["A", "B"]) if route % 3 else "A"
            a, b = chance.sample(range(9), 2)
            noise = chance.choice([0, 0, 0.1]) if route % 2 else 0
            km = f"{abs(b - a) // 2 * 1.5 + noise:.1f}"
            people = chance.choice([None, 1, 2]), chance.choice([None, 0, 3])
            rides[route].append((route, "UP" if b > a else "DOWN", f"{line}{a}", f"{line}{b}", km, *people))
    # Made-up rides that the profile leaves out.
    left_out = [(None, "UP", "A1", "A2", "1", 1, 1), (1, "up", "A1", "Z", "1", 1, 1), (1, "UP", "A1", "", "1", 1, 1), (1, "UP", "Z", "Z", "1", 1, 1), (1, "UP", "A1", "Z", None, 1, 1)]
    clean = spark.createDataFrame([r for rows in rides.values() for r in rows] + left_out, RIDES)
    found = route_load_profile(clean.withColumn("etd_kms", clean["etd_kms"].cast("decimal(18,4)"))).collect()
    want = set().union(*map(plain_profile, rides.values()))
    assert len(found) == len(want) and {(*r[:4], round(r["km"], 5) + 0.0, r["aboard"]) for r in found} == want
