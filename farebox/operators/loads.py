"""How full buses are between neighbouring stops of every route.

Tickets name stages and the distance between them, but no order of stops.
The order comes from the distances: every stage gets the place along its
route that agrees best with all tickets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.series import passengers_sum

# Stages nearer than this to the one before, in km, are one stop.
SAME_STOP_KM = 0.05
# Room for rounding, so that a gap of exactly ``SAME_STOP_KM`` parts two stops.
ROUNDING_KM = 1e-7
DIRECTIONS = ("UP", "DOWN")
PROFILE = "route_no int, direction string, stage string, next_stage string, km double, aboard bigint"


def ride_totals(clean: DataFrame) -> DataFrame:
    """Tickets, summed km and passengers per route, direction and pair of two different named stages."""
    return (
        clean.filter(F.col("etd_route_no").isNotNull() & F.col("etd_kms").isNotNull() & F.col("etd_trip_direction").isin(*DIRECTIONS))
        .filter("etd_from_stage_name <> '' and etd_to_stage_name <> '' and etd_from_stage_name <> etd_to_stage_name")
        .groupBy(
            F.col("etd_route_no").alias("route_no"),
            F.col("etd_trip_direction").alias("direction"),
            F.col("etd_from_stage_name").alias("from_stage"),
            F.col("etd_to_stage_name").alias("to_stage"),
        )
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("etd_kms").cast("double").alias("km"), passengers_sum().alias("passengers"))
    )


def linked_groups(a: np.ndarray, b: np.ndarray, stages: int) -> np.ndarray:
    """The smallest stage that each stage is linked to through the pairs ``a``, ``b``."""
    group = np.arange(stages)
    while True:
        near = group.copy()
        np.minimum.at(near, a, group[b])
        np.minimum.at(near, b, group[a])
        near = near[near]
        if (near == group).all():
            return group
        group = near


def places(low: np.ndarray, high: np.ndarray, tickets: np.ndarray, km: np.ndarray, stages: int) -> np.ndarray:
    """Places of stages that minimise the squared error of all tickets' distances from ``low`` to ``high``.

    Conjugate gradients on the normal equations, so memory grows with the
    pairs that occur. Only differences within a linked group have a meaning.
    """

    def gather(flow: np.ndarray) -> np.ndarray:
        return np.bincount(high, flow, stages) - np.bincount(low, flow, stages)

    ease = 1 / (np.bincount(high, tickets, stages) + np.bincount(low, tickets, stages))
    place, left = np.zeros(stages), gather(km)
    enough = 1e-13 * np.abs(left).max()
    step = eased = ease * left
    for _ in range(10 * stages + 100):
        if np.abs(left).max() <= enough:
            break
        push = gather(tickets * (step[high] - step[low]))
        rate = (left @ eased) / (step @ push)
        before = left @ eased
        place, left = place + rate * step, left - rate * push
        eased = ease * left
        step = eased + (left @ eased) / before * step
    return place


def route_profile(rides: pd.DataFrame) -> pd.DataFrame:
    """The load profile of one route from its ride totals."""
    codes, names = pd.factorize(pd.concat([rides["from_stage"], rides["to_stage"]]), sort=True)
    start, end = codes[: len(rides)], codes[len(rides) :]
    up = (rides["direction"] == "UP").to_numpy()
    low, high = np.where(up, start, end), np.where(up, end, start)
    place = places(low, high, rides["tickets"].to_numpy(float), rides["km"].to_numpy(float), len(names))
    group = linked_groups(low, high, len(names))

    order = np.lexsort((place, group))
    place, group = place[order], group[order]
    new_group = np.diff(group, prepend=-1) != 0
    opens = new_group | (np.diff(place, prepend=0) >= SAME_STOP_KM - ROUNDING_KM)
    first = np.flatnonzero(opens)
    stop = np.empty(len(names), int)
    stop[order] = np.cumsum(opens) - 1
    stage = np.asarray(names, object)[np.minimum.reduceat(order, first)]
    km = place[first] - place[new_group][np.cumsum(new_group)[first] - 1]
    followed = np.flatnonzero(group[first][1:] == group[first][:-1])

    profile = []
    for direction in DIRECTIONS:
        mine = (rides["direction"] == direction).to_numpy()
        ends, people = np.sort([stop[low[mine]], stop[high[mine]]], axis=0), rides["passengers"].to_numpy()[mine]
        change = np.zeros(len(first), np.int64)
        np.add.at(change, ends[0], people)
        np.subtract.at(change, ends[1], people)
        profile.append(
            pd.DataFrame(
                {
                    "route_no": rides["route_no"].iloc[0],
                    "direction": direction,
                    "stage": stage[followed],
                    "next_stage": stage[followed + 1],
                    "km": km[followed],
                    "aboard": np.cumsum(change)[followed],
                }
            )
        )
    return pd.concat(profile)


def route_load_profile(clean: DataFrame) -> DataFrame:
    """Passengers aboard from every stop to the next, per route and direction.

    ``km`` is the stop's distance from the first one. Stages that no ticket
    links, directly or through others, are separate lines of the route. A
    route is worked on whole, as pairs of stages rather than tickets, so its
    size depends on the network and not on how busy it is.
    """
    return ride_totals(clean).groupBy("route_no").applyInPandas(route_profile, PROFILE)
