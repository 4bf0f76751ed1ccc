"""The network of routes and stages: how many changes it takes to get somewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.sinks import materialize


def served_stages(clean: DataFrame) -> DataFrame:
    """Routes and the stages that their clean tickets name: ``route_no``, ``stage`` and how many tickets start there."""
    ends = [F.struct(F.col(f"etd_{end}_stage_name").alias("stage"), F.lit(int(end == "from")).alias("_starts")) for end in ("from", "to")]
    return (
        clean.filter(F.col("etd_route_no").isNotNull())
        .select(F.col("etd_route_no").alias("route_no"), F.inline(F.array(*ends)))
        .filter("stage <> ''")
        .groupBy("route_no", "stage")
        .agg(F.sum("_starts").alias("tickets"))
    )


def fewest_changes(served: DataFrame, start: str | None = None) -> DataFrame:
    """``stage`` and ``changes``: the fewest changes of route on a ride from ``start`` to every served stage.

    A breadth-first search with one round for each further change. A round
    takes every route not yet ridden that serves a stage just reached, and
    then its stages not yet reached, so each route is opened once. ``changes``
    is NULL where no ride leads. Without ``start`` the search begins where
    most tickets do, the smallest name on a tie.
    """
    if start is None:
        busiest = served.groupBy("stage").agg(F.sum("tickets").alias("n")).orderBy(F.desc("n"), "stage").first()
        start = busiest["stage"] if busiest else ""
    pairs = served.select("route_no", "stage")
    reached = materialize(pairs.filter(F.col("stage") == start).select("stage", F.lit(0).alias("changes")).distinct())
    fresh, ridden, changes = reached, pairs.select("route_no").limit(0), 0
    while True:
        routes = materialize(pairs.join(fresh, "stage", "left_semi").select("route_no").distinct().join(ridden, "route_no", "left_anti"))
        stages = pairs.join(routes, "route_no", "left_semi").select("stage").distinct().join(reached, "stage", "left_anti")
        fresh = materialize(stages.select("stage", F.lit(changes).alias("changes")))
        if fresh.isEmpty():
            break
        reached, ridden, changes = reached.unionByName(fresh), ridden.unionByName(routes), changes + 1
    return pairs.select("stage").distinct().join(reached, "stage", "left")
