"""Stages: one name for each, their place on the map, and how they are linked by routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parse import lenient_int
from farebox.operators.series import passengers_sum
from farebox.operators.sizing import broadcast_bounded

ENDS = ("from", "to")


def _code(end: str) -> Column:
    """The stage code of a ticket's end as text without outer spaces; NULL if it is none."""
    return F.nullif(F.trim(F.col(f"etd_{end}_stage_ucode")), F.lit(""))


def stage_master(clean: DataFrame) -> DataFrame:
    """One row per stage code of clean tickets: ``stage_code`` and the ``stage_name`` it appears with most often.

    Origins and destinations count alike. Ties go to the smallest name, and
    the empty name is taken only if the code has no other. Tickets are
    counted per pair of ends first, so few rows are left to regroup.
    """
    ends = [F.struct(F.col(f"_{end}").alias("stage_code"), F.col(f"etd_{end}_stage_name").alias("stage_name"), "_n") for end in ENDS]
    names = (
        clean.withColumns({f"_{end}": _code(end) for end in ENDS})
        .groupBy(*[c for end in ENDS for c in (f"_{end}", f"etd_{end}_stage_name")])
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.inline(F.array(*ends)))
        .filter("stage_code is not null")
        .groupBy("stage_code", "stage_name")
        .agg(F.sum("_n").alias("_n"))
    )
    order = F.struct((F.col("stage_name") == "").alias("unnamed"), (-F.col("_n")).alias("few"), "stage_name")
    return names.groupBy("stage_code").agg(F.min(order).alias("_best")).select("stage_code", "_best.stage_name")


def resolve_stage_names(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Clean tickets with both stage names replaced by those of their codes in ``master``.

    Names without a code and all other columns stay as they are.
    """
    columns, stages = clean.columns, master.count()
    for end in ENDS:
        names = master.select(F.col("stage_code").alias("_code"), F.col("stage_name").alias("_name"))
        clean = (
            clean.join(broadcast_bounded(names, stages), _code(end) == F.col("_code"), "left")
            .withColumn(f"etd_{end}_stage_name", F.coalesce("_name", f"etd_{end}_stage_name"))
            .select(*columns)
        )
    return clean


EARTH_RADIUS_KM = 6371.0


def _name(name: Column | str) -> Column:
    return F.upper(F.trim(name))


def place_tickets(clean: DataFrame, stages: DataFrame) -> DataFrame:
    """Clean tickets with the ``from_code`` and ``to_code`` of their ends in the stage master ``stages``.

    A ticket's own code counts first. If it has none that the master knows,
    its stage name does, upper-cased and without outer spaces, where exactly
    one stage bears it. An end found neither way is NULL.
    """
    codes = stages.select(F.col("stage_code").alias("_known"))
    names = stages.groupBy(_name("stage_name").alias("_name")).agg(F.count(F.lit(1)).alias("_n"), F.min("stage_code").alias("_named"))
    names = names.filter("_n = 1 and _name is not null").drop("_n")
    columns, size = list(clean.columns), stages.count()
    for end in ENDS:
        clean = (
            clean.join(broadcast_bounded(codes, size), lenient_int(f"etd_{end}_stage_ucode", "bigint") == F.col("_known"), "left")
            .join(broadcast_bounded(names, size), F.col("_known").isNull() & (_name(f"etd_{end}_stage_name") == F.col("_name")), "left")
            .select(*columns, F.coalesce("_known", "_named").alias(f"{end}_code"))
        )
        columns.append(f"{end}_code")
    return clean


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance along the surface between two positions in degrees; exactly 0 for equal ones."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0)) for a, b in ((latitude, to_latitude), (longitude, to_longitude))]
    chord = half[0] + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half[1]
    # ``least`` skips NULLs, so the bound must not be what is left of an unknown position.
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))


def flow_map(placed: DataFrame, stages: DataFrame) -> DataFrame:
    """Passengers between every two stages that tickets link, with the names, positions and distance to draw them.

    ``placed`` comes from ``place_tickets``; tickets with an unknown end are
    left out. Names and positions are those of the master.
    """
    flows = placed.filter("from_code is not null and to_code is not null").groupBy("from_code", "to_code").agg(passengers_sum().alias("passengers"))
    shown = ("name", "latitude", "longitude")
    for end in ENDS:
        place = stages.select(F.col("stage_code").alias(f"{end}_code"), *[F.col("stage_name" if c == "name" else c).alias(f"{end}_{c}") for c in shown])
        flows = flows.join(place, f"{end}_code")
    km = great_circle_km(*[F.col(f"{end}_{c}") for end in ENDS for c in shown[1:]])
    return flows.select("from_code", "to_code", *[f"{end}_name" for end in ENDS], *[f"{end}_{c}" for end in ENDS for c in shown[1:]], "passengers", km.alias("km"))
