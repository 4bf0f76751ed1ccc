"""Operating metrics: passenger-km, capacity-km, earning per km and load factor.

Passenger-kilometres are derived from revenue (amount / fare per km), not
from head counts, and capacity is counted per ticket from its distance
times the seats of a bus. Load factor is therefore always
``earning_per_km / (fare_per_km * seats)``: a revenue ratio, not true
occupancy. Both constants are parameters.

Sums are exact decimals and are taken before the constants are applied,
so each group costs one pass with map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parse import lenient_date, valid_time
from farebox.operators.series import passengers_sum
from farebox.sources.schema import TOTAL_TYPE

FARE_PER_KM = 1.5
SEATS = 40


def _check_constants(fare_per_km: float, seats: float) -> None:
    if not fare_per_km > 0 or not seats > 0:
        raise ValueError("fare_per_km and seats must be positive")


def with_total_passengers(df: DataFrame) -> DataFrame:
    """Adds ``total_passengers = adult + child`` per ticket, NULL if either is NULL."""
    return df.withColumn(
        "total_passengers", F.col("etd_adult").cast("bigint") + F.col("etd_child").cast("bigint")
    )


def with_passenger_km(df: DataFrame, fare_per_km: float = FARE_PER_KM) -> DataFrame:
    """Adds ``passenger_km = amount / fare_per_km`` per ticket."""
    _check_constants(fare_per_km, 1)
    return df.withColumn("passenger_km", F.col("etd_amount").cast("double") / F.lit(float(fare_per_km)))


def with_capacity_km(df: DataFrame, seats: float = SEATS) -> DataFrame:
    """Adds ``capacity_km = kms * seats`` per ticket."""
    _check_constants(1, seats)
    return df.withColumn("capacity_km", F.col("etd_kms").cast("double") * F.lit(float(seats)))


def ticket_measures(df: DataFrame, fare_per_km: float = FARE_PER_KM, seats: float = SEATS) -> DataFrame:
    """Clean tickets with their per-ticket passengers, passenger-km and capacity-km."""
    return (
        df.transform(with_total_passengers)
        .transform(with_passenger_km, fare_per_km)
        .transform(with_capacity_km, seats)
    )


def _sum_or_zero(c: str, data_type=TOTAL_TYPE) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(data_type)


def metric_columns(fare_per_km: float = FARE_PER_KM, seats: float = SEATS) -> list[Column]:
    """Ratio columns computed from ``total_amount`` and ``total_kms``."""
    _check_constants(fare_per_km, seats)
    amount = F.col("total_amount").cast("double")
    kms = F.col("total_kms").cast("double")
    pkm = amount / F.lit(float(fare_per_km))
    ckm = kms * F.lit(float(seats))
    return [
        pkm.alias("passenger_kilometers"),
        ckm.alias("capacity_kilometers"),
        F.when(F.col("total_kms") > 0, amount / kms).otherwise(F.lit(0.0)).alias("earning_per_km"),
        F.when(ckm > 0, pkm / ckm).otherwise(F.lit(0.0)).alias("load_factor"),
    ]


def operating_totals(
    df: DataFrame, by=(), fare_per_km: float = FARE_PER_KM, seats: float = SEATS, with_count: bool = False
) -> DataFrame:
    """Sums of amount and distance with the four metrics, overall or per ``by`` group.

    Empty sums are 0, so an empty input gives one row of zeros when
    ``by`` is empty. Ratios are 0 when their divisor is not positive.
    """
    aggs = [_sum_or_zero("etd_amount").alias("total_amount"), _sum_or_zero("etd_kms").alias("total_kms")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("tickets"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    keys = [F.col(c) for c in by]
    counts = [F.col("tickets")] if with_count else []
    return grouped.select(*keys, *counts, "total_amount", "total_kms", *metric_columns(fare_per_km, seats))


def earning_per_km(df: DataFrame) -> DataFrame:
    """``sum(amount) / sum(kms)``, or 0 unless the distance sum is positive."""
    return operating_totals(df).select("earning_per_km")


def load_factor(df: DataFrame, fare_per_km: float = FARE_PER_KM, seats: float = SEATS) -> DataFrame:
    """``sum(passenger_km) / sum(capacity_km)``, or 0 unless capacity is positive."""
    return operating_totals(df, fare_per_km=fare_per_km, seats=seats).select("load_factor")


def operating_metrics(
    df: DataFrame, by=(), fare_per_km: float = FARE_PER_KM, seats: float = SEATS
) -> DataFrame:
    """The dashboard's four metrics, over the whole table by default or per ``by`` group."""
    return operating_totals(df, by, fare_per_km, seats).select(
        *by, "load_factor", "passenger_kilometers", "capacity_kilometers", "earning_per_km"
    )


def metrics_by_route(df: DataFrame, fare_per_km: float = FARE_PER_KM, seats: float = SEATS) -> DataFrame:
    """Ticket count, sums and metrics per exact route name (NULL names form one group)."""
    return operating_totals(
        df.withColumnRenamed("etd_route_name", "route_name"), ["route_name"], fare_per_km, seats, with_count=True
    )


def metrics_by_date(df: DataFrame, fare_per_km: float = FARE_PER_KM, seats: float = SEATS) -> DataFrame:
    """Ticket count, sums and metrics per parsed service date (unparsed dates form one group)."""
    return operating_totals(
        df.withColumn("ticket_date", lenient_date("etd_ticket_date")), ["ticket_date"], fare_per_km, seats, True
    )


def metrics_rollup_depot_route(
    df: DataFrame, fare_per_km: float = FARE_PER_KM, seats: float = SEATS
) -> DataFrame:
    """Metrics per depot and route, per depot and overall, in one rollup.

    ``level`` tells a subtotal from a NULL name: it is 'route', 'depot' or
    'all'. The rollup expands each partial aggregate map-side, so it still
    costs one shuffle.
    """
    grouped = (
        df.select(F.col("etd_final_depot_name").alias("depot_name"), F.col("etd_route_name").alias("route_name"),
                  "etd_amount", "etd_kms")
        .rollup("depot_name", "route_name")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("tickets"),
            _sum_or_zero("etd_amount").alias("total_amount"),
            _sum_or_zero("etd_kms").alias("total_kms"),
        )
    )
    level = F.when(F.col("_gid") == 0, "route").when(F.col("_gid") == 1, "depot").otherwise("all")
    return grouped.select(
        level.alias("level"), "depot_name", "route_name", "tickets", "total_amount", "total_kms",
        *metric_columns(fare_per_km, seats),
    )


def ticket_mix_cube(df: DataFrame) -> DataFrame:
    """Tickets, passengers and revenue by ticket type and payment mode, with every subtotal."""
    grouped = (
        df.select(F.col("etd_ticket_name").alias("ticket_name"), F.col("etd_cash_or_card").alias("cash_or_card"),
                  "etd_adult", "etd_child", "etd_amount")
        .cube("ticket_name", "cash_or_card")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("tickets"),
            passengers_sum().alias("passengers"),
            _sum_or_zero("etd_amount").alias("amount"),
        )
    )
    grouped_by = (
        F.when(F.col("_gid") == 0, "both")
        .when(F.col("_gid") == 1, "ticket_name")
        .when(F.col("_gid") == 2, "cash_or_card")
        .otherwise("none")
    )
    return grouped.select(grouped_by.alias("grouped_by"), "ticket_name", "cash_or_card", "tickets", "passengers", "amount")


def waybill_collections(df: DataFrame) -> DataFrame:
    """Cash, card and other takings per waybill, for reconciling trip sheets."""
    mode = F.col("etd_cash_or_card")
    amount = F.col("etd_amount")
    zero = F.lit(0).cast(TOTAL_TYPE)
    return (
        df.groupBy(F.col("etd_waybill_no").alias("waybill_no"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            passengers_sum().alias("passengers"),
            F.coalesce(F.sum(F.when(mode == 0, amount)), zero).cast(TOTAL_TYPE).alias("cash_amount"),
            F.coalesce(F.sum(F.when(mode == 1, amount)), zero).cast(TOTAL_TYPE).alias("card_amount"),
            F.coalesce(F.sum(F.when(mode.isNull() | ~mode.isin(0, 1), amount)), zero)
            .cast(TOTAL_TYPE)
            .alias("other_amount"),
        )
    )


def trip_summary(df: DataFrame) -> DataFrame:
    """One line per bus trip (waybill and trip number): tickets, passengers, revenue, first and last issue time."""
    time = valid_time("etd_ticket_time")
    return (
        df.filter(F.col("etd_waybill_no").isNotNull() & F.col("etd_trip_no").isNotNull())
        .groupBy(F.col("etd_waybill_no").alias("waybill_no"), F.col("etd_trip_no").alias("trip_no"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            passengers_sum().alias("passengers"),
            _sum_or_zero("etd_amount").alias("amount"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
        )
    )


def _trip_capacity(df: DataFrame, seats: float, *sums: Column) -> DataFrame:
    """Bus trips with route number, length and capacity, and ``sums`` over their tickets."""

    def usual(value: Column) -> Column:
        # The deterministic mode takes the smallest of equally frequent values.
        return -F.mode(-value, True)

    kms = F.col("etd_route_kms")
    return (
        df.filter(F.col("etd_waybill_no").isNotNull() & F.col("etd_trip_no").isNotNull())
        .groupBy(F.col("etd_waybill_no").alias("waybill_no"), F.col("etd_trip_no").alias("trip_no"))
        .agg(usual(F.col("etd_route_no")).alias("route_no"), usual(F.when(kms >= 0, kms)).alias("route_kms"), *sums)
        .withColumn("capacity_km", F.col("route_kms") * F.lit(float(seats)))
    )


def route_capacity_km(df: DataFrame, seats: float = SEATS) -> DataFrame:
    """Capacity-kilometres per bus trip from the length of its route, however many tickets it sold.

    Route number and length are those on most of the trip's tickets, each
    chosen on its own; ties go to the larger value, and NULLs and negative
    lengths don't count.
    """
    return _trip_capacity(df, seats)


def occupancy_by_route(df: DataFrame, seats: float = SEATS) -> DataFrame:
    """Seat occupancy and fare per passenger-kilometre of each route, from head counts and distances travelled.

    A ticket carries its adults and children over its distance and belongs to
    its trip's route, whatever route it names. Capacity is counted once a
    trip; trips of unknown length are left out with their tickets. One
    aggregate by trip finds capacity and passengers together, so tickets are
    never joined back to trips.
    """
    heads = (F.col("etd_adult").cast("bigint") + F.col("etd_child").cast("bigint")).cast("decimal(11,0)")
    travelled = heads * F.col("etd_kms")
    paid = F.when(travelled.isNotNull(), F.col("etd_amount"))
    trips = _trip_capacity(df, seats, F.sum(travelled).alias("_travelled"), F.sum(paid).alias("_paid")).filter("capacity_km is not null")
    sums = trips.groupBy("route_no").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("_travelled"), F.lit(0)).cast("double").alias("passenger_km"),
        F.sum("capacity_km").alias("capacity_km"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(TOTAL_TYPE).alias("amount"),
    )

    def per(total: str, unit: str) -> Column:
        return F.when(F.col(unit) > 0, F.col(total).cast("double") / F.col(unit)).otherwise(0.0)

    return sums.withColumns({"load_factor": per("passenger_km", "capacity_km"), "fare_per_km": per("amount", "passenger_km")})


def fare_shortfalls(df: DataFrame) -> DataFrame:
    """How much less each conductor's tickets brought in than the usual fare for the same ride.

    Tickets are alike if route, both stages, bus type, ticket name and head
    counts are equal. Their usual fare is the one most of them carry, the
    lowest on a tie. Tickets above it offset nothing. Tickets are counted per
    conductor and fare first, so a ride that very many take is a few rows
    when its usual fare is found and joined back.
    """
    ride = ["etd_route_no", "etd_from_stage_name", "etd_to_stage_name", "etd_bus_type_name", "etd_ticket_name", "etd_adult", "etd_child"]
    used = df.dropna(subset=["etd_route_no", "etd_adult", "etd_child", "etd_amount", "etd_ticket_name"])
    sold = used.groupBy(*ride, "etd_cond_no", "etd_amount").agg(F.count(F.lit(1)).alias("_n"))
    fares = sold.groupBy(*ride, "etd_amount").agg(F.sum("_n").alias("_n"))
    usual = fares.groupBy(*ride).agg(F.min(F.struct((-F.col("_n")).alias("few"), "etd_amount"))["etd_amount"].alias("_usual"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"u.{c}")) for c in ride]
    short = F.col("_usual") > F.col("etd_amount")
    return (
        sold.alias("s")
        .join(usual.alias("u"), reduce(and_, same))
        .groupBy(F.col("s.etd_cond_no").alias("cond_no"))
        .agg(
            F.sum("_n").alias("tickets"),
            F.sum(F.when(short, F.col("_n")).otherwise(0)).alias("short_tickets"),
            F.sum(F.when(short, (F.col("_usual") - F.col("etd_amount")) * F.col("_n")).otherwise(0)).cast(TOTAL_TYPE).alias("shortfall"),
        )
    )


def card_usage(df: DataFrame) -> DataFrame:
    """Per smart card: tickets, distinct routes, spend and first and last service date."""
    date = lenient_date("etd_ticket_date")
    return (
        df.filter(F.col("etd_rfid_cardno").isNotNull())
        .groupBy(F.col("etd_rfid_cardno").alias("card_no"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_distinct("etd_route_name").alias("routes"),
            _sum_or_zero("etd_amount").alias("amount"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
        )
    )


def approx_distinct_cards_per_route(df: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct smart cards per route, from a sketch of ``2 ** precision`` registers.

    The sketch lists its values while there are few, so small routes are
    practically exact; large ones are within about 1%.
    """
    return (
        df.filter(F.col("etd_route_name").isNotNull())
        .groupBy(F.col("etd_route_name").alias("route_name"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("etd_rfid_cardno", precision)).cast("double").alias("estimated_cards"))
    )


def approx_fare_quantiles_per_route(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile fare per route from mergeable sketches."""
    amount = F.col("etd_amount").cast("double")
    return (
        df.filter(F.col("etd_route_name").isNotNull() & F.col("etd_amount").isNotNull())
        .groupBy(F.col("etd_route_name").alias("route_name"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(amount, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("route_name", "n", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90"))
    )


def upload_lag_by_depot(df: DataFrame) -> DataFrame:
    """Days between service date and upload date per depot: rows, same-day rows, max and mean lag."""
    lag = F.date_diff(lenient_date("etd_last_upd_date"), lenient_date("etd_ticket_date"))
    return (
        df.withColumn("_lag", lag)
        .filter(F.col("_lag").isNotNull())
        .groupBy(F.col("etd_final_depot_name").alias("depot_name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_lag") == 0, 1)).alias("same_day"),
            F.max("_lag").cast("int").alias("max_lag"),
            F.avg("_lag").cast("double").alias("mean_lag"),
        )
    )
