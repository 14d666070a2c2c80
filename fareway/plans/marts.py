"""The thirteen reporting marts.

Inputs are current-state tables (see :mod:`fareway.operators.versioning`).
Facts are reduced to trip grain before any join so that joins never fan out,
and the route dimension, whose size does not grow with the data, is joined
behind a checked size bound.

Money totals add currencies together everywhere except ``daily_revenue``,
which keeps the currency as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions import expressions as X

REVENUE = "decimal(28,2)"


def _count() -> Column:
    return F.count(F.lit(1))


def _revenue_total(c: str) -> Column:
    """Sum of an already summed DECIMAL(28,2) measure, kept at DECIMAL(28,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def valid_boardings(boardings: DataFrame) -> DataFrame:
    """Boardings whose status is onboarded or alighted and that name a trip."""
    return boardings.where(X.boarding_status().isin(*X.VALID_BOARDING_STATUSES)
                           & F.col("trip_id").isNotNull())


def successful_payments(payments: DataFrame) -> DataFrame:
    return payments.where(X.payment_status() == F.lit(X.SUCCESSFUL))


def trip_passenger_summary(boardings: DataFrame) -> DataFrame:
    """Per trip: valid boarding rows (not distinct riders), first and last boarding time.

    Includes trips absent from the trips table.
    """
    return (valid_boardings(boardings)
            .groupBy("trip_id")
            .agg(_count().alias("passenger_count"),
                 F.min("onboarded_at").alias("first_boarding_time"),
                 F.max("onboarded_at").alias("last_boarding_time")))


def payment_status_summary(payments: DataFrame) -> DataFrame:
    """Count and amount of all current payments per normalised status."""
    return (payments
            .select(X.payment_status().alias("payment_status"), "amount")
            .groupBy("payment_status")
            .agg(_count().alias("transaction_count"), X.money_sum().alias("total_amount")))


def daily_revenue(payments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Successful payments per franchise, day, currency, method and revenue type.

    Keys are projected first and then grouped, so a computed key never groups
    by the source column it replaces.  The only mart that keeps currencies apart.
    """
    keyed = successful_payments(payments).select(
        X.zero_uuid_to_null("franchise_id").alias("franchise_id"),
        X.business_date(zone=zone).alias("revenue_date"),
        F.coalesce(F.col("currency"), F.lit(X.DEFAULT_CURRENCY)).alias("currency"),
        X.payment_method().alias("payment_method"),
        X.revenue_type().alias("revenue_type"),
        "amount",
    )
    return (keyed
            .groupBy("franchise_id", "revenue_date", "currency", "payment_method", "revenue_type")
            .agg(_count().alias("successful_transactions"), X.money_sum().alias("total_revenue")))


def revenue_by_type(payments: DataFrame) -> DataFrame:
    """Successful count and revenue per pass, ticket or wallet."""
    return (successful_payments(payments)
            .select(X.revenue_type().alias("revenue_type"), "amount")
            .groupBy("revenue_type")
            .agg(_count().alias("successful_transactions"), X.money_sum().alias("total_revenue")))


def revenue_by_franchise(daily: DataFrame) -> DataFrame:
    """The daily revenue mart summed per franchise (NULL and zero UUID form one NULL group)."""
    return (daily.groupBy("franchise_id")
            .agg(F.sum("successful_transactions").alias("successful_transactions"),
                 _revenue_total("total_revenue").alias("total_revenue")))


def route_context(routes: DataFrame) -> DataFrame:
    """Live routes (current version not soft-deleted) with normalised labels."""
    return routes.where(F.col("deleted_at").isNull()).select(
        F.col("route_id").alias("route_join_id"),
        "route_id", "route_code",
        F.col("name").alias("route_name"),
        "start_stage_name", "end_stage_name", "distance_km", "fare_amount", "max_fare",
        "price_km", "city_id", "destination_city_id", "number_of_stages",
        X.trip_label("status").alias("route_status"),
        X.trip_label("deployment_type").alias("deployment_type"),
        "franchise_id",
    )


def trip_context(trips: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every current trip with its business date and normalised labels."""
    return trips.select(
        F.col("id").alias("trip_id"),
        "bus_id", "route_id", "driver_id", "conductor_id", "departure_time", "arrival_time",
        X.business_date(zone=zone).alias("trip_date"),
        X.trip_label("status").alias("trip_status"),
        F.col("passenger_count").alias("recorded_passenger_count"),
        "total_passengers_carried", "start_mileage", "end_mileage", "distance_covered",
        X.trip_label("direction").alias("direction"),
        X.trip_label("billing_method").alias("billing_method"),
        "franchise_id", "created_at", "updated_at", "version_ts",
    )


def trip_revenue_summary(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per trip: distinct successful payments behind its valid boardings and their total.

    A payment counts once per trip but in full on every trip it touches, so the
    linked revenue of all trips can exceed collected revenue.
    """
    links = (valid_boardings(boardings)
             .where(X.is_real_id("payment_txn_id"))
             .select("trip_id", "payment_txn_id"))
    paid = successful_payments(payments).select(F.col("id").alias("payment_txn_id"), "amount")
    pairs = links.join(paid, "payment_txn_id", "inner").select("trip_id", "payment_txn_id", "amount")
    return (pairs.distinct()
            .groupBy("trip_id")
            .agg(_count().alias("successful_payment_transactions"),
                 X.money_sum().alias("linked_trip_revenue")))


def trip_boarding_rollup(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Passengers, boarding times and linked revenue of every trip with a valid boarding, in one pass.

    Valid boardings meet successful payments on the payment id.  Boardings
    without a real payment id (NULL or the zero UUID, often a large share) get
    their own id as join key on a side that can never match, so they spread
    evenly instead of piling onto one reducer.  A first aggregation per (trip,
    payment) keeps each payment once per trip; a second one per trip adds up
    boardings, times and distinct payments.  Both aggregations combine map-side,
    so a trip holding many boardings is reduced before it is shuffled.
    """
    real = X.is_real_id("payment_txn_id")
    keyed = valid_boardings(boardings).select(
        "trip_id", "onboarded_at",
        F.when(real, F.col("payment_txn_id")).otherwise(F.col("id")).alias("_pay_key"),
        real.alias("_real"))
    paid = successful_payments(payments).select(
        F.col("id").alias("_pay_key"), F.lit(True).alias("_real"), "amount", F.lit(True).alias("_paid"))
    joined = keyed.join(paid, ["_pay_key", "_real"], "left")
    per_payment = (joined.groupBy("trip_id", "_pay_key", "_real")
                   .agg(_count().alias("_boardings"), F.min("onboarded_at").alias("_first"),
                        F.max("onboarded_at").alias("_last"), F.max("_paid").alias("_paid"),
                        F.max("amount").alias("_amount")))
    paid_now = F.coalesce(F.col("_paid"), F.lit(False))
    return (per_payment.groupBy("trip_id")
            .agg(F.sum("_boardings").alias("passenger_count"),
                 F.min("_first").alias("first_boarding_time"),
                 F.max("_last").alias("last_boarding_time"),
                 F.count_if(paid_now).alias("successful_payment_transactions"),
                 F.coalesce(F.sum(F.when(paid_now, F.coalesce("_amount", F.lit(0).cast("decimal(18,2)")))),
                            F.lit(0)).cast(REVENUE).alias("linked_trip_revenue")))


def _zero_filled(measure: str, dtype: str) -> Column:
    return F.coalesce(F.col(measure), F.lit(0).cast(dtype)).alias(measure)


def trip_passenger_revenue_summary(rollup: DataFrame) -> DataFrame:
    """Trips with a valid boarding, with passengers, boarding times and linked revenue zero-filled."""
    return rollup.select("trip_id", "passenger_count", "first_boarding_time", "last_boarding_time",
                         "successful_payment_transactions", "linked_trip_revenue")


def trip_operations_summary(context: DataFrame, rollup: DataFrame) -> DataFrame:
    """Every current trip with recorded and calculated passengers and linked revenue.

    ``rollup`` is :func:`trip_boarding_rollup`; boardings whose trip is not a
    current trip drop out here.
    """
    per_trip = rollup.withColumnRenamed("passenger_count", "calculated_passenger_count")
    joined = context.join(per_trip, "trip_id", "left")
    return joined.select(
        "trip_id", "trip_date", "route_id", "bus_id", "driver_id", "conductor_id", "franchise_id",
        "departure_time", "arrival_time", "trip_status", "direction", "billing_method",
        "recorded_passenger_count", "total_passengers_carried",
        _zero_filled("calculated_passenger_count", "bigint"),
        "first_boarding_time", "last_boarding_time",
        _zero_filled("successful_payment_transactions", "bigint"),
        _zero_filled("linked_trip_revenue", REVENUE),
        "start_mileage", "end_mileage", "distance_covered",
    )


def _operations_rollup(trips: DataFrame, keys: list[str], with_payments: bool) -> DataFrame:
    """Trips by status, passengers, linked revenue and mean load per group.

    ``total_trips`` counts every status, so it can exceed completed plus in-progress.
    """
    measures = [
        _count().alias("total_trips"),
        F.count_if(F.col("trip_status") == F.lit(X.COMPLETED)).alias("completed_trips"),
        F.count_if(F.col("trip_status") == F.lit(X.IN_PROGRESS)).alias("in_progress_trips"),
        F.sum("calculated_passenger_count").alias("total_passengers"),
    ]
    if with_payments:
        measures.append(F.sum("successful_payment_transactions").alias("successful_payment_transactions"))
    measures += [
        F.sum("linked_trip_revenue").cast(REVENUE).alias("linked_trip_revenue"),
        X.round_half_even_2(F.avg(F.col("calculated_passenger_count").cast("double")))
        .alias("avg_passengers_per_trip"),
    ]
    return trips.groupBy(*keys).agg(*measures)


def daily_operations_summary(operations: DataFrame) -> DataFrame:
    """Per day and franchise; NULL and zero-UUID franchises stay separate groups."""
    return _operations_rollup(operations, ["trip_date", "franchise_id"], with_payments=True)


def trip_operations_route_enriched(operations: DataFrame, routes: DataFrame) -> DataFrame:
    """Trip operations with the live route's code, name and end stages.

    Trips whose route is NULL, unknown or soft-deleted keep their ``route_id``
    and get NULL route attributes; the franchise stays the trip's.
    """
    dim = routes.select("route_join_id", "route_code", "route_name", "start_stage_name", "end_stage_name")
    joined = operations.join(dim, operations["route_id"] == dim["route_join_id"], "left")
    return joined.select(
        "trip_id", "trip_date", "franchise_id", "route_id", "route_code", "route_name",
        "start_stage_name", "end_stage_name", "bus_id", "driver_id", "conductor_id",
        "departure_time", "arrival_time", "trip_status", "direction", "billing_method",
        "recorded_passenger_count", "total_passengers_carried", "calculated_passenger_count",
        "successful_payment_transactions", "linked_trip_revenue",
        "start_mileage", "end_mileage", "distance_covered",
    )


def route_performance_summary(enriched: DataFrame) -> DataFrame:
    """Per day, franchise and route: the daily operations measures without payment counts."""
    return _operations_rollup(
        enriched, ["trip_date", "franchise_id", "route_id", "route_code", "route_name"],
        with_payments=False)


class Marts:
    """All thirteen marts over one set of current-state tables, built lazily; days are those of ``zone``."""

    def __init__(self, boardings: DataFrame, payments: DataFrame, trips: DataFrame, routes: DataFrame, zone: str = "UTC"):
        self.boardings = boardings
        self.payments = payments
        self.trips = trips
        self.routes = routes
        self.zone = zone

    def build(self) -> dict[str, DataFrame]:
        m1 = trip_passenger_summary(self.boardings)
        m2 = payment_status_summary(self.payments)
        m3 = daily_revenue(self.payments, self.zone)
        m4 = revenue_by_type(self.payments)
        m5 = revenue_by_franchise(m3)
        m6 = route_context(self.routes)
        m7 = trip_context(self.trips, self.zone)
        m8 = trip_revenue_summary(self.boardings, self.payments)
        rollup = trip_boarding_rollup(self.boardings, self.payments)
        m9 = trip_passenger_revenue_summary(rollup)
        m10 = trip_operations_summary(m7, rollup)
        m11 = daily_operations_summary(m10)
        m12 = trip_operations_route_enriched(m10, m6)
        m13 = route_performance_summary(m12)
        return {
            "trip_passenger_summary": m1,
            "payment_status_summary": m2,
            "daily_revenue": m3,
            "revenue_by_type": m4,
            "revenue_by_franchise": m5,
            "route_context": m6,
            "trip_context": m7,
            "trip_revenue_summary": m8,
            "trip_passenger_revenue_summary": m9,
            "trip_operations_summary": m10,
            "daily_operations_summary": m11,
            "trip_operations_route_enriched": m12,
            "route_performance_summary": m13,
        }
