"""Operational analytics over current state: demand, service, fleet and revenue.

Everything is a built-in aggregation or window.  Where a fact table meets a
dimension, the fact side is reduced to the join grain first (for example
boardings to trip grain before they meet trips), so shuffles carry
aggregates, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.operators.intervals import overlapping_pairs
from fareway.operators.sessions import sessionize
from fareway.plans.marts import REVENUE, successful_payments, valid_boardings


def _count():
    return F.count(F.lit(1))


def completed_rides(boardings: DataFrame) -> DataFrame:
    """Alighted boardings with both stages known: one ride between two stages."""
    return boardings.where((X.boarding_status() == F.lit("alighted"))
                           & F.col("onboard_stage_id").isNotNull()
                           & F.col("alight_stage_id").isNotNull())


def hourly_boardings_by_stage(boardings: DataFrame) -> DataFrame:
    """Valid boardings per boarding stage and hour of day, with active days."""
    rows = valid_boardings(boardings).where(
        F.col("onboard_stage_id").isNotNull() & F.col("onboarded_at").isNotNull())
    return (rows.groupBy("onboard_stage_id", F.hour("onboarded_at").cast("int").alias("boarding_hour"))
            .agg(_count().alias("boardings"),
                 F.count_distinct(F.to_date("onboarded_at")).alias("active_days")))


def stage_origin_destination(boardings: DataFrame) -> DataFrame:
    """Completed rides between stages, distinct riders and mean ride minutes."""
    return (completed_rides(boardings)
            .groupBy("onboard_stage_id", "alight_stage_id")
            .agg(_count().alias("rides"),
                 F.count_distinct("user_id").alias("riders"),
                 F.avg(X.minutes_between("onboarded_at", "alighted_at")).alias("avg_ride_minutes")))


def timed_rides(boardings: DataFrame) -> DataFrame:
    """Alighted boardings with a non-negative ride time, as ``trip_id, minutes``."""
    return (boardings
            .where((X.boarding_status() == F.lit("alighted"))
                   & F.col("onboarded_at").isNotNull() & F.col("alighted_at").isNotNull()
                   & (F.col("alighted_at") >= F.col("onboarded_at")))
            .select("trip_id", X.minutes_between("onboarded_at", "alighted_at").alias("minutes")))


def ride_duration_by_route(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Ride count, mean and longest ride per route.

    Rides are summed per trip before meeting the trips table, so the join
    shuffles one row per trip rather than one per ride.
    """
    per_trip = (timed_rides(boardings).groupBy("trip_id")
                .agg(_count().alias("rides"), F.sum("minutes").alias("total"),
                     F.max("minutes").alias("longest")))
    routed = trips.where(F.col("route_id").isNotNull()).select(F.col("id").alias("trip_id"), "route_id")
    return (per_trip.join(routed, "trip_id")
            .groupBy("route_id")
            .agg(F.sum("rides").alias("rides"),
                 (F.sum("total") / F.sum("rides")).alias("avg_minutes"),
                 F.max("longest").alias("max_minutes")))


def route_headways(trips: DataFrame) -> DataFrame:
    """Gaps between consecutive departures per route and service day."""
    running = trips.where(F.col("route_id").isNotNull() & F.col("departure_time").isNotNull()
                          & (X.trip_label("status") != F.lit("cancelled")))
    day = running.select("route_id", F.to_date("departure_time").alias("service_date"), "departure_time")
    w = Window.partitionBy("route_id", "service_date").orderBy("departure_time")
    gaps = day.withColumn("gap", X.minutes_between(F.lag("departure_time").over(w), F.col("departure_time")))
    return (gaps.groupBy("route_id", "service_date")
            .agg(_count().alias("departures"),
                 F.avg("gap").alias("mean_gap_minutes"),
                 F.max("gap").alias("max_gap_minutes")))


def bus_daily_utilization(operations: DataFrame, buses: DataFrame) -> DataFrame:
    """Trips, passengers, distance and load factor per bus and day."""
    daily = (operations.where(F.col("bus_id").isNotNull())
             .groupBy("bus_id", "trip_date")
             .agg(_count().alias("trips"),
                  F.sum("calculated_passenger_count").alias("passengers"),
                  F.sum("distance_covered").alias("distance_km")))
    fleet = buses.select(F.col("id").alias("bus_id"), "capacity")
    out = daily.join(fleet, "bus_id", "left")
    seats = F.col("trips") * F.col("capacity")
    return out.select(
        "bus_id", "trip_date", "trips", "passengers", "distance_km", "capacity",
        F.when(F.col("capacity").isNotNull() & (F.col("capacity") != 0),
               F.col("passengers").cast("double") / seats.cast("double")).alias("load_factor"))


def fleet_by_franchise(buses: DataFrame) -> DataFrame:
    """Current fleet size, seats and equipment per franchise and vehicle status."""
    return (buses.groupBy("franchise_id", X.trip_label("status").alias("bus_status"))
            .agg(_count().alias("buses"),
                 F.coalesce(F.sum("capacity"), F.lit(0)).cast("bigint").alias("total_capacity"),
                 F.count_if(F.col("has_ac")).alias("with_ac"),
                 F.count_if(F.col("has_wifi")).alias("with_wifi")))


def driver_daily_activity(trips: DataFrame) -> DataFrame:
    """Completed trips, distance and time on duty per driver and day."""
    done = trips.where(F.col("driver_id").isNotNull() & (X.trip_label("status") == F.lit(X.COMPLETED)))
    return (done.groupBy("driver_id", X.business_date().alias("trip_date"))
            .agg(_count().alias("trips"),
                 F.sum("distance_covered").alias("distance_km"),
                 F.min("departure_time").alias("first_departure"),
                 F.max("arrival_time").alias("last_arrival")))


def rider_activity(boardings: DataFrame) -> DataFrame:
    """Boardings, trips, active days and first and last boarding per rider account."""
    rows = valid_boardings(boardings).where(F.col("user_id").isNotNull())
    return (rows.groupBy("user_id")
            .agg(_count().alias("boardings"),
                 F.count_distinct("trip_id").alias("distinct_trips"),
                 F.count_distinct(F.to_date("onboarded_at")).alias("active_days"),
                 F.min("onboarded_at").alias("first_seen"),
                 F.max("onboarded_at").alias("last_seen")))


def route_day_passengers(operations: DataFrame) -> DataFrame:
    """Calculated passengers per route and day, over all franchises."""
    return (operations.where(F.col("route_id").isNotNull())
            .groupBy("trip_date", "route_id")
            .agg(F.sum("calculated_passenger_count").alias("total_passengers"),
                 _count().alias("trips")))


def top_routes_by_passengers(operations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest routes each day; ties at the boundary are all kept."""
    daily = route_day_passengers(operations).drop("trips")
    w = Window.partitionBy("trip_date").orderBy(F.desc("total_passengers"))
    ranked = daily.withColumn("route_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("route_rank") <= top)


def weekly_route_ranking(operations: DataFrame) -> DataFrame:
    """Routes dense-ranked by passengers within each Monday-based week."""
    weekly = (operations.where(F.col("route_id").isNotNull())
              .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("trip_date"))))
              .groupBy("week_start", "route_id")
              .agg(_count().alias("trips"), F.sum("calculated_passenger_count").alias("passengers")))
    w = Window.partitionBy("week_start").orderBy(F.desc("passengers"))
    return weekly.withColumn("route_rank", F.dense_rank().over(w).cast("int"))


def revenue_rollup(daily: DataFrame) -> DataFrame:
    """Revenue with subtotals per franchise, month and type, and a grand total."""
    monthly = daily.withColumn("revenue_month", F.date_format("revenue_date", "yyyy-MM"))
    rolled = (monthly.rollup("franchise_id", "revenue_month", "revenue_type")
              .agg(F.grouping_id().alias("_level"),
                   F.sum("successful_transactions").alias("successful_transactions"),
                   F.sum("total_revenue").cast(REVENUE).alias("total_revenue")))
    level = (F.when(F.col("_level") == 0, "franchise_month_type")
             .when(F.col("_level") == 1, "franchise_month")
             .when(F.col("_level") == 3, "franchise")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "franchise_id", "revenue_month", "revenue_type",
                         "successful_transactions", "total_revenue")


def running_revenue_by_franchise(daily: DataFrame) -> DataFrame:
    """Revenue per franchise and day with its running total."""
    per_day = (daily.groupBy("franchise_id", "revenue_date")
               .agg(F.sum("total_revenue").cast(REVENUE).alias("day_revenue")))
    w = (Window.partitionBy("franchise_id").orderBy("revenue_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_day.withColumn("cumulative_revenue", F.sum("day_revenue").over(w))


def daily_ridership_change(daily_operations: DataFrame) -> DataFrame:
    """Network passengers per day against the previous calendar day."""
    per_day = (daily_operations.groupBy("trip_date")
               .agg(F.sum("total_passengers").alias("total_passengers")))
    prev = per_day.select(F.date_add("trip_date", 1).alias("trip_date"),
                          F.col("total_passengers").alias("prev_day_passengers"))
    joined = per_day.join(prev, "trip_date", "left")
    change = F.when(F.col("prev_day_passengers") != 0,
                    (F.col("total_passengers") - F.col("prev_day_passengers")).cast("double") * 100.0
                    / F.col("prev_day_passengers").cast("double"))
    return joined.select("trip_date", "total_passengers", "prev_day_passengers", change.alias("change_pct"))


def payment_settlement_delay(payments: DataFrame) -> DataFrame:
    """Seconds from creation to last update of successful payments, per method."""
    settled = successful_payments(payments).where(
        F.col("created_at").isNotNull() & F.col("updated_at").isNotNull()
        & (F.col("updated_at") >= F.col("created_at")))
    delay = X.seconds_between("created_at", "updated_at")
    return (settled.groupBy(X.payment_method().alias("payment_method"))
            .agg(_count().alias("payments"), F.avg(delay).alias("avg_seconds"),
                 F.max(delay).alias("max_seconds")))


def revenue_by_currency(payments: DataFrame) -> DataFrame:
    """Collected revenue per day and cleaned currency code."""
    currency = X.normalize_label("currency", X.DEFAULT_CURRENCY, upper=True)
    return (successful_payments(payments)
            .groupBy(X.business_date().alias("revenue_date"), currency.alias("currency"))
            .agg(_count().alias("transactions"), X.money_sum().alias("revenue")))


def payment_method_share(payments: DataFrame) -> DataFrame:
    """Daily share of successful payments by normalised method."""
    per_method = (successful_payments(payments)
                  .groupBy(X.business_date().alias("revenue_date"), X.payment_method().alias("payment_method"))
                  .agg(_count().alias("transactions")))
    day = Window.partitionBy("revenue_date")
    return per_method.withColumn(
        "share", F.col("transactions").cast("double") / F.sum("transactions").over(day).cast("double"))


def stratified_payment_audit_sample(payments: DataFrame, sample_size: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``sample_size`` successful payments per franchise, uniformly at random.

    Each payment gets a seeded hash of its id as its random draw, so the
    sample depends only on the data and the seed, not on partitioning.  The
    per-franchise top-n is planned with a partial limit before the shuffle.
    """
    stratum = payments.select("id", X.zero_uuid_to_null("franchise_id").alias("franchise_id"),
                              "amount", "status", X.payment_status().alias("_status"))
    drawn = stratum.where(F.col("_status") == F.lit(X.SUCCESSFUL)).withColumn(
        "_draw", F.xxhash64(F.col("id"), F.lit(seed)))
    w = Window.partitionBy("franchise_id").orderBy("_draw", "id")
    return (drawn.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= sample_size)
            .select("id", "franchise_id", "amount", "status"))


def trips_without_boardings(trips: DataFrame, boardings: DataFrame) -> DataFrame:
    """Current trips that no current valid boarding points at."""
    boarded = valid_boardings(boardings).select("trip_id").distinct()
    ctx = trips.select(F.col("id").alias("trip_id"), X.business_date().alias("trip_date"),
                       "franchise_id", "route_id", X.trip_label("status").alias("trip_status"))
    return ctx.join(boarded, "trip_id", "left_anti")


def orphan_boardings(passengers: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Per-trip boarding summaries whose trip id appears in no landed trip row."""
    known = raw_trips.select(F.col("id").alias("trip_id")).distinct()
    return passengers.join(known, "trip_id", "left_anti")


def dangling_payment_references(boardings: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Payment ids cited by current boardings that no landed payment row carries."""
    cited = (boardings.where(X.is_real_id("payment_txn_id"))
             .groupBy("payment_txn_id")
             .agg(_count().alias("boardings"), F.count_distinct("trip_id").alias("trips")))
    known = raw_payments.select(F.col("id").alias("payment_txn_id")).distinct()
    return cited.join(known, "payment_txn_id", "left_anti")


def trips_without_live_route(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Current trips whose route cannot be named, with the reason."""
    r = routes.select(F.col("route_id").alias("_rid"), F.col("deleted_at").isNotNull().alias("_deleted"))
    joined = trips.join(r, trips["route_id"] == r["_rid"], "left")
    reason = (F.when(F.col("route_id").isNull(), "null_route")
              .when(F.col("_deleted"), "deleted_route")
              .when(F.col("_rid").isNull(), "unknown_route"))
    return (joined.select(F.col("id").alias("trip_id"), "route_id", X.business_date().alias("trip_date"),
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def passenger_count_discrepancy(operations: DataFrame) -> DataFrame:
    """Trips whose crew count differs from the count of valid boardings."""
    differs = operations.where(F.col("recorded_passenger_count").isNotNull()
                               & (F.col("recorded_passenger_count") != F.col("calculated_passenger_count")))
    return differs.select(
        "trip_id", "trip_date", "franchise_id", "recorded_passenger_count", "calculated_passenger_count",
        (F.col("recorded_passenger_count").cast("bigint") - F.col("calculated_passenger_count")).alias("difference"))


def trip_mileage_check(trips: DataFrame) -> DataFrame:
    """Current trips whose odometer, distance or times contradict each other."""
    odometer = F.col("end_mileage") - F.col("start_mileage")
    flagged = trips.select(
        F.col("id").alias("trip_id"), odometer.alias("odometer_km"), "distance_covered",
        F.coalesce(F.col("end_mileage") < F.col("start_mileage"), F.lit(False)).alias("backwards_odometer"),
        F.coalesce(F.abs(odometer - F.col("distance_covered")) > 1.0, F.lit(False)).alias("distance_mismatch"),
        F.coalesce(F.col("arrival_time") < F.col("departure_time"), F.lit(False)).alias("arrives_before_departure"),
    )
    return flagged.where(F.col("backwards_odometer") | F.col("distance_mismatch")
                         | F.col("arrives_before_departure"))


def rider_journeys(boardings: DataFrame, gap_minutes: float = 60.0) -> DataFrame:
    """Boardings of each rider at most ``gap_minutes`` apart form one journey."""
    rows = valid_boardings(boardings).where(F.col("user_id").isNotNull() & F.col("onboarded_at").isNotNull())
    legs = sessionize(rows.select("user_id", "trip_id", "onboarded_at"), "user_id", "onboarded_at", gap_minutes)
    return (legs.groupBy("user_id", F.col("session_start").alias("journey_start"))
            .agg(F.max("onboarded_at").alias("journey_end"), _count().alias("legs"),
                 F.count_distinct("trip_id").alias("distinct_trips")))


def seat_double_bookings(boardings: DataFrame) -> DataFrame:
    """Seats on a trip held by two valid boardings at overlapping times."""
    seat = X.trim_spaces("seat_number")
    seated = (valid_boardings(boardings)
              .where(F.col("onboarded_at").isNotNull())
              .withColumn("seat", F.upper(seat))
              .where(F.col("seat").isNotNull() & ~F.col("seat").isin("", "STANDING")))
    counted = overlapping_pairs(seated, ["trip_id", "seat"], "onboarded_at", "alighted_at", "id")
    return (counted.where(F.col("overlapping_pairs") > 0)
            .select("trip_id", "seat", F.col("intervals").alias("boardings"), "overlapping_pairs"))


def fare_shortfall_by_route(boardings: DataFrame, payments: DataFrame, trips: DataFrame,
                            routes: DataFrame) -> DataFrame:
    """Collected against expected fares per live route, for revenue-leakage audits.

    A successful payment is expected to cover the route's fare once for every
    valid boarding that cites it.  It is compared once with all the fares that
    it should cover; what it brought in and what it lacks is then divided among
    their routes in proportion to the fares.  Fares are quoted in the operator's
    currency (UGX), so only payments in that currency are compared.  Boardings
    are reduced to (trip, payment) grain before meeting trips and routes.
    """
    currency = X.normalize_label("currency", X.DEFAULT_CURRENCY, upper=True)
    paid = (successful_payments(payments).where(currency == F.lit(X.DEFAULT_CURRENCY))
            .select(F.col("id").alias("payment_txn_id"), "amount"))
    covered = (valid_boardings(boardings).where(X.is_real_id("payment_txn_id"))
               .groupBy("trip_id", "payment_txn_id").agg(_count().alias("boardings"))
               .join(paid, "payment_txn_id"))
    routed = trips.where(F.col("route_id").isNotNull()).select(F.col("id").alias("trip_id"), "route_id")
    fares = (routes.where(F.col("deleted_at").isNull() & F.col("fare_amount").isNotNull())
             .select("route_id", "fare_amount"))
    priced = (covered.join(routed, "trip_id").join(fares, "route_id")
              .groupBy("payment_txn_id", "route_id")
              .agg(F.sum("boardings").alias("boardings"), F.sum(F.col("fare_amount") * F.col("boardings")).alias("expected"),
                   F.coalesce(F.max("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount")))
    of_payment = Window.partitionBy("payment_txn_id")
    total = F.sum("expected").over(of_payment)
    share = (F.when(total > 0, F.col("expected").cast("double") / total.cast("double"))
             .otherwise(F.lit(1.0) / F.count(F.lit(1)).over(of_payment)))
    compared = priced.withColumns({
        "collected": F.col("amount").cast("double") * share,
        "underpaid": F.col("amount") < total,
        "missing": F.greatest(total - F.col("amount"), F.lit(0)).cast("double") * share})
    return (compared.groupBy("route_id")
            .agg(_count().alias("payments"), F.sum("boardings").alias("boardings"),
                 F.sum("expected").cast(REVENUE).alias("expected_revenue"),
                 F.sum("collected").cast(REVENUE).alias("collected_revenue"),
                 F.count_if("underpaid").alias("underpaid_payments"),
                 F.sum("missing").cast(REVENUE).alias("shortfall")))
