"""Approximate statistics that stay cheap at any scale.

Distinct riders and ride-time quantiles are summarised per trip with
mergeable sketches (HyperLogLog and KLL) before the trip dimension is joined,
so the join and the final grouping move compact sketches rather than rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.plans.analytics import completed_rides, timed_rides
from fareway.plans.marts import valid_boardings

# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
# KLL sketch size: rank error well under 1% of the rides of a route.
KLL_K = 2048


def approx_distinct_riders_daily(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Exact boardings and approximate distinct riders per ride day and trip franchise."""
    rides = valid_boardings(boardings).where(F.col("user_id").isNotNull() & F.col("onboarded_at").isNotNull())
    per_trip = (rides.groupBy("trip_id", F.to_date("onboarded_at").alias("ride_date"))
                .agg(F.count(F.lit(1)).alias("boardings"),
                     F.hll_sketch_agg("user_id", HLL_LG_K).alias("riders")))
    franchise = trips.select(F.col("id").alias("trip_id"), "franchise_id")
    return (per_trip.join(franchise, "trip_id", "left")
            .groupBy("ride_date", "franchise_id")
            .agg(F.sum("boardings").alias("boardings"),
                 F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("approx_riders")))


def approx_ride_duration_quantiles(boardings: DataFrame, trips: DataFrame) -> DataFrame:
    """Ride count and approximate median and 90th percentile ride minutes per route.

    Quantiles are read from merged KLL sketches and are always observed ride
    times of the route.
    """
    per_trip = (timed_rides(boardings).groupBy("trip_id")
                .agg(F.count(F.lit(1)).alias("rides"), F.kll_sketch_agg_double("minutes", KLL_K).alias("sketch")))
    routed = trips.where(F.col("route_id").isNotNull()).select(F.col("id").alias("trip_id"), "route_id")
    per_route = (per_trip.join(routed, "trip_id")
                 .groupBy("route_id")
                 .agg(F.sum("rides").alias("rides"), F.kll_merge_agg_double("sketch", KLL_K).alias("sketch")))
    return per_route.select(
        "route_id", "rides",
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50_minutes"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.9)).alias("p90_minutes"))


def approx_frequent_od_pairs(boardings: DataFrame, share: float = 0.005) -> DataFrame:
    """Stage pairs carrying more than ``share`` of all completed rides.

    Pair counts come from a partial (map-side) aggregation whose memory is
    bounded by the distinct pairs in a task and spills beyond it, so the
    counts are exact and every heavy pair is found; the ride total is a scalar
    subquery of the same plan.
    """
    rides = completed_rides(boardings).select("onboard_stage_id", "alight_stage_id")
    total = rides.agg(F.count(F.lit(1))).scalar()
    counts = rides.groupBy("onboard_stage_id", "alight_stage_id").agg(F.count(F.lit(1)).alias("approx_rides"))
    return counts.where(F.col("approx_rides") > total * F.lit(share))
