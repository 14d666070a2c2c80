"""Reports for planning fares and the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.operators.history import route_versions
from fareway.schemas import VERSION_TS


def peak_vehicle_requirement(context: DataFrame, buses: DataFrame) -> DataFrame:
    """The most buses of a franchise on the road at once, per UTC day, next to its active fleet.

    ``context`` is the trip context.  A completed trip is on the road from its departure up to, but not including, its
    arrival, and counts on every day it touches.  Departures and arrivals are added up per moment before they are
    put in order, so a day is sorted by its moments, not by its trips.
    """
    on_road = context.where((F.col("trip_status") == F.lit(X.COMPLETED)) & (F.col("departure_time") < F.col("arrival_time")))
    last_moment = F.expr("arrival_time - INTERVAL '0.000001' SECOND")
    daily = on_road.select("franchise_id", "departure_time", "arrival_time",
                           F.explode(F.sequence(F.to_date("departure_time"), F.to_date(last_moment))).alias("service_date"))
    starts = F.greatest("departure_time", F.col("service_date").cast("timestamp_ntz"))
    moves = daily.select("franchise_id", "service_date", F.explode(F.array(
        F.struct(starts.alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("arrival_time").alias("moment"), F.lit(-1).alias("change")))).alias("move"))
    moments = (moves.select("franchise_id", "service_date", "move.*").where(F.to_date("moment") == F.col("service_date"))
               .groupBy("franchise_id", "service_date", "moment")
               .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started")))
    so_far = Window.partitionBy("franchise_id", "service_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (moments.withColumn("running", F.sum("change").over(so_far)).groupBy("franchise_id", "service_date")
             .agg(F.sum("started").alias("trips"), F.min(F.struct((-F.col("running")).alias("less"), "moment")).alias("peak")))
    fleet = (buses.where(X.trip_label("status") == F.lit("active")).groupBy(F.col("franchise_id").alias("owner"))
             .agg(F.count(F.lit(1)).alias("active")))
    return (peaks.join(fleet, F.col("franchise_id").eqNullSafe(F.col("owner")), "left")
            .select("franchise_id", "service_date", "trips", (-F.col("peak.less")).alias("peak_trips"),
                    F.col("peak.moment").alias("peak_start"), F.coalesce("active", F.lit(0)).alias("active_buses")))


def fare_changes(raw_routes: DataFrame) -> DataFrame:
    """Versions of live routes whose fare differs from that of the version before."""
    w = Window.partitionBy("route_id").orderBy(VERSION_TS)
    fares = route_versions(raw_routes).select("route_id", F.col(VERSION_TS).alias("changed_at"), "deleted_at",
                                              F.lag("fare_amount").over(w).alias("old_fare"), F.col("fare_amount").alias("new_fare"))
    return fares.where((F.col("old_fare") != F.col("new_fare")) & F.col("deleted_at").isNull()).drop("deleted_at")


def fare_change_impact(raw_routes: DataFrame, operations: DataFrame, days: int = 7) -> DataFrame:
    """Passengers of a route in the days before and after a fare change, against routes with steady fares.

    ``effect`` is the route's growth over that of the others, less one.  Changes whose days are not all covered by
    trips are left out.  The others are the whole network less the few routes that changed a fare in those days, so
    changes never meet every route.  Routes do not grow with the data, nor do their changes.
    """
    daily = operations.groupBy("route_id", "trip_date").agg(F.sum("calculated_passenger_count").alias("passengers")).checkpoint()
    changes = fare_changes(raw_routes).withColumn("changed_on", F.to_date("changed_at"))
    covered = ((F.date_sub("changed_on", days) >= daily.select(F.min("trip_date")).scalar())
               & (F.date_add("changed_on", days) <= daily.select(F.max("trip_date")).scalar()))
    change = ["route_id", "changed_at", "old_fare", "new_fare"]
    around = changes.where(covered).select(*change, "changed_on", F.explode(
        F.sequence(F.date_sub("changed_on", days), F.date_add("changed_on", days))).alias("trip_date"))
    before, after = F.col("trip_date") < F.col("changed_on"), F.col("trip_date") > F.col("changed_on")

    def passengers(side: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("passengers"))), F.lit(0)).alias(name)

    network = daily.where("route_id is not null").groupBy("trip_date").agg(F.sum("passengers").alias("passengers"))
    totals = (around.join(network, "trip_date", "left").groupBy(*change)
              .agg(passengers(before, "all_before"), passengers(after, "all_after")))
    changed = changes.select(F.col("route_id").alias("other"), F.col("changed_on").alias("trip_date"))
    unsteady = around.join(changed, "trip_date").select("route_id", "changed_at", "other").distinct()  # the route itself too
    own = F.col("other") == F.col("route_id")
    excluded = (around.join(unsteady, ["route_id", "changed_at"])
                .join(daily.withColumnRenamed("route_id", "other"), ["other", "trip_date"], "left")
                .groupBy("route_id", "changed_at")
                .agg(passengers(before & own, "passengers_before"), passengers(after & own, "passengers_after"),
                     passengers(before, "unsteady_before"), passengers(after, "unsteady_after")))
    growth, of_others = (F.try_divide(F.col(f"{who}_after"), F.col(f"{who}_before")) for who in ("passengers", "others"))
    return (totals.join(excluded, ["route_id", "changed_at"])
            .withColumn("others_before", F.col("all_before") - F.col("unsteady_before"))
            .withColumn("others_after", F.col("all_after") - F.col("unsteady_after"))
            .select(*change, "passengers_before", "passengers_after", "others_before", "others_after",
                    (F.try_divide(growth, of_others) - 1).alias("effect")))
