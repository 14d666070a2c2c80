"""What happens along a route: loads between stages, stops, headways and arrival times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.plans.marts import valid_boardings


def route_sections(routes: DataFrame) -> DataFrame:
    """The ordered stage list of every live route that has two stages or more (``{id,id,...}`` in the source)."""
    return (routes.where(F.col("deleted_at").isNull())
            .select("route_id", F.split(F.btrim("stage_ids", F.lit("{}")), ",").alias("stages")).where(F.size("stages") >= 2))


def placed_boardings(boardings: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Every valid boarding with its route and the places in the stage list where the rider gets on and off.

    ``boarded`` is the first place of the boarding stage and ``left`` the first later place of the alighting stage.
    Boardings without two such places, a known trip or a live route have a NULL there.
    """
    rides = valid_boardings(boardings).select("trip_id", "onboard_stage_id", "alight_stage_id")
    ways = trips.select(F.col("id").alias("trip_id"), "route_id").join(route_sections(routes), "route_id")
    boarded = F.nullif(F.array_position("stages", F.col("onboard_stage_id")), F.lit(0))
    later = F.nullif(F.array_position(F.slice("stages", F.col("boarded") + 1, F.size("stages")), F.col("alight_stage_id")), F.lit(0))
    return (rides.join(ways, "trip_id", "left").withColumn("boarded", boarded).withColumn("left", F.col("boarded") + later)
            .select("trip_id", "route_id", "boarded", "left"))


def route_section_loads(placed: DataFrame, routes: DataFrame) -> DataFrame:
    """Passengers aboard between neighbouring stages of each live route, unused sections included.

    A ride counts +1 where it begins and -1 where it ends.  Summed along a trip these give its load from one change to
    the next, so a trip costs as many rows as its load has steps, whatever its riders.
    """
    rides = placed.where("left is not null")
    changes = (rides.select("trip_id", "route_id", F.col("boarded").alias("place"), F.lit(1).alias("change"))
               .union(rides.select("trip_id", "route_id", "left", F.lit(-1)))
               .groupBy("trip_id", "route_id", "place").agg(F.sum("change").alias("change")))
    along = Window.partitionBy("trip_id", "route_id").orderBy("place")
    steps = changes.select("route_id", "place", F.sum("change").over(along).alias("load"), F.lead("place").over(along).alias("next")).where("load > 0")
    used = (steps.select("route_id", "load", F.explode(F.sequence("place", F.col("next") - 1)).alias("section"))
            .groupBy("route_id", "section").agg(F.sum("load").alias("passengers"), F.count(F.lit(1)).alias("trips"), F.max("load").alias("peak_load")))
    sections = route_sections(routes).select(
        "route_id", F.posexplode(F.arrays_zip(F.slice("stages", 1, F.size("stages") - 1).alias("from_stage_id"),
                                              F.slice("stages", 2, F.size("stages")).alias("to_stage_id"))).alias("at", "stage"))
    return (sections.select("route_id", (F.col("at") + 1).alias("section"), "stage.*").join(used, ["route_id", "section"], "left")
            .select("route_id", "section", "from_stage_id", "to_stage_id",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("passengers", "trips", "peak_load"))))


def _events(events: DataFrame) -> DataFrame:
    known = F.col("trip_id").isNotNull() & F.col("stage_id").isNotNull() & F.col("stage_sequence").isNotNull() & F.col("event_time").isNotNull()
    return events.where(known).select("trip_id", "stage_id", "stage_sequence", "event_time", X.normalize_label("event_type").alias("event_type"))


def stop_dwell_times(events: DataFrame) -> DataFrame:
    """How long buses stand at each stage.

    A stop runs from the earliest arrival to the latest departure of a trip at one place of its way, so a bus that
    rolls forward is not counted twice.  Stops that lack either, or end before they begin, are incomplete.
    """
    def when(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.col("event_time"))

    stops = (_events(events).where(X.is_real_id("trip_id") & F.col("event_type").isin("arrival", "departure"))
             .groupBy("trip_id", "stage_sequence", "stage_id").agg(F.min(when("arrival")).alias("begin"), F.max(when("departure")).alias("end")))
    length = F.when(F.col("end") >= F.col("begin"), X.seconds_between("begin", "end"))
    return (stops.select("stage_id", length.alias("length")).groupBy("stage_id")
            .agg(F.count("length").alias("stops"), F.avg("length").alias("avg_dwell_seconds"), F.median("length").alias("median_dwell_seconds"),
                 F.max("length").alias("max_dwell_seconds"), F.count_if(F.col("length").isNull()).alias("incomplete_stops")))


def stage_arrivals(events: DataFrame, trips: DataFrame, place: list[str]) -> DataFrame:
    """The earliest arrival of each trip at each ``place``, with the trip's route and direction."""
    first = (_events(events).where(F.col("event_type") == "arrival").groupBy("trip_id", *place)
             .agg(F.min("event_time").alias("arrived_at")))
    ways = trips.where("route_id is not null").select(F.col("id").alias("trip_id"), "route_id", X.trip_label("direction").alias("direction"))
    return first.join(ways, "trip_id")


def stage_headways(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Gaps between buses at each stage of a route, and what riders who come at random wait for them.

    More riders come in a long gap than in a short one, so the mean wait is the sum of the squared gaps over twice
    their sum, which is above half the mean gap unless buses come evenly.
    """
    keys = ["route_id", "direction", "stage_id"]
    day = Window.partitionBy(*keys, F.to_date("arrived_at")).orderBy("arrived_at")
    gap = X.minutes_between(F.lag("arrived_at").over(day), "arrived_at")
    gaps = stage_arrivals(events, trips, ["stage_sequence", "stage_id"]).select(*keys, gap.alias("gap"))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("gap").alias("mean_headway_minutes"),
        (F.sum(F.col("gap") * F.col("gap")) / F.nullif(2 * F.sum("gap"), F.lit(0.0))).alias("mean_wait_minutes"))


def arrival_time_forecast(events: DataFrame, trips: DataFrame, start: str = "2026-04-19 00:00:00", lasting: float = 0.5) -> DataFrame:
    """How long a bus still needs to its last stage, forecast at each stage that it reaches from ``start`` on.

    The timetable is learned from trips that ended before: the median time still needed at the same place of the route,
    or over all places where the route has none.  A bus that has taken longer so far than others did between the same
    two places is expected to stay slow in part: the ratio, between a half and two, counts with the power ``lasting``.
    A forecast sees nothing later than its own arrival.
    """
    trip = Window.partitionBy("trip_id")
    so_far = trip.orderBy("arrived_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    arrivals = (stage_arrivals(events, trips, ["stage_sequence"])
                .withColumn("first", F.min(F.struct("stage_sequence", "arrived_at")).over(so_far))
                .withColumn("last", F.max(F.struct("stage_sequence", "arrived_at")).over(trip))
                .withColumn("earliest", F.min("arrived_at").over(trip)).withColumn("latest", F.max("arrived_at").over(trip))
                .where(F.col("stage_sequence") < F.col("last.stage_sequence"))
                .select("trip_id", "stage_sequence", "route_id", "earliest", "latest", F.col("first.stage_sequence").alias("from_sequence"),
                        X.minutes_between("first.arrived_at", "arrived_at").alias("taken"),
                        X.minutes_between("arrived_at", "last.arrived_at").alias("actual_minutes")))
    known = arrivals.where(F.col("latest") < F.lit(start).cast("timestamp_ntz"))
    timetable = known.groupBy("route_id", "stage_sequence").agg(F.median("actual_minutes").alias("at_place"))
    usual = known.groupBy("route_id", "from_sequence", "stage_sequence").agg(F.avg("taken").alias("usual"))
    overall = known.agg(F.median("actual_minutes").alias("overall"))  # one row
    pace = F.when((F.col("taken") > 0) & (F.col("usual") > 0), F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("taken") / F.col("usual"))))
    return (arrivals.where(F.col("earliest") >= F.lit(start).cast("timestamp_ntz"))
            .join(timetable, ["route_id", "stage_sequence"], "left").join(usual, ["route_id", "from_sequence", "stage_sequence"], "left")
            .withColumn("one", F.lit(1)).join(F.broadcast(overall.withColumn("one", F.lit(1))), "one", "left")
            .select("trip_id", "stage_sequence", "route_id", "actual_minutes",
                    (F.coalesce("at_place", "overall", F.lit(0.0)) * F.pow(F.coalesce(pace, F.lit(1.0)), F.lit(lasting))).alias("predicted_minutes")))
