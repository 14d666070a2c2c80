"""Reports over trip operations, against values worked out by hand."""

import datetime as dt

import pytest

from fareway.plans import analytics

MONDAY = dt.date(2026, 3, 23)
SUNDAY, TUESDAY = MONDAY - dt.timedelta(1), MONDAY + dt.timedelta(1)
SCHEMA = ("trip_id string, trip_date date, franchise_id string, route_id string, bus_id string, "
          "recorded_passenger_count int, calculated_passenger_count long, distance_covered double")


@pytest.fixture(scope="module")
def operations(spark):
    return spark.createDataFrame([
        ("t1", SUNDAY, "F", "r1", "b1", 10, 10, 5.0),
        ("t2", MONDAY, "F", "r1", "b1", 7, 9, 5.0),
        ("t3", MONDAY, "F", "r2", "b1", None, 6, None),
        ("t4", MONDAY, "F", "r2", "b2", 3, 3, 2.5),
        ("t5", TUESDAY, "F", "r3", "b9", 4, 1, 1.0),
        ("t6", TUESDAY, "F", None, None, 0, 50, 1.0)], SCHEMA)


def found(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_rankings_keep_ties_and_leave_out_trips_without_a_route(operations):
    assert found(analytics.top_routes_by_passengers(operations, top=1), "trip_date", "route_id", "total_passengers", "route_rank") == {
        (SUNDAY, "r1", 10, 1), (MONDAY, "r1", 9, 1), (MONDAY, "r2", 9, 1), (TUESDAY, "r3", 1, 1)}
    week_before = MONDAY - dt.timedelta(7)
    assert found(analytics.weekly_route_ranking(operations), "week_start", "route_id", "trips", "passengers", "route_rank") == {
        (week_before, "r1", 1, 10, 1), (MONDAY, "r1", 1, 9, 1), (MONDAY, "r2", 2, 9, 1), (MONDAY, "r3", 1, 1, 2)}


def test_crew_counts_that_differ(operations):
    assert found(analytics.passenger_count_discrepancy(operations), "trip_id", "difference") == {("t2", -2), ("t5", 3), ("t6", -50)}


def test_bus_load_counts_the_seats_of_every_trip(spark, operations):
    buses = spark.createDataFrame([("b1", 10), ("b2", 0)], "id string, capacity int")
    assert found(analytics.bus_daily_utilization(operations, buses), "bus_id", "trip_date", "trips", "passengers", "distance_km", "load_factor") == {
        ("b1", SUNDAY, 1, 10, 5.0, 1.0), ("b1", MONDAY, 2, 15, 5.0, 0.75), ("b2", MONDAY, 1, 3, 2.5, None),
        ("b9", TUESDAY, 1, 1, 1.0, None)}


def test_change_needs_the_previous_calendar_day(spark):
    days = spark.createDataFrame([(SUNDAY, 10), (MONDAY, 9), (MONDAY, 9), (MONDAY + dt.timedelta(2), 4)],
                                 "trip_date date, total_passengers long")
    assert found(analytics.daily_ridership_change(days), "trip_date", "total_passengers", "prev_day_passengers", "change_pct") == {
        (SUNDAY, 10, None, None), (MONDAY, 18, 10, 80.0), (MONDAY + dt.timedelta(2), 4, None, None)}
