"""Reports on fares, fleet and revenue of routes, on made-up rows worked out by hand or by brute force."""

import datetime as dt
import random
from decimal import Decimal

from fareway import jobs
from fareway.functions.expressions import ZERO_UUID
from fareway.plans import planning

from .tables import at, write_tables

DAY = "2026-04-01"


def test_payments_are_split_in_whole_cents(spark, tmp_path):
    def ride(key, payment, trip, status="alighted"):
        return {"id": key, "payment_txn_id": payment, "trip_id": trip, "status": status, "created_at": at(DAY, "08:00")}

    def payment(key, amount, currency="UGX", status="successful"):
        return {"id": key, "amount": amount and Decimal(amount), "currency": currency, "status": status, "created_at": at(DAY, "07:00")}

    folder = write_tables(spark, str(tmp_path), {
        "payment_transactions": [payment("p", "1.00"), payment("q", "0.01", None), payment("r", None), payment("s", "5.00", "USD"),
                                 payment("t", "9.00", status="failed"), payment("u", "-0.05")],
        "boarding_records": [ride("b2", "p", "t2"), ride("b1", "p", "t1"), ride("b3", "p", "missing"), ride("b4", "p", "t1", "cancelled"),
                             ride("b5", "q", "t2"), ride("b6", "q", "t1"), ride("b7", "r", "t2"), ride("b8", "t", "t1"), ride("b9", ZERO_UUID, "t1"),
                             ride("c1", "u", "t1"), ride("c2", "u", "t2")],
        "trips": [{"id": "t1", "route_id": "r1", "created_at": at("2026-04-02", "05:00")}, {"id": "t2", "route_id": "r2", "created_at": at(DAY, "05:00")}]})
    day, next_day = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    assert {tuple(r) for r in jobs.allocate_revenue_to_routes(spark, folder).collect()} == {
        (next_day, "r1", "UGX", 3, Decimal("0.32")),  # 0.34 of p, 0 of q, -0.02 of u
        (day, "r2", "UGX", 4, Decimal("0.31")),  # 0.33 of p, 0.01 of q, 0 of r, -0.03 of u
        (day, None, "UGX", 1, Decimal("0.33")),
        (day, None, "USD", 0, Decimal("5.00"))}


def test_most_buses_on_the_road_as_counted_minute_by_minute(spark):
    chance, start = random.Random(3), dt.datetime(2026, 4, 1)
    trips = []
    for _ in range(150):
        leaves = start + dt.timedelta(minutes=chance.randrange(2 * 1440))
        trips.append((chance.choice(["f", "g", None]), chance.choice(["completed", "completed", "cancelled"]), leaves,
                      leaves + dt.timedelta(minutes=chance.randrange(-5, 300))))
    trips += [("f", "completed", start, None), ("h", "completed", start - dt.timedelta(minutes=9), start)]
    expected = {}
    for owner in ("f", "g", "h", None):
        done = [(a, b) for o, status, a, b in trips if o == owner and status == "completed" and b and a < b]
        for day in range(-1, 4):
            minutes = [start + dt.timedelta(days=day, minutes=m) for m in range(1440)]
            aboard = [sum(a <= m < b for a, b in done) for m in minutes]
            if max(aboard):
                touched = sum(a <= minutes[-1] and b > minutes[0] for a, b in done)
                expected[owner, minutes[0].date()] = touched, max(aboard), minutes[aboard.index(max(aboard))], {"f": 1, None: 2}.get(owner, 0)
    context = spark.createDataFrame(trips, "franchise_id string, trip_status string, departure_time timestamp_ntz, arrival_time timestamp_ntz")
    buses = spark.createDataFrame([("f", " Active"), ("f", "retired"), (None, "active"), (None, "active"), ("x", "active")], "franchise_id string, status string")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in planning.peak_vehicle_requirement(context, buses).collect()} == expected


def test_growth_after_a_fare_change_is_compared_with_steady_routes(spark, tmp_path):
    def version(route, day, fare, deleted=None):
        return {"route_id": route, "fare_amount": fare and Decimal(fare), "created_at": at("2026-03-01", "00:00"), "updated_at": at(day, "12:00"),
                "deleted_at": deleted and at(deleted, "12:00"), "_load_id": 1, "_loaded_at": at(day, "13:00")}

    folder = write_tables(spark, str(tmp_path), {"routes": [
        version("a", "2026-03-02", 10), version("a", "2026-03-10", 12), version("a", "2026-03-10", 12),
        version("b", "2026-03-02", 10), version("b", "2026-03-17", 11),  # its fifteen days aren't covered, yet it isn't steady either
        version("c", "2026-03-02", 10), version("c", "2026-03-10", 20, deleted="2026-03-10"),
        version("d", "2026-03-02", None), version("d", "2026-03-10", 5)]})
    def day(number):
        return dt.date(2026, 3, number)

    operations = spark.createDataFrame(
        [("a", day(3), 4), ("a", day(10), 99), ("a", day(17), 6), ("b", day(9), 50), ("c", day(4), 10), ("d", day(9), 10), ("c", day(11), 30),
         ("d", day(17), 10), (None, day(5), 70), (None, day(18), 70), ("c", day(2), 70), ("c", day(18), 70)],
        "route_id string, trip_date date, calculated_passenger_count long")
    raw = spark.read.parquet(f"{folder}/routes.parquet")
    assert [tuple(r) for r in planning.fare_change_impact(raw, operations).collect()] == [
        ("a", dt.datetime(2026, 3, 10, 12), Decimal(10), Decimal(12), 4, 6, 20, 40, 1.5 / 2 - 1)]
