"""A hand-worked history whose mart outputs were derived by hand.

All ids and labels here are made up for the test: ``F1`` is a franchise, ``K``
and ``P`` are ticket and pass ids, ``Z`` is the zero UUID meaning "no
reference".
"""

import datetime as dt
from decimal import Decimal

import pytest

from fareway import jobs
from fareway.functions.expressions import ZERO_UUID as Z

from .tables import at, write_tables

D = "2026-03-23"
DAY = dt.date(2026, 3, 23)
LOAD1, LOAD2 = at(D, "13:00"), at(D, "16:00")


def version(row, load, updated):
    return {**row, "_load_id": load, "_loaded_at": LOAD1 if load == 1 else LOAD2,
            "created_at": at(D, "06:00"), "updated_at": at(D, updated)}


def history():
    routes = [
        version({"route_id": "r1", "route_code": "A", "name": "Old"}, 1, "06:30"),
        version({"route_id": "r1", "route_code": "A", "name": "Main"}, 2, "12:00"),
        version({"route_id": "r2", "route_code": "B", "name": "Spur"}, 1, "06:30"),
        version({"route_id": "r2", "route_code": "B", "name": "Spur", "deleted_at": at(D, "12:00")}, 2, "12:00"),
    ]
    trips = [
        version({"id": "t1", "route_id": "r1", "franchise_id": "F1", "status": "in_progress"}, 1, "06:30"),
        version({"id": "t1", "route_id": "r1", "franchise_id": "F1", "status": " Completed "}, 2, "12:00"),
        version({"id": "t2", "route_id": "r1", "franchise_id": "F1", "status": "in_progress"}, 1, "06:30"),
        version({"id": "t3", "route_id": "r2", "franchise_id": Z, "status": None}, 1, "06:30"),
    ]

    def pay(pid, amount, status, pass_id, ticket, franchise, currency, method, load=1, updated="06:30"):
        return version({"id": pid, "amount": None if amount is None else Decimal(amount), "status": status,
                        "pass_id": pass_id, "ticket_id": ticket, "franchise_id": franchise,
                        "currency": currency, "payment_method": method}, load, updated)

    payments = [
        pay("p1", "1000", "SUCCESSFUL", Z, "K", "F1", "UGX", " cash "),
        pay("p2", "5000", " successful ", "P", "K", "F1", None, None),
        pay("p3", "700", "SUCCESSFUL", None, "K", "F1", "UGX", "CASH"),
        pay("p3", "700", "REFUNDED", None, "K", "F1", "UGX", "CASH", load=2, updated="12:00"),
        pay("p4", None, "SUCCESSFUL", Z, Z, Z, "UGX", "CASH"),
        pay("p5", "300", "SUCCESSFUL", None, None, None, None, "cash"),
        pay("p6", "200", None, None, None, "F1", "UGX", "CASH"),
        pay("p7", "1000", "SUCCESSFUL", None, "K", "F1", "UGX", "CASH"),
    ]

    def board(bid, trip, payment, status, hhmm, load=1, updated="06:30"):
        return version({"id": bid, "trip_id": trip, "payment_txn_id": payment, "status": status,
                        "onboarded_at": at(D, hhmm)}, load, updated)

    boardings = [
        board("b1", "t1", "p1", "onboarded", "07:00"),
        board("b2", "t1", "p1", " Alighted ", "07:05"),
        board("b3", "t1", "p2", "onboarded", "07:10"),
        board("b4", "t1", "p7", "onboarded", "07:15"),
        board("b5", "t2", "p2", "onboarded", "08:00"),
        board("b6", "t2", "p3", "onboarded", "08:05"),
        board("b7", "t2", "p7", "onboarded", "08:10"),
        board("b7", "t2", "p7", "cancelled", "08:10", load=2, updated="12:00"),
        board("b8", None, "p5", "onboarded", "08:30"),
        board("b9", "t9", "p4", "alighted", "09:00"),
    ]
    return {"routes": routes, "trips": trips, "payment_transactions": payments, "boarding_records": boardings}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("handworked")), history())


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_trip_passenger_summary(spark, source):
    got = rows(jobs.trip_passenger_summary(spark, source), "trip_id", "passenger_count",
               "first_boarding_time", "last_boarding_time")
    assert got == [("t1", 4, at(D, "07:00"), at(D, "07:15")), ("t2", 2, at(D, "08:00"), at(D, "08:05")),
                   ("t9", 1, at(D, "09:00"), at(D, "09:00"))]


def test_payment_marts(spark, source):
    assert rows(jobs.payment_status_summary(spark, source), "payment_status", "transaction_count", "total_amount") == \
        sorted([("successful", 5, Decimal("7300.00")), ("refunded", 1, Decimal("700.00")), ("", 1, Decimal("200.00"))], key=str)
    assert rows(jobs.daily_revenue(spark, source), "franchise_id", "revenue_date", "currency", "payment_method",
                "revenue_type", "successful_transactions", "total_revenue") == sorted([
        ("F1", DAY, "UGX", "CASH", "ticket", 2, Decimal("2000.00")),
        ("F1", DAY, "UGX", "UNKNOWN", "pass", 1, Decimal("5000.00")),
        (None, DAY, "UGX", "CASH", "wallet", 2, Decimal("300.00"))], key=str)
    assert rows(jobs.revenue_by_type(spark, source), "revenue_type", "successful_transactions", "total_revenue") == [
        ("pass", 1, Decimal("5000.00")), ("ticket", 2, Decimal("2000.00")), ("wallet", 2, Decimal("300.00"))]
    assert rows(jobs.revenue_by_franchise(spark, source), "franchise_id", "successful_transactions",
                "total_revenue") == sorted([("F1", 3, Decimal("7000.00")), (None, 2, Decimal("300.00"))], key=str)


def test_dimensions(spark, source):
    assert rows(jobs.route_context(spark, source), "route_id", "route_name") == [("r1", "Main")]
    assert rows(jobs.trip_context(spark, source), "trip_id", "trip_status") == [
        ("t1", "completed"), ("t2", "in_progress"), ("t3", "unknown")]


def test_trip_revenue(spark, source):
    assert rows(jobs.trip_revenue_summary(spark, source), "trip_id", "successful_payment_transactions",
                "linked_trip_revenue") == [("t1", 3, Decimal("7000.00")), ("t2", 1, Decimal("5000.00")),
                                           ("t9", 1, Decimal("0.00"))]
    assert rows(jobs.trip_passenger_revenue_summary(spark, source), "trip_id", "passenger_count",
                "successful_payment_transactions", "linked_trip_revenue") == [
        ("t1", 4, 3, Decimal("7000.00")), ("t2", 2, 1, Decimal("5000.00")), ("t9", 1, 1, Decimal("0.00"))]


def test_operations(spark, source):
    assert rows(jobs.trip_operations_summary(spark, source), "trip_id", "calculated_passenger_count",
                "successful_payment_transactions", "linked_trip_revenue", "first_boarding_time") == [
        ("t1", 4, 3, Decimal("7000.00"), at(D, "07:00")), ("t2", 2, 1, Decimal("5000.00"), at(D, "08:00")),
        ("t3", 0, 0, Decimal("0.00"), None)]
    assert rows(jobs.daily_operations_summary(spark, source), "trip_date", "franchise_id", "total_trips",
                "completed_trips", "in_progress_trips", "total_passengers", "successful_payment_transactions",
                "linked_trip_revenue", "avg_passengers_per_trip") == sorted([
        (DAY, "F1", 2, 1, 1, 6, 4, Decimal("12000.00"), 3.0), (DAY, Z, 1, 0, 0, 0, 0, Decimal("0.00"), 0.0)], key=str)
    assert rows(jobs.trip_operations_route_enriched(spark, source), "trip_id", "route_id", "route_name") == [
        ("t1", "r1", "Main"), ("t2", "r1", "Main"), ("t3", "r2", None)]
    assert rows(jobs.route_performance_summary(spark, source), "trip_date", "franchise_id", "route_id",
                "route_code", "route_name", "total_trips", "completed_trips", "in_progress_trips",
                "total_passengers", "linked_trip_revenue", "avg_passengers_per_trip") == sorted([
        (DAY, "F1", "r1", "A", "Main", 2, 1, 1, 6, Decimal("12000.00"), 3.0),
        (DAY, Z, "r2", None, None, 1, 0, 0, 0, Decimal("0.00"), 0.0)], key=str)


def test_checks(spark, source):
    assert dict(rows(jobs.check_raw_counts(spark, source), "check_name", "records")) == {
        "raw_boarding_records": 9, "raw_payment_transactions": 7, "raw_trips": 3, "raw_routes": 2}
    assert rows(jobs.check_trip_operations(spark, source), "trip_rows", "total_passengers", "linked_trip_revenue") \
        == [(3, 6, Decimal("12000.00"))]
    assert rows(jobs.check_daily_revenue(spark, source), "total_successful_revenue") == [(Decimal("7300.00"),)]
    assert all(r["agrees"] for r in jobs.revenue_agreement_check(spark, source).collect())


def test_empty_tables(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), {})
    assert rows(jobs.check_trip_operations(spark, source), "trip_rows", "total_passengers", "linked_trip_revenue") \
        == [(0, 0, Decimal("0.00"))]
    assert rows(jobs.check_daily_revenue(spark, source), "total_successful_revenue") == [(Decimal("0.00"),)]
    assert jobs.route_performance_summary(spark, source).count() == 0
