"""Hand-worked cases for queries whose rules are easy to misread. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from fareway import jobs
from fareway.operators.graph import connected_components

from .tables import at, write_tables

DAY = "2026-03-23"


def landed(load, updated, **row):
    return {**row, "_load_id": load, "_loaded_at": at(DAY, "20:00"), "created_at": at(DAY, "06:00"),
            "updated_at": at(DAY, updated)}


def test_only_versions_that_landed_before_count_as_newer(spark, tmp_path):
    payments = [landed(1, "10:00", id="p"), landed(2, "09:00", id="p"), landed(3, "11:00", id="p")]
    folder = write_tables(spark, str(tmp_path), {"payment_transactions": payments})
    rows = jobs.out_of_order_versions(spark, folder).collect()
    assert [(r["_load_id"], r.newer_version_ts, r.newer_load_id, r.lag_loads) for r in rows] == [(2, at(DAY, "10:00"), 1, 1)]


def test_an_empty_raw_table_has_no_rows_and_no_copies(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {})
    assert {tuple(r)[1:] for r in jobs.raw_duplicate_rows(spark, folder).collect()} == {(0, 0, 0, 0)}


def test_a_payment_for_two_routes_counts_once(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {
        "routes": [landed(1, "06:00", route_id=r, fare_amount=Decimal(fare)) for r, fare in (("r1", 100), ("r2", 300))],
        "trips": [landed(1, "06:00", id="t1", route_id="r1"), landed(1, "06:00", id="t2", route_id="r2")],
        "payment_transactions": [landed(1, "06:00", id="p", status="successful", amount=Decimal(200), currency="UGX")],
        "boarding_records": [landed(1, "06:00", id=f"b{t}", trip_id=t, payment_txn_id="p", status="alighted")
                             for t in ("t1", "t2")]})
    rows = {r.route_id: r for r in jobs.fare_shortfall_by_route(spark, folder).collect()}
    assert {k: (r.collected_revenue, r.shortfall, r.underpaid_payments) for k, r in rows.items()} == {
        "r1": (Decimal(50), Decimal(50), 1), "r2": (Decimal(150), Decimal(150), 1)}


def test_an_unfinished_graph_run_is_an_error(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(6)], "src string, dst string")
    with pytest.raises(RuntimeError):
        connected_components(chain.selectExpr("src as id"), chain, max_rounds=2)
