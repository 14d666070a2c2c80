"""Stored statements, deletion marks and erased riders, on made-up rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from fareway.functions.expressions import ZERO_UUID
from fareway.plans.deletions import TripDeletions
from fareway.plans.statements import FranchiseStatements, next_close
from fareway.schemas import TABLES
from fareway.sources.erasure import StoredTables, forget_riders
from fareway.sources.tables import read_landed

from .tables import at, write_tables


def payment(key, day, landed, amount, status="successful", changed=None, **more):
    return {"id": key, "amount": Decimal(amount), "status": status, "franchise_id": "f", "currency": "UGX", "created_at": at(day, "10:00"),
            "updated_at": at(changed or day, "10:00"), "_load_id": int(landed.replace("-", "")), "_loaded_at": at(landed, "12:00"), **more}


def test_issued_statements_never_change(spark, tmp_path):
    assert next_close(dt.datetime(2026, 4, 6)) == dt.datetime(2026, 4, 13) == next_close(dt.datetime(2026, 4, 12, 23))
    folder = write_tables(spark, str(tmp_path / "landed"), {"payment_transactions": [
        payment("a", "2026-04-01", "2026-04-01", 100), payment("b", "2026-04-02", "2026-04-02", 30),
        payment("a", "2026-04-01", "2026-04-08", 100, "refunded", "2026-04-08"), payment("c", "2026-04-03", "2026-04-09", 5),  # late
        payment("d", "2026-04-07", "2026-04-09", 7), payment("b", "2026-04-02", "2026-04-21", 0, changed="2026-04-21"),
        payment("c", "2026-04-03", "2026-04-21", 0, changed="2026-04-21"), payment("d", "2026-04-07", "2026-04-21", 7, "failed", "2026-04-21")]})
    landed = read_landed(spark, folder, "payment_transactions")
    root, expected = str(tmp_path / "books"), [(dt.date(2026, 3, 30), 130, 0, 130), (dt.date(2026, 4, 6), 7, -95, -88)]

    def issued():
        return sorted((r.week_start, int(r.week_revenue), int(r.corrections), int(r.payable)) for r in FranchiseStatements(spark, root).read().collect())

    assert issued() == []
    closes = FranchiseStatements(spark, root).catch_up(landed.where(F.col("_load_id") < 20260420))
    assert len(closes) == 2 and issued() == expected
    assert FranchiseStatements(spark, root).catch_up(landed) == [dt.datetime(2026, 4, 20), dt.datetime(2026, 4, 27)]
    assert issued() == [*expected, (dt.date(2026, 4, 20), 0, -42, -42)]  # a week without a change has no statement
    assert FranchiseStatements(spark, root).catch_up(landed) == []


def test_only_a_list_brings_a_deleted_trip_back(spark, tmp_path):
    def ids(*names):
        return spark.createDataFrame([(n,) for n in names], "id string")

    deletions = TripDeletions(spark, str(tmp_path))
    known = ids("a", "b", "b", "c")
    assert deletions.marked().isEmpty()
    assert deletions.update(known, ids("a", "x")) == (2, 0)
    assert TripDeletions(spark, str(tmp_path)).update(known.union(ids("b")), ids("a", "x")) == (0, 0)
    assert deletions.update(known, ids("b")) == (1, 1)
    assert sorted(r.id for r in deletions.without_deleted(ids("a", "b", "c", "d")).collect()) == ["b", "d"]


def test_riders_who_stopped_travelling_leave_no_trace(spark, tmp_path):
    def ride(rider, day, name="Made Up"):
        return {"id": f"{rider}{day}", "user_id": rider, "passenger_name": name, "created_at": at(day, "10:00"), "_load_id": 1, "_loaded_at": at(day, "12:00")}

    landed = write_tables(spark, str(tmp_path / "landed"), {
        "boarding_records": [ride("left", "2026-03-01"), ride("left", "2026-03-01"), ride("pays", "2026-03-01"), ride("stays", "2026-03-02"),
                             ride("stays", "2026-04-20"), ride(None, "2026-03-01", "Guest"), ride(ZERO_UUID, "2026-03-01", "Guest")],
        "payment_transactions": [payment("p", "2026-02-01", "2026-02-01", 1, user_id="left"), payment("q", "2026-04-01", "2026-04-01", 1, user_id="pays")]})
    names = ("boarding_records", "payment_transactions")
    tables = StoredTables(spark, str(tmp_path / "stored"))
    tables.replace({name: read_landed(spark, landed, name) for name in names})
    assert {tuple(r) for r in forget_riders(tables, 28).collect()} == {("boarding_records", 7, 2, 1, 2), ("payment_transactions", 2, 1, 1, 1)}

    stored = [spark.read.schema(TABLES[name].landed).parquet(str(folder)) for name in names
              for folder in Path(tmp_path / "stored" / name).glob("snapshot-*")]  # all files, not only those that readers see
    assert len(stored) == 2 and all(rows.where("user_id = 'left'").isEmpty() for rows in stored)
    left = tables.read("boarding_records")
    assert left.where("passenger_name is null").count() == 2 and left.where("passenger_name = 'Guest'").count() == 2
    assert left.drop("user_id", "passenger_name").exceptAll(read_landed(spark, landed, names[0]).drop("user_id", "passenger_name")).isEmpty()
    assert read_landed(spark, landed, names[0]).where("user_id = 'left'").count() == 2
    assert {tuple(r)[2:4] for r in forget_riders(tables, 28).collect()} == {(0, 0)}
    assert {tuple(r)[1:] for r in forget_riders(StoredTables(spark, str(tmp_path / "none")), 28).collect()} == {(0, 0, 0, 0)}
