"""Marts that stay current: live views, a mart maintained day by day, and compacted raw tables."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareway import jobs
from fareway.operators import versioning
from fareway.plans.maintenance import RoutePerformanceMart
from fareway.schemas import REFRESH_TABLES, TABLES
from fareway.sources.compaction import CompactedTables
from fareway.sources.jdbc import with_source_text
from fareway.sources.tables import read_landed

from .conftest import data_dir
from .tables import at, write_tables


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_the_source_database_makes_the_text():
    query = with_source_text("public.routes", ["stage_ids"], "text")
    assert query == '(SELECT source_rows.*, CAST(source_rows."stage_ids" AS text) AS "stage_ids_as_text" FROM public.routes source_rows) with_text'


@pytest.fixture(scope="module")
def landed(spark):
    return {name: read_landed(spark, data_dir("sf0.001"), name).cache() for name in REFRESH_TABLES}


def test_the_maintained_mart_equals_the_full_one_after_every_run(spark, landed, tmp_path):
    ends = ["2026-03-29 00:00:00", "2026-04-12 00:00:00", "2026-04-12 00:00:00", "2026-06-01 00:00:00"]
    rewritten = []
    for step, end in enumerate(ends):
        mart = RoutePerformanceMart(spark, landed, str(tmp_path / "mart"))  # every run is a new start
        if step == 1:  # a run that stopped before its marker leaves files, but changes nothing
            before = rows_of(mart.read())
            mart.days(mart.days_to_rewrite(ends[0], end), end).write.partitionBy("trip_date").parquet(f"{mart.path}/run=1")
            assert rows_of(mart.read()) == before
        rewritten.append(mart.run(end))
        folder = str(tmp_path / f"known-{step}")
        for name, rows in landed.items():
            rows.where(F.col("_loaded_at") < F.lit(end).cast("timestamp_ntz")).write.parquet(f"{folder}/{name}.parquet")
        assert rows_of(mart.read()) == rows_of(jobs.route_performance_summary(spark, folder))
    days = {r[0] for r in mart.read().select("trip_date").distinct().collect()}
    assert rewritten[2] == [] and 0 < len(rewritten[3]) < len(days)
    assert [json.loads(r["position"])["until"] for r in mart.progress.all().orderBy("version").collect()] == ends


def test_late_changes_rewrite_the_days_they_alter(spark, tmp_path):
    """Made-up rows: a trip moves to another day, a payment of an old trip is refunded."""
    def loaded(day, **row):
        return {"_load_id": int(day[-2:]), "_loaded_at": at(day, "00:00"), **row}

    trips = [loaded("2026-04-10", id=f"t{i}", route_id="r", status="completed", created_at=at(f"2026-04-0{i}", "08:00")) for i in (1, 2, 3)]
    trips.append(loaded("2026-04-20", id="t3", route_id="r", status="completed", created_at=at("2026-04-05", "08:00"), updated_at=at("2026-04-19", "08:00")))
    payments = [loaded("2026-04-10", id="p", amount=Decimal(100), status="SUCCESSFUL", created_at=at("2026-04-01", "08:00")),
                loaded("2026-04-20", id="p", amount=Decimal(100), status="REFUNDED", created_at=at("2026-04-01", "08:00"), updated_at=at("2026-04-18", "08:00"))]
    boardings = [loaded("2026-04-10", id="b", trip_id="t1", payment_txn_id="p", status="alighted", created_at=at("2026-04-01", "08:00"))]
    folder = write_tables(spark, str(tmp_path / "landed"), {"trips": trips, "payment_transactions": payments, "boarding_records": boardings})
    tables = {name: read_landed(spark, folder, name) for name in REFRESH_TABLES}
    mart = RoutePerformanceMart(spark, tables, str(tmp_path / "mart"))
    assert [d.day for d in mart.run("2026-04-15 00:00:00")] == [1, 2, 3]
    assert [d.day for d in mart.run("2026-04-25 00:00:00")] == [1, 3, 5]
    assert {(r.trip_date.day, r.total_passengers, int(r.linked_trip_revenue)) for r in mart.read().collect()} == {(1, 1, 0), (2, 0, 0), (5, 0, 0)}


def test_compaction_drops_copies_and_changes_no_mart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioning, "deterministic_ties", lambda rows: True)  # of rows tied on version and load, any one may count
    source = data_dir("odd")
    tables = CompactedTables(spark, source, str(tmp_path))
    before = rows_of(jobs.operations(tables))
    for name in TABLES:
        landed = read_landed(spark, source, name)
        distinct = landed.drop("_load_id", "_loaded_at").distinct().count()
        assert tables.compact(name) == (landed.count(), distinct)
        again = CompactedTables(spark, source, str(tmp_path))
        assert again.compact(name) == (distinct, distinct)
    assert rows_of(jobs.operations(CompactedTables(spark, source, str(tmp_path)))) == before


def test_a_stopped_compaction_leaves_the_table_as_it_was(spark, tmp_path):
    tables = CompactedTables(spark, data_dir("sf0.001"), str(tmp_path))
    rows = tables.raw("buses").count()
    tables.raw("buses").limit(1).write.parquet(f"{tmp_path}/buses/snapshot-0")  # data without a marker
    assert tables.raw("buses").count() == rows
    assert tables.compact("buses")[0] == rows
