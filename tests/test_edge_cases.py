"""Single-purpose cases: cutoffs, NULL times, ties, labels, rounding and time zones.

All rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from fareway import jobs
from fareway.functions import expressions as X

from .tables import at, write_tables

CUTOFF = at("2026-03-22", "00:00")
LOADED = at("2026-03-25", "09:00")


def landed(**row):
    return {"_load_id": 1, "_loaded_at": LOADED, **row}


def test_cutoff_is_inclusive_for_trips_only(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), {
        "trips": [landed(id="t", created_at=CUTOFF, updated_at=CUTOFF)],
        "payment_transactions": [landed(id="p", created_at=CUTOFF, updated_at=CUTOFF)],
        "boarding_records": [landed(id="b", created_at=CUTOFF, updated_at=CUTOFF)],
    })
    assert jobs.extract_trips(spark, source).count() == 1
    assert jobs.extract_payment_transactions(spark, source).count() == 0
    assert jobs.extract_boarding_records(spark, source).count() == 0


def test_rows_without_times(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), {
        "payment_transactions": [landed(id="p")],
        "routes": [landed(route_id="r")],
        "buses": [landed(id="v")],
    })
    assert jobs.extract_payment_transactions(spark, source).count() == 0
    assert jobs.extract_routes(spark, source).first()["version_ts"] == LOADED
    assert jobs.extract_buses(spark, source).first()["version_ts"] == LOADED


def test_extract_keeps_repeats_and_bytes(spark, tmp_path):
    row = landed(id="b", created_at=at("2026-03-23", "10:00"), status=" Onboarded\t", passenger_name="Zoë  O")
    source = write_tables(spark, str(tmp_path), {"boarding_records": [row, row]})
    out = jobs.extract_boarding_records(spark, source).collect()
    assert len(out) == 2 and out[0]["status"] == " Onboarded\t" and out[0]["passenger_name"] == "Zoë  O"
    assert "version_ts" not in jobs.extract_boarding_records(spark, source).columns


def test_equal_versions_take_the_later_load(spark, tmp_path):
    t = at("2026-03-23", "10:00")
    source = write_tables(spark, str(tmp_path), {"payment_transactions": [
        landed(id="p", updated_at=t, status="PENDING", _load_id=2),
        landed(id="p", updated_at=t, status="SUCCESSFUL", _load_id=3),
        landed(id="p", updated_at=at("2026-03-22", "10:00"), status="FAILED", _load_id=9),
    ]})
    assert jobs.current_payment_transactions(spark, source).first()["status"] == "SUCCESSFUL"


def test_boarding_without_times_ranks_lowest(spark, tmp_path):
    source = write_tables(spark, str(tmp_path), {"boarding_records": [
        landed(id="b", status="cancelled", _load_id=5),
        landed(id="b", status="onboarded", created_at=at("2026-03-23", "10:00"), _load_id=1),
    ]})
    assert jobs.current_boarding_records(spark, source).first()["status"] == "onboarded"


def test_labels(spark):
    df = spark.createDataFrame([("   ",), ("\tcompleted",), (None,), (" Completed ",)], "status string")
    got = [r[0] for r in df.select(X.trip_label("status")).collect()]
    assert got == ["", "\tcompleted", "unknown", "completed"]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.5,)], "x double")
    assert [r[0] for r in df.select(X.round_half_even_2(F.col("x"))).collect()] == [0.12, 1.01, 0.55, 2.5]


def test_business_date_is_utc_day(spark, tmp_path):
    late = at("2026-03-22", "21:30")
    source = write_tables(spark, str(tmp_path), {"trips": [landed(id="t", created_at=late, updated_at=late)]})
    assert jobs.trip_context(spark, source).first()["trip_date"] == dt.date(2026, 3, 22)
