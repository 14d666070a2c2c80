"""Streams, stored tables and incremental runs: restarts and batching change no result.

The landing folders below are built by the tests from the sf0.01 payments and
boardings, one file per load in load order, to stand in for files arriving
over time.
"""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareway import jobs
from fareway.operators.versioning import current_state
from fareway.plans import incremental, marts
from fareway.schemas import TABLES
from fareway.sources.tables import read_landed, stream_landed
from fareway.streaming import payments as stream
from fareway.streaming import stage_windows

from .conftest import data_dir

LOADS = 40


def landing_files(spark, table, folder, loads):
    """Write the first ``loads`` loads of ``table`` as one file per load; returns the file paths."""
    landed = read_landed(spark, data_dir("sf0.01"), table)
    ids = [r[0] for r in landed.select("_load_id").distinct().orderBy("_load_id").limit(loads).collect()]
    rows = landed.where(F.col("_load_id").isin(ids)).toArrow()
    paths = []
    for i, load in enumerate(ids):
        part = rows.filter(pa.compute.equal(rows["_load_id"], load))
        path = os.path.join(folder, f"load-{load:06d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(path)
    return ids, paths


def stage(paths, landing):
    for p in paths:
        os.rename(p, os.path.join(landing, os.path.basename(p)))


def frame(spark, rows):
    return spark.createDataFrame(rows)


@pytest.fixture
def dirs(tmp_path):
    made = {name: tmp_path / name for name in ("files", "landing", "state")}
    for d in made.values():
        d.mkdir()
    return {k: str(v) for k, v in made.items()}


def test_payment_stream_survives_a_restart(spark, dirs):
    ids, paths = landing_files(spark, "payment_transactions", dirs["files"], LOADS)
    store = stream.current_payments_store(spark, dirs["state"])
    mart = stream.revenue_mart_store(spark, dirs["state"])
    half = len(paths) // 2
    for chunk in (paths[:half], paths[half:]):
        stage(chunk, dirs["landing"])
        source = stream_landed(spark, dirs["landing"], "payment_transactions", max_files_per_trigger=7)
        jobs._drain(stream.start_daily_revenue(source, store, mart, f"{dirs['state']}/checkpoint"))
    landed = read_landed(spark, data_dir("sf0.01"), "payment_transactions").where(F.col("_load_id").isin(ids))
    expected = current_state(landed, TABLES["payment_transactions"])
    got = store.read()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    want = marts.daily_revenue(expected)
    assert sorted(map(tuple, mart.read().collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_stage_windows_do_not_depend_on_batching(spark, dirs):
    ids, paths = landing_files(spark, "boarding_records", dirs["files"], LOADS)
    stage(paths, dirs["landing"])
    results = []
    for per_trigger, name in ((3, "small"), (1000, "one")):
        counter = stage_windows.StageWindowCounts(spark, f"{dirs['state']}/{name}")
        source = stream_landed(spark, dirs["landing"], "boarding_records", max_files_per_trigger=per_trigger)
        jobs._drain(counter.start(source, f"{dirs['state']}/{name}/checkpoint"))
        results.append(sorted(map(tuple, counter.counts().collect()), key=str))
    assert results[0] == results[1] and results[0]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_commits_one_load_at_a_time_and_resumes(spark, tmp_path):
    spec = TABLES["payment_transactions"]
    landed = read_landed(spark, data_dir("sf0.01"), spec.name)
    first = [r[0] for r in landed.select("_load_id").distinct().orderBy("_load_id").limit(12).collect()]
    some = landed.where(F.col("_load_id").isin(first))
    root = str(tmp_path / "store")
    incremental.upsert_by_load(some.where(F.col("_load_id") <= first[6]), incremental.current_state_store(spark, root, spec, fold_after=5), spec)
    reopened = incremental.current_state_store(spark, root, spec, fold_after=5)
    assert reopened.last_commit()[0] == first[6]
    resumed = incremental.upsert_by_load(some, reopened, spec)
    expected = rows_of(current_state(some, spec))
    assert rows_of(resumed) == expected
    assert sorted(r["version"] for r in reopened.commits.all().collect()) == first
    # A commit holds its load's rows only, and merging it again changes nothing.
    for load in first[3], first[-1]:
        rows = some.where(F.col("_load_id") == load)
        assert spark.read.parquet(f"{root}/delta-{load}").count() == rows.count()
        reopened.commit(incremental.landed_changes(rows, spec), load, None)
        assert rows_of(reopened.read()) == expected


def test_a_commit_without_its_marker_is_not_read(spark, tmp_path):
    spec = TABLES["payment_transactions"]
    store = incremental.current_state_store(spark, str(tmp_path), spec)
    rows = incremental.landed_changes(read_landed(spark, data_dir("sf0.001"), spec.name), spec)
    rows.write.parquet(f"{tmp_path}/delta-7")
    assert incremental.current_state_store(spark, str(tmp_path), spec).read().isEmpty()
    store.commit(rows, 7, None)
    assert rows_of(incremental.current_state_store(spark, str(tmp_path), spec).read()) == rows_of(current_state(rows, spec))


def test_a_repeated_stream_batch_counts_once(spark, tmp_path):
    """A batch is repeated if the stream stops after its commits but before its own checkpoint."""
    landed = read_landed(spark, data_dir("sf0.01"), "payment_transactions")
    payments, mart = stream.current_payments_store(spark, str(tmp_path)), stream.revenue_mart_store(spark, str(tmp_path))
    payments.fold_after = mart.fold_after = 2
    parts = [landed.where(F.pmod(F.xxhash64("id", "_load_id"), F.lit(4)) == i) for i in range(4)]
    for batch_id in (0, 1, 1, 2, 3, 3):
        stream.apply_revenue_batch(parts[batch_id], batch_id, payments, mart)
    expected = current_state(landed, TABLES["payment_transactions"])
    assert rows_of(mart.read()) == rows_of(marts.daily_revenue(expected))


@pytest.mark.parametrize("job", ["stream_current_payments", "stream_daily_revenue", "stream_stage_boardings_15min"])
def test_streams_read_files_and_folders_alike(spark, tmp_path, job):
    for table in ("payment_transactions", "boarding_records"):
        # One writer's files in load order: some streams depend on it.
        read_landed(spark, data_dir("sf0.001"), table).coalesce(1).write.option("maxRecordsPerFile", 400).parquet(f"{tmp_path}/{table}.parquet")
    found = rows_of(getattr(jobs, job)(spark, str(tmp_path)))
    assert found == rows_of(getattr(jobs, job)(spark, data_dir("sf0.001"))) and found
