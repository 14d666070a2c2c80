"""Load-by-load maintenance: incremental extraction and merged current state.

Both jobs consume the landed log one load at a time, in ascending ``_load_id``,
and keep their progress in committed markers so that a stopped job resumes
after the last finished load.  The list of loads is metadata (one row per load
run), not data, so it is read to the driver.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.versioning import current_state, with_version
from fareway.schemas import LOAD_ID, LOADED_AT, TableSpec
from fareway.sources.extract import LoadReport, Warehouse
from fareway.sources.store import DeltaStore, ProgressLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRun:
    load_id: int
    loaded_at: str


def load_runs(landed: DataFrame) -> list[LoadRun]:
    """Every load present in a landed table, ascending, with its start time."""
    rows = (landed.groupBy(LOAD_ID).agg(F.max(LOADED_AT).alias("at"))
            .orderBy(LOAD_ID).collect())
    return [LoadRun(r[LOAD_ID], r["at"].isoformat(sep=" ")) for r in rows]


class IncrementalRefresh:
    """Repeated refreshes of one table that extract only rows changed since the last run.

    Run n keeps the rows of its batch changed at or after the persisted cutoff,
    the start time of the previous run's load; the first run keeps every row.
    Rows that land after their window has passed are missed, as they would be
    in production.  A run that stopped before it saved its cutoff is repeated;
    the rows that it appended twice change no current state.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self.progress = ProgressLog(spark, f"{warehouse.root}/state/{spec.name}_incremental")
        self.last = self.progress.last()

    def run(self, batch: DataFrame, run: LoadRun) -> LoadReport:
        """Append the rows of ``batch`` changed since the last run, then persist the next run's cutoff."""
        report = self.warehouse.load(batch, self.spec.name, self.last[1] if self.last else None)
        self.progress.record(run.load_id, run.loaded_at)
        self.last = (run.load_id, run.loaded_at)
        log.info("incremental %s load %d: %d rows", self.spec.name, run.load_id, report.rows_written)
        return report


def replay_incremental(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, spec: TableSpec) -> list[LoadReport]:
    """One run for every load after the persisted progress, in ascending order."""
    job = IncrementalRefresh(spark, warehouse, spec)
    pending = [run for run in load_runs(landed) if job.last is None or run.load_id > job.last[0]]
    return [job.run(landed.where(F.col(LOAD_ID) == run.load_id), run) for run in pending]


def current_state_store(spark: SparkSession, root: str, spec: TableSpec, fold_after: int = 64) -> DeltaStore:
    """A stored current-state table: a row gives way only to one with a greater version, or an equal one and a greater load."""
    return DeltaStore(spark, root, spec.extracted, lambda rows: current_state(rows, spec), fold_after)


def landed_changes(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Landed rows in the layout of a stored current-state table."""
    return with_version(batch, spec).select(*spec.extracted.names)


def upsert_by_load(landed: DataFrame, store: DeltaStore, spec: TableSpec) -> DataFrame:
    """Merge ``landed`` into a stored current-state table, one load per commit in ascending order.

    A commit records its load, so a restart resumes after it, and a load
    merged twice changes nothing.  The next loads are written while earlier
    commits complete.  Returns the stored table.
    """
    done = store.last_commit()
    pending = [run for run in load_runs(landed) if done is None or run.load_id > done[0]]

    def write(run: LoadRun) -> LoadRun:
        store.write(landed_changes(landed.where(F.col(LOAD_ID) == run.load_id), spec), run.load_id)
        return run

    with ThreadPoolExecutor(max_workers=4) as pool:
        for run in pool.map(write, pending):
            store.complete(run.load_id, run.loaded_at)
    return store.read()
