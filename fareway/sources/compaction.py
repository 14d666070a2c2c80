"""Dropping re-sent copies from the append-only logs.

Every refresh appends what its window exports, changed or not, so the same row lands again and again.  Copies carry
no information: versions are told apart by their content, and of equal rows only the newest load can count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schemas import LOAD_ID, LOADED_AT, TABLES
from fareway.sources.store import SnapshotStore
from fareway.sources.tables import Landed


def without_copies(landed: DataFrame) -> DataFrame:
    """One row of each set that agrees in all but its load columns: the one loaded last.

    NULL equals NULL and NaN equals NaN.  Copies are combined before the shuffle, so any number of them is one row.
    """
    content = [c for c in landed.columns if c not in (LOAD_ID, LOADED_AT)]
    last = landed.groupBy(*content).agg(F.max(F.struct(LOAD_ID, LOADED_AT)).alias("_load"))
    return last.select(*content, f"_load.{LOAD_ID}", f"_load.{LOADED_AT}").select(*landed.columns)


class CompactedTables(Landed):
    """Landed tables that are read from their newest complete compaction, or as they landed where there is none.

    A compaction is written aside and takes effect with its marker, the last thing written.  A job stopped midway
    leaves readers with the table they had; the landed files are never touched.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str):
        super().__init__(spark, source_dir)
        self.stores = {name: SnapshotStore(spark, f"{root.rstrip('/')}/{name}", spec.landed) for name, spec in TABLES.items()}

    def raw(self, name: str) -> DataFrame:
        last = self.stores[name].last_commit()
        return self.stores[name].read(last[0]) if last else super().raw(name)

    def compact(self, name: str) -> tuple[int, int]:
        """Replace a table by its compaction; returns its rows before and after."""
        last, rows = self.stores[name].last_commit(), self.raw(name)
        version = last[0] + 1 if last else 0
        self.stores[name].commit(without_copies(rows), version, None)
        return rows.count(), self.stores[name].read(version).count()
