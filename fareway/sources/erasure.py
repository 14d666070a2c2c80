"""Erasing riders from stored tables, old versions included.

Data is erased by writing the tables anew without it.  Readers switch to the new files once they are complete, and only
then are the old ones removed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.schemas import LOADED_AT, TABLES
from fareway.sources.store import SnapshotStore

REPORT = "table_name string, total_rows bigint, cleared_rows bigint, forgotten_riders bigint, remaining_riders bigint"


class StoredTables:
    """Copies of landed tables below ``root`` that can be replaced as a whole.

    Files that a replacement makes useless are removed if this object wrote them.  Those left by an earlier, stopped
    process are never touched: remove them by hand.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.stores = {name: SnapshotStore(spark, f"{root.rstrip('/')}/{name}", spec.landed) for name, spec in TABLES.items()}
        self._written: set[str] = set()

    def read(self, name: str) -> DataFrame:
        last = self.stores[name].last_commit()
        return self.stores[name].read(last[0] if last else None)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables, switch readers to them, then remove the files that they replace.

        New rows may be read from any of the old tables, so nothing is removed before all are written.
        """
        outdated = []
        for name, rows in tables.items():
            store = self.stores[name]
            last = store.last_commit()
            version = last[0] + 1 if last else 0
            store.commit(rows, version, None)
            self._written.add(f"{store.root}/snapshot-{version}")
            if last:
                outdated.append(f"{store.root}/snapshot-{last[0]}")
        for folder in self._written.intersection(outdated):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)


def forget_riders(tables: StoredTables, days: int) -> DataFrame:
    """Clear account ids and names of riders without a change in the last ``days`` days before the latest load.

    A rider's last change in either table counts.  Returns one row per table: its rows, those cleared, and the riders
    forgotten and remaining.  Nothing is rewritten if there is nobody to forget.
    """
    names = ("boarding_records", "payment_transactions")
    rows = {name: tables.read(name) for name in names}
    sizes = {name: rows[name].agg(F.count(F.lit(1)), F.max(LOADED_AT)).first() for name in names}
    changes = None
    for name in names:
        mine = rows[name].where(X.is_real_id("user_id")).select(
            "user_id", X.version_stamp().alias("changed_at"), *(F.lit(int(name == other)).alias(other) for other in names))
        changes = mine if changes is None else changes.union(mine)
    latest = max((loaded for _, loaded in sizes.values() if loaded), default=None)
    start = F.lit(latest and latest.isoformat(sep=" ")).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    riders = changes.groupBy("user_id").agg((F.max("changed_at") < start).alias("gone"), *(F.sum(name).alias(name) for name in names))
    totals = riders.agg(*(total for name in names for total in (
        F.coalesce(F.sum(F.when(F.col("gone"), F.col(name))), F.lit(0)),
        F.count_if(F.col("gone") & (F.col(name) > 0)), F.count_if(~F.col("gone") & (F.col(name) > 0))))).first()

    if totals[0] or totals[3]:
        gone = riders.where("gone").select("user_id", "gone")
        cleared = {}
        for name in names:
            personal = [c for c in ("user_id", "passenger_name") if c in rows[name].columns]
            cleared[name] = (rows[name].join(gone, "user_id", "left")
                             .withColumns({c: F.when(F.col("gone").isNull(), F.col(c)) for c in personal}).select(*rows[name].columns))
        tables.replace(cleared)
    report = [(name, sizes[name][0], *totals[3 * i:3 * i + 3]) for i, name in enumerate(names)]
    return tables.spark.createDataFrame(report, REPORT)
