"""A stored route performance mart that is kept current day by day.

A run looks at the rows that landed since the last one and traces them to the days whose figures they can change:
a trip's old and new day, the trips of a late boarding, the boardings behind a refunded payment, the trips of a
renamed route.  Only those days are written again.

The figures of every trip are stored too.  A run works out the trips that its new rows change, from the rows that bear
on them, and adds up a day from its stored trips.  So what a run shuffles follows the new rows and not the whole logs.

Each run writes folders of its own and then a marker that names its days.  Readers take every day from the last
finished run that wrote it, so a stopped run changes nothing and is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.lookup import rows_near_keys, rows_of_keys
from fareway.operators.versioning import current_state, latest_version
from fareway.plans import marts
from fareway.schemas import LOADED_AT, TABLES
from fareway.sources.store import ProgressLog

log = logging.getLogger(__name__)

FIRST_TIME = "0001-01-01 00:00:00"


def _ids(rows: DataFrame, column: str, name: str) -> DataFrame:
    return rows.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


class RoutePerformanceMart:
    """``tables`` are the append-only logs with their load columns; the mart lies below ``root``."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], root: str):
        self.spark = spark
        self.tables = tables
        self.path = f"{root.rstrip('/')}/mart"
        self.trips_path = f"{root.rstrip('/')}/trips"
        self.progress = ProgressLog(spark, f"{root.rstrip('/')}/progress")
        empty = {name: current_state(spark.createDataFrame([], TABLES[name].landed), TABLES[name]) for name in tables}
        operations = self._operations(empty["trips"], empty["boarding_records"], empty["payment_transactions"])
        self.trips_schema = operations.schema
        self.schema = self._mart(operations, empty["routes"]).schema

    @staticmethod
    def _operations(trips: DataFrame, boardings: DataFrame, payments: DataFrame) -> DataFrame:
        return marts.trip_operations_summary(marts.trip_context(trips), marts.trip_boarding_rollup(boardings, payments))

    @staticmethod
    def _mart(operations: DataFrame, routes: DataFrame) -> DataFrame:
        return marts.route_performance_summary(marts.trip_operations_route_enriched(operations, marts.route_context(routes)))

    def _landed(self, since: str, until: str) -> dict[str, DataFrame]:
        start, end = (F.lit(t).cast("timestamp_ntz") for t in (since, until))
        return {name: rows.where((F.col(LOADED_AT) >= start) & (F.col(LOADED_AT) < end)) for name, rows in self.tables.items()}

    def _next_step(self) -> int:
        last = self.progress.last()
        return last[0] + 1 if last else 0

    def _trips(self, before: int) -> DataFrame:
        """Every trip as the last run before ``before`` that worked it out has stored it."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.trips_schema.fields)
        paths = [f"{self.trips_path}/run={run}" for run in range(before)]
        if not paths:
            return self.spark.createDataFrame([], self.trips_schema)
        rows = self.spark.read.schema(f"{columns}, run bigint").option("basePath", self.trips_path).parquet(*paths)
        return latest_version(rows, "trip_id", ["run"]).drop("run")

    def _changed_trips(self, since: str, until: str) -> DataFrame:
        """Ids of the trips whose own figures the rows landed from ``since`` up to ``until`` can change."""
        new, known = self._landed(since, until), self._landed(FIRST_TIME, until)
        boardings = known["boarding_records"]
        return (_ids(new["trips"], "id", "id")
                .union(_ids(rows_of_keys(boardings, "id", _ids(new["boarding_records"], "id", "id")), "trip_id", "id"))
                .union(_ids(rows_of_keys(boardings, "payment_txn_id", _ids(new["payment_transactions"], "id", "id")), "trip_id", "id"))
                .distinct())

    def _worked_out(self, changed: DataFrame, until: str) -> DataFrame:
        """The figures of some trips, from the rows landed before ``until`` that bear on them.

        Boardings and payments of a few other trips may come along; they drop out where trips are joined.
        """
        known = self._landed(FIRST_TIME, until)
        boardings = known["boarding_records"]
        riding = rows_near_keys(boardings, "trip_id", changed)
        return self._operations(
            current_state(rows_of_keys(known["trips"], "id", changed), TABLES["trips"]),
            current_state(rows_near_keys(boardings, "id", riding.select("id")), TABLES["boarding_records"]),
            current_state(rows_near_keys(known["payment_transactions"], "id", riding.select("payment_txn_id")), TABLES["payment_transactions"]))

    def days_to_rewrite(self, since: str, until: str) -> list[dt.date]:
        """The days whose rows can differ once the rows landed from ``since`` up to ``until`` are known.

        ``since`` is the end of the last finished run. The trips that change are worked out anew and stored for the
        next run; until that is finished, no other run reads them.
        """
        step = self._next_step()
        changed = self._changed_trips(since, until).checkpoint()
        self._worked_out(changed, until).write.mode("overwrite").parquet(f"{self.trips_path}/run={step}")
        before, after = self._trips(step), self.spark.read.schema(self.trips_schema).parquet(f"{self.trips_path}/run={step}")
        moved = rows_of_keys(before, "trip_id", changed)
        renamed = before.join(F.broadcast(_ids(self._landed(since, until)["routes"], "route_id", "route_id")), "route_id", "left_semi")
        days = after.select("trip_date").union(moved.select("trip_date")).union(renamed.select("trip_date")).distinct()
        return sorted(r["trip_date"] for r in days.collect())  # calendar days

    def days(self, days: list[dt.date], until: str) -> DataFrame:
        """The mart's rows of some days, once ``days_to_rewrite`` has stored the trips that change."""
        trips = self._trips(self._next_step() + 1).where(F.col("trip_date").isin(days))
        return self._mart(trips, current_state(self._landed(FIRST_TIME, until)["routes"], TABLES["routes"]))

    def run(self, until: str) -> list[dt.date]:
        """Take in the rows landed since the last run and before ``until``; returns the days rewritten."""
        last = self.progress.last()
        step, since = (last[0] + 1, json.loads(last[1])["until"]) if last else (0, FIRST_TIME)
        days = self.days_to_rewrite(since, until)
        if days:
            rows = self.days(days, until).hint("rebalance", "trip_date")
            rows.write.mode("overwrite").partitionBy("trip_date").parquet(f"{self.path}/run={step}")
        self.progress.record(step, json.dumps({"until": until, "days": [d.isoformat() for d in days]}))
        log.info("route performance up to %s: %d days rewritten", until, len(days))
        return days

    def catch_up(self, days_per_run: int) -> list[list[dt.date]]:
        """Runs of some days of landing each, from the first landed row or the last finished run to the last row."""
        spans = [rows.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first() for rows in self.tables.values()]
        spans = [s for s in spans if s[0] is not None]
        if not spans:
            return []
        last, latest = self.progress.last(), max(s[1] for s in spans)
        at = dt.datetime.fromisoformat(json.loads(last[1])["until"]) if last else dt.datetime.combine(min(s[0] for s in spans), dt.time())
        rewritten = []
        while at <= latest:
            at += dt.timedelta(days=days_per_run)
            rewritten.append(self.run(at.isoformat(sep=" ")))
        return rewritten

    def read(self) -> DataFrame:
        """The stored mart after the last finished run."""
        position = F.from_json("position", "until string, days array<date>")
        written = (self.progress.all().select(F.col("version").alias("run"), F.explode(position["days"]).alias("trip_date"))
                   .groupBy("trip_date").agg(F.max("run").alias("run")))
        if written.isEmpty():
            return self.spark.createDataFrame([], self.schema)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        stored = self.spark.read.schema(f"{columns}, run bigint").parquet(self.path)
        return stored.join(written, ["trip_date", "run"]).select(*self.schema.names)
