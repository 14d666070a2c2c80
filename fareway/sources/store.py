"""Durable job state on the shared file system: stored tables and progress markers.

Data is written first and a one-row marker after it; data without a marker is
ignored, so a job that stops between the two writes redoes that commit.
Readers see committed data only, and lineage ends at the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("position", T.StringType(), True),
])


class ProgressLog:
    """One marker per finished step of a job, holding whatever the next step needs to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        spark.createDataFrame([], MARKER).write.mode("ignore").json(f"{self.folder}/marker-init")

    def all(self) -> DataFrame:
        return self.spark.read.schema(MARKER).json(f"{self.folder}/marker-*")

    def last(self, below: int | None = None) -> tuple[int, str | None] | None:
        """``(step, position)`` of the last finished step, optionally below ``below``."""
        markers = self.all() if below is None else self.all().where(F.col("version") < below)
        row = markers.orderBy(F.desc("version")).limit(1).collect()
        return (row[0]["version"], row[0]["position"]) if row else None

    def record(self, step: int, position: str | None) -> None:
        marker = self.spark.range(1).select(F.lit(step).cast("long").alias("version"), F.lit(position).cast("string").alias("position"))
        marker.coalesce(1).write.mode("overwrite").json(f"{self.folder}/marker-{step}")


class SnapshotStore:
    """A table kept as whole numbered snapshots: for small tables, or ones that are replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.commits = ProgressLog(spark, f"{self.root}/_commits")

    def last_commit(self, below: int | None = None) -> tuple[int, str | None] | None:
        """``(version, position)`` of the newest commit, optionally below ``below``."""
        return self.commits.last(below)

    def read(self, version: int | None) -> DataFrame:
        """The snapshot of ``version``; an empty table for ``None``."""
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshot-{version}")

    def commit(self, df: DataFrame, version: int, position: str | None) -> None:
        """Write ``df`` as snapshot ``version`` and mark it committed."""
        df.write.mode("overwrite").parquet(f"{self.root}/snapshot-{version}")
        self.commits.record(version, position)


class DeltaStore:
    """A table kept as a base and the changes committed since, merged when it is read.

    A commit writes its own rows only.  Every ``fold_after`` commits, the merged table becomes the new base, so a
    read never merges more than that many changes.  ``merge`` turns the rows of base and changes into the table; it
    must give the same result when some rows were merged before, and in any order.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 fold_after: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.fold_after = fold_after
        self.commits = ProgressLog(spark, f"{self.root}/_commits")
        self.bases = ProgressLog(spark, f"{self.root}/_bases")
        self._parts = self._find_parts()

    def _find_parts(self, below: int | None = None) -> tuple[int, list[int]]:
        """The newest base (-1 for none) and the commits after it, optionally only those below a version."""
        base = (self.bases.last(below) or (-1, None))[0]
        commits = self.commits.all().where(F.col("version") > base)  # a row each, ``fold_after`` at most
        versions = sorted({r["version"] for r in commits.select("version").collect()})
        return base, [v for v in versions if below is None or v < below]

    def last_commit(self) -> tuple[int, str | None] | None:
        """``(version, position)`` of the newest commit."""
        return self.commits.last()

    def _rows(self, below: int | None) -> DataFrame:
        base, versions = self._parts
        if below is not None and below <= max([base, *versions]):  # a commit is repeated: leave it out
            base, versions = self._find_parts(below)
        paths = [f"{self.root}/delta-{v}" for v in versions] + ([f"{self.root}/base-{base}"] if base >= 0 else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, below: int | None = None) -> DataFrame:
        """The table after all commits, or after those below a version."""
        return self.merge(self._rows(below))

    def changed(self, keys: DataFrame, key: str, below: int | None = None) -> DataFrame:
        """The table's rows of some keys only; the others are dropped before the merge."""
        return self.merge(self._rows(below).join(keys, key, "left_semi"))

    def commit(self, changes: DataFrame, version: int, position: str | None) -> None:
        """Write ``changes`` as commit ``version``; a repeated commit replaces its own rows."""
        self.write(changes, version)
        self.complete(version, position)

    def write(self, changes: DataFrame, version: int) -> None:
        """The first half of a commit, which no reader sees; several may be written at once."""
        changes.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.root}/delta-{version}")

    def complete(self, version: int, position: str | None) -> None:
        """The second half of a commit: from now on it counts. Commits are completed in ascending order."""
        self.commits.record(version, position)
        base, versions = self._parts
        if version > max([base, *versions]):
            versions.append(version)
        if len(versions) >= self.fold_after:
            self.read().write.mode("overwrite").parquet(f"{self.root}/base-{version}")
            self.bases.record(version, position)
            self._parts = version, []
