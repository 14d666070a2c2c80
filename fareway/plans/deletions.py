"""Trips that were deleted at the source.

Loads only append what changed, so a deleted trip stays in the landed tables for good.  The source's full list of trip
ids tells: known trips that it leaves out are marked as deleted, and marts are built without them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fareway.sources.store import SnapshotStore

log = logging.getLogger(__name__)


class TripDeletions:
    """Ids of deleted trips, stored below ``root``; landed rows are never touched."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = SnapshotStore(spark, root, spark.createDataFrame([], "id string").schema)

    def marked(self) -> DataFrame:
        """The ids that are marked now."""
        last = self.store.last_commit()
        return self.store.read(last[0] if last else None)

    def update(self, trips: DataFrame, listed: DataFrame) -> tuple[int, int]:
        """Compare the known trips (all their versions) with the ids (``id``) that the source still holds.

        Only a list decides: a new version of a deleted trip doesn't bring it back.  Returns the number of trips
        marked and unmarked; the same list again changes nothing.
        """
        last, before = self.store.last_commit(), self.marked()
        version = last[0] + 1 if last else 0
        gone = trips.select("id").distinct().join(listed.select("id").distinct(), "id", "left_anti")
        self.store.commit(gone, version, None)
        now = self.store.read(version)
        changed = now.join(before, "id", "left_anti").count(), before.join(now, "id", "left_anti").count()
        log.info("deleted trips: %d marked, %d unmarked", *changed)
        return changed

    def without_deleted(self, trips: DataFrame) -> DataFrame:
        """The current trips that are not marked."""
        return trips.join(self.marked(), "id", "left_anti")
