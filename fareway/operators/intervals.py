"""Overlap counting for half-open intervals without pairing them.

Within each group, sort interval starts and ends together (an end before a
start at the same instant, since touching intervals do not overlap).  When an
interval starts, every interval that started before it and has not yet ended
overlaps it, so the overlapping pairs of a group are
``sum(starts before - ends so far)`` over its starts.  This is a single sorted
pass per group instead of a self-join that emits every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                      ident: str) -> DataFrame:
    """Per group: ``intervals`` (rows) and ``overlapping_pairs`` of ``[start, end)``.

    A NULL ``end`` is open-ended.  Empty or reversed intervals overlap nothing
    but still count as rows.
    """
    keys = list(keys)
    real = intervals.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
    starts = real.select(*keys, F.col(start).alias("_t"), F.lit(1).alias("_kind"), F.col(ident).alias("_id"))
    ends = (real.where(F.col(end).isNotNull())
            .select(*keys, F.col(end).alias("_t"), F.lit(0).alias("_kind"), F.col(ident).alias("_id")))
    order = Window.partitionBy(*keys).orderBy("_t", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    events = starts.unionByName(ends).select(
        *keys, "_kind",
        F.sum(F.col("_kind")).over(order).alias("_starts"),
        F.sum(1 - F.col("_kind")).over(order).alias("_ends"))
    pairs = (events.where(F.col("_kind") == 1)
             .groupBy(*keys).agg(F.sum(F.col("_starts") - 1 - F.col("_ends")).alias("overlapping_pairs")))
    rows = intervals.groupBy(*keys).agg(F.count(F.lit(1)).alias("intervals"))
    return rows.join(pairs, keys, "left").select(
        *keys, "intervals", F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs"))
