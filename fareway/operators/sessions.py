"""Gap-based sessions over event times, split so that a busy key never lands in one task.

A session (journey) ends when the next event of the same key is more than
``gap`` after the previous one.  A plain window partitioned by key would sort
all events of a key in one task; a shared account can hold a large share of
all events.  Instead the events are split by key and day: sessions are formed
inside each day in parallel, and only one summary row per key and day
(first and last event, start of its last session, whether it has a single
session) is then scanned per key to stitch sessions that cross midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X


def sessionize(events: DataFrame, key: str, ts: str, gap_minutes: float) -> DataFrame:
    """Add ``session_start``: the first event time of the session each event belongs to."""
    day = events.withColumn("_day", F.to_date(ts))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    gap = X.minutes_between(F.lag(ts).over(in_day), F.col(ts))
    opens = day.withColumn("_opens", gap.isNull() | (gap > gap_minutes))
    pieces = opens.withColumn(
        "_piece_start", F.max(F.when(F.col("_opens"), F.col(ts))).over(
            in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    days = (pieces.groupBy(key, "_day")
            .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                 F.max("_piece_start").alias("_last_piece"),
                 F.count_if(F.col("_opens")).alias("_pieces")))
    by_day = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn("_joins_prev", prev_last.isNotNull()
                           & (X.minutes_between(prev_last, F.col("_first")) <= gap_minutes))
    # The session open at the end of a day started at its last piece, unless the
    # day is a single piece continuing the previous day's open session.
    anchor = F.when(~(F.col("_joins_prev") & (F.col("_pieces") == 1)), F.col("_last_piece"))
    days = days.withColumn("_open_start", F.last(anchor, ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = days.withColumn("_carried", F.when(F.col("_joins_prev"), F.lag("_open_start").over(by_day)))

    joined = pieces.join(days.select(key, "_day", "_first", "_carried"), [key, "_day"])
    first_piece = F.col("_piece_start") == F.col("_first")
    start = F.when(first_piece & F.col("_carried").isNotNull(), F.col("_carried")).otherwise(F.col("_piece_start"))
    return joined.withColumn("session_start", start).drop(
        "_day", "_opens", "_piece_start", "_first", "_carried")
