"""Live boarding counts per stage in 15-minute windows, with a watermark.

The watermark for a load is the greatest boarding time of all earlier loads
minus the allowed lateness; rows older than it are late and dropped.  The
watermark is computed per load, not per micro-batch: within a batch, each
load sees the running maximum of the loads before it, continued from the
maximum saved by earlier batches.  Results therefore do not depend on how
loads are grouped into micro-batches.

Accepted (stage, window, boarding) keys are saved per batch id, together with
the running maximum, so that a replayed batch overwrites its own output and a
restart resumes where the checkpoint left off.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareway.schemas import LOAD_ID
from fareway.sources.store import ProgressLog

log = logging.getLogger(__name__)

WINDOW = "15 minutes"
LATENESS_HOURS = 6

KEYS_SCHEMA = T.StructType([
    T.StructField("onboard_stage_id", T.StringType(), True),
    T.StructField("window_start", T.TimestampNTZType(), True),
    T.StructField("id", T.StringType(), True),
])


def load_watermarks(rows: DataFrame, carried_max: str | None, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Watermark of every load in ``rows``: running maximum of earlier loads minus the lateness."""
    per_load = rows.groupBy(LOAD_ID).agg(F.max("onboarded_at").alias("_load_max"))
    earlier = Window.orderBy(LOAD_ID).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_load_max").over(earlier)
    if carried_max is not None:
        running = F.greatest(running, F.lit(carried_max).cast("timestamp_ntz"))
    return per_load.select(LOAD_ID, "_load_max",
                           (running - F.expr(f"INTERVAL {lateness_hours} HOURS")).alias("_watermark"))


class StageWindowCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress = ProgressLog(spark, f"{self.root}/progress")
        self.late_rows = 0

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = batch.where(F.col("onboarded_at").isNotNull() & F.col("onboard_stage_id").isNotNull())
        last = self.progress.last(below=batch_id)
        carried = last[1] if last else None
        marks = load_watermarks(rows, carried)
        judged = rows.join(marks, LOAD_ID)
        on_time = F.col("_watermark").isNull() | (F.col("onboarded_at") >= F.col("_watermark"))
        accepted = (judged.where(on_time)
                    .select("onboard_stage_id", F.window("onboarded_at", WINDOW).start.alias("window_start"), "id")
                    .distinct())
        accepted.write.mode("overwrite").parquet(f"{self.root}/accepted/batch-{batch_id}")
        late = judged.agg(F.count_if(~on_time)).collect()[0][0]
        self.late_rows += late
        log.info("stage windows batch %d: %d late rows dropped", batch_id, late)
        running_max = F.max("_load_max")
        if carried is not None:
            running_max = F.greatest(running_max, F.lit(carried).cast("timestamp_ntz"))
        new_max = marks.agg(running_max).collect()[0][0]
        self.progress.record(batch_id, None if new_max is None else new_max.isoformat(sep=" "))
        batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())

    def counts(self) -> DataFrame:
        """Distinct boardings per stage and window over every accepted key."""
        keys = self.spark.read.schema(KEYS_SCHEMA).parquet(f"{self.root}/accepted/batch-*")
        return (keys.groupBy("onboard_stage_id", "window_start")
                .agg(F.count_distinct("id").alias("boardings"))
                .select("onboard_stage_id", "window_start",
                        (F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_end"),
                        "boardings"))
