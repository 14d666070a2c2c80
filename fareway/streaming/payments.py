"""Continuous maintenance of current payments and the daily revenue mart.

Landed payment rows are read as a stream.  Each micro-batch is committed to a
stored current-state table with newer-wins semantics, and the daily revenue
mart gets the difference that its payments make: the contribution of every
replaced version is taken back and the new one added, so refunds and
corrections reduce earlier totals.  A commit is as large as its batch.  It is
named after the batch, so a batch replayed after a restart replaces its own
commits and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareway.plans.incremental import current_state_store, landed_changes
from fareway.plans.marts import REVENUE, daily_revenue
from fareway.schemas import PAYMENTS_SPEC
from fareway.sources.store import DeltaStore

MART_KEYS = ["franchise_id", "revenue_date", "currency", "payment_method", "revenue_type"]


def current_payments_store(spark: SparkSession, root: str) -> DeltaStore:
    return current_state_store(spark, f"{root}/current_payments", PAYMENTS_SPEC)


def start_current_payments(stream: DataFrame, store: DeltaStore, checkpoint: str) -> StreamingQuery:
    """Upsert every micro-batch into the stored current-state table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.commit(landed_changes(batch, PAYMENTS_SPEC), batch_id, str(batch_id))

    return (stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def add_up(rows: DataFrame) -> DataFrame:
    """The mart from signed rows; groups that fall to zero payments disappear."""
    summed = rows.groupBy(*MART_KEYS).agg(F.sum("successful_transactions").alias("successful_transactions"),
                                          F.sum("total_revenue").cast(REVENUE).alias("total_revenue"))
    return summed.where(F.col("successful_transactions") != 0)


def revenue_mart_store(spark: SparkSession, root: str) -> DeltaStore:
    schema = daily_revenue(spark.createDataFrame([], PAYMENTS_SPEC.extracted)).schema
    return DeltaStore(spark, f"{root}/daily_revenue", schema, add_up)


def _contribution(payments: DataFrame, sign: int) -> DataFrame:
    """Signed daily revenue rows of ``payments``: +1 for new versions, -1 for replaced ones."""
    mart = daily_revenue(payments)
    return mart.select(*MART_KEYS, (F.col("successful_transactions") * sign).alias("successful_transactions"),
                       (F.col("total_revenue") * sign).cast(REVENUE).alias("total_revenue"))


def apply_revenue_batch(batch: DataFrame, batch_id: int, payments: DeltaStore, mart: DeltaStore) -> None:
    """Commit the difference that a batch makes to the mart, then the batch itself."""
    incoming = landed_changes(batch, PAYMENTS_SPEC)
    before = payments.changed(incoming.select("id"), "id", below=batch_id)
    after = payments.merge(before.unionByName(incoming))
    mart.commit(_contribution(before, -1).unionByName(_contribution(after, 1)), batch_id, str(batch_id))
    payments.commit(incoming, batch_id, str(batch_id))


def start_daily_revenue(stream: DataFrame, payments: DeltaStore, mart: DeltaStore, checkpoint: str) -> StreamingQuery:
    """Keep the daily revenue mart up to date from a stream of payment versions."""
    return (stream.writeStream.foreachBatch(lambda batch, batch_id: apply_revenue_batch(batch, batch_id, payments, mart))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
