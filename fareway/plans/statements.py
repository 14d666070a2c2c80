"""Weekly revenue statements of the franchises, which never change once issued.

Books close every Monday at 00:00 UTC.  What lands later, be it a late payment, a refund or a changed amount, goes on
the next statement as a correction.  All that was issued so far adds up to the balance at the last close, so a close
needs the payments as known by then and the statements before it, but no older state of the payments.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.versioning import current_state
from fareway.plans.marts import REVENUE, daily_revenue
from fareway.schemas import LOADED_AT, TABLES
from fareway.sources.store import SnapshotStore

log = logging.getLogger(__name__)

WEEK = dt.timedelta(days=7)
SCHEMA = f"franchise_id string, currency string, week_start date, week_revenue {REVENUE}, corrections {REVENUE}, payable {REVENUE}"


def next_close(time: dt.datetime) -> dt.datetime:
    """The first Monday 00:00 after a time."""
    return dt.datetime.combine(time.date() - dt.timedelta(days=time.weekday()), dt.time()) + WEEK


class FranchiseStatements:
    """Statements stored below ``root``, one table for each close."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = SnapshotStore(spark, root, spark.createDataFrame([], SCHEMA).schema)

    def read(self) -> DataFrame:
        """All statements issued so far."""
        last = self.store.last_commit()
        if last is None:
            return self.store.read(None)
        return self.spark.read.schema(self.store.schema).parquet(*(f"{self.store.root}/snapshot-{n}" for n in range(last[0] + 1)))

    def statements(self, payments: DataFrame, close: dt.datetime) -> DataFrame:
        """The statements of one close, from all payment versions that landed before it."""
        week_start = (close - WEEK).date()
        known = payments.where(F.col(LOADED_AT) < F.lit(close.isoformat(sep=" ")).cast("timestamp_ntz"))
        in_week = (F.col("revenue_date") >= F.lit(week_start)) & (F.col("revenue_date") < F.lit(close.date()))
        none = F.lit(0).cast(REVENUE)
        collected = daily_revenue(current_state(known, TABLES["payment_transactions"])).select(
            "franchise_id", "currency", F.col("total_revenue").alias("balance"), F.when(in_week, F.col("total_revenue")).otherwise(none).alias("week_revenue"))
        issued = self.read().select("franchise_id", "currency", (-F.col("payable")).alias("balance"), none.alias("week_revenue"))
        owed = collected.union(issued).groupBy("franchise_id", "currency").agg(
            F.sum("week_revenue").cast(REVENUE).alias("week_revenue"), F.sum("balance").cast(REVENUE).alias("payable"))
        return (owed.withColumn("corrections", (F.col("payable") - F.col("week_revenue")).cast(REVENUE))
                .withColumn("week_start", F.lit(week_start)).where("week_revenue <> 0 or corrections <> 0")
                .select(*self.store.schema.names))

    def catch_up(self, payments: DataFrame) -> list[dt.datetime]:
        """Close the books of every week up to the last landed row that are still open; returns the closes."""
        first, latest = payments.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
        if first is None:
            return []
        last, closes = self.store.last_commit(), []
        close = dt.datetime.fromisoformat(last[1]) + WEEK if last else next_close(first)
        number = last[0] + 1 if last else 0
        while close <= next_close(latest):
            self.store.commit(self.statements(payments, close), number, close.isoformat())
            log.info("books closed at %s", close)
            closes.append(close)
            close, number = close + WEEK, number + 1
        return closes
