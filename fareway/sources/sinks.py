"""Writers that publish or divert data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.plans.quality import PAYMENT_RULES, payment_rejection_reason


@dataclass(frozen=True)
class QuarantineReport:
    clean_rows: int
    rejected: dict[str, int]


def quarantine_payments(raw_payments: DataFrame, clean_path: str, quarantine_path: str) -> QuarantineReport:
    """Split landed payments into a clean table and a quarantine table with a reason.

    Each output is written in one pass over the input.  The clean count comes
    from the written files' Parquet footers, and the counts per reason from
    the quarantine table, which holds only the rejected rows.
    """
    checked = raw_payments.withColumn("reason", payment_rejection_reason())
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    spark = raw_payments.sparkSession
    rejected = {r["reason"]: r["n"] for r in spark.read.parquet(quarantine_path)
                .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    return QuarantineReport(spark.read.parquet(clean_path).count(),
                            {rule: rejected.get(rule, 0) for rule in PAYMENT_RULES})


def export_without_personal_data(current_boardings: DataFrame, path: str) -> DataFrame:
    """Write current boardings without the passenger's name, partitioned by boarding day.

    Only the day partitions present in this output are replaced; other days
    already in the folder stay.  Large days are split over several tasks and
    files.  Returns the exported rows.
    """
    export = (current_boardings.drop("passenger_name", "_load_id")
              .withColumn("boarding_date", F.to_date("onboarded_at")))
    (export.hint("rebalance", "boarding_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("boarding_date").parquet(path))
    return export
