"""Version history of landed logs: transitions, reversals, intervals, arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.operators.versioning import deterministic_ties, latest_version, version_history
from fareway.schemas import LOAD_ID, PAYMENT_TRANSACTIONS, VERSION_TS


EPOCH = "1970-01-01 00:00:00"


def payment_versions(raw_payments: DataFrame) -> DataFrame:
    """Distinct versions of every payment with its normalised status."""
    versioned = raw_payments.withColumn(VERSION_TS, X.version_stamp())
    ties = [c for c in PAYMENT_TRANSACTIONS.names if c != "id"]
    return (version_history(versioned, "id", VERSION_TS, ties)
            .select("id", VERSION_TS, LOAD_ID, "franchise_id", "amount",
                    X.payment_status().alias("status")))


def payment_status_transitions(raw_payments: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs across the versions of each payment."""
    w = Window.partitionBy("id").orderBy(VERSION_TS)
    pairs = (payment_versions(raw_payments)
             .select("id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"))
             .where(F.col("from_status").isNotNull()))
    return (pairs.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("id").alias("payments")))


def refunds_after_success(raw_payments: DataFrame, current_payments: DataFrame) -> DataFrame:
    """Payments now refunded or reversed that were successful at an earlier version."""
    reversed_now = current_payments.where(X.payment_status().isin("refunded", "reversed")).select(
        "id", "franchise_id", "amount", X.payment_status().alias("current_status"),
        F.col(VERSION_TS).alias("reversed_at"))
    successes = (raw_payments.where(X.payment_status() == F.lit(X.SUCCESSFUL))
                 .select("id", X.version_stamp().alias("success_ts")))
    joined = reversed_now.join(successes, "id").where(F.col("success_ts") < F.col("reversed_at"))
    return (joined.groupBy("id", "franchise_id", "amount", "current_status", "reversed_at")
            .agg(F.max("success_ts").alias("success_at"))
            .select("id", "franchise_id", "amount", "current_status", "success_at", "reversed_at",
                    X.hours_between("success_at", "reversed_at").alias("hours_to_reverse")))


def route_versions(raw_routes: DataFrame) -> DataFrame:
    """The distinct versions of every route."""
    versioned = raw_routes.withColumn(VERSION_TS, X.version_stamp())
    ties = [c for c in raw_routes.columns if c not in ("route_id", LOAD_ID, "_loaded_at")]
    return latest_version(versioned, ["route_id", VERSION_TS], [F.col(LOAD_ID)],
                          ties if deterministic_ties(raw_routes) else [])


def route_history_intervals(raw_routes: DataFrame) -> DataFrame:
    """Each distinct route version with the interval during which it was current."""
    w = Window.partitionBy("route_id").orderBy(VERSION_TS)
    return route_versions(raw_routes).select(
        "route_id", F.col(VERSION_TS).alias("valid_from"),
        F.lead(VERSION_TS).over(w).alias("valid_to"),
        F.lead(VERSION_TS).over(w).isNull().alias("is_current"),
        "name", "status", "deleted_at")


def out_of_order_versions(raw_payments: DataFrame) -> DataFrame:
    """Landed payment rows that arrived after a newer version had already landed.

    For each distinct (id, version, load), the newer versions are the rows of
    the same id with a strictly greater version.  A range frame over the
    version (as microseconds, descending) gives the smallest load that carried
    one, and a range frame over the load gives the greatest version that had
    landed before the row, without pairing rows.
    """
    rows = raw_payments.select("id", X.version_stamp().alias(VERSION_TS), LOAD_ID).distinct()
    neg_micros = -F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(VERSION_TS))
    newer = (Window.partitionBy("id").orderBy("_neg")
             .rangeBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("id").orderBy(LOAD_ID).rangeBetween(Window.unboundedPreceding, -1)
    flagged = rows.withColumn("_neg", neg_micros).select(
        "id", VERSION_TS, LOAD_ID,
        F.max(VERSION_TS).over(earlier).alias("newer_version_ts"),
        F.min(LOAD_ID).over(newer).alias("newer_load_id"))
    return (flagged.where(F.col("newer_load_id") < F.col(LOAD_ID))
            .select("id", VERSION_TS, LOAD_ID, "newer_version_ts", "newer_load_id",
                    (F.col(LOAD_ID) - F.col("newer_load_id")).alias("lag_loads")))
