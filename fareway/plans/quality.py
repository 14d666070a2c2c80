"""Data-quality views over the landed (raw) tables, repeats included."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.functions import expressions as X
from fareway.schemas import LOAD_ID, LOADED_AT


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_batch_counts(raw: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Rows and distinct keys landed per table and load run."""
    return _union([
        df.groupBy(LOAD_ID)
        .agg(F.max(LOADED_AT).alias("loaded_at"), F.count(F.lit(1)).alias("rows_written"),
             F.count_distinct(keys[name]).alias("distinct_keys"))
        .select(F.lit(name).alias("table_name"), LOAD_ID, "loaded_at", "rows_written", "distinct_keys")
        for name, df in raw.items()
    ])


def late_arrival_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table by delay between change time and load time."""
    parts = []
    for name, df in raw.items():
        lag = X.hours_between(F.coalesce("updated_at", "created_at"), F.col(LOADED_AT))
        bucket = (F.when(F.col("lag_hours").isNull(), "no_time")
                  .when(F.col("lag_hours") < 0, "negative")
                  .when(F.col("lag_hours") < 3, "0-3h")
                  .when(F.col("lag_hours") < 24, "3-24h")
                  .when(F.col("lag_hours") < 168, "1-7d")
                  .otherwise("7d+"))
        parts.append(df.select(lag.alias("lag_hours"))
                     .groupBy(bucket.alias("lag_bucket"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.max("lag_hours").alias("max_lag_hours"))
                     .select(F.lit(name).alias("table_name"), "lag_bucket", "rows", "max_lag_hours"))
    return _union(parts)


def raw_null_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every landed table, one scan per table.

    A NaN, an empty string or the zero UUID is a value, not a NULL.
    """
    parts = []
    for name, df in raw.items():
        counts = df.agg(F.count(F.lit(1)).alias("_total"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot("_total", df.columns, "column_name", "null_rows")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", F.col("_total").alias("total_rows"), "null_rows",
            F.when(F.col("_total") > 0, F.col("null_rows") / F.col("_total")).alias("null_fraction")))
    return _union(parts)


def raw_duplicate_rows(raw: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Exact repeats and re-sent copies per landed table.

    One aggregation groups each table by its content columns (load columns
    left out) and counts rows and distinct loads per content; the table-level
    figures are sums over that.  Grouping treats NULLs as equal and
    normalises NaN, so a NaN equals a NaN.
    """
    parts = []
    for name, df in raw.items():
        content = [c for c in df.columns if c not in (LOAD_ID, LOADED_AT)]
        per_content = df.groupBy(*content).agg(
            F.count(F.lit(1)).alias("_rows"), F.count_distinct(LOAD_ID, LOADED_AT).alias("_distinct"))
        totals = per_content.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).alias("_distinct_all"),
            F.count(F.lit(1)).alias("_distinct_content"),
            F.count_distinct(keys[name]).alias("distinct_keys"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "total_rows",
            (F.col("total_rows") - F.col("_distinct_all")).alias("exact_duplicates"),
            (F.col("_distinct_all") - F.col("_distinct_content")).alias("resent_copies"),
            "distinct_keys"))
    return _union(parts)


# Quarantine rules for landed payments, in the order they are tested.
PAYMENT_RULES = ("no_audit_time", "no_amount", "negative_amount", "no_status")


def payment_rejection_reason() -> F.Column:
    """The first rule a landed payment row fails, or NULL when it passes all."""
    return (F.when(F.col("created_at").isNull() & F.col("updated_at").isNull(), "no_audit_time")
            .when(F.col("amount").isNull(), "no_amount")
            .when(F.col("amount") < 0, "negative_amount")
            .when(X.trim_spaces(F.coalesce(F.col("status"), F.lit(""))) == F.lit(""), "no_status"))
