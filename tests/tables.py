"""Small landed tables built by tests, written as Parquet in the layout the jobs read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fareway.schemas import TABLES


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every landed table (empty when not given) to ``<folder>/<table>.parquet``."""
    for name, spec in TABLES.items():
        columns = spec.landed.names
        data = [tuple(r.get(c) for c in columns) for r in rows.get(name, [])]
        spark.createDataFrame(data, spec.landed).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def at(day: str, hhmm: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hhmm}")
