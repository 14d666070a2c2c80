"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet below the session's checkpoint folder and read them from there.

    Nothing needs the shuffle files of the write any more, so they are freed at its end. A job of many steps then
    takes the disk of its largest step and not of all.
    """
    spark = rows.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/{uuid.uuid4()}"
    before = spark.conf.get(FREE_SHUFFLE_FILES)
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLE_FILES, before)
    return spark.read.schema(rows.schema).parquet(path)
