"""Finding the rows of some keys in a large log without shuffling the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 27  # 4,096 bitmaps of 4 KB, whatever the number of keys


def rows_near_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """All rows whose ``column`` is one of ``keys``, a table of one column, and a few others.

    Every key marks one place of a bitmap that all tasks get, and rows without a mark are dropped where they are
    read. Rows with equal values stay or go together.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    marks = (keys.select(place(keys.columns[0]).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    position = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_marks", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (position % 8).cast("int")) == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place(column))).join(F.broadcast(marks), "_bucket")
            .where(marked).select(rows.columns))


def rows_of_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of ``keys``, a table of one column; few others are shuffled."""
    # An inner join, as Spark would move a semi join below the one with the marks, and shuffle all rows.
    exact = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
    return rows_near_keys(rows, column, keys).join(exact, F.col(column) == F.col("_key")).select(rows.columns)
