"""Rows of some keys, with and without rows that have none."""

from pyspark.sql import functions as F

from fareway.operators.lookup import rows_of_keys


def test_rows_of_keys_are_those_of_a_plain_semi_join(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("k"), F.col("id") % 900)).alias("ref"), "id")
    keys = spark.range(0, 2000, 3).select(F.concat(F.lit("k"), "id").alias("key"))
    expected = {r.id for r in rows.join(keys, rows["ref"] == keys["key"], "left_semi").collect()}
    found = rows_of_keys(rows, "ref", keys)
    assert found.columns == rows.columns and 0 < len(expected) < 5000
    assert sorted(r.id for r in found.collect()) == sorted(expected)
    assert rows_of_keys(rows, "ref", keys.limit(0)).isEmpty()
