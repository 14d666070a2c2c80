"""Stable assignment of records to weighted shards by rendezvous hashing.

Each shard scores every record key with its own hash, and the highest score wins. A key's scores
for the old shards don't change when a shard is added, so the only records that move are those that
the new shard wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored

#: Records of a shard are numbered in this many hash ranges at once.
SLOT_RANGES = 1024


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """``score`` and ``shard``: the greatest wins. Only the key's text counts."""
    # 52 bits of the hash as a number between 0 and 1, both excluded
    unit = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5) / F.lit(2.0**52)
    return F.struct((-weight / F.log(unit)).alias("score"), shard.alias("shard"))


def winning_score(key: Column, weights: Sequence[float]) -> Column:
    """The score of the shard, from 0, that wins ``key``; a shard's share is in proportion to its weight.

    All null keys go to one shard. Shards of weight 0 get nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0])

    return F.array_max(F.transform(shards, lambda s: shard_score(key, s["shard"], s["weight"])))


def number_slots(records: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the order of a hash of the whole row.

    No task gets a whole shard: rows are counted by hash range, and each range is numbered from
    where the ranges before it end. Equal rows are numbered together, from one row that carries
    their count, so even many copies cross the shuffle once.
    """
    columns = [c for c in records.columns if c != slot]
    spread = F.shiftrightunsigned(F.xxhash64(*columns), 1)
    distinct = (records.groupBy(*columns).agg(F.count("*").alias("_copies"))
                .withColumn("_order", spread)
                .withColumn("_range", (F.col("_order") / F.lit(2**63 / SLOT_RANGES)).cast("int")))
    before = F.coalesce(F.sum("_rows").over(
        Window.partitionBy(shard).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = (distinct.groupBy(shard, "_range").agg(F.sum("_copies").alias("_rows"))
              .select(F.col(shard).alias("_shard"), F.col("_range").alias("_of"), before.alias("_start")))
    within = F.coalesce(F.sum("_copies").over(
        Window.partitionBy(shard, "_range").orderBy("_order", *columns).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
    return (distinct.withColumn("_within", within)
            .join(starts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_range") == F.col("_of")))
            .withColumn("_first", F.col("_start") + F.col("_within"))
            .select(*columns, F.explode(F.sequence("_first", F.col("_first") + F.col("_copies") - 1)).alias(slot)))


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in a shard by its key and say where it would go with one more shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16 for the record), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``: the place if a shard of mean weight were added.
    A null text has size 16 and the checksum of an empty one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), winning_score(F.col(key), weights).alias("_winner"))
    added = shard_score(F.col(key), F.lit(len(weights)), F.lit(sum(weights) / len(weights)))
    # Only these small rows are read twice when slots are numbered, not the texts.
    return number_slots(stored(placed.select(
        key, "size", "text_crc32", F.col("_winner.shard").alias("shard"), F.greatest("_winner", added)["shard"].alias("grown_shard"))))
