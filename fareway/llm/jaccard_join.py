"""Exact Jaccard join of texts on word n-grams, by set size.

For small sets all subsets that a similar set must share are few: they are listed, and equal subsets meet.
For large sets that would explode. They meet on inverted lists instead, kept for the rarest n-grams of each
set, of which similar sets share one. The boundary is where listing subsets costs more than reading lists.

Most sets that meet are not similar. A small bitmap of each tells nearly all of them apart before any text is
fetched: every n-gram flips one bit, so two bitmaps never differ in more bits than the sets do in n-grams.

Copies of a text are one set. Every set is first compared with the one set that heads most of its lists, which
joins near copies however many there are, then with the heads of lists that are still in several components. What
is left outside the largest component of a list meets the list's other sets, by size and bitmap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.storage import stored
from fareway.llm.word_hashes import BYTES, RunHashes, word_places


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words, A-Z in lower case; the longest runs come first.

    Long runs are rare, so the order puts rare n-grams first without a look at other texts. A text of fewer
    words is one run.
    """
    text = (text or b"").lower()
    starts, ends = word_places(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = RunHashes(BYTES[np.frombuffer(text, np.uint8)]).run(starts, ends)
    first = np.arange(max(len(words) - n + 1, 1))
    last = np.minimum(first + n, len(words))
    letters = np.concatenate([[0], np.cumsum(ends - starts)])
    length = np.minimum(letters[last] - letters[first], 255).astype(np.uint64)
    return np.unique((np.uint64(255) - length) << np.uint64(56) | RunHashes(words).run(first, last) >> np.uint64(8))


def least_overlap(size: int, percent: int) -> int:
    """The n-grams that a set of this size shares with any similar one, at least."""
    return -(-size * percent // 100)


def small_limit(percent: int, list_cost: int) -> int:
    """The largest size for which listing subsets costs no more than reading the inverted lists."""
    size = 1
    while True:
        spare = size + 1 - least_overlap(size + 1, percent)
        if sum(comb(size + 1, k) for k in range(spare + 1)) > list_cost * (spare + 1):
            return size
        size += 1


def signatures(shingles: np.ndarray, percent: int, limit: int, common: np.ndarray) -> np.ndarray:
    """Hashes of which two similar sets share one; ``common`` is sorted."""
    size, found = len(shingles), []
    spare = size - least_overlap(size, percent)
    if size <= limit:
        numbers = shingles.tolist()
        for k in range(spare + 1):
            found += [(sum(numbers) - sum(left_out) + size - k) % 2**64 for left_out in combinations(numbers, k)]
    if size >= least_overlap(limit + 1, percent):
        places = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        late = common[places] == shingles if len(common) else np.zeros(size, bool)
        found += np.concatenate([shingles[~late], shingles[late]])[:spare + 1].tolist()
    return np.unique(np.array(found, np.uint64))


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """2,048 bits, of which each n-gram flips one."""
    flips = np.bincount((shingles & np.uint64(2047)).astype(np.int64), minlength=2048)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int, longs: int) -> Column:
    """False only for sets a and b that can't be similar by their sizes and by bitmaps of so many ``longs``."""
    both = F.col("a_size") + F.col("b_size")
    shared = F.floor((percent * both + 99 + percent) / (100 + percent))  # n-grams that similar sets of these sizes share at least
    differing = sum((F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(longs)), F.lit(0))
    near_sizes = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * percent
    return near_sizes & (differing <= both - 2 * shared)


def _folded(bits: Column) -> Column:
    """The bitmap of the same n-grams with a quarter of the bits."""
    return F.array(*[bits[i].bitwiseXOR(bits[i + 8]).bitwiseXOR(bits[i + 16]).bitwiseXOR(bits[i + 24]) for i in range(8)])


def _common_shingles(texts: DataFrame, n: int, sample_rows: int, least_rows: int = 10) -> np.ndarray:
    """N-grams of many texts, which come last in the order; it alone depends on this sample, not the result."""
    share = sample_rows / max(texts.count(), 1)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), n) for t in batch.column(0)] or [np.zeros(0, np.uint64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["shingle"])

    rows = (texts.where(F.shiftrightunsigned(F.xxhash64("text"), 12) / F.lit(2.0**52) < share).select("text")
            .mapInArrow(split, "shingle long").groupBy("shingle").count().where(F.col("count") >= least_rows))
    return np.sort(stored(rows.select("shingle")).toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _verified(pairs: DataFrame, sizes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    for c in "ab":
        pairs = pairs.join(sizes.select(F.col("node").alias(c), F.col("size").alias(f"{c}_size"), F.col("bits").alias(f"{c}_bits")), c)
    close = stored(pairs.where(_may_be_similar(percent, 32)).select("a", "b"))
    chosen = close.select(F.col("a").alias("node")).union(close.select("b")).distinct().join(sizes, "node").select("node", "row.doc", "row.content")
    contents = stored(texts.join(chosen, texts["doc"].eqNullSafe(chosen["doc"]) & (texts["content"] == chosen["content"]))
                      .dropDuplicates(["node"]).select("node", "text"))

    @F.arrow_udf("boolean")
    def similar(ones: pa.Array, others: pa.Array) -> pa.Array:
        found, last, known = [], None, None
        for one, other in zip(ones, others):
            if one.as_py() != last:
                last = one.as_py()
                known = shingle_set(last, n)
            mine = shingle_set(other.as_py(), n)
            shared = len(np.intersect1d(known, mine, assume_unique=True))
            found.append(100 * shared >= percent * (len(known) + len(mine) - shared))
        return pa.array(found, pa.bool_())

    one, other = (contents.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stored(close.join(other, "b").join(one, "a").where(similar("text_a", "text_b")).select("a", "b"))


def _open_lists(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The lists (sign, head, node, size) with sets of several components, and the ``component`` of each set."""
    placed = shared.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("sign").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    return stored(placed.join(several.select("sign"), "sign", "left_semi"))


def pairs_apart(lists: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a list that are in different components and may be similar.

    Sets of the list's largest component don't meet each other. Sets are dealt by size too: similar ones are in the
    same band of sizes or in neighbouring ones. A pair that shares several lists is kept for the first of them, as
    far as the first few lists of both sets tell.
    """
    largest = (lists.groupBy("sign", "component").count().groupBy("sign")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    band = F.floor(F.log("size") / (1.001 * log(100 / percent) + 1e-9))
    first = lists.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("sign")), 1, 16).alias("first"))
    members = (lists.join(largest, "sign").join(sizes.select("node", _folded(F.col("bits")).alias("bits")), "node").join(first, "node")
               .withColumn("earlier", F.filter("first", lambda sign: sign < F.col("sign")))
               .withColumn("outside", F.col("component") != F.col("largest")).withColumn("band", band))
    one, other = (members.select("sign", "band", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "bits", "component", "outside", "earlier")])
                  for side in "ab")
    one = one.where("a_outside").withColumn("band", F.explode(F.array(*[F.col("band") + step for step in (-1, 0, 1)])))
    once = ~F.col("b_outside") | (F.col("a_node") < F.col("b_node"))
    apart = (F.col("a_component") != F.col("b_component")) & once
    return (one.join(other, ["sign", "band"]).where(apart & _may_be_similar(percent, 8) & ~F.arrays_overlap("a_earlier", "b_earlier"))
            .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct())


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85,
                 list_cost: int = 8, sample_rows: int = 20_000) -> DataFrame:
    """Group texts that share at least ``percent`` of their distinct ``n``-word runs, directly or through others.

    Returns one row per row of ``docs``: the key, ``n_shingles``, ``component_id``, the smallest key of the
    group, ``text_hash`` (xxhash64), which tells rows with equal keys apart, and ``is_copy``, false for one text of
    each group: the one with the smallest key, then the smallest hash. Texts of fewer than ``n`` words are one run;
    null texts and texts without words are alone. Rows with a null key join groups but don't name them, and count
    as the last. Other columns play no part.
    """
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).cast("binary").alias("text"))
    limit, common = small_limit(percent, list_cost), _common_shingles(texts, n, sample_rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bits, signs = [], [], [], []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py(), n)
                sizes.append(len(shingles))
                whole = RunHashes(shingles).run(np.array([0]), np.array([len(shingles)])).view(np.int64)[0]
                nodes.append(whole if len(shingles) else None)
                bits.append(parity_bitmap(shingles))
                signs.append(signatures(shingles, percent, limit, common).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("content"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bits, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64()))],
                ["doc", "content", "node", "n_shingles", "bits", "signs"])

    kind = texts.schema["doc"].dataType.simpleString()
    sets = stored(texts.mapInArrow(scan, f"doc {kind}, content long, node long, n_shingles long, bits array<long>, signs array<long>"))
    postings = sets.select("node", F.col("n_shingles").alias("size"), F.explode("signs").alias("sign"))
    lists = postings.groupBy("sign").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    shared = stored(postings.join(lists.select("sign", "head"), "sign").distinct())

    by_key = F.struct(F.col("doc").isNull().alias("last"), "doc", "content")
    sizes = stored(sets.where("node is not null").groupBy("node")
                   .agg(F.min(by_key).alias("row"), F.min("n_shingles").alias("size"), F.any_value("bits").alias("bits")))
    stars = (shared.where("node <> head").groupBy("node", "head").count()
             .groupBy(F.col("node").alias("b")).agg(F.max_by("head", F.struct("count", "head")).alias("a")))
    links = _verified(stars, sizes, texts, n, percent)

    placed = _open_lists(shared, connected_components(links))
    heads = placed.where("node = head").select("sign", F.col("component").alias("main"))
    others = placed.join(heads, "sign").where("component <> main").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(links.union(_verified(others, sizes, texts, n, percent)))

    placed = _open_lists(shared, connected_components(links))
    rest = stored(pairs_apart(placed, sizes, percent))
    groups = connected_components(links.union(_verified(rest, sizes, texts, n, percent)))

    grouped = sets.select("doc", "content", "node", "n_shingles").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = grouped.where("component is not null").groupBy("component").agg(F.min(by_key).alias("name"))
    return (grouped.join(names, "component", "left")
            .select(F.col("doc").alias(key), "n_shingles", F.coalesce("name.doc", "doc").alias("component_id"),
                    F.col("content").alias("text_hash"), F.coalesce(F.col("name") != by_key, F.lit(False)).alias("is_copy")))
