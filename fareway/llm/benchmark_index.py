"""Find benchmark passages in training texts with a positional inverted index.

The index holds, for terms of the benchmark, where they stand in the training texts. A window of
benchmark words is looked up from its two rarest terms: their lists, each moved by the term's place in
the window, meet where the window may begin. The words around that place tell an exact phrase from
the same words close together in another order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character that isn't a letter or digit into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(PLAIN).split() if text else []


def _windows(items: list, size: int) -> list[tuple]:
    """(item, words) of every window; an item with fewer words is one window."""
    found = []
    for item, text in items:
        words = plain_words(text and text.encode())
        found += [(item, words[i:i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    return found


def _count_terms(docs: DataFrame, terms: frozenset[bytes]) -> Counter:
    """How often each term stands in the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(terms.__contains__, plain_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["term"]): r["n"] for r in counted.collect()})


def index_postings(docs: DataFrame, terms: frozenset[bytes], around: int) -> DataFrame:
    """Where the terms stand: term, place, and the words up to ``around`` before and after it.

    ``docs`` has the columns doc, content and text (binary). One more row for each text, with a null
    term, has its number of words as the place.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, places, near = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                words = plain_words(text.as_py())
                at = [i for i, word in enumerate(words) if word in terms]
                rows += [row] * (len(at) + 1)
                found += [*(words[i].decode() for i in at), None]
                places += [*at, len(words)]
                near += [*([w.decode() for w in words[max(i - around, 0):i + around + 1]] for i in at), None]
            kept = batch.select(["doc", "content"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(found, pa.string()), pa.array(places, pa.int64()), pa.array(near, pa.list_(pa.string()))],
                ["doc", "content", "term", "place", "near"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(post, f"doc {kind}, content long, term string, place long, near array<string>")


def match_windows(postings: DataFrame, windows: list[tuple], counts: Counter, slop: int, around: int) -> DataFrame:
    """Where windows occur: doc, content, item, start, length and ``exact`` (false: in another order nearby).

    ``around`` is the one that the postings were made with.
    """
    rows = []
    for item, words in windows:
        rarest = sorted(range(len(words)), key=lambda i: (counts[words[i]], i))
        one, two = rarest[0], next((i for i in rarest if words[i] != words[rarest[0]]), rarest[0])
        rows.append((item, [w.decode() for w in words], words[one].decode(), one, words[two].decode(), two))
    spark = postings.sparkSession
    wanted = spark.createDataFrame(rows, "item string, words array<string>, term string, one int, other string, two int")
    first = (postings.join(wanted, "term").withColumn("start", F.col("place") - F.col("one"))
             .withColumn("skipped", F.greatest(F.col("place") - around, F.lit(0))))
    second = postings.where("term is not null").select("doc", "content", F.col("term").alias("other"),
                                                       F.col("place").alias("other_place")).alias("second")
    both = first.join(second, (F.col("second.other") == first["other"]) & (F.col("second.content") == first["content"])
                      & F.col("second.doc").eqNullSafe(first["doc"])
                      & (F.abs(F.col("other_place") - F.col("two") - F.col("start")) <= slop), "left_semi")
    size = F.size("words")
    exact = (F.col("start") >= 0) & (F.slice("near", F.greatest(F.col("start") - F.col("skipped"), F.lit(0)).cast("int") + 1, size)
                                     == F.col("words"))
    return (both.withColumn("exact", exact).where(F.col("exact") | (F.size(F.array_except("words", "near")) == 0))
            .select("doc", "content", "item", "start", size.alias("length"), "exact").distinct())


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text", window: int = 13, slop: int = 4,
                       least_share: float = 0.05, items_at_once: int = 10_000) -> DataFrame:
    """How much of every document stands in benchmark items.

    Returns one row per key and text: ``n_words``; ``n_hit``, the words inside exact occurrences of any
    ``window`` consecutive words of an item (or of a shorter whole item); ``items``, the sorted ids of those
    items as text; ``near_items``, those of which a window's words stand close together in another order;
    ``contaminated``: hit words make up ``least_share`` of the text; and ``text_hash`` (xxhash64), which tells rows
    with equal keys apart.

    The benchmark is looked up in blocks of ``items_at_once``. Null and empty texts have no words and match
    nothing; null item ids aren't listed, but their text counts. Rows that repeat key and text give one row.
    """
    docs = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).cast("binary").alias("text"))
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    blocks = -(-items.count() // items_at_once)
    around = window - 1 + slop
    found = None
    sizes = None
    for block in range(max(blocks, 1)):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))) == block)
        windows = list(dict.fromkeys((i, tuple(w)) for i, w in _windows(part.collect(), window)))
        counts = _count_terms(docs, frozenset(w for _, words in windows for w in words)) if windows else Counter()
        rare = set()
        for _, words in windows:
            ranked = sorted(set(words), key=lambda w: (counts[w], words.index(w)))
            rare.update(ranked[:2])
        postings = index_postings(docs, frozenset(rare), around).checkpoint()
        sizes = sizes or postings.where("term is null").select(
            "doc", "content", F.lit(None).cast("string").alias("item"), F.col("place").alias("start"),
            F.lit(None).cast("int").alias("length"), F.lit(None).cast("boolean").alias("exact"))
        matched = match_windows(postings, windows, counts, slop, around)
        found = matched if found is None else found.unionByName(matched)
    places = F.when(F.col("exact"), F.sequence("start", F.col("start") + F.col("length") - 1))
    return (found.unionByName(sizes).groupBy("doc", "content")
            .agg(F.max(F.when(F.col("length").isNull(), F.col("start"))).alias("n_words"),
                 F.size(F.array_distinct(F.flatten(F.collect_set(places)))).cast("long").alias("n_hit"),
                 F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
                 F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item")))).alias("near_items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= least_share * F.col("n_words")))
            .withColumnsRenamed({"doc": key, "content": "text_hash"}))
