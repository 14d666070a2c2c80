"""Remove passages that an earlier document already has.

Seeds are winnowed: of all runs of words that a window of ``length`` words holds, the one with the least
hash is its anchor, so two equal windows have equal anchors. Neighbouring windows with one anchor form a
stretch that reaches as far to both sides as the anchor does. Documents meet on equal anchors; equal
stretches are repeats as a whole, whatever the number of copies. Only where stretches with one anchor differ,
at the ends of a repeat, are their windows compared one by one. No pair of documents is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.word_hashes import RunHashes, hash_words, word_places

PLACES = (1 << 30) - 1  # more words than a text can have


def _stretches(hashes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, stretch hash, first and last window of every stretch of one text."""
    runs, seed = RunHashes(hashes), max(length // 3, 1)
    starts = np.arange(len(hashes) - seed + 1)
    seeds = runs.run(starts, starts + seed)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = seeds & ~np.uint64(PLACES) | starts.astype(np.uint64)
    width, span = 1, length - seed + 1
    while width < span:  # least[i] is the minimum of the next ``width`` seeds
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    anchor = (least & np.uint64(PLACES)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.concatenate([first[1:], [len(anchor)]]) - 1
    return seeds[anchor[first]], runs.run(first, last + length), first, last


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                words = hash_words(text.as_py())
                if len(words) >= length:
                    found.append(_stretches(words, length))
                    rows.append(np.full(len(found[-1][0]), row))
            if found:
                kept = batch.select(["doc", "content"]).take(pa.array(np.concatenate(rows)))
                anchor, stretch, first, last = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(first.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                    ["doc", "content", "anchor", "stretch", "first", "windows"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc {kind}, content long, anchor long, stretch long, first int, windows int")


def _single_windows(wanted: DataFrame, length: int) -> DataFrame:
    """The windows of the stretches in ``wanted``, a list for each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, (text, stretches) in enumerate(zip(batch.column("text"), batch.column("stretches"))):
                runs = RunHashes(hash_words(text.as_py()))
                for s in stretches.as_py():
                    starts = s["first"] + np.arange(s["windows"])
                    rows.append(np.full(len(starts), row))
                    columns.append((np.full(len(starts), s["anchor"]), np.full(len(starts), s["stretch"]),
                                    starts - s["first"], runs.run(starts, starts + length).view(np.int64)))
            if rows:
                anchor, stretch, offset, window = (np.concatenate(x) for x in zip(*columns))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.concatenate(rows))), pa.array(anchor), pa.array(stretch),
                     pa.array(offset.astype(np.int32)), pa.array(window)], ["doc", "anchor", "stretch", "offset", "window"])

    kind = wanted.schema["doc"].dataType.simpleString()
    return wanted.mapInArrow(cut, f"doc {kind}, anchor long, stretch long, offset int, window long")


def _without(text: Column, spans: Column) -> Column:
    """The text without the words in the spans, and how many words it had and lost."""
    @F.arrow_udf("struct<text: binary, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, spans in zip(texts, lists):
            text, spans, lost = text.as_py(), spans.as_py(), 0
            places = word_places(text)[0].tolist()
            n = len(places)
            if spans:
                places.append(len(text))
                parts, at = [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    start, end = max(span["start"], at), span["end"]
                    if end > at:
                        parts.append(text[places[at]:places[start]] if at else text[:places[start]])
                        lost, at = lost + end - start, end
                parts.append(text[places[at]:])
                text = b"".join(parts)
            kept.append(text)
            counts.append(n)
            removed.append(lost)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(counts, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return cut(text, spans)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """Cut out every word covered by ``length`` consecutive words that also stand in a document with a smaller key.

    All rows and columns stay; ``text`` loses the words, and ``n_words`` (before) and ``n_removed`` are added or
    replaced. Repeats are judged on the texts as given, not on what is left of them. Null texts stay null and have
    no words. Rows with a null key count as the last; rows with equal keys don't count as earlier than each other.
    """
    scanned = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("content"), F.col(text).cast("binary").alias("text"))
    stretches = stored(_find_stretches(scanned, length))
    disputed = stretches.groupBy("anchor").agg((F.min("stretch") < F.max("stretch")).alias("disputed")).where("disputed")
    by_key = F.struct(F.col("doc").isNull().alias("last"), "doc", "content", "first", "windows")
    # Copies become one row before the join, so an anchor with very many of them fills no task.
    wanted = (stretches.groupBy("anchor", "stretch").agg(F.min(by_key).alias("source")).join(disputed, "anchor", "left_semi")
              .groupBy("source.doc", "source.content")
              .agg(F.collect_list(F.struct("anchor", "stretch", "source.first", "source.windows")).alias("stretches")))
    windows = stored(_single_windows(
        scanned.join(wanted, scanned["doc"].eqNullSafe(wanted["doc"]) & (scanned["content"] == wanted["content"]))
        .select(scanned["doc"], "text", "stretches"), length))
    sources = windows.groupBy("window").agg(F.min("doc").alias("source"), F.count("*").alias("n")).where("n > 1")
    repeated = F.col("source") < F.coalesce(F.col("doc"), F.col("source"))
    partly = (windows.join(sources, "window").where(repeated | (F.col("doc").isNull() & F.col("source").isNotNull()))
              .groupBy("anchor", "stretch").agg(F.collect_set("offset").alias("offsets")))
    known = (stretches.groupBy("anchor", "stretch").agg(F.min("doc").alias("source"), F.count("*").alias("copies"))
             .join(partly, ["anchor", "stretch"], "left").where("copies > 1 or offsets is not null"))
    whole = (F.col("source") < F.col("doc")) | (F.col("doc").isNull() & F.col("source").isNotNull())
    covered = F.when(whole, F.array(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("windows") - 1 + length).alias("end")))
                     ).otherwise(F.transform("offsets", lambda o: F.struct((F.col("first") + o).alias("start"),
                                                                           (F.col("first") + o + length).alias("end"))))
    spans = (stretches.join(known, ["anchor", "stretch"]).withColumn("spans", covered).where("spans is not null")
             .groupBy("doc", "content").agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("_spans")))
    rows = docs.withColumn("_content", F.xxhash64(text))
    cut = (rows.join(spans, rows[key].eqNullSafe(spans["doc"]) & (rows["_content"] == spans["content"]), "left")
           .select(*[rows[c] for c in docs.columns if c not in ("n_words", "n_removed")],
                   _without(rows[text].cast("binary"), F.col("_spans")).alias("_cut")))
    return (cut.withColumn(text, F.col("_cut.text").cast("string")).withColumn("n_words", F.col("_cut.n_words"))
            .withColumn("n_removed", F.col("_cut.n_removed")).drop("_cut"))
