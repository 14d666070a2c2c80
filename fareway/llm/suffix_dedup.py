"""Cut out every long enough run of bytes that also starts earlier in the corpus, by a sparse suffix array.

Not every suffix is sorted, only those at anchors: of all short seeds within ``length`` bytes, the one with the
least hash. Equal runs have equal anchors, so nothing is missed. The runs that share an anchor form a stretch.

Spark samples splitters and deals the suffixes into buckets by their leading bytes. A bucket is sorted on its
own: equal stretches are repeats as a whole. What it can't settle alone, stretches that only begin alike and
those at its borders, is compared run by run with a multikey sort of the real bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.word_hashes import BYTES, RunHashes

PLACES = (1 << 31) - 1  # more bytes than a text can have
# A place holds, from the highest bits: 19 of the text's hash, 32 of the first run's start, 12 of the number of runs.
RUNS, FIRST = (1 << 12) - 1, (1 << 32) - 1


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The next eight bytes at every place as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8")[:, 0].astype(np.uint64)


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``length`` bytes, equal ones as given, and the first of each one's equals.

    A multikey quicksort that takes eight bytes at a time: only suffixes equal so far are sorted by the next eight.
    """
    lead, order = eight_bytes(text), np.arange(len(starts))
    head, tied = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for at in range(0, length, 8):
        if not len(tied):
            break
        mine, group = order[tied], head[tied]
        keys = lead[starts[mine] + at] >> np.uint64(8 * max(at + 8 - length, 0))
        turn = np.lexsort((keys, group))
        order[tied], keys = mine[turn], keys[turn]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])])
        head[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
    return order, order[head]


def anchored_stretches(text: bytes, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first run and number of runs of every stretch of a text of at least ``length`` bytes."""
    raw = np.frombuffer(text, np.uint8)
    hashes, starts = RunHashes(BYTES[raw]), np.arange(len(raw) - seed + 1)
    seeds = hashes.run(starts, starts + seed)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least, width, span = seeds & ~np.uint64(PLACES) | starts.astype(np.uint64), 1, length - seed + 1
    while width < span:  # least[i] is the minimum of the next ``width`` seeds
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    anchor = (least & np.uint64(PLACES)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    runs, anchor = np.diff(np.append(first, len(anchor))), anchor[first]
    lead = sum(raw[anchor + i].astype(np.int64) << (55 - 8 * i) for i in range(4))
    return (lead | (seeds[anchor] >> np.uint64(33)).astype(np.int64), hashes.run(first, first + runs - 1 + length).view(np.int64),
            first, runs)


def _suffixes(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """One row for every stretch of every text."""
    def flat(batch: pa.RecordBatch, rows: list, found: list) -> pa.RecordBatch:
        key, stretch, place = (pa.array(np.concatenate(x)) for x in zip(*found))
        return pa.RecordBatch.from_arrays([key, stretch, batch.column("doc").take(pa.array(np.concatenate(rows))), place],
                                          ["key", "stretch", "doc", "place"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, content) in enumerate(zip(batch.column("text"), batch.column("content").to_pylist())):
                text = text.as_py() or b""
                if len(text) >= length:
                    key, stretch, first, runs = anchored_stretches(text, length, seed)
                    found.append((key, stretch, (content << 44) | (first << 12) | runs))
                    rows.append(np.full(len(key), row))
                if len(found) == 1000:
                    yield flat(batch, rows, found)
                    rows, found = [], []
            if found:
                yield flat(batch, rows, found)

    return texts.mapInArrow(scan, f"key long, stretch long, doc {texts.schema['doc'].dataType.simpleString()}, place long")


def _settle_stretches(suffixes: DataFrame) -> DataFrame:
    """Sort each bucket; stretches that stand earlier are ``repeated``, the others returned are still open.

    Buckets hold equal shares of the rows, since splitters may fall between equal suffixes. The first and the last
    anchor of a bucket may go on in the next one, so their stretches stay open.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = list(batches)
        if not sum(b.num_rows for b in bucket):
            return
        rows = pa.Table.from_batches(bucket).sort_by([(c, "ascending") for c in ("key", "stretch", "doc", "place")]).combine_chunks()
        key, stretch, place = (rows.column(c).to_numpy() for c in ("key", "stretch", "place"))
        doc = rows.column("doc").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        new = new_key | np.concatenate([[True], stretch[1:] != stretch[:-1]])
        source = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        repeated = (doc != doc[source]) | (place != place[source])
        anchor = np.cumsum(new_key) - 1
        rivals = np.bincount(anchor, new) > 1
        rivals[[0, -1]] = True
        kept = repeated | new & rivals[anchor]
        out = rows.select(["key", "doc", "place"]).append_column("repeated", pa.array(repeated)).filter(pa.array(kept))
        yield from out.combine_chunks().to_batches()

    return (suffixes.repartitionByRange("key", "stretch", F.col("doc").asc_nulls_last(), "place")
            .mapInArrow(sort, f"key long, doc {suffixes.schema['doc'].dataType.simpleString()}, place long, repeated boolean"))


def _open_runs(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of every open stretch; of crowded anchors every run by itself, under its own hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, places, parts = [], [], [], []
            for row, (text, stretches) in enumerate(zip(batch.column("text"), batch.column("stretches").to_pylist())):
                text, hashes = text.as_py(), None
                for s in stretches:
                    place = s["place"]
                    first, runs = place >> 12 & FIRST, place & RUNS
                    if s["crowded"]:
                        hashes = hashes or RunHashes(BYTES[np.frombuffer(text, np.uint8)])
                        starts = first + np.arange(runs)
                        keys += hashes.run(starts, starts + length).view(np.int64).tolist()
                        places += ((place >> 44 << 44) | (starts << 12) | 1).tolist()
                        parts += [None] * runs
                        rows += [row] * runs
                    else:
                        keys.append(s["key"])
                        places.append(place)
                        parts.append(text[first:first + runs - 1 + length])
                        rows.append(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()),
                 pa.array(parts, pa.binary())], ["key", "doc", "place", "part"])

    found = texts.join(wanted.withColumnRenamed("doc", "wanted_doc"),
                       texts["doc"].eqNullSafe(F.col("wanted_doc")) & (texts["content"] == wanted["content"]))
    kind = texts.schema["doc"].dataType.simpleString()
    return found.select("doc", "text", "stretches").mapInArrow(cut, f"key long, doc {kind}, place long, part binary")


def _repeated_runs(parts: DataFrame, length: int, most_bytes: int = 4_000_000) -> DataFrame:
    """Compare the runs of all stretches with one anchor; returns the repeated ones as spans."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc", "ascending"), ("place", "ascending")]).combine_chunks()
        doc = rows.column("doc").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        place = rows.column("place").to_numpy()
        rows = rows.filter(pa.array(np.concatenate([[True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1])]))).combine_chunks()
        place, parts = rows.column("place").to_numpy(), rows.column("part").to_pylist()
        runs, text = place & RUNS, np.frombuffer(b"".join(parts), np.uint8)
        begins = np.cumsum([0, *map(len, parts)])[:-1]
        row = np.repeat(np.arange(len(runs)), runs)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
        order, source = sort_suffixes(text, begins[row] + offset, length)
        again = np.zeros(len(row), bool)
        again[order] = order != source
        joined = np.concatenate([[False], again[1:] & again[:-1] & (row[1:] == row[:-1])])
        first = np.flatnonzero(again & ~joined)
        last = np.flatnonzero(again & ~np.append(joined[1:], False))
        start = (place[row[first]] >> 12 & FIRST) + offset[first]
        return pa.RecordBatch.from_arrays([rows.column("doc").combine_chunks().take(pa.array(row[first])), pa.array(place[row[first]] >> 44),
                                           pa.array(start), pa.array(start + last - first + length)], ["doc", "content", "start", "end"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > most_bytes:  # all anchors but the last are complete
                rows = pa.Table.from_batches(held)
                key = rows.column("key").to_numpy()
                complete = int(np.searchsorted(key, key[-1]))
                if complete:
                    yield compare(rows.slice(0, complete))
                held = rows.slice(complete).combine_chunks().to_batches()
        if sum(b.num_rows for b in held):
            yield compare(pa.Table.from_batches(held))

    kind = parts.schema["doc"].dataType.simpleString()
    return (parts.repartition("key").sortWithinPartitions("key")
            .mapInArrow(stream, f"doc {kind}, content long, start long, end long"))


def _without(text: Column, spans: Column) -> Column:
    """The bytes outside the spans, and how many bytes and separate runs went."""
    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, spans in zip(texts, lists):
            text, spans = text.as_py() or b"", spans.as_py()
            parts, at, gone, n = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                start, end = span["start"], span["end"]
                if n == 0 or start > at:
                    parts.append(text[at:start])
                    n, gone, at = n + 1, gone + end - start, end
                elif end > at:
                    gone, at = gone + end - at, end
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            runs.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    return cut(text, spans)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                          most_rivals: int = 1000) -> DataFrame:
    """Cut out every byte covered by ``length`` bytes (up to 4,000) that also start earlier.

    Earlier means in a document with a smaller key, or further left in the same one; repeats may overlap and are
    judged on the texts as given. Returns one row per row of ``docs``: the key, ``kept`` (binary, since cuts may
    fall inside a character), ``n_bytes`` before, ``n_removed`` and ``n_spans``, the separate cuts.

    Null texts are empty; shorter ones stay whole. Texts of any length are scanned at once by one task. Rows with a
    null key count as the last, those with equal keys in order of a hash of their texts, and rows equal in both as
    one document. Other columns play no part. Stretches of an anchor with more than ``most_rivals`` different ones
    are compared run by run over all tasks.
    """
    content = F.shiftrightunsigned(F.xxhash64(text), 45)
    texts = docs.select(F.col(key).alias("doc"), content.alias("content"), F.col(text).cast("binary").alias("text"))
    settled = stored(_settle_stretches(_suffixes(texts, length, max(length // 4, 1))))
    still_open = settled.where("not repeated")
    crowded = still_open.groupBy("key").count().where(F.col("count") > most_rivals).select("key", F.lit(True).alias("crowded"))
    wanted = (still_open.join(stored(crowded), "key", "left")
              .groupBy("doc", F.shiftright("place", 44).alias("content"))
              .agg(F.collect_list(F.struct("key", "place", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("stretches")))
    parts = stored(_open_runs(texts, wanted, length))

    single = stored(_settle_stretches(parts.where("part is null").select("key", F.col("key").alias("stretch"), "doc", "place")))
    across = Window.partitionBy("key").orderBy(F.col("doc").asc_nulls_last(), "place")  # two keys of each bucket at most
    again = single.where("repeated").select("doc", "place").union(
        single.where("not repeated").withColumn("rank", F.rank().over(across)).where("rank > 1").select("doc", "place"))

    first = F.shiftright("place", 12).bitwiseAND(F.lit(FIRST))
    whole = settled.where("repeated").select("doc", "place").union(again).select(
        "doc", F.shiftright("place", 44).alias("content"), first.alias("start"),
        (first + F.col("place").bitwiseAND(F.lit(RUNS)) - 1 + length).alias("end"))
    spans = (whole.union(_repeated_runs(parts.where("part is not null"), length))
             .groupBy(F.col("doc").alias("cut_doc"), F.col("content").alias("cut_content"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    cut = (texts.join(spans, texts["doc"].eqNullSafe(F.col("cut_doc")) & (F.col("content") == F.col("cut_content")), "left")
           .select(F.col("doc").alias(key), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                   _without(F.col("text"), F.col("spans")).alias("cut")))
    return cut.select(key, "cut.kept", "n_bytes", "cut.n_removed", "cut.n_spans")
