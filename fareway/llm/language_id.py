"""Tell the language of whole texts with one Bloom filter for all languages.

Every cell of the filter holds a bit for each language, so looking up an n-gram's cells and combining
them with AND gives all languages that contain it at once. A text's count for a language is the number
of its n-grams with that bit, less those expected from the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4  # bytes
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77)  # odd constants that spread n-grams over the cells
BLOCK_BYTES = 4_000_000


class LanguageFilter(NamedTuple):
    languages: list[str]
    cells: np.ndarray  # one row of cells for every 64 languages

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """For every 64 languages, the bits of those that contain each n-gram."""
        shift = 32 - (self.cells.shape[1].bit_length() - 1)
        first, second = ((grams * np.uint32(m)) >> np.uint32(shift) for m in MULTIPLIERS)
        return self.cells[:, first] & self.cells[:, second]


def _grams(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint32)
    return wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)


def _padded(text: Column) -> Column:
    return F.concat(F.lit("  "), F.lower(text), F.lit("  "))


def train_filter(docs: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 2000,
                 least_share: float = 1e-4, cells: int = 1 << 18) -> LanguageFilter:
    """Learn the n-grams of each language from labelled rows; rows without text or label are left out.

    About ``rows_per_language`` rows of each are used, picked by a hash of the text. An n-gram belongs to a
    language if it makes up ``least_share`` of its n-grams, so a language has 1 / ``least_share`` at most.
    """
    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not sizes:
        return LanguageFilter([], np.zeros((1, cells), np.uint64))
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 12) / F.lit(2.0**52)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, rows_per_language / n)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("language").to_pylist(), dtype=object)
            texts = batch.column("text").to_pylist()
            for name in sorted(set(names)):
                joined = b"".join(texts[i].encode() for i in np.flatnonzero(names == name))
                grams, n = np.unique(_grams(np.frombuffer(joined, np.uint8)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                    ["language", "gram", "n"])

    counts = (rows.where(drawn < share[F.col("language")]).select("language", _padded(F.col("text")).alias("text"))
              .mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "language").where(F.col("n") >= least_share * F.col("total")).toPandas()
    languages = sorted(sizes)
    table = LanguageFilter(languages, np.zeros((len(languages) // 64 + 1, cells), np.uint64))
    shift = 32 - (cells.bit_length() - 1)
    for i, name in enumerate(languages):
        grams = kept.loc[kept["language"] == name, "gram"].to_numpy().astype(np.uint32)
        for m in MULTIPLIERS:
            table.cells[i // 64, (grams * np.uint32(m)) >> np.uint32(shift)] |= np.uint64(1 << i % 64)
    return table


def _judge(table: LanguageFilter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Best language (its number) and its share of n-grams, for each padded text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    best, share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[start:end + 1] - offsets[start]
        masks = table.masks(_grams(data[offsets[start]:offsets[end]]))
        for seam in range(1, GRAM):  # n-grams that run into the next text
            masks[:, (bounds[1:-1] - seam)] = 0
        sizes = np.maximum(np.diff(bounds) - GRAM + 1, 1)
        scores = []
        for i in range(len(table.languages)):
            bit = masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)
            found = np.add.reduceat(bit.astype(np.int64), bounds[:-1])
            filled = (table.cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
            false = filled ** len(MULTIPLIERS)
            scores.append((found / sizes - false) / max(1 - false, 1e-9))
        best[start:end], share[start:end] = np.argmax(scores, axis=0), np.max(scores, axis=0)
        start = end
    return best, np.clip(share, 0, 1)


def identify_languages(docs: DataFrame, table: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the share of n-grams the language contains) to every row.

    A null text, one without a letter, and any text if nothing was learned, is ``und`` with score 0. Of
    equal scores the first language by name wins. Columns of these names are replaced; all others stay.
    """
    if not table.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, share = _judge(table, texts)
        names = pa.array(table.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(share)], ["lang", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*others, letters.alias("_letters"),
                        predict(_padded(F.coalesce(F.col(text), F.lit("")))).alias("_best"))
            .select(*others, F.when(F.col("_letters"), F.col("_best.lang")).otherwise("und").alias("lang_pred"),
                    F.when(F.col("_letters"), F.col("_best.score")).otherwise(0.0).alias("score")))
