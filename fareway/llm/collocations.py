"""Collocations: phrases whose words stand together far more often than chance would put them there.

All counts come from a suffix tree over words, cut off below the longest phrase, that no machine has to hold.
Suffixes are dealt into groups by their first word, so that a group fits a memory budget; a word too frequent for
one group is split by the words after it. One task sorts the suffixes of a group into a subtree of its own. A
phrase occurs as often as the leaves below its node say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.llm.storage import stored
from fareway.llm.word_hashes import BYTES, RunHashes

ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
NODE = "language string, first long, second long, third long, n long"


class Words:
    """The words of some texts in lower case (A-Z): hashes, pieces and languages."""

    def __init__(self, texts: list[bytes], languages: list[int]) -> None:
        self.text = b"\n".join(texts).lower()
        raw = np.frombuffer(self.text, np.uint8)
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~ENDS_WORD[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = RunHashes(BYTES[raw]).run(self.starts, self.ends)
        self.pieces = np.cumsum(ENDS_PIECE[raw])[self.starts] if len(raw) else self.starts
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.languages = np.array(languages, np.int64)[np.searchsorted(begins, self.starts, "right") - 1]


def _sections(text: bytes, most: int) -> Iterator[bytes]:
    """A text in sections of about ``most`` bytes that end where a piece does."""
    while len(text) > most:
        cut = max(text.rfind(c, 0, most) for c in (b".", b",", b"\n"))
        if cut < 0:
            cut = min((at for c in (b".", b",", b"\n") if (at := text.find(c, most)) >= 0), default=-1)
        if cut < 0:
            break
        yield text[:cut]
        text = text[cut + 1:]
    yield text


def _blocks(batches: Iterator[pa.RecordBatch], most: int = 3_000_000) -> Iterator[tuple[list[str], Words]]:
    """All texts in blocks of about ``most`` bytes, with the languages that the blocks' numbers stand for."""
    names, texts, languages, size = {}, [], [], 0
    for batch in batches:
        for text, language in zip(batch.column("text"), batch.column("language").to_pylist()):
            for section in _sections(text.as_py() or b"", most):
                texts.append(section)
                languages.append(names.setdefault(language, len(names)))
                size += len(section)
                if size > most:
                    yield list(names), Words(texts, languages)
                    names, texts, languages, size = {language: 0}, [], [], 0
    if texts:
        yield list(names), Words(texts, languages)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes, the first row included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def count_words(texts: DataFrame) -> DataFrame:
    """How often every word occurs in each language, and its hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in _blocks(batches):
            order = np.lexsort((words.hashes, words.languages))
            hashes, languages = words.hashes[order], words.languages[order]
            new = _changes(hashes, languages)
            found = [words.text[a:b] for a, b in zip(words.starts[order[new]].tolist(), words.ends[order[new]].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(languages[new])), pa.array(hashes[new].view(np.int64)),
                 pa.array(found, pa.binary()), pa.array(np.diff(np.append(new, len(order))))], ["language", "hash", "word", "n"])

    return (texts.mapInArrow(count, "language string, hash long, word binary, n long")
            .groupBy("language", "hash").agg(F.min("word").cast("string").alias("word"), F.sum("n").alias("n")))


def _depth(first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """How many words of a suffix its group depends on: no prefix of so many exceeds the budget, if three can do it."""
    if not len(frequent):
        return np.ones(len(first), np.int64)
    return 1 + np.isin(first, frequent) * (1 + np.isin(second, frequent))


def _deal_suffixes(texts: DataFrame, frequent: np.ndarray, groups: int) -> DataFrame:
    """Suffixes of two or three words with their group; equal ones of a block are one entry."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, words in _blocks(batches):
            first, zero = words.hashes, np.zeros(1, np.uint64)
            same = np.append(words.pieces[1:] == words.pieces[:-1], False) if len(first) else np.zeros(0, bool)
            second = np.where(same, np.append(first[1:], zero), 0)
            third = np.where(same, np.append(second[1:], zero), 0)
            first, second, third, languages = (x[same] for x in (first, second, third, words.languages))
            if not len(first):
                continue
            depth = _depth(first, second, frequent)
            prefix = first + np.where(depth > 1, second * np.uint64(3), 0) + np.where(depth > 2, third * np.uint64(5), 0)
            group = ((prefix >> np.uint64(20)) % np.uint64(groups)).astype(np.int64) * len(names) + languages
            order = np.lexsort((third, second, first, group))
            first, second, third, group = (x[order] for x in (first, second, third, group))
            new = _changes(first, second, third, group)
            counts = np.diff(np.append(new, len(order)))
            lists = _changes(group[new])
            offsets = pa.array(np.append(lists, len(new)).astype(np.int32))
            columns = [pa.ListArray.from_arrays(offsets, pa.array(x))
                       for x in (*(x[new].view(np.int64) for x in (first, second, third)), counts)]
            group = group[new][lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(group % len(names))), pa.array(group // len(names)), *columns],
                ["language", "bucket", "first", "second", "third", "n"])

    return texts.mapInArrow(deal, "language string, bucket long, first array<long>, second array<long>, third array<long>, n array<long>")


def _count_phrases(suffixes: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """Nodes of two and three words (``third`` is 0 for two) with at least ``least`` occurrences."""
    def grow(group: pa.Table) -> pa.Table:
        first, second, third, n = (np.concatenate([c.values.to_numpy()[c.offsets[0].as_py():c.offsets[-1].as_py()]
                                                   for c in group.column(name).chunks]) for name in ("first", "second", "third", "n"))
        order = np.lexsort((third, second, first))
        first, second, third, n = (x[order] for x in (first, second, third, n))
        leaves = _changes(first, second, third)
        n, first, second, third = np.add.reduceat(n, leaves), first[leaves], second[leaves], third[leaves]
        inner = _changes(first, second)
        totals = np.add.reduceat(n, inner)
        # A node whose leaves lie in several groups is complete only with its other parts.
        shared = _depth(first[inner].view(np.uint64), second[inner].view(np.uint64), frequent) > 2
        inner, totals = inner[(totals >= least) | shared], totals[(totals >= least) | shared]
        leaf = (n >= least) & (third != 0)
        nodes = [np.concatenate([x[inner], x[leaf]]) for x in (first, second)]
        nodes += [np.concatenate([np.zeros(len(inner), np.int64), third[leaf]]), np.concatenate([totals, n[leaf]])]
        language = pa.array([group.column("language")[0].as_py()] * len(nodes[0]), pa.string())
        return pa.table([language, *map(pa.array, nodes)], names=["language", "first", "second", "third", "n"])

    return (suffixes.groupBy("language", "bucket").applyInArrow(grow, NODE)
            .groupBy("language", "first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact decimals."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def find_collocations(docs: DataFrame, text: str = "text", language: str = "lang", least: int = 10, keep: int = 2000,
                      suffixes_per_group: int = 2_000_000) -> DataFrame:
    """The ``keep`` strongest phrases of two or three words of every language.

    A phrase of at least ``least`` occurrences (``a``) scores by its weakest cut into two parts: a million times
    a * a / (l * r), where ``l`` and ``r`` count the parts. Phrases that mostly (half the time or more) stand
    inside a longer one are left out. Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``.

    A-Z count as a-z. Phrases don't reach over ``.,;:!?`` or line ends. Rows without a language are ``und``; null
    and empty texts have no words; repeated rows count each time. Texts of any length are read in sections. Other
    columns play no part. Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(language, F.lit("und")).alias("language"), F.col(text).cast("binary").alias("text"))
    words = stored(count_words(texts))
    totals = words.groupBy("language").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    # At most 8 * groups words can be so frequent, whatever the corpus.
    often = words.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") > suffixes_per_group // 8)
    frequent = np.sort(np.array([r.hash for r in often.select("hash").collect()], np.int64).view(np.uint64))
    groups = max(2 * n_words // suffixes_per_group, 1)
    nodes = stored(_count_phrases(_deal_suffixes(texts, frequent, groups), frequent, least))

    def word(place: str) -> DataFrame:
        return words.where(F.col("n") >= least).select("language", F.col("hash").alias(place), F.col("word").alias(f"{place}_word"),
                                                       F.col("n").alias(f"{place}_n"))

    pairs, triples = nodes.where("third = 0"), nodes.where("third <> 0")
    longer = (triples.select("language", "first", "second", "n")
              .union(triples.select("language", F.col("second"), F.col("third"), "n"))
              .groupBy("language", "first", "second").agg(F.max("n").alias("longer")))
    pairs = (pairs.join(longer, ["language", "first", "second"], "left").where("longer is null or 100 * longer < 50 * n")
             .join(word("first"), ["language", "first"]).join(word("second"), ["language", "second"])
             .select("language", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                     F.col("first_n").alias("l"), F.col("second_n").alias("r"), _score(F.col("n"), F.col("first_n"), F.col("second_n")).alias("score")))
    heads = nodes.where("third = 0").select("language", "first", "second", F.col("n").alias("head_n"))
    tails = nodes.where("third = 0").select("language", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("tail_n"))
    early, late = _score(F.col("n"), F.col("first_n"), F.col("tail_n")), _score(F.col("n"), F.col("head_n"), F.col("third_n"))
    triples = (triples.join(heads, ["language", "first", "second"]).join(tails, ["language", "second", "third"])
               .join(word("first"), ["language", "first"]).join(word("second"), ["language", "second"]).join(word("third"), ["language", "third"])
               .select("language", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"),
                       F.when(early <= late, F.struct(F.col("first_n").alias("l"), F.col("tail_n").alias("r"), early.alias("score")))
                       .otherwise(F.struct(F.col("head_n").alias("l"), F.col("third_n").alias("r"), late.alias("score"))).alias("cut"))
               .select("language", "phrase", "a", "cut.*"))

    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))  # a language is first ranked in parts, by many tasks
    first_round = Window.partitionBy("language", "part").orderBy(*order)
    ranked = (pairs.union(triples).withColumn("part", part).withColumn("rank", F.row_number().over(first_round)).where(F.col("rank") <= keep)
              .withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(F.col("rank") <= keep))
    return ranked.join(totals, "language").select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                                  F.col("total").alias("n"), "score")
