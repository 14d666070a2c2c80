"""Token counts of whole texts, by a tokenizer compiled to a counting automaton.

``CountingTransducer`` reads a word symbol by symbol and says with each transition how many tokens it
has finished. White space always ends a word, so a chunk of text acts on what stands before and
after it in one of two ways: it holds white space, and then has an open word on either side and
a fixed count between, or it is a part of one word. Such maps compose in any grouping, so long
texts are cut anywhere, counted in parallel and put together from the small maps.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareway.llm.bpe import Lexicon

MAP_TYPE = "struct<head: string, count: bigint, tail: string>"


class ChunkMap(NamedTuple):
    """What a chunk does: ``tail`` is None if it lies within one word, ``head``."""

    head: str
    count: int
    tail: str | None


class CountingTransducer:
    """A deterministic automaton that reads the symbols of a word and counts its finished tokens.

    A state holds the boundaries at which a token may still start: for each, the text read since, the token
    that ends there and how many tokens it has more than the boundary with the fewest. The count common to all
    stands at the transition. States are worked out when a text first needs them and kept for later texts, up
    to ``most_states`` (then it starts over).
    """

    def __init__(self, lexicon: Lexicon, most_states: int = 300_000) -> None:
        self.lexicon, self.most_states = lexicon, most_states
        self._reset()

    def _reset(self) -> None:
        self._states: list[tuple[tuple[str, str | None, int], ...]] = [(("", None, 0),)]
        self._ids = {self._states[0]: 0}
        self._moves: list[dict[str, tuple[int, int]]] = [{}]
        self._ends: list[dict[str, int]] = [{}]

    def _newest(self, state: int, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol``, and the tokens up to there."""
        return next((tail + symbol, count + 1) for tail, last, count in self._states[state]
                    if self.lexicon.follows(last, tail + symbol))

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        token, tokens = self._newest(state, symbol)
        live = [(tail + symbol, last, count) for tail, last, count in self._states[state]
                if tail + symbol in self.lexicon.openings]
        live.append(("", token, tokens))
        fewest = min(count for _, _, count in live)
        after = tuple((tail, last, count - fewest) for tail, last, count in live)
        to = self._ids.setdefault(after, len(self._states))
        if to == len(self._states):
            self._states.append(after)
            self._moves.append({})
            self._ends.append({})
        move = self._moves[state][symbol] = (to, fewest)
        return move

    def count(self, word: str) -> int:
        """Tokens of one word, which isn't empty."""
        if len(self._states) > self.most_states:
            self._reset()
        state, total, moves = 0, 0, self._moves
        for symbol in word[:-1]:
            state, finished = moves[state].get(symbol) or self._compile(state, symbol)
            total += finished
        symbol, ends = word[-1], self._ends[state]
        if symbol not in ends:
            ends[symbol] = self._newest(state, symbol + self.lexicon.end)[1]
        return total + ends[symbol]


class TokenCounter(dict):
    """Counts the tokens of stretches of text between white space, and keeps the counts."""

    MOST_STRETCHES = 300_000
    LONGEST_KEPT = 60
    CUTS = re.compile(r"[ \n]")

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair tokenizers can be compiled")
        if any(t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that match normalized text aren't supported")
        rank = {tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")): i
                for i, pair in enumerate(model["merges"])}
        self.transducer = CountingTransducer(Lexicon(list(model["vocab"]), lambda a, b: rank.get((a, b)),
                                                     model.get("end_of_word_suffix") or ""))
        added = "|".join(re.escape(t["content"]) for t in spec["added_tokens"])
        self.added = re.compile(added or r"(?!)")
        if len(self.library.encode("a \n b", add_special_tokens=False).ids) != 2:
            raise ValueError("only tokenizers that drop white space can be compiled")

    def __missing__(self, stretch: str) -> int:
        count = len(self.added.findall(stretch))
        for part in self.added.split(stretch) if count else [stretch]:
            normal = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
            for word, _ in self.library.pre_tokenizer.pre_tokenize_str(normal) if normal else ():
                count += self.transducer.count(word)
        if len(stretch) <= self.LONGEST_KEPT:
            if len(self) >= self.MOST_STRETCHES:
                self.clear()
            self[stretch] = count
        return count

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = chunk.replace("\n", " ").split(" ")
        if len(words) == 1:
            return ChunkMap(chunk, 0, None)
        return ChunkMap(words[0], sum(map(self.__getitem__, words[1:-1])), words[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self[a.tail + b.head] + b.count, b.tail)

    def total(self, chunks: list[ChunkMap]) -> int:
        whole = reduce(self.compose, chunks)
        return self[whole.head] + whole.count + (self[whole.tail] if whole.tail else 0)


@lru_cache(maxsize=2)
def load_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def _chunk_maps(chunk: Column, tokenizer_file: str) -> Column:
    @F.arrow_udf(MAP_TYPE)
    def maps(chunks: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        found = [counter.chunk_map(c.as_py()) for c in chunks]
        heads, counts, tails = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(heads, pa.string()), pa.array(counts, pa.int64()), pa.array(tails, pa.string())],
            ["head", "count", "tail"])

    return maps(chunk)


def _totals(chunks: Column, tokenizer_file: str) -> Column:
    @F.arrow_udf("bigint")
    def totals(lists: pa.Array) -> pa.Array:
        counter = load_counter(tokenizer_file)
        return pa.array([counter.total([ChunkMap(m["head"], m["count"], m["tail"]) for m in x.as_py()])
                         for x in lists], pa.int64())

    return totals(chunks)


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                 chunk_chars: int = 100_000) -> DataFrame:
    """Tokens of every whole text: the key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null text counts as empty and has no tokens. Special strings inside a text count as the
    tokenizer's own default has them. Rows that repeat both key and text give one row; rows that
    share only the key (null included) give one each. Other columns play no part.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.length("_text") - 1, F.lit(0)) / chunk_chars).cast("int"))
    chunks = (docs.select(F.col(key).alias("_key"), whole.alias("_text"))
              .select("_key", F.xxhash64("_text").alias("_hash"), F.octet_length("_text").alias("_bytes"), "_text",
                      F.explode(numbers).alias("_n"))
              .select("_key", "_hash", "_bytes", "_n",
                      F.expr(f"substring(_text, _n * {chunk_chars} + 1, {chunk_chars})").alias("_chunk")))
    return (chunks.withColumn("_map", _chunk_maps(F.col("_chunk"), tokenizer_file))
            .groupBy("_key", "_hash", "_bytes")
            .agg(F.transform(F.sort_array(F.collect_set(F.struct("_n", "_map"))), lambda x: x["_map"]).alias("_maps"))
            .select(F.col("_key").alias(key), F.col("_bytes").cast("long").alias("n_bytes"),
                    _totals(F.col("_maps"), tokenizer_file).alias("n_tokens")))
