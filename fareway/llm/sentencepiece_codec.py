"""SentencePiece encoding and decoding of whole texts with bounded memory.

Encoding is a Viterbi pass over the text: at each character it keeps the best way to end a
piece there, within a window no longer than the longest piece. As soon as all surviving
backpointer paths run through one boundary, the ids before it are final and leave the window.
For a unigram vocabulary the best way is the one with the highest sum of scores. For a byte-pair
vocabulary exactly one path reaches each boundary (see ``bpe``), so the ids are those that merging
by score gives; in a stretch that fits into the window, only boundaries on the way of the longest pieces are visited.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fareway.llm.bpe import Lexicon

SPACE = "▁"  # stands for a space in pieces
MOST_BYTES_OUT = 2_000_000  # of ids that wait in a Python worker, besides those of one text


class ShortStretches:
    """Finds the way through a stretch of text that fits into the window, for a byte-pair vocabulary.

    Just one path reaches each boundary. The search goes on with the longest piece that may follow and turns back
    where there is none, so it visits few boundaries, and none of them twice.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self.follows = lexicon.follows
        #: By character, what may come next; under "" the pieces that end on the way here, longest first.
        self.openings: dict = {"": ()}
        for piece in sorted(lexicon.pieces):
            at = self.openings
            for character in piece:
                if character not in at:
                    at[character] = {"": at[""] or (character,)}
                at = at[character]
            if len(piece) > 1:
                at[""] = piece, *at[""]

    def pieces(self, text: str) -> list[str]:
        follows, size = self.follows, len(text)
        path: list[str] = []
        start, last, dead_ends = 0, None, set()
        while start < size:
            at = self.openings
            for character in text[start:]:
                further = at.get(character)
                if further is None:
                    break
                at = further
            for piece in at[""] or text[start]:
                if start + len(piece) not in dead_ends and follows(last, piece):
                    path.append(piece)
                    start += len(piece)
                    break
            else:
                dead_ends.add(start)
                start -= len(path.pop())
            last = path[-1] if path else None
        return path


class PieceCodec(dict):
    """Encodes and decodes with one unigram or byte-pair vocabulary; maps stretches of text met before to ids.

    Ids are kept as the bytes of 32-bit numbers, which take little memory and are joined fast. Most stretches never
    come again, so one is kept from the second time on. When half of the room is full, stretches that aren't used
    until it is full again are forgotten.
    """

    MOST_STRETCHES = 240_000
    PLACES = 1 << 21  # for marks of stretches met once, by hash
    LONGEST_KEPT = 60
    UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece

    def __init__(self, model_file: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.met_once = bytearray(self.PLACES)
        model = self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = ModelProto.FromString(model.serialized_model_proto())
        kind = proto.trainer_spec.model_type
        if kind not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"{model_file} is neither a unigram nor a byte-pair model")
        self.unigram = kind == TrainerSpec.UNIGRAM
        size = range(model.vocab_size())
        self.id_of = {model.id_to_piece(i): i for i in size
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                              or self.unigram and model.is_unused(i))}
        byte_ids = [i for i in size if model.is_byte(i)]
        self.byte_id = {int(model.id_to_piece(i)[3:-1], 16): i for i in byte_ids}
        self.bytes_of = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
                         for i in size]
        for byte, i in self.byte_id.items():
            self.bytes_of[i] = bytes([byte])
        score = {piece: -model.get_score(i) for piece, i in self.id_of.items()}
        self.lexicon = Lexicon(list(score), lambda a, b: score.get(a + b))
        self.window = 4 * max(map(len, score))
        self.packed_id = {piece: pack([i]) for piece, i in self.id_of.items()}
        self.weight = {piece: -s for piece, s in score.items()}
        normal = [p.score for p in proto.pieces if p.type == p.NORMAL]
        self.unknown_weight = min(normal) - self.UNKNOWN_PENALTY
        for p in proto.pieces:
            if p.type == p.USER_DEFINED:  # scores so well that it is always chosen
                self.weight[p.piece] = len(p.piece.encode()) * max(0.0, *normal) - 0.1
        # No piece goes on over a line end or from a word into the next space, in usual vocabularies:
        # all paths meet there, so a stretch always gets the same ids. Sums of scores are rounded, which can
        # decide between near equals, so a unigram text is one stretch.
        met = not self.unigram and not any("\n" in p or SPACE in p.lstrip(SPACE) for p in score)
        self.stretches = re.compile(rf"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if met else r"(?s).+")

    def _extend_best(self, text: str, start: int, back: dict[int, str | None], sums: dict[int, float]) -> None:
        """Take every piece that begins at ``start`` where it makes the best path to its end so far."""
        before, single = sums.pop(start), text[start]
        end, piece = start + 1, single
        while True:
            weight = self.weight.get(piece, self.unknown_weight if piece == single else None)
            if weight is not None:
                total = array("f", [before + weight])[0]  # single precision, as in the library, which decides ties
                if end not in back or total > sums[end]:
                    back[end], sums[end] = piece, total
            end += 1
            piece = text[start:end]
            if end > len(text) or piece not in self.lexicon.openings:
                break

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text, given out as soon as no later character can change them."""
        known, openings, follows = self.lexicon.pieces, self.lexicon.openings, self.lexicon.follows
        final, size = 0, len(text)
        back: dict[int, str | None] = {0: None}  # the piece that ends at each boundary of the window
        sums = {0: 0.0}  # the score of the best path to each boundary that is still ahead
        for start in range(size):
            last, end, piece = back[start], start + 1, text[start]
            if self.unigram:
                self._extend_best(text, start, back, sums)
            while not self.unigram:
                if end not in back and (piece in known or end == start + 1) and follows(last, piece):
                    back[end] = piece
                end += 1
                piece = text[start:end]
                if end > size or piece not in openings:
                    break
            if start - final >= self.window or start + 1 == size:
                # Follow the surviving paths back to the boundary that all of them share.
                paths = {size} if start + 1 == size else {end for end in back if end > start}
                while len(paths) > 1:
                    furthest = max(paths)
                    paths.remove(furthest)
                    paths.add(furthest - len(back[furthest]))
                shared = at = paths.pop()
                settled = []
                while at > final:
                    settled.append(back[at])
                    at -= len(back[at])
                yield from reversed(settled)
                if shared > final:
                    final, back = shared, {end: piece for end, piece in back.items() if end >= shared}

    @cached_property
    def short_stretches(self) -> ShortStretches:
        return ShortStretches(self.lexicon)

    def ids_of_piece(self, piece: str) -> bytes:
        """Its id, or for an unknown character those of its bytes, if the vocabulary has them."""
        known = self.packed_id.get(piece)
        if known is not None:
            return known
        return pack([self.byte_id[b] for b in piece.encode()] if self.byte_id else [self.model.unk_id()])

    def __missing__(self, stretch: str) -> bytes:
        ids = self.older.get(stretch)
        if ids is None:
            short = not self.unigram and len(stretch) <= min(self.window, self.LONGEST_KEPT)
            pieces = self.short_stretches.pieces(stretch) if short else self.pieces(stretch)
            ids = b"".join(map(self.ids_of_piece, pieces))
            if len(stretch) > self.LONGEST_KEPT:
                return ids
            place = hash(stretch) % self.PLACES
            if not self.met_once[place]:
                self.met_once[place] = 1
                return ids
        if len(self) >= self.MOST_STRETCHES // 2:
            self.older = dict(self)
            self.clear()
            self.met_once = bytearray(self.PLACES)
        self[stretch] = ids
        return ids

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text as the bytes of 32-bit numbers."""
        packed = b"".join(map(self.__getitem__, self.stretches.findall(self.model.normalize(text))))
        if self.unigram and not self.byte_id:  # a run of unknown characters is one id
            ids = np.frombuffer(packed, np.int32)
            unknown = ids == self.model.unk_id()
            unknown[1:] &= unknown[:-1].copy()
            unknown[:1] = False
            packed = ids[~unknown].tobytes()
        return packed

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def pack(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


@lru_cache(maxsize=2)
def load_codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def list_array(values: np.ndarray, ends: np.ndarray, null: pa.Array) -> pa.Array:
    """Lists that lie one after another in ``values``; ``ends`` begins with 0."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=null)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Piece ids (array<int>) of a text column; null stays null and an empty text has no ids.

    Ids leave the Python worker a few MB at a time, however many texts come in at once.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(model_file)
        for texts in batches:
            first, ids, ends = 0, bytearray(), array("q", [0])
            for n, text in enumerate(texts, 1):
                ids += codec.encode_packed(text.as_py() or "")
                ends.append(len(ids) // 4)
                if len(ids) >= MOST_BYTES_OUT or n == len(texts):
                    yield list_array(np.frombuffer(ids, np.int32), np.array(ends, np.int64), texts[first:n].is_null())
                    first, ids, ends = n, bytearray(), array("q", [0])

    # Spark works out a bare function of this kind again for each other one that reads its result.
    return F.when(text.isNotNull(), encode(text))


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of a column of piece ids; null stays null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec, values, ends = load_codec(model_file), lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
        known = lists.is_valid().to_pylist()
        return pa.array((codec.decode(values[start:end].tolist()) if valid else None
                         for valid, start, end in zip(known, ends, ends[1:])), pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` to every row.

    A null text has null ids and 0 pieces. Columns of these names are replaced; all others stay.
    """
    return (docs.withColumn("piece_ids", encode_pieces(F.col(text), model_file))
            .withColumn("n_pieces", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long")))
