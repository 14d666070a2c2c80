"""Format conversations as training sequences that hold shared turns once.

Conversations that begin alike form a prefix tree. A sequence lists the tree's turns depth-first, each
with its tokens once. Position ids count along a conversation, not along the sequence, and every turn
carries the intervals of its ancestors: all that its tokens may attend to besides their own past.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A turn reads <|role|>text<|end|>. In roles and texts a backslash guards each "|" after "<" and each backslash,
#: and a "<" at the end of a role.
END = "<|end|>"
TURN = re.compile(r"<\|((?:[^<|\\]|\\.|<(?!\|)|(?<!<)\|(?!>))*)\|>(.*?)<\|end\|>", re.S)

SPAN = "struct<start: int, end: int>"
SEQUENCE = (f"tokens array<int>, position_ids array<int>, loss_mask array<boolean>, "
            f"turns array<struct<start: int, end: int, parent: int, ancestors: array<{SPAN}>>>, "
            f"conversations array<struct<conversation: string, last_turn: int>>")


def escape(text: str) -> str:
    return re.sub(r"\\|(?<=<)\||\|(?=>)", lambda m: "\\" + m[0], text)


def role_mark(role: str) -> str:
    return "<|" + re.sub(r"<\Z", r"\\<", escape(role)) + "|>"


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings inside texts are ordinary text
    return tokenizer


class Sequence:
    """One training sequence while it is built."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[bool] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # the turns of the latest conversation

    def add(self, name: str, turns: list[tuple[str, str]], tokenizer: Tokenizer, trained_role: str) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parent = self.path[-1][1] if self.path else -1
            above = self.turns[parent] if self.path else None
            ancestors = [*above["ancestors"], {"start": above["start"], "end": above["end"]}] if above else []
            if len(ancestors) > 1 and ancestors[-2]["end"] == ancestors[-1]["start"]:
                ancestors[-2:] = [{"start": ancestors[-2]["start"], "end": ancestors[-1]["end"]}]
            start, position = len(self.tokens), self.positions[above["end"] - 1] + 1 if above else 0
            parts = [role_mark(role), escape(text), END]
            for part in parts:
                ids = tokenizer.encode(part, add_special_tokens=False).ids
                self.tokens += ids
                self.loss += [role == trained_role and part is parts[1]] * len(ids)
            self.positions += range(position, position + len(self.tokens) - start)
            self.turns.append({"start": start, "end": len(self.tokens), "parent": parent, "ancestors": ancestors})
            self.path.append(((role, text), len(self.turns) - 1))
        self.conversations.append({"conversation": name, "last_turn": self.path[-1][1] if self.path else -1})

    def row(self) -> dict:
        return {"tokens": self.tokens, "position_ids": self.positions, "loss_mask": self.loss, "turns": self.turns,
                "conversations": self.conversations}


def format_conversations(messages: DataFrame, tokenizer_file: str, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", trained_role: str = "assistant",
                         most_tokens: int = 16_384) -> DataFrame:
    """Pack all conversations into sequences of token ids with position ids, loss mask and attention intervals.

    Sorted by their turns, conversations that begin alike are neighbours. A sequence is closed when it has
    ``most_tokens`` tokens or more; turns shared with the next one are repeated there, so a beginning common to
    any number of conversations never gathers in one task. Only texts of ``trained_role`` are in the loss mask.

    Turns without a number come first, equal numbers in order of role and text. Null roles and texts are
    empty. Rows without a conversation id form one conversation. Other columns play no part.
    """
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = (messages.groupBy(F.col(conversation).cast("string").alias("conversation"))
             .agg(F.sort_array(F.collect_list(message)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
             .repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation"))
    schema = messages.sparkSession.createDataFrame([], SEQUENCE).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        tokenizer, sequence, to = _tokenizer(tokenizer_file), Sequence(), to_arrow_schema(schema)
        for batch in batches:
            for name, turns in zip(batch.column("conversation"), batch.column("turns")):
                sequence.add(name.as_py(), [(t["role"], t["text"]) for t in turns.as_py()], tokenizer, trained_role)
                if len(sequence.tokens) >= most_tokens:
                    yield pa.RecordBatch.from_pylist([sequence.row()], to)
                    sequence = Sequence()
        if sequence.conversations:
            yield pa.RecordBatch.from_pylist([sequence.row()], to)

    return whole.select("conversation", "turns").mapInArrow(pack, schema)


def read_conversations(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read conversations back from their sequences.

    Returns ``conversation``, ``turns`` (role and text of each), ``formatted`` (its text with marks) and
    ``trained`` (all text under the loss mask, unescaped).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for row in batch.to_pylist():
                names, turns, formatted, trained = [], [], [], []
                parts = []
                for turn in row["turns"]:
                    span = range(turn["start"], turn["end"])
                    marked = [i for i in span if row["loss_mask"][i]]
                    parts.append((tokenizer.decode([row["tokens"][i] for i in span], skip_special_tokens=False),
                                  tokenizer.decode([row["tokens"][i] for i in marked], skip_special_tokens=False)))
                for conversation in row["conversations"]:
                    at, path = conversation["last_turn"], []
                    while at >= 0:
                        path.append(parts[at])
                        at = row["turns"][at]["parent"]
                    text = "".join(part for part, _ in reversed(path))
                    names.append(conversation["conversation"])
                    formatted.append(text)
                    turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                    trained.append("".join(unescape(loss) for _, loss in reversed(path)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                     pa.array(formatted, pa.string()), pa.array(trained, pa.string())],
                    ["conversation", "turns", "formatted", "trained"])

    return sequences.mapInArrow(read, "conversation string, turns array<struct<role: string, text: string>>, "
                                      "formatted string, trained string")
