"""Repair conversations at the least cost, so that user and assistant take turns.

The cheapest edits come from a dynamic programme that runs from the last turn to the first and keeps, for every
role that may stand before a turn, the cost of repairing the rest. Conversations are cut into blocks of about the
square root of the number of turns. These costs are stored only at the ends of blocks; a second pass works them
out again within a block while it walks forward and picks the edits. So neither pass holds a whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored

#: What stands before a turn: nothing, a system, a user or an assistant turn. An inserted turn has the next role.
STATES, NEXT, NEXT_ROLE = range(4), (2, 2, 3, 2), ("user", "user", "assistant", "user")
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
RENAME, INSERT, DELETE, NEVER = 2, 2, 3, 1 << 50
BLOCK = ("conversation {0}, codes binary, costs array<array<long>>, roles array<string>, texts array<string>")


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """What may become of a turn: letter, cost, and the state after it. A code is four times the initial plus the fault."""
    initial, fault = "sua-"[code // 4], code % 4
    moves = [("D", DELETE, state)]
    if fault in (FINE, TRUNCATED):
        if (initial, state) in KEPT:
            moves.append(("K", fault, KEPT[initial, state]))
        moves.append(("R", RENAME + fault, NEXT[state]))
    return moves


MOVES = [[_moves(code, state) for state in STATES] for code in range(16)]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


END = tuple(_with_inserts([0, NEVER, NEVER, 0]))


def costs_before(codes: bytes, after: tuple[int, ...]) -> list[list[int]]:
    """For every turn of a block, and its end, the costs of repairing all that follows."""
    costs = [list(after)]
    for code in reversed(codes):
        costs.append(_with_inserts([min(cost + costs[-1][to] for _, cost, to in moves) for moves in MOVES[code]]))
    return costs[::-1]


@lru_cache(maxsize=50_000)
def _transfer(codes: bytes) -> list[list[int]]:
    """The least cost of getting through a block from each state to each state."""
    ways = [costs_before(codes, tuple(0 if s == end else NEVER for s in STATES))[0] for end in STATES]
    return [[min(ways[end][start], NEVER) for end in STATES] for start in STATES]


@lru_cache(maxsize=50_000)
def cheapest_edits(codes: bytes, after: tuple[int, ...], state: int, is_last: bool) -> tuple[str, int]:
    """The cheapest edits of a block, of equal ones the ASCII-least, and the state that they lead to."""
    costs, edits, at = costs_before(codes, after), [], 0
    while at < len(codes) or (is_last and costs[at][state] > 0):
        steps = [("I", INSERT, NEXT[state], at)]
        if at < len(codes):
            steps += [(*move, at + 1) for move in MOVES[codes[at]][state]]
        letter, _, state, at = min(s for s in steps if s[1] + costs[s[3]][s[2]] == costs[at][state])
        edits.append(letter)
    return "".join(edits), state


def _blocks(turns: DataFrame, rows: int, most_bytes: int = 16_000_000) -> DataFrame:
    """Sort all turns and cut them into blocks; a block lies in one conversation and ``place`` orders them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, codes, roles, texts, size = None, bytearray(), [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([name], kind), pa.array([bytes(codes)], pa.binary()), pa.array([_transfer(bytes(codes))], pa.list_(pa.list_(pa.int64()))),
                 pa.array([roles], pa.list_(pa.string())), pa.array([texts], pa.list_(pa.string()))],
                ["conversation", "codes", "costs", "roles", "texts"])

        for batch in batches:
            kind = batch.schema.field("conversation").type
            for conversation, role, text, code, copies in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text", "code", "copies"))):
                for copy in range(copies):
                    if codes and (conversation != name or len(codes) >= rows or size > most_bytes):
                        yield block()
                        codes, roles, texts, size = bytearray(), [], [], 0
                    name = conversation
                    codes.append(code if copy == 0 or code % 4 == BLANK else code // 4 * 4 + DUPLICATE)
                    roles.append(role)
                    texts.append(text if codes[-1] % 4 < DUPLICATE else None)  # the others are deleted in any case
                    size += len(texts[-1] or "")
        if codes:
            yield block()

    order = ["conversation", "turn", "role", "text"]
    cut_up = turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, BLOCK.format(turns.schema["conversation"].dataType.simpleString()))
    return cut_up.withColumn("place", F.monotonically_increasing_id())


def _costs_after(blocks: Column) -> Column:
    """For each block of a conversation, in order, the stored costs at its end; null after the last."""
    @F.arrow_udf("array<struct<place: bigint, after: array<bigint>>>")
    def chain(lists: pa.Array) -> pa.Array:
        found = []
        for blocks in lists.to_pylist():
            after, ends = END, []
            for block in reversed(blocks):
                ends.append({"place": block["place"], "after": list(after) if ends else None})
                after = tuple(min(c + after[end] for end, c in enumerate(costs)) for costs in block["costs"])
            found.append(ends)
        return pa.array(found, pa.list_(pa.struct([("place", pa.int64()), ("after", pa.list_(pa.int64()))])))

    return chain(blocks)


def _walk(codes: Column, after: Column) -> Column:
    """The edits of a block and the state after it, for each state before it."""
    @F.arrow_udf("array<struct<edits: string, state: int>>")
    def walk(blocks: pa.Array, ends: pa.Array) -> pa.Array:
        found = [[dict(zip(("edits", "state"), cheapest_edits(codes, tuple(after or END), state, after is None))) for state in STATES]
                 for codes, after in zip(blocks.to_pylist(), ends.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32())])))

    return walk(codes, after)


def _chosen(walks: Column) -> Column:
    """For each block of a conversation, in order, the edits that fit the blocks before it."""
    @F.arrow_udf("array<struct<place: bigint, edits: string, state: int, before: string>>")
    def choose(lists: pa.Array) -> pa.Array:
        found = []
        for blocks in lists.to_pylist():
            state, before, chosen = 0, None, []
            for block in blocks:
                way = block["walks"][state]
                chosen.append({"place": block["place"], "edits": way["edits"], "state": state, "before": before})
                state, before = way["state"], "sua-"[block["last"] // 4]
            found.append(chosen)
        return pa.array(found, pa.list_(pa.struct([("place", pa.int64()), ("edits", pa.string()), ("state", pa.int32()), ("before", pa.string())])))

    return choose(walks)


def _applied(*columns: str) -> Column:
    """The turns of a block after its edits, its faults, and what the edits cost."""
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, blank: bigint, duplicate: bigint, truncated: bigint, "
                 "illegal: bigint, cost: bigint>")
    def apply(*arrays: pa.Array) -> pa.Array:
        found = []
        for codes, roles, texts, edits, state, before in zip(*(a.to_pylist() for a in arrays)):
            initials, turns, cost, at = (before or "") + "".join("sua-"[c // 4] for c in codes), [], 0, 0
            for letter in edits:
                if letter == "I":
                    turns.append({"role": NEXT_ROLE[state], "text": ""})
                    cost, state = cost + INSERT, NEXT[state]
                    continue
                _, price, to = next(m for m in MOVES[codes[at]][state] if m[0] == letter)
                if letter != "D":
                    turns.append({"role": roles[at] if letter == "K" else NEXT_ROLE[state], "text": texts[at]})
                cost, state, at = cost + price, to, at + 1
            faults = [c % 4 for c in codes]
            found.append({"turns": turns, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                          "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost})
        counts = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
        return pa.array(found, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), *counts]))

    return apply(*columns)


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", rows_per_block: int | None = None) -> DataFrame:
    """Repair every conversation to an optional system turn and pairs of user and assistant turns, or to nothing.

    Turns that are blank, or repeat an earlier role and text, are deleted (cost 3); others may be kept (0, or 1 if the text
    doesn't end in ``.!?``), given the role that fits (2 more) or deleted. Empty turns may be inserted (2).

    Returns ``conversation``, ``part``, ``edits`` (their initials in order, of equally cheap ones the ASCII-least), ``turns``
    (role and text after repair), the faults found (``blank``, ``duplicate``, ``truncated``, ``illegal`` neighbours)
    and ``cost``. A conversation longer than ``rows_per_block``, by default the square root of all rows but 1,000 at
    least, has several parts, in order of ``part``.

    Turns without a number come first, equal numbers in order of role and text. Null roles and texts are one
    space. Rows without a conversation id form one conversation. Other columns play no part.
    """
    rows = rows_per_block or max(isqrt(messages.count()), 1000)
    turns = (messages.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                             F.coalesce(text, F.lit(" ")).alias("text"))
             .groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies")))
    said = [F.col("conversation").alias("c"), F.col("role").alias("r"), F.sha2("text", 256).alias("t")]
    first = stored(turns.groupBy(*said).agg(F.min(F.struct("turn")).alias("first")))
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.sha2("text", 256) == F.col("t"))
    closing = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(closing == "", BLANK).when(~F.col("turn").eqNullSafe(F.col("first.turn")), DUPLICATE)
             .when(~closing.isin(*".!?"), TRUNCATED).otherwise(FINE))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    code = F.when(initial == 0, 3).otherwise(initial - 1) * 4 + fault
    blocks = stored(_blocks(turns.join(first, same).select("conversation", "turn", "role", "text", "copies", code.cast("int").alias("code")), rows))

    ends = (blocks.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("place", "costs"))).alias("blocks"))
            .select(F.inline(_costs_after(F.col("blocks")))))
    walks = (blocks.select("conversation", "place", "codes").join(ends, "place")
             .select("conversation", F.struct("place", _walk(F.col("codes"), F.col("after")).alias("walks"),
                                              F.conv(F.hex(F.substring("codes", -1, 1)), 16, 10).cast("int").alias("last")).alias("walk")))
    chosen = (walks.groupBy("conversation").agg(F.sort_array(F.collect_list("walk")).alias("walks"))
              .select(F.inline(_chosen(F.col("walks")))))
    return (blocks.join(chosen, "place")
            .select("conversation", F.col("place").alias("part"), "edits", _applied("codes", "roles", "texts", "edits", "state", "before").alias("done"))
            .select("conversation", "part", "edits", "done.*"))


def summarize_repairs(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each of ``conversations`` (conv_id): faults, edits and a hash of what the repair leaves.

    ``gaps`` counts turn numbers missing between the first and the last. Conversations without messages have no
    faults and no text.
    """
    turns = (messages.groupBy(F.col("conv_id").alias("conversation"))
             .agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    repaired = (repair_conversations(messages).groupBy("conversation")
                .agg(*(F.sum(c).alias(c) for c in counts), F.sort_array(F.collect_list(F.struct("part", "edits", lines.alias("lines")))).alias("parts")))
    ids = conversations.select("conv_id").distinct()
    found = (ids.join(turns, ids["conv_id"].eqNullSafe(turns["conversation"]), "left").drop("conversation")
             .join(repaired, F.col("conv_id").eqNullSafe(repaired["conversation"]), "left"))
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)),
                        F.coalesce(F.array_join("parts.edits", ""), F.lit("")).alias("audit"),
                        F.sha2(F.coalesce(F.array_join(F.flatten("parts.lines"), "\n"), F.lit("")), 256).alias("repaired_sha256"))
