"""Repaired conversations against a search of all edits, on small made-up turns with odd rows among them."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from fareway.llm.conversation_repair import repair_conversations, summarize_repairs

RANDOM = random.Random(3)
SCHEMA = "conv_id long, turn long, role string, text string, codes string, place int"


def search(rows: list[tuple]) -> dict:
    """All faults of one conversation and its cheapest edits, by trying every edit of every turn."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at: int, out: str, inserts: int) -> tuple:
        """Least (cost, edits, output) from a turn on; ``out`` is what the roles so far come down to."""
        ways = [(0, "", ())] if at == len(rows) and out in ("", "a") else []

        def step(cost: int, letter: str, line: tuple, initial: str, after: int, inserts: int) -> None:
            fits = {"": "su", "s": "u", "u": "a", "a": "u"}[out]
            if initial in fits and initial:
                rest = best(after, initial, inserts)
                if rest:
                    ways.append((cost + rest[0], letter + rest[1], (line, *rest[2])))

        if inserts < 3:
            for role in ("user", "assistant"):
                step(2, "I", (role, ""), role[0], at, inserts + 1)
        if at < len(rows):
            rest = best(at + 1, out, 0)
            if rest:
                ways.append((3 + rest[0], "D" + rest[1], rest[2]))
            if faults[at] in ("", "truncated"):
                _, role, text = rows[at]
                extra = int(faults[at] == "truncated")
                step(extra, "K", (role, text), role[:1], at + 1, 0)
                for other in ("user", "assistant"):
                    step(2 + extra, "R", (other, text), other[0], at + 1, 0)
        return min(ways, default=())

    cost, audit, turns = best(0, "", 0)
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost, "audit": audit,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()}


@pytest.fixture(scope="module")
def conversations() -> dict:
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool", ""], ["Yes.", "No!", "why", "", None, " \n", "é? ", "a.\x1f", "B.", "C."]
    made = {i: [(RANDOM.choice([None, *range(9)]), RANDOM.choice(roles), RANDOM.choice(texts)) for _ in range(RANDOM.randint(1, 9))] for i in range(150)}
    plain = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(40)]
    return made | {500: plain, 501: plain[1:], 502: plain[:7] + plain[8:20] + plain[22:], 503: [(1, "user", "Same.")] * 12, None: plain[:5]}


@pytest.fixture(scope="module")
def messages(spark, conversations):
    return spark.createDataFrame([(c, *m, "x", 1) for c, rows in conversations.items() for m in rows], SCHEMA).repartition(3)


def test_repairs_are_the_cheapest_of_all(spark, messages, conversations):
    ids = spark.createDataFrame([(c,) for c in [*conversations, 900]], "conv_id long")
    found = {r.conv_id: {k: v for k, v in r.asDict().items() if k != "conv_id"} for r in summarize_repairs(messages, ids).collect()}
    assert found.pop(900) == search([])
    assert found == {c: search(rows) for c, rows in conversations.items()}


def test_conversations_in_many_blocks_get_the_same_repair(messages, conversations):
    parts = repair_conversations(messages, rows_per_block=3)
    whole = (parts.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("part", "edits"))).alias("parts"), F.sum("cost").alias("cost"),
                                               F.sum("illegal").alias("illegal")))
    found = {r.conversation: ("".join(p.edits for p in r.parts), r.cost, r.illegal) for r in whole.collect()}
    assert found == {c: tuple(search(rows)[k] for k in ("audit", "cost", "illegal")) for c, rows in conversations.items()}
    assert parts.count() > 2 * len(conversations)


def test_no_messages_need_no_repair(messages):
    assert repair_conversations(messages.limit(0)).count() == 0
