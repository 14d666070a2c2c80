"""Collocations against a count of all phrases, on small made-up texts with odd rows among them."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fareway.llm.collocations import find_collocations

RANDOM = random.Random(11)


def brute_force(rows: list[tuple], keep: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for language, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[language or "und"].update(tuple(words[a:a + k]) for k in (1, 2, 3) for a in range(len(words) - k + 1))
    results = []
    for language, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {p[i:i + 2] for p, a in candidates.items() if len(p) == 3 for i in (0, 1) if 100 * a >= 50 * f[p[i:i + 2]]}
        scored = []
        for phrase, a in candidates.items():
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in inside:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        results += [(language, rank, phrase.decode(), -a, l, r, n, -score)
                    for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(results)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    vocabulary = ["the", "The", "of", "é", "好", "new", "york", "city", "|", "x\x1f", "a'b", *(f"w{i}" for i in range(12))]
    weights = [30, 5, 20, *[4] * (len(vocabulary) - 3)]
    ends = [" ", " ", " ", "  ", "\t", " ", ". ", ",", "\n", "? ", " "]

    def text(n: int) -> str:
        words = RANDOM.choices(vocabulary, weights, k=n)
        return "".join(("new york city" if RANDOM.random() < 0.03 else w) + RANDOM.choice(ends) for w in words)

    return [*((RANDOM.choice(["en", "de", None]), text(RANDOM.randint(0, 200))) for _ in range(150)),
            ("en", None), ("en", ""), ("fr", " .\n"), ("en", text(4000)), *[("en", text(40))] * 12, ("es", "only a few words")]


@pytest.mark.parametrize("keep, budget", [(2000, 2_000_000), (15, 400)])
def test_phrases_are_counted_and_ranked_as_one_by_one(spark, rows, keep, budget):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, n int").repartition(4)
    found = find_collocations(docs, keep=keep, suffixes_per_group=budget)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, keep)


def test_no_rows_have_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
