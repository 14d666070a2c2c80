"""Repeated bytes against a comparison of all runs, on small made-up texts with odd rows among them."""

import random

import numpy as np
import pytest

from fareway.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes

RANDOM = random.Random(5)


def noise(n: int) -> str:
    return "".join(RANDOM.choices("abcdé \n", k=n))


def brute_force(texts: list[str | None], length: int) -> list[tuple]:
    seen, results = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - length + 1):
            if raw[at:at + length] in seen:
                gone[at:at + length] = True
            seen.add(raw[at:at + length])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
        results.append((len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return results


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage, base = noise(260), noise(700)
    edited = [base[:at] + "#" + base[at + 1:] for at in range(20, 680, 30)]
    return [None, "", "short", passage, noise(80) + passage[50:] + noise(40), noise(30) + passage[:140] + passage + passage,
            base, base, *edited, "x" * 350, noise(99), passage[:100], passage[:99], noise(20_000),
            *(noise(40) + passage[100:220] + noise(40) for _ in range(12))]


@pytest.mark.parametrize("most_rivals", [1000, 3])
def test_bytes_are_cut_as_run_by_run(spark, texts, most_rivals):
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, doc string, place int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_repeated_bytes(docs.repartition(5), most_rivals=most_rivals).collect()}
    assert found == dict(enumerate(brute_force(texts, 100)))


def test_rows_without_a_key_come_last_and_repeated_rows_count_once(spark):
    text, other = noise(150), noise(150)
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (None, other), (None, other)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_bytes(docs).collect())
    assert found == [(0, 0), (0, 0), (0, len(text.encode())), (3, 0), (3, 0)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_suffixes_are_sorted_by_their_first_bytes():
    text = np.array([RANDOM.choice(b"ab") for _ in range(400)], np.uint8)
    starts = np.arange(380)
    order, source = sort_suffixes(text, starts, 11)
    keys = [bytes(text[s:s + 11]) for s in starts]
    assert order.tolist() == sorted(starts.tolist(), key=lambda s: keys[s])
    assert all(keys.index(keys[s]) == first for s, first in zip(order, source))
