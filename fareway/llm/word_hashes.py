"""64-bit hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

import numpy as np

BASE = 0xB5297A4D3F84D5B5  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)  # the same on every machine
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


class RunHashes:
    """Hashes of any runs of a sequence of numbers."""

    powers, inverses = _powers(BASE, 1), _powers(INVERSE, 1)

    def __init__(self, items: np.ndarray) -> None:
        if len(items) >= len(RunHashes.powers):
            RunHashes.powers, RunHashes.inverses = (_powers(b, 2 * len(items)) for b in (BASE, INVERSE))
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * self.powers[:len(items)], out=self.sums[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the items from each start up to (without) each end."""
        value = (self.sums[end] - self.sums[start]) * self.inverses[start]
        value ^= (end - start).astype(np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> np.uint64(shift)) * np.uint64(factor)
        return value ^ value >> np.uint64(31)


def word_places(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it; only ASCII white space ends a word."""
    inside = np.zeros(len(text or b"") + 2, bool)
    inside[1:-1] = ~IS_SPACE[np.frombuffer(text or b"", np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_words(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    starts, ends = word_places(text)
    return RunHashes(BYTES[np.frombuffer(text or b"", np.uint8)]).run(starts, ends)
