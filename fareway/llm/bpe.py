"""Byte-pair encoding read from left to right.

Merging pairs by rank looks at a whole word at once. The same result can be found in
one pass, because the encoding of every prefix ends in exactly one piece: the one that
follows the encoding of what precedes it without being merged any further. A pass keeps
only the boundaries at which a longer piece may still start, so its memory is bounded by
the longest piece and not by the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

Edge = tuple[tuple[str, float], ...]


class Lexicon:
    """The pieces of a vocabulary and the order in which pairs of them merge.

    ``rank(left, right)`` is the priority of a merge (lowest first), or None if the two
    don't merge. ``end`` is the suffix that marks the last symbol of a word, if any.
    """

    MOST_PAIRS = 1_000_000

    def __init__(self, pieces: Sequence[str], rank: Callable[[str, str], float | None], end: str = "") -> None:
        self.rank, self.end = rank, end
        self.pieces = frozenset(pieces)
        cores = [p.removesuffix(end) if end else p for p in pieces]
        self.openings = frozenset(core[:n] for core in cores for n in range(1, len(core) + 1))
        self._edges: dict[str, tuple[Edge, Edge] | None] = {}
        self._pairs: dict[tuple[str | None, str], bool] = {}

    def symbols(self, text: str) -> list[str]:
        if self.end and text.endswith(self.end):
            core = text.removesuffix(self.end)
            return [*core[:-1], core[-1:] + self.end]
        return list(text)

    def edges(self, piece: str) -> tuple[Edge, Edge] | None:
        """The symbols that stand at the left and at the right end of ``piece`` while it is merged.

        Each comes with the priority of the merge that ends it (infinite for the whole piece). None
        if merging doesn't make this piece of its symbols.
        """
        if piece not in self._edges:
            symbols = self.symbols(piece)
            left, right = [symbols[0]], [symbols[-1]]
            left_ends, right_ends = [], []
            while len(symbols) > 1:
                ranks = [(r, i) for i in range(len(symbols) - 1)
                         if (r := self.rank(symbols[i], symbols[i + 1])) is not None]
                if not ranks:
                    break
                best, at = min(ranks)  # the leftmost of equals
                symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
                if symbols[0] != left[-1]:
                    left.append(symbols[0])
                    left_ends.append(best)
                if symbols[-1] != right[-1]:
                    right.append(symbols[-1])
                    right_ends.append(best)
            self._edges[piece] = None if len(symbols) > 1 else (
                tuple(zip(left, [*left_ends, math.inf])), tuple(zip(right, [*right_ends, math.inf])))
        return self._edges[piece]

    def follows(self, last: str | None, piece: str) -> bool:
        """Whether ``piece`` stays whole, and apart from ``last``, when both are encoded together.

        They join if symbols at the seam merge before either is merged into its own piece. Of equal
        merges the leftmost is first.
        """
        pair = last, piece
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= self.MOST_PAIRS:
                self._pairs.clear()
            known = self._pairs[pair] = self._stays_whole(last, piece)
        return known

    def _stays_whole(self, last: str | None, piece: str) -> bool:
        if piece not in self.pieces and len(self.symbols(piece)) > 1 or self.edges(piece) is None:
            return False
        if last is None:
            return True
        for a, a_ends in self.edges(last)[1]:
            for b, b_ends in self.edges(piece)[0]:
                joined = self.rank(a, b)
                if joined is not None and joined < a_ends and joined <= b_ends:
                    return False
        return True
