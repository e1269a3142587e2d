"""Exact nearest neighbours among integer vectors, by a geometric near-neighbour access tree."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Split points of a node.
SPLITS = 8

#: Relative margin by which computed distances may be off; far more than square roots are.
MARGIN = 1e-9


class Node(NamedTuple):
    """``members`` are compared with every query that gets here.

    Below an inner node, child j holds the entries nearest to member j; all of them, and member j
    itself, lie between ``low[i, j]`` and ``high[i, j]`` from member i.
    """

    members: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    children: list[Node | None] = []


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    total = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T, strict=True):
        gap = x[:, None] - y
        total += gap * gap
    return total


class NeighbourTree:
    """Finds the nearest of ``entries`` (rows of integers), of equally near ones the first.

    Squared distances must fit 63 bits.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # of equal entries only the first can be the answer
        _, first = np.unique(entries, axis=0, return_index=True)
        self.root = self._grow(np.sort(first))

    def _grow(self, members: np.ndarray) -> Node | None:
        if not len(members):
            return None
        if len(members) <= SPLITS:
            return Node(members)
        # split points far apart: each is the member farthest from those before it
        squares = np.empty((SPLITS, len(members)), np.int64)
        chosen = [0]
        for k in range(SPLITS):
            squares[k] = _squares(self.entries[members[chosen[k]]][None], self.entries[members])[0]
            if k + 1 < SPLITS:
                chosen.append(int(squares[: k + 1].min(axis=0).argmax()))
        distances = np.sqrt(squares.astype(float))
        nearest = squares.argmin(axis=0)
        groups = [nearest == j for j in range(SPLITS)]
        low = np.stack([distances[:, g].min(axis=1) for g in groups], axis=1) * (1 - MARGIN)
        high = np.stack([distances[:, g].max(axis=1) for g in groups], axis=1) * (1 + MARGIN)
        below = [members[g & (np.arange(len(members)) != chosen[j])] for j, g in enumerate(groups)]
        return Node(members[chosen], low, high, [self._grow(b) for b in below])

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, and its squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.full(len(queries), len(self.entries))

        def visit(node: Node, rows: np.ndarray) -> None:
            squares = _squares(queries[rows], self.entries[node.members])
            least = squares.min(axis=1)
            entry = np.where(squares == least[:, None], node.members, len(self.entries)).min(axis=1)
            better = (least < best[rows]) | ((least == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = least[better], entry[better]
            if not node.children:
                return
            distances = np.sqrt(squares.astype(float))
            for j, child in enumerate(node.children):
                if child is None:
                    continue
                # a subtree is left out only if its whole range is farther than the best entry, not equally far
                reach = np.sqrt(best[rows].astype(float)) + MARGIN * (1 + distances.max(axis=1))
                near = (distances - reach[:, None] <= node.high[:, j]) & (distances + reach[:, None] >= node.low[:, j])
                if len(left := rows[near.all(axis=1)]):
                    visit(child, left)

        if self.root is not None and len(queries):
            visit(self.root, np.arange(len(queries)))
        return found, best
