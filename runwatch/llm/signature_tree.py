"""A tree over sets whose nodes bound what their sets can have in common.

Leaves are the sets in the order given.  Each node holds the OR of its sets'
token bitmaps, the range of their sizes and the range of their group numbers.
Two trees are searched together from their roots down: a pair of nodes is
dropped as soon as no two of their sets can reach the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
WORDS = 64  # of 64 bits, for each bitmap
#: Node pairs examined at once, which bounds the memory of a search.
STEP = 1 << 14


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], groups: np.ndarray):
        sizes = np.array([len(s) for s in sets], np.int64)
        bits = np.zeros((len(sets), WORDS), np.uint64)
        for row, tokens in zip(bits, sets):
            bitmap = np.zeros(WORDS * 64, bool)
            bitmap[(tokens % np.uint64(WORDS * 64)).astype(np.int64)] = True
            row[:] = np.packbits(bitmap).view(np.uint64)
        #: Tokens of a set beyond one for each of its bits; as many more than common bits may be shared.
        excess = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, excess, groups, groups)]
        while len(self.levels[-1][0]) > 1:
            bits, smallest, largest, excess, first, last = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(smallest, at),
                    np.maximum.reduceat(largest, at),
                    np.maximum.reduceat(excess, at),
                    np.minimum.reduceat(first, at),
                    np.maximum.reduceat(last, at),
                )
            )

    def pairs(self, other: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of sets, in blocks, that may have ``percent`` of their union in common.

        A tree searched with itself gives each pair once.
        """
        levels = max(len(self.levels), len(other.levels))
        todo = [(levels - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, i, j = todo.pop()
            if len(i) > STEP:
                todo += [(level, i[k : k + STEP], j[k : k + STEP]) for k in range(0, len(i), STEP)][::-1]
                continue
            own, others = min(level, len(self.levels) - 1), min(level, len(other.levels) - 1)
            keep = may_link(self.levels[own], i, other.levels[others], j, percent)
            i, j = i[keep], j[keep]
            if level == 0:
                if self is other:
                    i, j = i[i < j], j[i < j]
                if len(i):
                    yield i, j
                continue
            i, j = self._children(i, level, 1, FANOUT), other._children(j, level, FANOUT, 1)
            valid = (i < len(self.levels[min(level - 1, len(self.levels) - 1)][0])) & (
                j < len(other.levels[min(level - 1, len(other.levels) - 1)][0])
            )
            if self is other:
                valid &= i <= j
            if valid.any():
                todo.append((level - 1, i[valid], j[valid]))

    def _children(self, nodes: np.ndarray, level: int, inner: int, outer: int) -> np.ndarray:
        """Each node's children, laid out so that two such results pair every child with every child.

        Above a lower tree's root the root stands for itself; its other children are out of range.
        """
        steps = np.tile(np.repeat(np.arange(FANOUT), outer), inner)
        if level >= len(self.levels):
            steps = np.where(steps > 0, np.iinfo(np.int32).max, 0)
            return (nodes[:, None] + steps).ravel()
        return (nodes[:, None] * FANOUT + steps).ravel()


def may_link(a: tuple, i: np.ndarray, b: tuple, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether any set below node ``i`` of level ``a`` can be similar to any below node ``j`` of level ``b``."""
    (bits_a, small_a, large_a, excess_a, first_a, last_a), (bits_b, small_b, large_b, excess_b, first_b, last_b) = a, b
    keep = (first_a[i] <= last_b[j]) & (first_b[j] <= last_a[i])
    keep &= (100 * large_a[i] >= percent * small_b[j]) & (100 * large_b[j] >= percent * small_a[i])
    left = np.flatnonzero(keep)
    i, j = i[left], j[left]
    common = np.bitwise_count(bits_a[i] & bits_b[j]).sum(axis=1, dtype=np.int64)
    most = np.minimum(common + np.minimum(excess_a[i], excess_b[j]), np.minimum(large_a[i], large_b[j]))
    keep[left] = (100 + percent) * most >= percent * (small_a[i] + small_b[j])
    return keep


def n_common(a: np.ndarray, b: np.ndarray) -> int:
    """The size of the intersection of two sorted sets."""
    at = a.searchsorted(b)
    at[at == len(a)] = 0
    return int((a[at] == b).sum())
