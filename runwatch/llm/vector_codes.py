"""Compressing vectors to a few bytes each: every part of a vector becomes the number of a similar codebook entry.

A vector is cut into consecutive parts, and each part position has its own
codebook.  Codebooks start as the parts of the vectors with the smallest ids.  A
round deals every part to its nearest entry, then moves each entry to the mean
of its parts; entries without parts stay where they are.

The nearest entry is found by equal-average search.  Two parts whose component
sums differ by ``g`` lie at least ``g * g / width`` apart, squared.  Entries are
therefore sorted by their sum and compared outward from a part's own sum, until
the gap alone exceeds the best distance on both sides.  Parts with similar sums
are searched together.

Components are scaled and rounded down to whole numbers, so every distance is
exact and results do not depend on how the rows are dealt out.  Components that
exceed :data:`LARGEST` count as that.

Vectors that are null or empty, that hold null or non-finite components, or
whose length differs from that of the vector with the smallest id, are left out.
Vectors without an id come last; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The greatest size of a scaled component.
LARGEST = 1 << 24
#: Parts searched together, and entries compared at a time on each side.
BLOCK, STEP = 256, 16


class Codebook:
    """The entries of one part position, in an order that serves the search."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.order = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.order], sums[self.order]
        self.squares = (self.entries**2).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lowest of equally near ones, and its squared distance."""
        sums = parts.sum(axis=1)
        by_sum = np.argsort(sums, kind="stable")
        found = np.empty(len(parts), np.int64)
        for k in range(0, len(parts), BLOCK):
            rows = by_sum[k : k + BLOCK]
            found[rows] = self._search(parts[rows], sums[rows])
        return found % len(self.order), found // len(self.order)

    def _search(self, parts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """For parts in the order of their sums: the least ``distance * entries + entry``."""
        n, width = self.entries.shape
        peak = float(max(np.abs(parts).max(initial=0), np.abs(self.entries).max(initial=0)))
        # Products in double precision are fast, and exact while they stay below 2^53.
        exact = np.float64 if 4 * peak * peak * width * n < 2**53 else np.int64
        own, squares = parts.astype(exact), (parts**2).sum(axis=1)
        best = np.full(len(parts), np.iinfo(np.int64).max)

        def compare(first: int, last: int, rows: np.ndarray) -> None:
            products = (own[rows] @ self.entries[first:last].T.astype(exact)).astype(np.int64)
            distances = squares[rows, None] + self.squares[first:last] - 2 * products
            best[rows] = np.minimum(best[rows], (distances * n + self.order[first:last]).min(axis=1))

        low = max(0, np.searchsorted(self.sums, sums[0]) - STEP // 2)
        high = min(n, np.searchsorted(self.sums, sums[-1], side="right") + STEP // 2)
        compare(low, high, np.arange(len(parts)))
        while low > 0 or high < n:
            for side in ("below", "above"):
                entry = low - 1 if side == "below" else high
                if not 0 <= entry < n:
                    continue
                gap = np.abs(sums - self.sums[entry]).astype(float)
                open_rows = np.flatnonzero(gap * gap <= (best // n).astype(float) * width)
                if side == "below":
                    first, last = max(0, low - STEP), low
                    low = first if len(open_rows) else 0
                else:
                    first, last = high, min(n, high + STEP)
                    high = last if len(open_rows) else n
                if len(open_rows):
                    compare(first, last, open_rows)
        return best


def _bounds(length: int, parts: int) -> list[tuple[int, int]]:
    """The component ranges of ``parts`` consecutive parts, as equal as the length allows."""
    cuts = [length * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _whole(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """Vectors as rows of scaled whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where((F.size(vector) > 0) & finite)


def train_codebooks(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> list[np.ndarray]:
    """One codebook for each part position, its entries as rows, from all vectors; none if no vector is usable.

    A round brings only the sums and counts of the entries to the driver.
    """
    usable = _usable(vectors, vector).select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    first = usable.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        return []
    length = len(first[0].vector)
    start = pa.array([row.vector for row in first if len(row.vector) == length], pa.list_(pa.float64()))
    whole = _whole(start, length, scale)
    books = [whole[:, a:b] for a, b in _bounds(length, parts)]
    same_length = usable.where(F.size("vector") == length).select("vector")
    for _ in range(rounds):
        books = _moved(same_length, books, length, scale)
    return books


def _moved(vectors: DataFrame, books: list[np.ndarray], length: int, scale: int) -> list[np.ndarray]:
    """The codebooks after every part was dealt to its nearest entry and the entries moved to the means."""
    bounds = _bounds(length, len(books))
    width = max(b - a for a, b in bounds)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        counts = np.zeros((len(books), len(books[0])), np.int64)
        sums = np.zeros((*counts.shape, width), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), length, scale)
            for p, (a, b) in enumerate(bounds):
                entry, _ = codebooks[p].nearest(whole[:, a:b])
                counts[p] += np.bincount(entry, minlength=len(books[p]))
                np.add.at(sums[p, :, : b - a], entry, whole[:, a:b])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], "total": list(sums[part, entry])}
        )

    of_tasks = vectors.mapInArrow(totals, "part long, entry long, n long, total array<long>")
    components = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    moved = [book.copy() for book in books]
    for part, entry, n, total in of_tasks.groupBy("part", "entry").agg(F.sum("n"), components).collect():
        a, b = bounds[part]
        moved[part][entry] = np.array(total[: b - a], np.int64) // n
    return moved


def encode_vectors(
    vectors: DataFrame, codebooks: list[np.ndarray], vector: str = "embedding", output: str = "code", scale: int = 1024
) -> DataFrame:
    """The usable vectors with the column ``output``: the entry of each part, and the squared distances' sum ``error``.

    A column of ``vectors`` that is named like ``output`` is replaced.
    """
    kind = "struct<entries:array<int>,error:long>"
    length = sum(book.shape[1] for book in codebooks)

    @F.arrow_udf(kind)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searched = [Codebook(book) for book in codebooks]
        for column in batches:
            whole = _whole(column, length, scale)
            found = [
                book.nearest(whole[:, a:b]) for book, (a, b) in zip(searched, _bounds(length, len(searched)))
            ]
            entries = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            offsets = np.arange(len(entries) + 1, dtype=np.int32) * len(searched)
            code = pa.ListArray.from_arrays(pa.array(offsets), pa.array(entries.ravel()))
            yield pa.StructArray.from_arrays([code, pa.array(sum(d for _, d in found))], ["entries", "error"])

    if not codebooks:
        return vectors.where(F.lit(False)).withColumn(output, F.lit(None).cast(kind))
    same_length = _usable(vectors, vector).where(F.size(vector) == length)
    return same_length.withColumn(output, encode(F.col(vector)))
