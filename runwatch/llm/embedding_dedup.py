"""Linking near-duplicate embeddings exactly, by a pigeonhole join over blocks of rotated coordinates.

For unit vectors, a cosine of at least ``c`` is a squared distance of at most
``2 - 2c``.  Vectors are rotated to their principal axes and cut into blocks of a
few coordinates.  Each block gets a share of the squared distance in proportion
to its variance.  The blocks' squared distances add up to the whole, so two
linked vectors are within the share of at least one block.  Each block is
range-joined under its share, and the union of the candidates is verified on the
original vectors in double precision.

Vectors with the same label are dealt into cells along the two leading axes.
Linked vectors lie in the same or neighbouring cells.  A full cell is split into
tiles of bounded size, and each pair of tiles is one task: a large group of near
copies spreads over many tasks, and only counts and connecting edges leave them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.common import join_groups, stored
from runwatch.llm.components import connected_components

#: Vectors in a tile, on average.
TILE = 2048
CELL = ["label", "size", "x", "y"]


def link_near_duplicates(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    block: int = 16,
    sample: int = 10_000,
) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``embeddings`` with an id.

    ``n_links`` counts the other vectors with the same label, the same length and
    at least the given ``cosine``; ``component_id`` is the smallest id reachable
    by links.  Vectors that are null, empty or zero, or hold null or non-finite
    numbers, and vectors without a label have no links.  Rows that repeat an id
    are vectors of their own.  The axes are those of up to ``sample`` vectors;
    they affect the speed only.
    """
    rows = embeddings.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("vector")
    ).where("vec_id IS NOT NULL")
    axes = principal_axes(rows, sample)
    described = rows.withColumn("place", _place(axes, cosine)("vector"))
    vectors = stored(described.select("vec_id", "label", "vector", "place.*"), "embedding_places")
    usable = vectors.where("label IS NOT NULL AND digest IS NOT NULL")
    classes = stored(
        usable.groupBy(*CELL, "digest")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .join(usable.select(F.col("vec_id").alias("id"), *CELL, "digest", "vector"), ["id", *CELL, "digest"])
        .dropDuplicates(["id", *CELL, "digest"]),
        "embedding_classes",
    )
    links = stored(tile_links(classes, axes, cosine, block), "embedding_links")
    counts = links.groupBy("id").agg(F.sum("n_links").alias("others"))
    components = connected_components(links.select("id", "component"), "embedding_components").toDF("id", "component_id")
    grouped = (
        classes.select("id", "label", "digest", "copies").join(counts, "id", "left").join(components, "id", "left")
    )
    grouped = grouped.select(
        "label",
        "digest",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("copies").alias("n_rows"),
    )
    alone = vectors.where("label IS NULL OR digest IS NULL").select("vec_id", F.lit(0).cast("long"), "vec_id")
    usable = usable.select("vec_id", "label", "digest")
    found = join_groups(usable, stored(grouped, "embedding_groups"), ["label", "digest"], vectors.count())
    return found.select("vec_id", "n_links", "component_id").union(alone)


def unit(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it has no direction."""
    if not vector or None in vector:
        return None
    v = np.array(vector, np.float64)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    v /= largest
    return v / np.sqrt(v @ v)


def principal_axes(rows: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """For each vector length in a bounded sample: the principal axes as columns, most variance first."""
    picked = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(sample).collect()
    by_size: dict[int, list[np.ndarray]] = {}
    for row in picked:
        if (v := unit(row.vector)) is not None:
            by_size.setdefault(len(v), []).append(v)
    return {n: np.linalg.eigh(np.cov(np.array(vs), rowvar=False, ddof=0).reshape(n, n))[1][:, ::-1] for n, vs in by_size.items()}


def _place(axes: dict[int, np.ndarray], cosine: float):
    """A column function: a vector's digest, length, and cell along its two leading axes (null if unusable)."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9

    @F.arrow_udf("struct<digest:binary,size:int,x:int,y:int>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("digest", pa.binary()), ("size", pa.int32()), ("x", pa.int32()), ("y", pa.int32())])

        def one(vector: list[float | None] | None) -> dict | None:
            v = unit(vector)
            if v is None:
                return None
            leading = v @ axes.get(len(v), np.eye(len(v)))[:, :2]
            x, y = (*np.floor(leading / reach).astype(int).tolist(), 0)[:2]
            digest = hashlib.blake2b((np.array(vector) + 0.0).tobytes(), digest_size=16).digest()
            return {"digest": digest, "size": len(v), "x": x, "y": y}

        for vectors in batches:
            yield pa.array((one(v.as_py()) for v in vectors), kind, size=len(vectors))

    return place


def tile_links(classes: DataFrame, axes: dict[int, np.ndarray], cosine: float, block: int) -> DataFrame:
    """``(id, n_links, component)`` for each class with links in a pair of tiles; sums over pairs give all its links."""
    cells = classes.groupBy(*CELL).agg(F.ceil(F.count("*") / TILE).cast("int").alias("n"))
    a, b = cells.alias("a"), cells.alias("b")
    near = a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size")))
    near = near.where("abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND (a.x, a.y) <= (b.x, b.y)")
    near = near.withColumn("i", F.expr("explode(sequence(0, a.n - 1))"))
    near = near.withColumn("j", F.expr("explode(sequence(0, b.n - 1))")).where("(a.x, a.y, i) <= (b.x, b.y, j)")
    first = F.struct("a.x", "a.y", F.col("i").alias("tile"))
    second = F.struct("b.x", "b.y", F.col("j").alias("tile"))
    pairs = near.select("a.label", "a.size", first.alias("first"), second.alias("second"))
    sides = pairs.withColumn("at", F.explode(F.array_distinct(F.array("first", "second"))))
    sides = sides.select("*", "at.*", (F.col("at") == F.col("first")).alias("left")).drop("at")
    dealt = classes.join(cells, CELL).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
    rows = dealt.join(sides, [*CELL, "tile"]).select(
        "label", "size", "first", "second", "left", "id", "copies", "vector"
    )

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(rows, axes, cosine, block)

    return rows.groupBy("label", "size", "first", "second").applyInPandas(links, "id long, n_links long, component long")


def _links(rows: pd.DataFrame, axes: dict[int, np.ndarray], cosine: float, block: int) -> pd.DataFrame:
    left, right = rows[rows["left"]], rows[~rows["left"]]
    alone = not len(right)
    right = left if alone else right
    a, b = (np.array([unit(v.tolist()) for v in side["vector"]]).reshape(len(side), -1) for side in (left, right))
    if not len(a):
        return pd.DataFrame({"id": [], "n_links": [], "component": []}, dtype="int64")
    near = verified(a, b, pigeonhole_candidates(a, b, axes.get(a.shape[1]), cosine, block), cosine)
    if alone:
        np.fill_diagonal(near, False)
    ids_a, ids_b = left["id"].to_numpy(), right["id"].to_numpy()
    i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near, ids_a, ids_b = near[np.ix_(i, j)], ids_a[i], ids_b[j]
    label_a, label_b = smallest_reachable(near, ids_a, ids_b)
    found = pd.DataFrame({"id": ids_a, "n_links": near @ right["copies"].to_numpy()[j], "component": label_a})
    if not alone:
        other = pd.DataFrame({"id": ids_b, "n_links": left["copies"].to_numpy()[i] @ near, "component": label_b})
        found = pd.concat([found, other])
    return found


def pigeonhole_candidates(
    a: np.ndarray, b: np.ndarray, axes: np.ndarray | None, cosine: float, block: int
) -> np.ndarray:
    """Which pairs are within the share of the squared distance that some block of coordinates has."""
    if axes is not None:
        a, b = a @ axes, b @ axes
    variance = a.var(axis=0) + b.var(axis=0) + 1e-12
    candidates = np.zeros((len(a), len(b)), bool)
    for start in range(0, a.shape[1], block):
        part = slice(start, start + block)
        share = (2 - 2 * cosine) * variance[part].sum() / variance.sum() + 1e-9
        # The block's leading coordinate alone must be within reach: a window of the sorted rows of b.
        order_a, order_b = a[:, start].argsort(), b[:, start].argsort()
        sorted_b, leading = b[order_b, part], b[order_b, start]
        squares = (sorted_b**2).sum(axis=1)
        for k in range(0, len(a), 256):
            rows = order_a[k : k + 256]
            x = a[rows, part]
            low = leading.searchsorted(x[0, 0] - np.sqrt(share))
            high = leading.searchsorted(x[-1, 0] + np.sqrt(share), "right")
            distance = (x**2).sum(axis=1)[:, None] + squares[low:high] - 2 * x @ sorted_b[low:high].T
            i, j = np.nonzero(distance <= share)
            candidates[rows[i], order_b[low + j]] = True
    return candidates


def verified(a: np.ndarray, b: np.ndarray, candidates: np.ndarray, cosine: float) -> np.ndarray:
    """The candidates whose cosine is high enough."""
    for k in range(0, len(a), 256):
        columns = np.flatnonzero(candidates[k : k + 256].any(axis=0))
        candidates[k : k + 256, columns] &= a[k : k + 256] @ b[columns].T >= cosine
    return candidates


def smallest_reachable(near: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix without empty ones: the smallest id reachable."""
    same = len(ids_a) == len(ids_b) and (ids_a == ids_b).all()
    a, b = ids_a.copy(), ids_b.copy()
    highest = np.iinfo(np.int64).max
    while len(a):
        new_b = np.minimum(b, np.where(near, a[:, None], highest).min(axis=0))
        new_a = np.minimum(a, np.where(near, new_b, highest).min(axis=1))
        if same:
            new_a = new_b = np.minimum(new_a, new_b)
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    return a, b
