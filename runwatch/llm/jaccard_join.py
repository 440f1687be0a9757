"""Linking documents whose sets of word shingles are similar, and grouping all that links connect.

1. Each text becomes a set of shingle hashes.  Documents with the same set form
   one class, named by the smallest number of its rows.
2. Classes that share a locality-sensitive key are connected into candidate
   groups.  Two linked classes share a key but for a chance of one in 10^9.
3. Candidate groups are packed into tiles of bounded volume.  Within a tile, and
   between the tiles of a group that needs several, a search of signature trees
   finds the pairs of classes that can be similar, and their sets are compared
   exactly.  Pairs that earlier links connect already are not compared again.

No step gathers a group of copies in one task or lists all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.common import join_groups, numbered, stored
from runwatch.llm.components import connected_components
from runwatch.llm.shingles import BandKeys, set_digest, shingle_set
from runwatch.llm.signature_tree import WORDS, SignatureTree, n_common

#: Shingles in a tile, on average; each set counts :data:`SET_VOLUME` more.
TILE_VOLUME = 2_000_000
#: A set's bitmap takes as much memory as so many shingles, however short its text.
SET_VOLUME = WORDS


def group_similar(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents`` with an id.

    Two documents are linked when their sets of shingles of ``words`` words have
    at least ``percent`` hundredths of their union in common; ``component_id`` is
    the smallest id reachable by links.  A text with fewer words is one shingle.
    Null, empty and blank texts have no shingles and no links.  Rows that repeat
    an id are rows of their own.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    return group_rows(numbered(texts, "jaccard_texts"), words, percent).drop("_row")


def group_rows(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(_row, doc_id, n_shingles, component_id)`` for each of the :func:`numbered` rows ``texts``.

    Rows are told apart by ``_row``; ``doc_id``, of any orderable type, only names the groups.
    """
    described = texts.select("_row", "doc_id", _describe(words, percent)("text").alias("set"))
    sets = stored(described.select("_row", "doc_id", "set.*"), "shingle_sets")
    classes = stored(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("_row").alias("id"),
            F.min("doc_id").alias("smallest"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("keys").alias("keys"),
            F.count("*").alias("copies"),
        ),
        "shingle_classes",
    )
    candidates = connected_components(classes_sharing_keys(classes), "jaccard_candidates")
    links = linked_classes(texts.select("_row", "text"), classes.select("id", "n_shingles"), candidates, words, percent)
    components = connected_components(links, "jaccard_links").toDF("id", "component")
    grouped = classes.select("id", "digest", "smallest", "copies").join(components, "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    names = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"), F.count("*").alias("n_rows"))
    named = join_groups(grouped, names, ["component"], classes.count())
    named = stored(named.select("digest", "component_id", F.col("copies").alias("n_rows")), "jaccard_groups")
    columns = ["_row", "doc_id", "n_shingles", "component_id"]
    alone = sets.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    found = join_groups(sets.where("n_shingles > 0"), named, ["digest"], sets.count())
    return found.select(*columns).union(alone.select(*columns))


def _describe(words: int, percent: int):
    """A column function: the size, digest and keys of a text's set of shingles."""

    @F.arrow_udf("struct<n_shingles:long,digest:binary,keys:array<long>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        band_keys = BandKeys(percent / 100)
        for texts in batches:
            sizes, digests, keys = [], [], []
            for t in texts:
                shingles = shingle_set(t.as_py(), words)
                sizes.append(len(shingles))
                digests.append(set_digest(shingles) if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["n_shingles", "digest", "keys"],
            )

    return describe


def classes_sharing_keys(classes: DataFrame) -> DataFrame:
    """Edges from each class to the smallest class with which it shares a key."""
    keys = classes.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("smallest"), F.count("*").alias("n_rows")).where("n_rows > 1")
    total = classes.agg(F.sum(F.size("keys"))).first()[0] or 0
    return join_groups(keys, shared, ["key"], total).where("id > smallest").select("id", "smallest").distinct()


def linked_classes(
    texts: DataFrame, classes: DataFrame, candidates: DataFrame, words: int, percent: int
) -> DataFrame:
    """Edges that connect all classes connected by links, given the candidate groups."""
    groups = candidates.select(F.col("node").alias("id"), F.col("component").alias("group"))
    groups = groups.union(groups.select("group", "group").distinct())
    members = classes.join(groups, "id")
    volumes = members.groupBy("group").agg(
        F.sum(F.col("n_shingles") + SET_VOLUME).alias("volume"), F.count("*").alias("n_rows")
    )
    small = F.col("volume") <= TILE_VOLUME
    total = volumes.where(small).agg(F.sum("volume")).first()[0] or 0
    packs = F.lit(int(total // TILE_VOLUME) + 1)
    volumes = volumes.select(
        "group",
        F.when(small, F.pmod(F.xxhash64("group"), packs)).otherwise(F.col("group")).alias("pack"),
        F.when(small, 1).otherwise(F.ceil(F.col("volume") / TILE_VOLUME)).alias("n_tiles"),
        small.alias("packed"),
        "n_rows",
    )
    tiles = stored(
        join_groups(members, volumes, ["group"], classes.count())
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("n_tiles")))
        .join(texts.withColumnRenamed("_row", "id"), "id"),
        "jaccard_tiles",
    )
    near = tiles.withColumn("label", F.col("id"))
    # Every tile with itself, and each tile of a large group with the next one.
    nearby = F.when(F.col("n_tiles") > 1, F.array("tile", F.pmod(F.col("tile") - 1, "n_tiles"))).otherwise(F.array("tile"))
    first = near.withColumn("other", F.explode(nearby)).withColumn("left", F.col("other") == F.col("tile"))
    first = first.withColumnRenamed("other", "first").withColumn("second", F.lit(None).cast("long"))
    links = stored(compare(first, words, percent), "jaccard_links")
    large = tiles.where("n_tiles > 1")
    if large.isEmpty():
        return links
    known = connected_components(links, "jaccard_links").toDF("id", "label")
    return links.union(compare(tile_pairs(large, known), words, percent))


def tile_pairs(large: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of each two tiles of a group that links have not connected whole."""
    large = large.join(known, "id", "left").withColumn("label", F.coalesce("label", "id"))
    ranges = large.groupBy("group", "tile").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    pairs = (
        ranges.alias("a")
        .join(ranges.alias("b"), "group")
        .where("a.tile < b.tile AND least(a.low, b.low) < greatest(a.high, b.high)")
        .select("group", F.col("a.tile").alias("first"), F.col("b.tile").alias("second"))
    )
    sides = pairs.withColumn("tile", F.explode(F.array("first", "second")))
    return large.join(sides, ["group", "tile"]).withColumn("left", F.col("tile") == F.col("first"))


def compare(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between the labels of linked classes, for each pair of tiles (or tile) in ``rows``."""

    def links(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links(batch, words, percent), columns=["a", "b"], dtype="int64")

    return (
        rows.select("packed", "pack", "first", "second", "left", "group", "id", "label", "text")
        .groupBy("packed", "pack", "first", "second")
        .applyInPandas(links, "a long, b long")
    )


def _links(rows: pd.DataFrame, words: int, percent: int) -> list[tuple[int, int]]:
    sets = [shingle_set(t, words) for t in rows["text"]]
    rows = rows.assign(set=sets, size=[len(s) for s in sets]).drop(columns="text").sort_values(["group", "size", "id"])
    left, right = rows[rows["left"]], rows[~rows["left"]]
    labels = {side: part["label"].to_numpy(copy=True) for side, part in (("left", left), ("right", right))}
    found: list[tuple[int, int]] = []

    def search(a: str, a_rows: pd.DataFrame, b: str, b_rows: pd.DataFrame) -> None:
        a_sets, b_sets = a_rows["set"].to_list(), b_rows["set"].to_list()
        tree = SignatureTree(a_sets, a_rows["group"].to_numpy())
        other = tree if a == b else SignatureTree(b_sets, b_rows["group"].to_numpy())
        for i, j in tree.pairs(other, percent):
            while len(i):
                apart = labels[a][i] != labels[b][j]
                i, j = i[apart], j[apart]
                for x, y in zip(i[:64].tolist(), j[:64].tolist()):
                    low, high = sorted((int(labels[a][x]), int(labels[b][y])))
                    if low < high:
                        common = n_common(a_sets[x], b_sets[y])
                        if 100 * common >= percent * (len(a_sets[x]) + len(b_sets[y]) - common):
                            found.append((high, low))
                            for own in labels.values():
                                own[own == high] = low
                i, j = i[64:], j[64:]

    if len(left) and rows["second"].isna().all():
        search("left", left, "left", left)
    if len(left) and len(right):
        search("left", left, "right", right)
    return found
