"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.sources import work_folder

#: One located finding; offsets count code points, the end is exclusive.
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: At most so many groups are joined by broadcast because they are large.
HOT_GROUPS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This computes it once, cuts its lineage, and keeps it when executors are lost.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` with the column ``_row``: a number that no other row has, whatever its ids."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), purpose)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` joined to the values of their groups, where any group may hold a large part of all rows.

    ``groups`` has one row per key and the number of its ``rows`` as ``n_rows``, which the
    result leaves out; ``total`` is at least their sum.  Fewer than :data:`HOT_GROUPS` groups
    can hold more than one part in so many of all rows.  These are broadcast, and
    their rows stay where they are; only the rows of the others are shuffled.  Rows without a
    group are dropped.
    """
    hot = F.col("n_rows") > total / HOT_GROUPS
    values = [c for c in groups.columns if c not in (*keys, "n_rows")]
    marked = rows.join(F.broadcast(groups.where(hot).drop("n_rows").withColumn("_hot", F.lit(True))), keys, "left")
    columns = [*rows.columns, *values]
    spread = marked.where("_hot IS NULL").select(*rows.columns).join(groups.where(~hot), keys)
    return marked.where("_hot").select(*columns).union(spread.select(*columns))


def id_fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in the order given."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def spans_of(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
