"""Mixing sources to target token weights by entropy balancing.

Each source gets a target number of words.  The rate at which a document enters
the mix is tilted exponentially by its size and bounded by the highest number of
copies: ``rate = most / (1 + exp(-tilt * size))``.  These are the rates closest
to one copy each, in entropy, whose words meet the target.  One tilt per source
solves the convex dual; it is found by Newton steps, each one aggregation over
the distinct document sizes of all sources.

Rates are then rounded to whole copies.  Along the sizes of a source, copies
follow the running sum of the rates, and the words still missing or in excess go
to the sizes that fit them best.  Everything is expressed with DataFrame
functions, and hashes of the ids decide between documents of one size, so
repeated runs give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.common import stored

#: Documents of one source and size that are ranked together.
BUCKET = 1000


def n_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: shares of ``share`` times all words, by weight.

    Weights repeat over the sources in code-point order, the null source last.  No
    target exceeds ``most`` times its source's size; the excess is shared by weight
    among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in this order as the common level rises; the level that spends everything is the highest.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * share
    levels = capped.withColumn("level", (budget - before) / rest)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def tilts(counts: DataFrame, most: float, tolerance: float = 1e-4, max_steps: int = 40) -> DataFrame:
    """``(source, tilt)``: the dual solution, to within ``tolerance`` of each target.

    ``counts`` holds the number ``n`` of documents for each source and size, and the target.
    The tilt applies to sizes in units of the source's mean size per word.
    """
    per_source = counts.where("size > 0").groupBy("source").agg(
        F.first("target").alias("target"),
        F.first("source_size").alias("source_size"),
        (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("unit"),
    )
    state = stored(
        per_source.select(
            "source",
            "target",
            "unit",
            F.lit(0.0).alias("tilt"),
            F.lit(None).cast("double").alias("low"),
            F.lit(None).cast("double").alias("high"),
            (F.col("target") >= F.col("source_size") * most * (1 - 1e-6)).alias("full"),
            F.lit(False).alias("met"),
        ),
        "mixing_tilts",
    )
    sizes = counts.select(F.col("source").alias("of"), "size", "n").where("size > 0")
    for _ in range(max_steps):
        rate = most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("unit")))
        words = F.col("n") * F.col("size")
        sums = (
            sizes.join(state.where("NOT full AND NOT met"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("source", "target", "unit", "tilt", "low", "high")
            .agg(
                F.sum(words * rate).alias("taken"),
                F.sum(words * F.col("size") / F.col("unit") * rate * (1 - rate / most)).alias("slope"),
            )
            .withColumn("met", F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target"))
            .withColumn("low", F.when(F.col("taken") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("taken") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
        )
        # A Newton step at most doubles the tilt, and halves the bracket where it would leave it.
        bound = 1 + F.abs("tilt")
        newton = F.col("tilt") + F.greatest(
            -bound, F.least(bound, F.try_divide(F.col("target") - F.col("taken"), F.col("slope")))
        )
        inside = (newton > F.coalesce("low", F.lit(float("-inf")))) & (newton < F.coalesce("high", F.lit(float("inf"))))
        step = F.when(F.col("met"), F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        moved = sums.select("source", "target", "unit", step.alias("tilt"), "low", "high", F.lit(False).alias("full"), "met")
        state = stored(moved.union(state.where("full OR met")), "mixing_tilts")
        if state.where("NOT full AND NOT met").isEmpty():
            break
    return state.select("source", "unit", "tilt", "full")


def copies_by_size(counts: DataFrame, most: int, corrections: int = 3) -> DataFrame:
    """Add ``copies``: how many copies all documents of one source and size get together."""
    along = Window.partitionBy("source").orderBy("size")
    running = F.sum(F.col("n") * F.col("rate")).over(along)
    upto = F.floor(F.round(running, 6) + 0.5)
    counts = counts.withColumn("upto", upto)
    copies = F.col("upto") - F.coalesce(F.lag("upto").over(along), F.lit(0))
    counts = counts.withColumn("copies", F.least(copies, F.col("n") * most)).drop("upto")
    for _ in range(corrections):
        whole = Window.partitionBy("source")
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        counts = counts.withColumn("missing", missing)
        free = F.when(F.col("missing") > 0, F.col("n") * most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("missing")) & (free > 0)
        best = F.max(F.when(fits, F.col("size"))).over(whole)
        change = F.least(free, F.floor(F.abs("missing") / F.col("size"))) * F.signum("missing")
        counts = counts.withColumn(
            "copies", F.when(F.col("size") == best, F.col("copies") + change).otherwise(F.col("copies")).cast("long")
        ).drop("missing")
    return counts


def mix_sources(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    key: str | None = None,
) -> DataFrame:
    """``(doc_id, size, source_size, target, rate, copies, taken)`` for each row of ``documents``.

    ``size`` counts the text's words, ``copies`` (0 to ``most``) says how often the
    mix takes the document, and ``taken`` the words that this adds.  Documents
    without words take none.  Rows without a source form a source of their own.
    Rows that repeat an id are documents of their own.  A column ``key`` is returned
    too; it decides between rows of one size that repeat an id.
    """
    keys = [key] if key else []
    sizes = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"), *keys
        ),
        "mixing_sizes",
    )
    targets = stored(source_targets(sizes, weights, share, most), "mixing_targets").withColumnRenamed("source", "of")
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    counts = stored(by_size.join(targets, same_source).drop("of"), "mixing_counts")
    solved = tilts(counts, most).withColumnRenamed("source", "of")
    rate = F.when(F.col("full"), float(most)).when(
        F.col("tilt").isNotNull(), most / (1 + F.exp(-F.round("tilt", 6) * F.col("size") / F.col("unit")))
    )
    rated = counts.join(solved, same_source, "left").withColumn("rate", F.coalesce(rate, F.lit(0.0)))
    dealt = copies_by_size(rated.drop("of", "unit", "tilt", "full"), most)
    cells = stored(dealt.withColumnsRenamed({"source": "of", "size": "of_size"}), "mixing_copies")
    placed = sizes.join(cells, same_source & (F.col("size") == F.col("of_size"))).drop("of", "of_size")
    return ranked(placed, ["doc_id", *keys]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "rate",
        F.col("each").alias("copies"),
        (F.col("each") * F.col("size")).alias("taken"),
        *keys,
    )


def ranked(placed: DataFrame, ids: list[str]) -> DataFrame:
    """Add ``each``: the copies of one document, when those of its source and size are dealt in the order of hashes.

    The columns ``ids`` decide between documents of one hash.
    """
    even, left = F.floor(F.col("copies") / F.col("n")), F.col("copies") % F.col("n")
    chosen = placed.where(left > 0).withColumn("hash", F.xxhash64("doc_id"))
    chosen = chosen.withColumn("bucket", F.pmod(F.col("hash"), F.ceil(F.col("n") / BUCKET)))
    cell = ["source", "size"]
    buckets = chosen.groupBy(*cell, "bucket").agg(F.count("*").alias("in_bucket"))
    earlier = Window.partitionBy(*cell).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)))
    buckets = buckets.select(F.struct(*cell, "bucket").alias("key"), "before")
    place = F.row_number().over(Window.partitionBy(*cell, "bucket").orderBy("hash", *ids))
    chosen = chosen.withColumn("place", place).join(buckets, F.struct(*cell, "bucket").eqNullSafe(F.col("key")))
    chosen = chosen.withColumn("each", even + F.when(F.col("before") + F.col("place") <= left, 1).otherwise(0))
    columns = [*placed.columns, F.col("each").cast("long").alias("each")]
    return chosen.select(*columns).union(placed.where(left == 0).withColumn("each", even).select(*columns))
