"""Turns raw documents into a training mix: filter, de-duplicate, decontaminate, redact, mix.

Each stage takes ``(spark, docs, folder)``, where ``docs`` are the documents that
the stage before kept and ``folder`` holds the side tables ``labels`` and
``benchmark``.  All stages but the last return the columns of ``docs``.  ``run``
writes every stage's result to a new folder below ``spark.checkpoint.dir`` and
reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm import decontamination, jaccard_join, personal_data, quality, source_mixing
from runwatch.llm.common import numbered, read_table, stored
from runwatch.llm.queries import DECISION
from runwatch.llm.training import labelled_sample

#: Words of a passage that hardly ever meet by chance.
DISTINCTIVE = 8
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A word, or a character of a script that puts no spaces between words.
_WORD = rf"[{_UNSPACED}]|[^\x00-/:-@\[-`{{-\x7F{_UNSPACED}]+"


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality is at least :data:`DECISION`."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", size=2500)
    scored = quality.score_quality(docs, quality.train_quality(sample), output="_quality")
    return scored.where(F.col("_quality") >= DECISION).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    It is the one with the smallest id; documents without an id come last.
    """
    rows = numbered(docs, "near_copies_input")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"), "_row")
    groups = jaccard_join.group_rows(rows.select("_row", order.alias("doc_id"), "text"), words=5, percent=80)
    copies = groups.where("doc_id != component_id").select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item of at least :data:`DISTINCTIVE` words.

    Shorter items, such as an answer of one word, also occur in texts that have nothing to do with the benchmark.
    """
    items = read_table(spark, folder, "benchmark").where(F.regexp_count("text", F.lit(_WORD)) >= DISTINCTIVE)
    found = decontamination.find_benchmark_passages(docs, items, output="_found")
    return found.where("_found.n_hit = 0").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs), output="_found")
    redacted = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("_found")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("_found") > 0, F.length("text")).otherwise(F.col("n_chars"))
        redacted = redacted.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``copies`` and ``taken``, the words that they add up to; documents that the mix doesn't take go."""
    rows = numbered(docs, "mixing_input")
    text = F.xxhash64("text")
    # Hashes to the same as the id alone; documents without an id are told apart by their texts.
    named = rows.withColumn("_id", F.struct("doc_id", F.when(F.col("doc_id").isNull(), text).alias("text")))
    named = named.withColumn("_key", F.struct(text.alias("text"), "_row"))
    mix = source_mixing.mix_sources(named, doc_id="_id", key="_key").where("copies > 0")
    return rows.join(mix.select("_key._row", "copies", "taken"), "_row").select(*docs.columns, "copies", "taken")


STAGES = [
    ("quality", drop_bad_documents),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
