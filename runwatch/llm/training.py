"""Bounded samples of labelled texts, from which the classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, size: int) -> list[tuple[str, int]]:
    """Up to ``size`` pairs of a text and its label 0 or 1, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and the column ``target``.  Rows with a null id, label or text are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(target).cast("int").alias("label"))
        .where("label IN (0, 1) AND doc_id IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(size)
    )
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return [(row.text, row.label) for row in sorted(rows)]
