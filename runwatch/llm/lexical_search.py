"""Ranking documents for short texts by the terms they share, without an index of the documents.

Terms are runs of digits, ASCII letters without regard to case, and all characters
beyond ASCII.  One Aho-Corasick automaton holds the terms of all items, each between
two blanks, and counts them in a text whose other characters are turned into
blanks.  Its outputs are term numbers, which lead to the items that hold the term.

The texts are scanned twice.  The first scan counts documents, their terms, and the
documents that hold each term.  The second one scores: every term of an item adds
its weight times its saturated frequency, which counts for less in long documents.
All of this is whole-number arithmetic, so results are the same on every run.  A task
passes on only the best documents of each item.

The automaton is sent to every executor, so its size is bounded: items with more than
``max_terms`` terms in total are split into groups, and each group scans the texts.

Null and empty texts hold no terms.  Documents without an id count in the statistics but
are not listed; documents that share an id are listed one by one.  Items without terms
find nothing.  Repeated items count once; different texts under one id are ranked apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TERM_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_NORMAL = bytes(c if c in _TERM_BYTES else 32 for c in bytes(range(256)).lower())
#: Cells of the table of scores that a task fills at once, and documents in it at most.
CELLS, CHUNK = 4_000_000, 256


def guarded(text: str | None) -> bytes:
    """A text's terms with a blank, or several, round each of them."""
    return b" " + (text or "").encode().translate(_NORMAL) + b" "


class TermCounter:
    """Counts how often each of the given terms occurs in texts."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", number)
        if terms:
            self.automaton.make_automaton()
        self.empty = not terms

    def count(self, text: bytes) -> dict[int, int]:
        """Occurrences by term number, in a text from :func:`guarded`."""
        return {} if self.empty else Counter(map(itemgetter(1), self.automaton.iter(text.decode())))


class Items:
    """The terms of a group of items, and for each term the items that hold it, with repeats."""

    def __init__(self, texts: list[str | None]):
        held = [Counter(guarded(text).decode().split(" ")) for text in texts]
        self.terms = sorted({term for terms in held for term in terms if term})
        numbers = {term: i for i, term in enumerate(self.terms)}
        postings = sorted((numbers[t], item, n) for item, terms in enumerate(held) for t, n in terms.items() if t)
        table = np.array(postings, np.int64).reshape(-1, 3)
        self.item, self.repeats = table[:, 1], table[:, 2]
        self.starts = np.searchsorted(table[:, 0], np.arange(len(self.terms) + 1))
        self.size = len(texts)


class BestDocuments:
    """The ``limit`` best documents of every item among all that were offered; of equal ones, those of smaller ids."""

    def __init__(self, n_items: int, limit: int):
        self.limit, self.least = limit, np.ones(n_items, np.int64)
        self.item, self.score, self.doc_id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        doc, item = np.nonzero(scores >= self.least)
        item = np.concatenate([self.item, item])
        score = np.concatenate([self.score, scores[doc, item[len(self.item) :]]])
        doc_id = np.concatenate([self.doc_id, doc_ids[doc]])
        order = np.lexsort((doc_id, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        best = order[place < self.limit]
        self.item, self.score, self.doc_id = item[best], score[best], doc_id[best]
        last = order[place == self.limit - 1]
        self.least[item[last]] = score[last]


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    limit: int = 10,
    max_terms: int = 500_000,
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``limit`` documents with the highest scores above 0 for each item.

    ``items`` has the columns ``item_id`` and ``text``; document ids are whole numbers.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    distinct = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    n_terms = distinct.agg(F.sum(F.length("text") / 2)).first()[0] or 0  # at most
    groups = int(n_terms // max_terms) + 1
    found = None
    for group in range(groups):
        dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group
        rows = sorted(distinct.where(dealt).collect(), key=str)
        of_group = _best_of_tasks(texts, rows, limit).withColumn("group", F.lit(group))
        found = of_group if found is None else found.union(of_group)
    order = Window.partitionBy("group", "item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def _statistics(texts: DataFrame, terms: list[str]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each of ``terms`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, holding, n_documents, n_terms = TermCounter(terms), np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for value in batch["text"]:
                normal = guarded(value.as_py())
                length = len(normal.split())
                n_documents, n_terms = n_documents + (length > 0), n_terms + length
                holding[list(counter.count(normal))] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict(
            {"term": [-2, -1, *held], "n": [n_documents, n_terms, *holding[held]]},
            pa.schema([("term", pa.int64()), ("n", pa.int64())]),
        )

    totals = dict(texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    holding = np.array([totals.get(i, 0) for i in range(len(terms))], np.int64)
    return totals.get(-2, 0), totals.get(-1, 0), holding


def term_weights(n_documents: int, holding: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how rare each term is."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def _best_of_tasks(texts: DataFrame, rows: list, limit: int) -> DataFrame:
    """For every task, the best documents of each of the items in ``rows``."""
    items = Items([row.text for row in rows])
    n_documents, n_terms, holding = _statistics(texts, items.terms)
    weights = term_weights(n_documents, holding)

    def damping(length: int) -> int:
        return 25 + 75 * length * n_documents // n_terms

    def scores(described: list[tuple[dict[int, int], int]]) -> np.ndarray:
        """A row for each document, given by its counts and its length."""
        sizes = [len(counts) for counts, _ in described]
        doc = np.repeat(np.arange(len(described)), sizes)
        term = np.fromiter((t for counts, _ in described for t in counts), np.int64, len(doc))
        times = np.fromiter((n for counts, _ in described for n in counts.values()), np.int64, len(doc))
        m = np.array([damping(length) if counts else 0 for counts, length in described], np.int64)[doc]
        value = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * m))
        n_items = items.starts[term + 1] - items.starts[term]
        posting = np.arange(n_items.sum()) + np.repeat(items.starts[term] - (np.cumsum(n_items) - n_items), n_items)
        table = np.zeros(len(described) * items.size, np.int64)
        np.add.at(
            table, np.repeat(doc * items.size, n_items) + items.item[posting], np.repeat(value, n_items) * items.repeats[posting]
        )
        return table.reshape(len(described), items.size)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, best = TermCounter(items.terms), BestDocuments(items.size, limit)
        chunk = max(1, min(CHUNK, CELLS // max(1, items.size)))
        for batch in batches:
            for k in range(0, len(batch), chunk):
                part = batch.slice(k, chunk)
                normal = (guarded(value.as_py()) for value in part["text"])
                described = [(counter.count(t), len(t.split())) for t in normal]
                best.offer(part["doc_id"].to_numpy(), scores(described))
        yield pa.RecordBatch.from_pydict(
            {
                "item": best.item,
                "item_id": pa.array([rows[i].item_id for i in best.item], pa.string()),
                "doc_id": best.doc_id,
                "score": best.score,
            }
        )

    named = texts.where("doc_id IS NOT NULL")
    return named.mapInArrow(rank, "item long, item_id string, doc_id long, score long")
