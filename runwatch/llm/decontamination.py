"""Finding passages of benchmark questions and answers in training texts.

Benchmark and training texts are compared as sequences of words: runs of
digits, ASCII letters without regard to case, and all characters beyond ASCII.
A window is ``window`` consecutive words of one benchmark item; an item with
fewer words is one window.  All windows go into one Aho-Corasick automaton over
word numbers, which reads each text once.  Word positions lead back to the
offsets of the passages in the original text.

The automaton is sent to every executor, so its size is bounded: a benchmark of
more than ``max_words`` words is split into parts of at most about that size,
and the texts, stored in between, are read once for each part.

Null and empty texts have no words and no hits.  Null and empty items have no
windows.  Repeated items and repeated windows count once.  An item without an id
marks words but cannot be listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.common import stored

RESULT = "struct<n_words:int,n_hit:int,items:array<string>,passages:array<struct<first:int,last:int,start:int,end:int>>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_CHARACTERS = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_NORMAL = bytes(c if c in _WORD_CHARACTERS else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return (text or "").encode().translate(_NORMAL).split()


class WindowAutomaton:
    """Recognises every window of the given ``(item_id, text)`` pairs in a sequence of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        windows: dict[tuple[bytes, ...], set[str | None]] = {}
        for item_id, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[i : i + window]), set()).add(item_id)
        self.numbers = {w: i for i, w in enumerate(sorted({w for key in windows for w in key}), start=1)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, ids in windows.items():
            self.automaton.add_word(tuple(self.numbers[w] for w in key), (len(key), ids))
        if windows:
            self.automaton.make_automaton()
        self.empty = not windows

    def scan(self, text: str | None, earlier: dict | None) -> dict:
        """Hits of a text, together with the ``earlier`` hits found by other automata."""
        words = words_of(text)
        runs = [(p["first"], p["last"]) for p in earlier["passages"]] if earlier else []
        ids = set(earlier["items"]) if earlier else set()
        if words and not self.empty:
            number = self.numbers.get
            for last, (length, found) in self.automaton.iter(tuple([number(w, 0) for w in words])):
                runs.append((last - length + 1, last))
                ids |= found
        merged = merged_runs(runs)
        return {
            "n_words": len(words),
            "n_hit": sum(last - first + 1 for first, last in merged),
            "items": sorted(ids - {None}),
            "passages": located(text, merged),
        }


def merged_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of runs of word positions, as separate runs in order."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def located(text: str | None, runs: list[tuple[int, int]]) -> list[dict]:
    """Add to runs of word positions their offsets in the original text, in code points."""
    if not runs:
        return []
    offsets = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    return [{"first": a, "last": b, "start": offsets[a][0], "end": offsets[b][1]} for a, b in runs]


_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    output: str = "benchmark_hits",
    window: int = 10,
    max_words: int = 500_000,
) -> DataFrame:
    """Add the column ``output``: number of words, of hit words, the items found and the passages' offsets.

    ``benchmark`` has the columns ``item_id`` and ``text``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    n_words = items.agg(F.sum(F.length("text") / 4)).first()[0] or 0  # at most, for words of three letters and more
    parts = int(n_words // max_words) + 1
    result = F.lit(None).cast(RESULT)
    for part in range(parts):
        if part:
            documents = stored(documents.withColumn(output, result), "benchmark_hits")
            result = F.col(output)
        of_part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        result = _scanner([tuple(row) for row in of_part.collect()], window)(F.col(text), result)
    return documents.withColumn(output, result)


def _scanner(items: list[tuple[str | None, str | None]], window: int):
    """A column function that scans texts with the automaton of ``items``."""

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = WindowAutomaton(items, window)
        passage = pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")])
        kind = pa.struct(
            [("n_words", pa.int32()), ("n_hit", pa.int32()), ("items", pa.list_(pa.string())), ("passages", pa.list_(passage))]
        )
        for texts, earlier in batches:
            rows = (automaton.scan(t.as_py(), e.as_py()) for t, e in zip(texts, earlier))
            yield pa.array(rows, kind, size=len(texts))

    return scan
