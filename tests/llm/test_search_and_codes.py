"""Vector codes and ranked search against plain restatements.  All texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from runwatch.llm import lexical_search, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, distances and codebooks by comparing every part with every entry."""
    whole = np.array([np.floor(np.float64(v) * 1024) for v in vectors]).astype(np.int64)
    bounds = [whole.shape[1] * i // parts for i in range(parts + 1)]
    cut = [whole[:, a:b] for a, b in zip(bounds, bounds[1:])]
    books = [part[:entries].copy() for part in cut]

    def assigned():
        distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books)]
        return [d.argmin(axis=1) for d in distances], sum(d.min(axis=1) for d in distances)

    for _ in range(rounds):
        codes, _ = assigned()
        for part, book, code in zip(cut, books, codes):
            for entry in set(code.tolist()):
                members = part[code == entry]
                book[entry] = members.sum(axis=0) // len(members)
    codes, errors = assigned()
    return np.stack(codes, axis=1).tolist(), errors.tolist(), books


@pytest.mark.parametrize("scale", [1, 3000])
@pytest.mark.parametrize("width", [8, 10])
def test_codes_match_comparing_all_entries(spark, scale, width):
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(600, width)) * scale, 2).tolist()
    vectors[40:60] = [vectors[3]] * 20  # repeated vectors give repeated entries, whose ties go to the lower number
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("-inf")] + [0.0] * (width - 1), [1.0]]
    rows += [(1000 + i, v, "clash") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, entries string").repartition(5)
    books = vector_codes.train_codebooks(table, parts=4, entries=64, rounds=3)
    found = sorted(vector_codes.encode_vectors(table, books).collect())
    codes, errors, expected = plain_codes(vectors, 4, 64, 3)
    assert all((a == b).all() for a, b in zip(books, expected))
    assert [r.vec_id for r in found] == list(range(600))
    assert [r.code.entries for r in found] == codes and [r.code.error for r in found] == errors


def test_tables_without_usable_vectors_have_no_codes(spark):
    table = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    for vectors in (table, table.limit(0)):
        books = vector_codes.train_codebooks(vectors)
        assert books == [] and vector_codes.encode_vectors(vectors, books).collect() == []


def plain_ranking(documents, items, limit):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [Counter(term.findall((text or "").translate(lower))) for _, text in documents]
    n_docs, n_terms = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    result = []
    for item_id, text in items:
        scored = []
        for (doc_id, _), c in zip(documents, counts):
            m = 100 - 75 + (75 * c.total() * n_docs) // n_terms
            score = 0
            for t in term.findall((text or "").translate(lower)):
                holding = sum(t in other for other in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("max_terms", [500_000, 30])
def test_ranking_matches_scoring_every_document(spark, max_terms, monkeypatch):
    monkeypatch.setattr(lexical_search, "CHUNK", 7)
    random = np.random.default_rng(2)
    words = ["a", "b2", "Straße", "ab", "x_y", "É", " z", "the", "THE", "q"]
    text = lambda n: "".join(f"{w}{s}" for w, s in zip(random.choice(words, n), random.choice([" ", "--", "\n", "_"], n)))
    documents = [(i, text(random.integers(0, 40))) for i in range(120)]
    documents += [(200 + i, documents[5][1]) for i in range(15)]  # equal scores
    documents += [(None, "a b2 q"), (300, None), (301, ""), (302, "the " * 100_000)]
    items = [(i, text(8)) for i in range(9)] + [(20, None), (21, ""), (22, "unheard of"), (None, "ab q"), (3, "another text")]
    table = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, score string").repartition(6)
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = lexical_search.rank_documents(table, benchmark, limit=10, max_terms=max_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(documents, items, 10)
    assert lexical_search.rank_documents(table.limit(0), benchmark).collect() == []
    assert lexical_search.rank_documents(table, benchmark.limit(0)).collect() == []
