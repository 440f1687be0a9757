"""Near-duplicate operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from runwatch.llm import common, embedding_dedup, jaccard_join
from runwatch.llm.components import connected_components
from runwatch.llm.shingles import shingle_set
from runwatch.llm.signature_tree import SignatureTree, n_common


def smallest_reachable(nodes, links):
    component = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return component


def shingles(text, words):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


@pytest.mark.parametrize("hot_groups", [1, 4, 1000])
def test_rows_meet_their_groups_however_large(spark, monkeypatch, hot_groups):
    monkeypatch.setattr(common, "HOT_GROUPS", hot_groups)
    keys = ["a"] * 50 + ["b"] * 9 + ["c", None, "unknown"]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key string")
    groups = spark.createDataFrame([("a", 50, None), ("b", 9, 2), ("c", 1, 3)], "key string, n_rows long, value int")
    found = common.join_groups(rows, groups, ["key"], len(keys))
    assert found.columns == ["row", "key", "value"]
    values = {"a": None, "b": 2, "c": 3}
    assert sorted(map(tuple, found.collect())) == [(i, k, values[k]) for i, k in enumerate(keys) if k in values]


@pytest.mark.parametrize("hot_groups", [3, 1000])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, hot_groups):
    monkeypatch.setattr(common, "HOT_GROUPS", hot_groups)
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (301, 300)]
    found = connected_components(spark.createDataFrame([*edges, (None, 5)], "a long, b long"), "test").collect()
    expected = smallest_reachable({n for e in edges for n in e}, edges)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}


def made_up_documents():
    """Random word sequences with exact copies, edited copies in other cases, and texts without words."""
    random = np.random.default_rng(1)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = [" ".join(random.choice(vocabulary, n)) for n in random.integers(1, 80, 40)]
    for text in texts[:25]:
        for edits in (0, 1, 2, 5):
            words = text.split()
            for _ in range(edits):
                words[random.integers(len(words))] = "edited"
            texts.append("\t".join(words).upper().replace("É", "é"))
    return [*texts, None, "", " \n ", "one", "One", "one two", "a b", "x " * 30_000]


@pytest.mark.parametrize(("words", "percent", "volume"), [(3, 90, None), (5, 80, 200)])
def test_similar_documents_match_brute_force(spark, monkeypatch, words, percent, volume):
    if volume:  # tiles so small that groups need several
        monkeypatch.setattr(jaccard_join, "TILE_VOLUME", volume)
        monkeypatch.setattr(common, "HOT_GROUPS", 10)
    texts = dict(enumerate(made_up_documents()))
    sets = {i: shingles(t, words) for i, t in texts.items()}
    links = [
        (i, j) for i in sets for j in sets
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    rows = [(i, t, "clash") for i, t in texts.items()]
    documents = spark.createDataFrame([*rows, (None, "no id", "clash")], "doc_id long, text string, component_id string")
    found = jaccard_join.group_similar(documents, words=words, percent=percent).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(texts, links)


def test_similar_documents_with_one_id_for_two_texts(spark):
    first, second = ([f"{name}{i}" for i in range(60)] for name in "ab")
    rows = [(1, first), (1, second), (2, [*first, "more"]), (3, [*second, "more"]), (1, first)]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    found = jaccard_join.group_similar(documents, words=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]


def test_similar_documents_of_empty_table(spark):
    assert jaccard_join.group_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signature_tree_loses_no_pair():
    sets = [shingle_set(t, 3) for t in made_up_documents()]
    sets = [s for s in sets if len(s)]
    tree = SignatureTree(sets, np.zeros(len(sets), np.int64))
    candidates = {(a, b) for i, j in tree.pairs(tree, 80) for a, b in zip(i.tolist(), j.tolist())}
    for a in range(len(sets)):
        for b in range(a + 1, len(sets)):
            common = n_common(sets[a], sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                assert (a, b) in candidates


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 10)
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 32))
    vectors = np.vstack([centres, *[centres[:6] + random.normal(scale=s, size=(6, 32)) for s in (0.05, 0.2, 0.3, 0.4)]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.vstack([vectors, vectors[:5], 2 * vectors[:5]]))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0], [float("inf")] * 32]
    all_rows = [*rows, *[(1000 + i, v, 0) for i, v in enumerate(odd)], (2000, vectors[0].tolist(), None)]
    links = []
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and label == other and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.append((i, j))
    table = spark.createDataFrame(all_rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.link_near_duplicates(table, block=8).collect()}
    expected = smallest_reachable([r[0] for r in all_rows], links)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in link for link in links) for i in expected}
    assert embedding_dedup.link_near_duplicates(table.limit(0)).collect() == []


def test_tree_over_many_short_texts_stays_small():
    sets = [np.array([i, i + 1], np.uint64) for i in range(40_000)]
    tracemalloc.start()
    SignatureTree(sets, np.zeros(len(sets), np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_500 * len(sets)
