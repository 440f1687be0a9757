"""Stages of the corpus pipeline on rows with missing and repeated ids.  All texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from runwatch.llm import source_mixing

SCHEMA = "doc_id long, text string, source string"


def test_mix_takes_documents_with_missing_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i // 6, f"t{i} " + "w " * (i % 17), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert len({r.text for r in mixed}) == len(mixed)
    assert any(r.doc_id is None for r in mixed)
    assert all(r.taken == r.copies * len(r.text.split()) for r in mixed)
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
    targets = {r.source_size: r.target for r in source_mixing.mix_sources(docs).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    assert all(abs(taken[s] - targets[sizes[s]]) <= 1 for s in sizes)


def test_mix_of_unique_ids_is_that_of_the_operator(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "ab"[i % 2]) for i in range(300)], SCHEMA)
    expected = {r.doc_id: r.copies for r in source_mixing.mix_sources(docs).collect() if r.copies}
    assert {r.doc_id: r.copies for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect()} == expected


def test_one_document_of_each_group_of_near_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(7, one), (7, one), (None, one), (5, one + " more"), (None, two), (None, two), (5, three), (9, None)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, one + " more"), (None, two), (5, three), (9, None)}
    assert len(kept) == 4


def test_only_distinctive_benchmark_passages_drop_documents(spark, scratch):
    question, chinese = "Which of these two made up rivers is longer", "哪一条虚构的河流更长"
    items = [("1", "Paris"), ("2", question), ("3", chinese), ("4", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["We flew to Paris, Paris, " + "Paris " * 12, f"Quiz: {question.lower()}?", f"({chinese})", None]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()) == [0, 3]
