"""Operators on single texts, against plain re-statements and on held-out rows.  All texts, names and secrets are made up."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch.llm import decontamination, language_id, personal_data, quality, secret_scan, source_mixing, token_counts, toxicity

ODD_TEXTS = [None, "", " \n\t ", "é😀", "a" * 200_000, "1 " * 20_000, "\x00\x01"]


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_benchmark_passages_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    word = lambda n: [f"w{i}" for i in random.integers(0, 8, n)]
    items = [(i, " ".join(word(n))) for i, n in enumerate([4, 5, 6, 9, 2])] + [(9, None), (None, "w1 w2"), (10, "--"), (0, "ü w0")]
    texts = [", ".join(word(60)).upper() for _ in range(20)] + ["Ü! w0", *ODD_TEXTS]

    def expected(text):
        words, hit, found = decontamination.words_of(text), set(), set()
        for item_id, item in items:
            w = decontamination.words_of(item)
            for window in [w[i : i + 4] for i in range(max(1, len(w) - 3))] if w else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        found |= {str(item_id)} - {"None"}
        return len(words), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for max_words in (500_000, 20):  # one automaton, and several
        found = decontamination.find_benchmark_passages(table(spark, texts), benchmark, window=4, max_words=max_words)
        for row in found.collect():
            hits = row.benchmark_hits
            assert (hits.n_words, hits.n_hit, hits["items"]) == expected(row.text)
            inside = [w for p in hits.passages for w in decontamination.words_of(row.text[p.start : p.end])]
            assert len(inside) == hits.n_hit
    nothing = decontamination.find_benchmark_passages(table(spark, texts), benchmark.limit(0)).collect()
    assert {r.benchmark_hits.n_hit for r in nothing} == {0}


def test_token_counts_match_word_by_word_search(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.0, "abab": -4.0, "▁abb": -6.0, "é": -5.0, "a": -3.5}
    vocabulary = token_counts.Vocabulary(pieces, -9.0)

    def count(word):
        best = [(0.0, 0)] + [(-np.inf, 0)] * len(word)
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(best[end - 1][0] - 9.0 * n, best[end - 1][1] + n)]
            options += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            best[end] = max(options, key=lambda o: o[0])
        return best[-1][1]

    texts = ["abab abb ab", "abb\nabba é 😀", "b a ab aba abab ababb", *ODD_TEXTS[:4]]
    found = token_counts.count_tokens(table(spark, texts), vocabulary).collect()
    assert [r.n_tokens for r in sorted(found)] == [sum(count("▁" + w) for w in (t or "").split()) for t in texts]


def test_secrets_and_window_entropy(spark):
    random = np.random.default_rng(4)
    for length in (5, 20, 60):
        s = "".join(random.choice(list("abcdefgh"), length))
        windows = [s[i : i + 20] for i in range(length - 19)]
        entropy = [-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows]
        assert secret_scan.highest_window_entropy(s, 20) == pytest.approx(max(entropy, default=0))
    texts = {
        'é Token = "abcdefgh" token=short': ["assign:2:19"],
        "AKIAABCDEFGHIJKL AKIAABC": ["access:0:16"],
        "x" + "0123456789abcdef" * 2 + "g": ["hex:1:33"],
        "see kT9vQ2mZx7LpR4wN8sBcY1fH today": ["entropy:4:28"],
        "id 123e4567-e89b-12d3-a456-426614174000 and /usr/local/share/dictionary/words": [],
    }
    found = secret_scan.find_secrets(table(spark, [*texts, *ODD_TEXTS])).collect()
    spans = [[f"{s.kind}:{s.start}:{s.end}" for s in r.secrets] for r in sorted(found)]
    odd = [["hex:0:200000"] if t == "a" * 200_000 else [] for t in ODD_TEXTS]
    assert spans == [*texts.values(), *odd]


def test_personal_data_matches_plain_search(spark):
    texts = [
        "a@b.c_d@e.f x@y", "+49 (30) 123-4567. call 030 1234567", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111",
        "😀 bob@example.com", "order 2020-01-02 12", "4111\x011111 1111 1111", *ODD_TEXTS,
    ]
    documents = table(spark, texts)
    classifier = personal_data.train_span_classifier(documents)
    found = personal_data.find_personal_data(documents, classifier)
    found = found.withColumn("clean", personal_data.redacted(F.col("text"), F.col("personal_data")))
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for row in rows:
        spans = [(s.start, s.end) for s in row.personal_data if s.kind == "email"]
        assert spans == [m.span() for m in email.finditer(row.text or "")]
    assert [r.clean for r in rows[2:6]] == ["[ip].[ip] 300.1.1.1", "[card]", "😀 [email]", "order 2020-01-02 12"]
    assert rows[1].clean == "[phone]. call [number]"
    assert [r.clean for r in rows[6:]] == ["4111\x011111 1111 1111", *ODD_TEXTS]
    empty = documents.limit(0)
    assert personal_data.find_personal_data(empty, personal_data.train_span_classifier(empty)).collect() == []


def test_mix_meets_targets(spark):
    random = np.random.default_rng(5)
    rows = [(i, "w " * int(n), ["a", "b", "c", None][i % 4]) for i, n in enumerate(random.integers(0, 60, 400))]
    documents = spark.createDataFrame([*rows, (401, None, "a")], "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(documents).toPandas()
    assert mix.taken.equals(mix["size"] * mix.copies) and mix.copies.between(0, 2).all() and len(mix) == 401
    mix["source"] = mix.doc_id.map({r[0]: r[2] or "" for r in [*rows, (401, None, "a")]})
    sums = mix.groupby("source").agg({"taken": "sum", "size": "sum", "source_size": "first", "target": "first"})
    assert (abs(sums.taken - sums.target) <= 60).all() and (sums.target <= 2 * sums["size"]).all()
    assert (sums["size"] == sums.source_size).all() and sums.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    again = source_mixing.mix_sources(documents.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.taken)) == dict(zip(again.doc_id, again.taken))
    assert source_mixing.mix_sources(documents.limit(0)).collect() == []


def test_quality_separates_held_out_documents(spark):
    random = np.random.default_rng(6)
    prose = lambda: "\n".join(" ".join(random.choice(["the", "cat", "sat", "on", "a", "mat"], 9)).capitalize() + "." for _ in range(5))
    junk = lambda: "\n".join(" | ".join(random.choice(["BUY", "NOW", "$$$"], 9)) for _ in range(5))
    sample = [(make(), label) for make, label in ((prose, 1), (junk, 0)) for _ in range(40)]
    model = quality.train_quality(sample)
    scored = quality.score_quality(table(spark, [prose(), junk(), *ODD_TEXTS]), model).collect()
    scores = [r.quality for r in sorted(scored, key=lambda r: r.doc_id)]
    assert scores[0] > 0.8 and scores[1] < 0.2 and all(0 <= s <= 1 for s in scores)
    assert quality.train_quality([]).scores([None, "text"]).tolist() == pytest.approx([0.5, 0.5])


def test_toxicity_ignores_group_names(spark):
    random = np.random.default_rng(7)
    filler = lambda: " ".join(random.choice(["we", "met", "some", "today", "and", "talked"], 8))
    # In this made-up sample one group is named mostly in toxic texts.
    sample = [(f"{filler()} women are awfulword", 1) for _ in range(60)] + [(f"{filler()} men are kind", 0) for _ in range(300)]
    free, fair = toxicity.train_toxicity(sample, penalty=0.0), toxicity.train_toxicity(sample)

    def score(model, *texts):
        scored = toxicity.score_toxicity(table(spark, texts), model).collect()
        return [r.toxicity for r in sorted(scored, key=lambda r: r.doc_id)]

    neutral, toxic = score(fair, "women met today", "they are awfulword")
    assert neutral < 0.3 < toxic and neutral < score(free, "women met today")[0]
    assert all(0 <= s <= 1 for s in score(fair, *ODD_TEXTS)) and score(toxicity.train_toxicity([]), "x")[0] <= 0.5


def test_languages_combine_evidence(spark):
    words = {"en": "the and with that", "de": "und der nicht schön", "fr": "les est une très"}
    documents = spark.createDataFrame([(w * 20, k) for k, w in words.items()] + [("x", None)], "text string, lang string")
    html = '<html lang="{}"><script>the the</script><p>{}</p></html>'
    pages = [(i, f"http://h{i % 3}.x.com/", html.format(k, w)) for i, (k, w) in enumerate(list(words.items()) * 4)]
    pages += [(90, "http://h1.x.com/", None), (91, None, html.format("fr", "")), (92, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    model = language_id.train_text_model(documents)
    found = {r.page_id: r.language for r in language_id.identify_languages(table, model).collect()}
    assert [found[i] for i in range(12)] == list(words) * 4
    assert found[90] == "de" and found[91] == "fr" and found[92] in words and len(found) == len(pages)
    nothing = language_id.train_text_model(documents.limit(0))
    assert language_id.identify_languages(table, nothing).count() == len(pages)
    assert language_id.identify_languages(table.limit(0), model).collect() == []
