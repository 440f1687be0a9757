"""Texts that are hard because of their length or variety: many findings, unclosed tags, many languages.  All are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from runwatch.llm import arrays, language_id, personal_data, secret_scan


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1000])
def test_merging_before_each_element(spark, n):
    values = np.random.default_rng(n).integers(0, 100, n).tolist()
    df = spark.createDataFrame([(values,)], "v array<long>")
    sums, tops = df.select(
        arrays.before_each(F.col("v"), lambda a, b: a + b, 0), arrays.before_each(F.col("v"), F.greatest, -1)
    ).first()
    assert sums == [sum(values[:i]) for i in range(n)] and tops == [max(values[:i], default=-1) for i in range(n)]


def test_log_with_fifty_thousand_addresses(spark):
    line = "10.1.2.3 call 030 1234567\n"
    documents = spark.createDataFrame([(1, line * 25_000)], "doc_id long, text string")
    classifier = personal_data.SpanClassifier({"offset": 5.0}, {})
    started = time.monotonic()
    found = personal_data.find_personal_data(documents, classifier)
    clean = personal_data.redacted(F.col("text"), F.col("personal_data"))
    n, text = found.select(F.size("personal_data"), clean).first()
    assert n == 50_000 and text == "[ip] call [number]\n" * 25_000 and time.monotonic() - started < 60


def test_list_of_checksums_is_scanned_once():
    scanner = secret_scan.SecretScanner(secret_scan.EntropyRule())
    started = time.monotonic()
    spans = scanner.spans("".join(f"{i:040x} package-{i}.tar.gz.with-a-long-name\n" for i in range(30_000)))
    assert len(spans) == 30_000 and time.monotonic() - started < 20


def test_random_strings_of_letters_are_secrets_but_words_are_not():
    scanner = secret_scan.SecretScanner(secret_scan.EntropyRule())
    random = np.random.default_rng(3)
    letters = list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
    keys = ["".join(random.choice(letters, 32)) for _ in range(100)]
    assert sum(bool(scanner.spans(key)) for key in keys) >= 95
    words = ["BatchRunCompletionListenerFactory", "the_quick_brown_fox_jumps_over", "SOME-CONSTANT/WITH_MANY_WORDS", "donaudampfschifffahrtsgesellschaft"]
    assert not any(scanner.spans(word) for word in words)


@pytest.mark.parametrize("part", ["<!--", "<script>", "<", "<p ", "<html "])
def test_unclosed_markup_is_read_once(part):
    started = time.monotonic()
    language_id.visible_text(part * 100_000)
    assert time.monotonic() - started < 5


def test_every_language_has_a_text_model(spark):
    random = np.random.default_rng(4)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    words = {f"l{i:02d}": ["".join(random.choice(letters, 5)) for _ in range(30)] for i in range(60)}
    text = lambda language, n: " ".join(random.choice(words[language], n))
    documents = spark.createDataFrame([(text(k, 300), k) for k in words], "text string, lang string")
    pages = spark.createDataFrame(
        [(i, f"http://h{i % 7}.example.com/", f"<p>{text(k, 40)}</p>") for i, k in enumerate(words)], "page_id long, url string, html string"
    )
    found = language_id.identify_languages(pages, language_id.train_text_model(documents)).collect()
    assert {r.page_id: r.language for r in found} == dict(enumerate(words))
