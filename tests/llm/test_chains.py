"""The two-label chains against enumerating all labellings, and the text of made-up web pages."""

from __future__ import annotations

import time
from itertools import pairwise, product

import numpy as np
import pytest

from runwatch.llm import chains, page_text, quality


def test_chains_match_all_labellings():
    random = np.random.default_rng(5)
    lengths = np.array([3, 1, 6, 2, 6, 4])
    features = random.normal(size=(lengths.sum(), 3))
    chain = chains.Chain(random.normal(size=3), np.array([0.7, -0.4]))
    expected, best, equal = [], [], np.zeros(2)
    for part in np.split(features, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(part))))
        same = np.array([[sum(a == b == k for a, b in pairwise(y)) for k in (0, 1)] for y in labellings])
        score = labellings @ (part @ chain.weights) + same @ chain.stay
        share = np.exp(score) / np.exp(score).sum()
        expected += (share @ labellings).tolist()
        best += labellings[score.argmax()].tolist()
        equal += share @ same
    probability, found = chain.marginals(features, lengths)
    assert probability == pytest.approx(expected) and found == pytest.approx(equal)
    assert chain.best_labels(features, lengths).tolist() == best


def test_fitting_finds_the_labels_of_a_pattern():
    random = np.random.default_rng(6)
    labels = np.repeat(random.integers(0, 2, 300), 5).astype(float)
    features = np.stack([np.ones(1500), 2 * labels + random.normal(size=1500)], axis=1)
    chain = chains.Chain(np.zeros(2), np.zeros(2))
    chains.fit(chain, [(features, np.full(30, 50), labels)], steps=100)
    alone = ((chain.alone(features) > 0.5) == labels).mean()
    assert (chain.best_labels(features, np.full(30, 50)) == labels).mean() > alone + 0.05


def test_long_and_many_lined_documents_are_scored_in_little_memory():
    good, bad = "A short line of plain words.\n", "BUY | NOW | $$$ | BUY\n"
    model = quality.train_quality([(good * n, 1) for n in range(1, 30)] + [(bad * n, 0) for n in range(1, 30)])
    started = time.monotonic()
    scores = model.scores([good * 100_000, None, bad, good, *[bad] * 2000])
    assert scores[0] > 0.5 > scores[2] and scores[3] > 0.5 and time.monotonic() - started < 60
    assert scores[[2, 3]] == pytest.approx(model.scores([bad, good]))


ARTICLE = "<article><h1>Made-up&nbsp;news</h1><p><b>One &amp; two<br><p>three\n <i>fo</i>ur</p>{}</article>"
TEXT = "Made-up news One & two three four"
PAGE = (
    '<html><head><title>No</title><script>var a = "</p>";</script><style>p{{}}</style></head><body class="with-sidebar">'
    '<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></nav><div class="ad">Buy this now.</div>'
    "{}<footer>&copy; nobody</footer></body></html>"
)


@pytest.fixture(scope="module")
def model(spark):
    pages = [(i, PAGE.format(ARTICLE.format(f"<p>Page {i} goes on.</p><p>And on.</p>"))) for i in range(30)]
    table = spark.createDataFrame([*pages, (99, None), (98, "<article>" + "x" * 300_000)], "page_id long, html string")
    labelled = page_text.declared_pages(table, size=20)
    assert len(labelled) == 20 and all(main[:2] == ["Made-up news", "One & two"] for _, main in labelled)
    return page_text.train_extractor(labelled)


@pytest.mark.parametrize(
    "inside, outside",
    [
        ("", ""),
        ('<div id="comments"><h2>Replies</h2><article class="comment"><p>I do not agree.</p></article></div>', ""),
        ('<form action="/x"><label>Name</label><input></form><aside><p>See also this long text.</p></aside>', ""),
        ("<!-- <p>hidden</p> --><noscript>Enable it</noscript><textarea>typed", ""),
        ("", '<div class="cookie-notice"><p>We store cookies on your device.</p></div>'),
        ("", "<header><h2>Site name</h2></header><div class='sideBar'><p>Most read this week.</p></div>"),
        ("", "<div class=ad>never closed"),
    ],
)
def test_main_text_leaves_out_the_rest_of_a_page(model, inside, outside):
    page = outside + ARTICLE.format(inside)
    if "never closed" in outside:
        page = page.replace("article>", "main>")
    assert page_text.main_text(PAGE.format(page), model) == TEXT


def test_pages_without_declarations_and_cut_off_pages(model):
    plain = "<h1>Title</h1><p>This is a sentence of the text.</p><p>This is another one.</p>"
    page = f'<div><a href="/">Home</a></div><div><a href="/x">More</a></div><div>{plain}</div>'
    assert page_text.main_text(page, model) == "Title This is a sentence of the text. This is another one."
    whole = PAGE.format(ARTICLE.format(""))
    assert page_text.main_text(whole[: whole.index("ur</p>")], model) == TEXT[:-2]


def test_pages_with_odd_rows_and_clashing_columns(spark, model):
    rows = [(1, PAGE.format(ARTICLE.format("")), "clash"), (2, None, None), (3, "", "clash"), (3, "", "clash")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = page_text.extract_text(pages, model)
    assert sorted((r.page_id, r.text) for r in found.collect()) == [(1, TEXT), (2, ""), (3, ""), (3, "")]
    assert page_text.extract_text(pages.limit(0), model).collect() == []
    assert page_text.declared_pages(pages.limit(0)) == []
    assert page_text.main_text(PAGE.format(ARTICLE.format("")), page_text.train_extractor([])) == TEXT


@pytest.mark.parametrize("part", ["<!--", '<a "', "<", '<p title="', "<script>", "<p>", "<div class=x>", "&#", "= <a =    "])
def test_unclosed_markup_takes_linear_time(model, part):
    started = time.monotonic()
    page_text.main_text(part * 100_000, model)
    assert time.monotonic() - started < 10
