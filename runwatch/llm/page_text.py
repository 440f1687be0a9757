"""Extracting the main text of web pages with a conditional random field over their blocks.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts.  Each
block is described by what its ancestors declare (the article itself, or a menu, header,
footer, sidebar, notice, advert, form or reader comments) and, where they declare nothing,
by its own tag, length, share of linked text and final mark.  The chain of a page's blocks
gets its most likely labels by Viterbi's algorithm; the blocks labelled as main text are joined.

The model learns from labelled pages, that is pages with the texts of their main blocks.
:func:`declared_pages` takes such pages from a table, where the markup says which part is
the article.  Each is shown to the model a second time without its declarations, so that the
model can also judge pages that have none.

Character references are decoded, white space inside a block becomes one blank, and blocks are
joined by one blank.  Nothing else of a main block is changed or left out.  Null and empty pages
have an empty text.  Tags left open are closed where the next block starts; a page may end anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm import chains

MAIN, ASIDE, UNSAID = "main", "aside", "unsaid"

# Names of tags, classes, ids and roles that tell what a part of a page is.
_MAIN_TAGS = frozenset("article main".split())
_MAIN_NAMES = frozenset("article articlebody content entry main post prose story".split())
_ASIDE_TAGS = frozenset("aside button dialog footer form header menu nav select svg".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice overlay pager pagination popup promo promoted recommended related replies reply search share sharing sidebar"
    " signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: A header inside the article holds its title.
_TITLES = frozenset(["header"])

_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time"
    " tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup and never shown as text.
_RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: A start tag of these ends an open element of the same kind, and text blocks also end an open paragraph.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Every alternative matches up to the end of the page if its own end is missing, so that a page is read once.
_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?""", re.S
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.I)
#: Whole words of a name, and those that capitals set apart.
_NAMES = re.compile(r"[A-Za-z]+"), re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

N_FEATURES = 10


@dataclass(slots=True)
class Block:
    """A leaf block: its text, what its ancestors declare it to be, its own tag, and the characters inside links."""

    text: str
    part: str
    tag: str
    linked: int


@dataclass(slots=True)
class _Open:
    """The elements open at a place in the page, and the text since the last block ended."""

    elements: list[tuple[str, str]] = field(default_factory=lambda: [("", UNSAID)])
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    linked: int = 0


def declared_part(tag: str, attributes: str, outer: str) -> str:
    """What an element is, by its tag, class, id and role, inside a part of the kind ``outer``."""
    if tag in ("html", "body"):
        return outer
    values = [value.strip("\"'") for value in _ATTRIBUTE.findall(attributes)] if attributes else []
    if tag in _MAIN_TAGS:
        names = {name.lower() for value in values for name in value.split()}
    else:
        names = {name.lower() for value in values for words in _NAMES for name in words.findall(value)}
    aside = (names & _ASIDE_NAMES) | ({tag} & _ASIDE_TAGS)
    if aside - _TITLES or (aside and outer != MAIN):
        return ASIDE
    if tag == "main" or (outer != ASIDE and (tag in _MAIN_TAGS or names & _MAIN_NAMES)):
        return MAIN
    return outer


def leaf_blocks(html: str | None) -> list[Block]:
    """The blocks with text of a page, in order."""
    html, at, blocks, now = html or "", 0, [], _Open()

    def add(text: str) -> None:
        if text:
            now.pieces.append(unescape(text) if "&" in text else text)
            now.linked += len(text) if now.links else 0

    def end_block() -> None:
        text = " ".join("".join(now.pieces).split())
        if text:
            tag, part = now.elements[-1]
            blocks.append(Block(text, part, tag, min(now.linked, len(text))))
        now.pieces, now.linked, now.links = [], 0, 0

    while (found := _MARKUP.search(html, at)) is not None:
        add(html[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = found[1], found[2].lower()
        if tag == "a":
            now.links = 0 if closing else 1
        if tag == "br":
            now.pieces.append("\n")
        elif tag in _RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*+>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _INLINE:
            end_block()
            if closing:
                _close(now.elements, {tag})
            elif tag not in _EMPTY:
                _close(now.elements, _SELF_CLOSING.get(tag, {"p"}), innermost=True)
                now.elements.append((tag, declared_part(tag, found[3], now.elements[-1][1])))
    add(html[at:])
    end_block()
    return blocks


def _close(elements: list[tuple[str, str]], tags: set[str], innermost: bool = False) -> None:
    """End the last open element with one of the ``tags`` and all inside it, or only if it is the innermost one."""
    for i in range(len(elements) - 1, 0, -1):
        if elements[i][0] in tags:
            del elements[i:]
            return
        if innermost:
            return


def block_features(blocks: list[Block], declared: bool = True) -> np.ndarray:
    """A row for each block; with ``declared=False`` as if no ancestor said what the block is."""
    rows = np.zeros((len(blocks), N_FEATURES))
    for row, block in zip(rows, blocks):
        if declared and block.part != UNSAID:
            row[0 if block.part == MAIN else 1] = 1
            continue
        row[2] = 1
        row[3] = block.tag in ("h1", "h2", "h3", "h4", "h5", "h6")
        row[4] = block.tag in ("p", "blockquote", "pre")
        row[5] = block.tag in ("li", "td", "th", "dt", "dd")
        row[6] = np.log1p(len(block.text)) / 5
        row[7] = block.linked / len(block.text)
        row[8] = block.text[-1] in ".!?:;\"'»”"
        row[9] = block.linked == len(block.text)
    return rows


def untrained_model() -> chains.Chain:
    """Follows the declarations; without any, takes long blocks that are not links."""
    return chains.Chain(np.array([4.0, -4, -2, 0, 1, 0, 2, -2, 1, -2]), np.ones(2))


#: A page's markup and the texts of its main blocks.
LabelledPage = tuple[str, list[str]]


def declared_pages(pages: DataFrame, html: str = "html", size: int = 400, max_length: int = 200_000) -> list[LabelledPage]:
    """Up to ``size`` different pages of at most ``max_length`` characters whose markup declares an article.

    A hash chooses them before their text is looked at, so only the chosen pages reach the driver.
    """
    page = F.col(html)
    declaring = pages.where((F.length(page) <= max_length) & page.rlike(r"(?i)<(article|main)\b"))
    hashed = declaring.select(F.xxhash64(page).alias("hash"), page.alias("html"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(size)
    rows = hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("html").alias("html")).collect()
    return [(row.html, [block.text for block in leaf_blocks(row.html) if block.part == MAIN]) for row in sorted(rows)]


def train_extractor(labelled: list[LabelledPage], steps: int = 150) -> chains.Chain:
    """Fit the chain to labelled pages; without any, the untrained model is returned."""
    model, features, lengths, labels = untrained_model(), [], [], []
    for html, main in labelled:
        blocks, texts = leaf_blocks(html), set(main)
        for declared in (True, False) if blocks else ():
            features.append(block_features(blocks, declared))
            lengths.append(len(blocks))
            labels += [float(block.text in texts) for block in blocks]
    if features:
        chains.fit(model, [(np.concatenate(features), np.array(lengths), np.array(labels))], steps, ridge=1e-3)
    return model


def extract_text(pages: DataFrame, model: chains.Chain, html: str = "html", output: str = "text") -> DataFrame:
    """Add the column ``output``: the main text of each page.  A column of that name is replaced."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array((main_text(value.as_py(), model) for value in column), pa.string(), size=len(column))

    return pages.withColumn(output, extract(F.col(html)))


def main_text(html: str | None, model: chains.Chain) -> str:
    """The main text of one page."""
    blocks = leaf_blocks(html)
    if not blocks:
        return ""
    labels = model.best_labels(block_features(blocks), np.array([len(blocks)]))
    return " ".join(block.text for block, label in zip(blocks, labels) if label)
