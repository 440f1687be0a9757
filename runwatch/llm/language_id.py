"""Identifying the language of web pages by combining independent evidence.

Bayes' rule combines, for every language,

- the likelihood of the page's visible text, from hashed character trigrams
  counted over all documents of known language,
- the language that the markup declares,
- the suffix of the address's host, and
- a prior from the other pages of the same host, smoothed towards its registered
  domain, and that towards all pages.

How much a declaration or suffix says is itself estimated: grouped aggregations
count how often each value goes with the language that the text suggests.

Pages without text, address or declaration are judged by the evidence they have;
a page with none gets the most common language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.arrays import bound
from runwatch.llm.common import stored

TRIGRAMS = 1 << 14  # hash buckets for each language
# What is never closed reaches to the end of the page, so that a page is read once.
_HIDDEN = re.compile(r"(?is)<!--(?:.*?-->|.*)|<(script|style)\b(?:.*?</\1\s*>|.*)|<[a-z/!?][^>]*+>?|&#?\w+;")


def visible_text(html: str | None) -> str:
    """The text of a page without tags, scripts, styles, comments and character references."""
    return _HIDDEN.sub(" ", html or "")


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs among the trigrams of the text's letters in lower case."""
    letters = " ".join(re.findall(r"[^\W\d_]+", (text or "").lower()))
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < 3:
        return np.zeros(TRIGRAMS, np.int64)
    hashes = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1]) * np.uint32(0x85EBCA77) ^ codes[2:]
    return np.bincount((hashes * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - 14), minlength=TRIGRAMS)


@dataclass(frozen=True)
class TextModel:
    """How likely each language makes a trigram: a value of its own for those that never occur in it, and what others add.

    ``added`` holds, bucket after bucket, the languages in which it occurs; ``starts`` says where a bucket's part begins.
    """

    languages: list[str]
    unseen: np.ndarray
    starts: np.ndarray
    language: np.ndarray
    added: np.ndarray

    def log_likelihoods(self, counts: np.ndarray) -> np.ndarray:
        """The logarithm of the likelihood of trigram counts under each language."""
        seen = np.flatnonzero(counts)
        n = self.starts[seen + 1] - self.starts[seen]
        places = np.arange(n.sum()) + np.repeat(self.starts[seen] - (np.cumsum(n) - n), n)
        weights = self.added[places] * np.repeat(counts[seen], n)
        return counts.sum() * self.unseen + np.bincount(self.language[places], weights, len(self.languages))


def train_text_model(documents: DataFrame) -> TextModel:
    """Trigram statistics of every value of ``lang``, from all documents."""
    known = documents.where("lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                name = language.as_py()
                if name not in totals:
                    totals[name] = np.zeros(TRIGRAMS, np.int64)
                totals[name] += trigram_counts(text.as_py())
        for language, total in totals.items():
            # The first bucket is listed in any case, so that a language without text is known too.
            buckets = np.union1d(np.flatnonzero(total), [0])
            yield pa.record_batch({"lang": pa.array([language] * len(buckets), pa.string()), "bucket": buckets, "n": total[buckets]})

    parts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = sorted((row.bucket, row.lang, row.n) for row in parts.collect())
    languages = sorted({lang for _, lang, _ in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    bucket, n = np.array([r[0] for r in rows], np.int64), np.array([r[2] for r in rows], float)
    language = np.array([number[r[1]] for r in rows], np.int64)
    totals = np.bincount(language, n, len(languages)) + TRIGRAMS / 2  # every trigram counts half a time more
    return TextModel(languages, np.log(0.5 / totals), np.searchsorted(bucket, np.arange(TRIGRAMS + 1)), language, np.log1p(2 * n))


def _text_evidence(model: TextModel, most: int):
    """A column function: the text's log-likelihood under each language, as if it had at most ``most`` trigrams,
    and the number of the likeliest language, null for a page without text."""

    @F.arrow_udf("struct<text:array<double>,vote:int>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("text", pa.list_(pa.float64())), ("vote", pa.int32())])

        def one(html: str | None) -> dict:
            counts = trigram_counts(visible_text(html))
            n = counts.sum()
            likelihood = model.log_likelihoods(counts) * (min(n, most) / max(n, 1))
            return {"text": (likelihood - likelihood.max()).tolist(), "vote": int(likelihood.argmax()) if n else None}

        for pages in batches:
            yield pa.array((one(p.as_py()) for p in pages), kind, size=len(pages))

    return evidence


def address_parts(url: Column) -> dict[str, Column]:
    """Host, registered domain (its last two labels) and suffix of an address; null if there is none."""
    host = F.lower(F.nullif(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    return {"host": host, "domain": F.substring_index(host, ".", -2), "suffix": F.substring_index(host, ".", -1)}


def declared_language(html: Column) -> Column:
    """The main language subtag that the page's root element declares, or null."""
    root = F.regexp_extract(html, r"(?i)<html\b[^>]*", 0)
    declared = F.regexp_extract(root, r"""(?i)\slang\s*+=\s*+["']?([A-Za-z]{2,3})\b""", 1)
    return F.lower(F.nullif(declared, F.lit("")))


def identify_languages(
    pages: DataFrame,
    text_model: TextModel,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    most_trigrams: int = 40,
    smoothing: float = 5.0,
) -> DataFrame:
    """``(page_id, language, probability, text_language, declared, host)`` for each row of ``pages``.

    A text counts as at most ``most_trigrams`` independent observations.
    ``smoothing`` is the number of pages that a host's domain, and a domain's whole
    collection, weigh in its prior.  A model without languages gives null.
    """
    languages = text_model.languages
    if not languages:
        nothing = [F.lit(None).cast(t).alias(n) for n, t in (("language", "string"), ("probability", "double"), ("text_language", "string"))]
        parts = [declared_language(F.col(html)).alias("declared"), address_parts(F.col(url))["host"].alias("host")]
        return pages.select(F.col(page_id).alias("page_id"), *nothing, *parts)
    found = pages.select(
        F.col(page_id).alias("page_id"),
        declared_language(F.col(html)).alias("declared"),
        *[part.alias(name) for name, part in address_parts(F.col(url)).items()],
        _text_evidence(text_model, most_trigrams)(F.col(html)).alias("evidence"),
    )
    found = stored(found.select("*", "evidence.*").drop("evidence"), "language_evidence")
    judged = found.join(F.broadcast(_votes(found, len(languages), "all_votes")))
    for key in ("domain", "host", "declared", "suffix"):
        votes = _votes(found.where(F.col(key).isNotNull()), len(languages), f"{key}_votes", F.col(key).alias("_key"))
        judged = judged.join(votes, F.col(key) == F.col("_key"), "left").drop("_key")
    return judged.select("page_id", *_posterior(languages, smoothing), "declared", "host")


def _votes(found: DataFrame, n: int, name: str, *key: Column) -> DataFrame:
    """Per ``key``, the number of votes for each of ``n`` languages; counted before any are brought together."""
    counts = found.groupBy(*key, "vote").agg(F.count(F.lit(1)).cast("double").alias("n"))
    keys = ["_key"] if key else []
    entries = counts.groupBy(*keys).agg(F.collect_list(F.when(F.col("vote").isNotNull(), F.struct("vote", "n"))).alias("entries"))

    def votes_for(i: Column) -> Column:
        return F.coalesce(F.get(F.filter("entries", lambda e: e["vote"] == i), F.lit(0))["n"], F.lit(0.0))

    return entries.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(n - 1)), votes_for).alias(name))


def _posterior(languages: list[str], smoothing: float) -> list[Column]:
    n = len(languages)
    keys = ("all", "declared", "suffix", "domain", "host")

    def others(key: str) -> Column:
        """Votes of other pages for each language, and their sum."""
        votes = F.coalesce(f"{key}_votes", F.array_repeat(F.lit(0.0), n))
        own = lambda i: F.when(F.col("vote") == i, 1.0).otherwise(0.0)
        left = F.transform(votes, lambda x, i: F.greatest(F.lit(0.0), x - own(i)))
        return bound(left, lambda v: F.struct(v.alias("votes"), F.aggregate(v, F.lit(0.0), Column.__add__).alias("total")))

    def log_posterior(evidence: Column, i: Column, of: Column) -> Column:
        def smoothed(key: str, prior: Column) -> Column:
            return (of[key]["votes"][i] + smoothing * prior) / (of[key]["total"] + smoothing)

        overall = (of["all"]["votes"][i] + 1) / (of["all"]["total"] + n)
        for key in ("declared", "suffix"):
            # How much more often the value goes with this language than languages do overall.
            evidence = evidence + F.log(smoothed(key, overall) / overall)
        return evidence + F.log(smoothed("host", smoothed("domain", overall)))

    evidence = F.struct(*[others(key).alias(key) for key in keys])
    scores = bound(evidence, lambda of: F.transform("text", lambda t, i: log_posterior(t, i, of)))
    highest = bound(scores, lambda s: bound(F.array_max(s), lambda top: F.struct(
        F.array_position(s, top).cast("int").alias("at"),
        F.aggregate(s, F.lit(0.0), lambda total, x: total + F.exp(x - top)).alias("total"),
    )))
    names = F.array(*map(F.lit, languages))
    return [
        F.element_at(names, highest["at"]).alias("language"),
        (1 / highest["total"]).alias("probability"),
        F.get(names, F.col("vote")).alias("text_language"),
    ]
