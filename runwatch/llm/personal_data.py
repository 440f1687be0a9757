"""Finding personal data by letting several weak labelers vote and learning how far to trust each.

Email addresses, IP addresses, card numbers and telephone numbers in their strict
formats are always reported.  Looser candidates, numbers written in groups and
email addresses written out with "at", are judged by a classifier:

1. Labelers vote for or against every candidate, strict ones included, or
   abstain: one by format, one by lists of known beginnings and endings, one by
   the words before the candidate.
2. Expectation-maximisation estimates, from the counts of vote patterns over all
   texts, how reliable each labeler is and how likely each pattern is personal data.
3. A logistic regression learns these probabilities from the votes and the shape
   of the candidates, and decides on the loose ones.

Texts are searched and scored with DataFrame functions only.  What reaches the
driver is one row per combination of votes and shape, a few thousand at most.

Null and empty texts have no findings.  Offsets count code points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.arrays import before_each, bound, in_parts

#: Strict formats, in the order in which findings with the same start are listed.  A match that
#: fails in the middle of a run of characters isn't tried again from within the run.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "written_email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,63}+(?:(?:\.| ?[\[(] ?dot ?[\])] ?)[a-z0-9-]{1,63}+){1,5}+",
    "number": r"(?<![A-Za-z0-9.+])\(?[0-9]{2,5}\)?[\x20./-][0-9](?:[\x20./-]?[0-9]){5,12}(?![A-Za-z0-9])",
}
KINDS = (*FORMATS, *LOOSE)

#: Endings of addresses, beginnings of card numbers and calling codes that are in common use.
KNOWN_PARTS = r"(?i)[.](com|org|net|edu|gov|io|de|fr|es|uk|it|eu)$|^(4|5[1-5]|3[47]|6011)[0-9 -]{11,}$|^[+](1|33|34|39|44|49)[^0-9]"
#: Parts of dates, versions and ranges of years.
HARMLESS_PARTS = r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$"
CONTACT_WORDS = r"(?i)(mail|phone|tel|mobile|call|fax|contact|card|visa|telefon|handy|karte|appel|carte|correo|tarjeta|llam)[^0-9]{0,12}$"
OTHER_NUMBER_WORDS = r"(?i)(isbn|issn|order|invoice|version|page|serial|item|no[.]|nr[.]|#|[$€£])[^0-9]{0,6}$"

LABELERS = ("format_vote", "list_vote", "context_vote")
SHAPE = ("kind", "digits", "grouped")
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, with their offsets and up to 30 characters before them."""
    mark, other = "\x01", "\x02"  # neither is part of any format
    marked = F.regexp_replace(F.translate(text, mark, other), pattern, f"{mark}$0{mark}")

    def located(pieces: Column, starts: Column) -> Column:
        """Every second piece is a match."""

        def match(i: Column) -> Column:
            start = starts[i].cast("int")
            return F.struct(
                start.alias("start"),
                (start + F.length(pieces[i])).alias("end"),
                pieces[i].alias("value"),
                F.substring(pieces[i - 1], -30, 30).alias("before"),
            )

        return F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), match)

    def with_starts(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda piece: F.length(piece).cast("long"))
        return bound(before_each(lengths, Column.__add__, 0), lambda starts: located(pieces, starts))

    found = bound(F.split(marked, mark), with_starts)
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_FOUND))


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of a strict format is kept."""
    if kind == "ip":
        return F.forall(F.split(value, "[.]"), lambda part: part.cast("double") <= 255)
    n_digits = F.length(only_digits(value))
    if kind == "card":
        return F.when(n_digits.between(12, 19), luhn_valid(only_digits(value))).otherwise(False)
    return n_digits.between(9, 15) if kind == "phone" else F.lit(True)


def _valid_matches(text: Column, kind: str) -> Column:
    return F.filter(matches(text, FORMATS[kind]), lambda m: valid(kind, m["value"]))


def _with_kind(found: Column, kind: str) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
            m["value"].alias("value"),
            m["before"].alias("before"),
        ),
    )


def candidates(text: Column) -> Column:
    """Strict findings, and loose ones that overlap none of them, by start and then by kind."""
    strict = F.concat(*[_with_kind(_valid_matches(text, k), k) for k in FORMATS])
    loose = F.concat(*[_with_kind(matches(text, p), k) for k, p in LOOSE.items()])
    both = F.struct(strict.alias("strict"), loose.alias("loose"))
    merged = bound(both, lambda b: F.concat(b["strict"], _clear_of(b["loose"], b["strict"])))
    return F.coalesce(F.array_sort(merged), F.array())


def _clear_of(loose: Column, strict: Column) -> Column:
    """The loose findings that overlap no strict one.

    In the order of where loose findings end and strict ones start, a loose one overlaps
    if any strict one before it ends after its start.
    """
    number, nothing = F.lit(-1), F.lit(-1).cast("long")
    starts = F.transform(strict, lambda s: F.struct(
        s["start"].alias("at"), F.lit(1).alias("order"), s["end"].cast("long").alias("reach"), number.alias("loose")
    ))
    ends = F.transform(loose, lambda m, i: F.struct(
        m["end"].alias("at"), F.lit(0).alias("order"), nothing.alias("reach"), i.alias("loose")
    ))

    def clear(events: Column) -> Column:
        reached = before_each(F.transform(events, lambda e: e["reach"]), F.greatest, -1)
        judged = F.zip_with(events, reached, lambda e, r: F.struct(e["loose"].alias("loose"), r.alias("reach")))
        free = F.filter(judged, lambda j: (j["loose"] >= 0) & (j["reach"] <= loose[j["loose"]]["start"]))
        return F.transform(free, lambda j: loose[j["loose"]])

    kept = bound(F.array_sort(F.concat(starts, ends)), clear)
    return F.when((F.size(loose) > 0) & (F.size(strict) > 0), kept).otherwise(loose)


def votes(candidate: Column) -> dict[str, Column]:
    """Each labeler's vote: 1 for personal data, -1 against, 0 to abstain."""
    value, before = candidate["value"], candidate["before"]
    n_digits = F.length(only_digits(value))
    strict = candidate["kind"].isin(*FORMATS)
    return {
        "format_vote": F.when(strict, 1).when(candidate["kind"] == "number", F.when(n_digits.between(9, 12), 0).otherwise(-1)).otherwise(0),
        "list_vote": F.when(F.regexp_like(value, F.lit(HARMLESS_PARTS)), -1).when(F.regexp_like(value, F.lit(KNOWN_PARTS)), 1).otherwise(0),
        "context_vote": F.when(F.regexp_like(before, F.lit(CONTACT_WORDS)), 1).when(F.regexp_like(before, F.lit(OTHER_NUMBER_WORDS)), -1).otherwise(0),
    }


def shape(candidate: Column) -> dict[str, Column]:
    """What the classifier sees of a candidate besides the votes."""
    value = candidate["value"]
    return {
        "kind": candidate["kind"],
        "digits": F.least(F.floor(F.length(only_digits(value)) / 3), F.lit(6)).cast("int"),
        "grouped": F.regexp_like(value, F.lit("[ ()-]")).cast("int"),
    }


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of ``name=value`` features, and each labeler's estimated share of right votes."""

    weights: dict[str, float]
    reliability: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        margin = F.lit(self.weights.get("offset", 0.0))
        for name, column in {**votes(candidate), **shape(candidate)}.items():
            of_value = {k.partition("=")[2]: w for k, w in self.weights.items() if k.startswith(f"{name}=")}
            for value, weight in of_value.items():
                margin = margin + F.when(column.cast("string") == value, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))


def train_span_classifier(documents: DataFrame, text: str = "text") -> SpanClassifier:
    """Estimate the labelers' reliabilities from all candidates in all texts, and train the classifier on the outcome."""
    each = documents.select(F.explode(candidates(F.col(text))).alias("c"))
    described = each.select(*[v.alias(k) for k, v in {**votes(F.col("c")), **shape(F.col("c"))}.items()])
    patterns = described.groupBy(*LABELERS, *SHAPE).count().orderBy(*LABELERS, *SHAPE).collect()
    rows = [({k: row[k] for k in (*LABELERS, *SHAPE)}, row["count"]) for row in patterns]
    personal, reliability = estimate_reliabilities([(f["kind"], [f[k] for k in LABELERS], n) for f, n in rows])
    return SpanClassifier(_fit([f for f, _ in rows], [n for _, n in rows], personal), dict(zip(LABELERS, reliability)))


def estimate_reliabilities(
    patterns: Sequence[tuple[str, Sequence[int], int]], rounds: int = 50, prior: float = 0.8, strength: float = 10.0
) -> tuple[list[float], list[float]]:
    """For kinds of candidates with their votes and counts: each row's probability of personal data, and each labeler's share of right votes.

    ``prior`` is the share expected before any votes are seen; it weighs as much as
    ``strength`` votes.  Each kind has its own share of personal data, at first a half.
    """
    n_labelers = len(patterns[0][1]) if patterns else 0
    right = [prior] * n_labelers
    share = {kind: 0.5 for kind, _, _ in patterns}
    personal = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (kind, pattern, _) in enumerate(patterns):
            odds = math.log(share[kind] / (1 - share[kind]))
            odds += sum(v * math.log(r / (1 - r)) for v, r in zip(pattern, right))
            personal[i] = 1 / (1 + math.exp(-odds))
        for kind in share:
            of_kind = [(n, p) for (k, _, n), p in zip(patterns, personal) if k == kind]
            share[kind] = (sum(n * p for n, p in of_kind) + strength / 2) / (sum(n for n, _ in of_kind) + strength)
        for k in range(n_labelers):
            cast = agreed = 0.0
            for (_, pattern, n), p in zip(patterns, personal):
                if pattern[k]:
                    cast += n
                    agreed += n * (p if pattern[k] > 0 else 1 - p)
            right[k] = min(0.99, (agreed + prior * strength) / (cast + strength))
    return personal, right


def _fit(features: list[dict], counts: list[int], personal: list[float], steps: int = 300) -> dict[str, float]:
    """Logistic regression on soft labels; a pattern weighs as the logarithm of its count, so rare ones are heard."""
    named = [["offset", *(f"{k}={v}" for k, v in f.items())] for f in features]
    weights = {name: 0.0 for names in named for name in names}
    importance = [1 + math.log(n) for n in counts]
    total = sum(importance)
    for _ in range(steps):
        gradient = {name: -0.001 * w for name, w in weights.items()}
        for names, n, target in zip(named, importance, personal):
            error = n / total * (target - 1 / (1 + math.exp(-sum(weights[name] for name in names))))
            for name in names:
                gradient[name] += error
        weights = {name: w + 2.0 * gradient[name] for name, w in weights.items()}
    return weights


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    text: str = "text",
    output: str = "personal_data",
    threshold: float = 0.6,
) -> DataFrame:
    """Add the column ``output``: kind, start and end of all personal data in the whole text, by start and then by kind."""
    kept = F.filter(
        candidates(F.col(text)),
        lambda c: c["kind"].isin(*FORMATS) | (classifier.probability(c) >= threshold),
    )
    spans = F.transform(kept, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return documents.withColumn(output, spans)


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""

    def of_part(part: Column, _: Column) -> Column:
        # The part's own stretch of the text is cut out first, so that finding a place in it is quick.
        since = part[0]["gap"]
        return bound(F.substring(text, since + 1, F.element_at(part, -1)["start"] - since), lambda stretch: F.array_join(
            F.transform(part, lambda span: F.concat(
                F.substring(stretch, span["gap"] - since + 1, span["start"] - span["gap"]), F.lit("["), span["kind"], F.lit("]")
            )), "",
        ))

    reached = before_each(F.transform(spans, lambda span: span["end"].cast("long")), F.greatest, 0)
    with_gap = F.zip_with(spans, reached, lambda span, end: F.struct(end.cast("int").alias("gap"), span["start"].alias("start"), span["kind"].alias("kind")))
    first = F.filter(with_gap, lambda span: span["start"] >= span["gap"])
    replaced = bound(first, lambda kept: F.array_join(in_parts(kept, of_part), ""))
    end = F.array_max(F.transform(spans, lambda span: span["end"]))
    return F.when(F.size(spans) > 0, F.concat(replaced, F.substring(text, end + 1, F.length(text)))).otherwise(text)
