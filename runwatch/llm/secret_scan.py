"""Finding credentials in texts: known formats, and random-looking strings by windowed entropy.

Three formats are always reported: assignments to a name such as ``password``
(``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``).  Every other long string of letters, digits and base64 symbols is a
candidate.  A window slides over a candidate's characters of each class; the
window's Shannon entropy is updated from the counts of the one character that
enters and the one that leaves.  A candidate whose entropy reaches the class's
threshold in any window is reported as ``entropy``, unless an allow-list
pattern matches it or a reported format covers it.

Null and empty texts have no spans.  Offsets count code points of the whole text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.common import SPANS

FORMATS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DIGIT = re.compile(r"[0-9]")
#: A word in small letters, perhaps with a capital first, or one in capitals.
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(frozen=True)
class CharacterClass:
    """Characters judged together, and the entropy in bits at which a window of them looks random."""

    characters: str
    threshold: float


@dataclass(frozen=True)
class EntropyRule:
    """Which strings are candidates and when they count as random.

    ``allowed`` are patterns of harmless strings: UUIDs, placeholders, dates and
    names with numbers.  Strings without digits are taken for words, joined by
    punctuation or capitals, if these have at least ``word_length`` letters on average.
    """

    shortest: int = 20
    window: int = 20
    word_length: float = 4.0
    classes: tuple[CharacterClass, ...] = (
        CharacterClass("0123456789abcdefABCDEF", 3.1),
        CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.75),
    )
    allowed: tuple[str, ...] = (
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
        r"(?i).*(example|placeholder|changeme|xxxx|1234567).*",
        r"[0-9/_=+-]+",
        r"(?=.*[0-9])([A-Za-z]+|[0-9]+)([/_=+-]+([A-Za-z]+|[0-9]+))*",
    )


def highest_window_entropy(characters: Sequence[str], window: int) -> float:
    """The greatest Shannon entropy, in bits, of any ``window`` consecutive characters (0 if there are fewer)."""
    if len(characters) < window:
        return 0.0
    # H = log2(w) - sum(c * log2(c)) / w, and one step changes two of the counts c.
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total = lowest = 0.0
    for i, entering in enumerate(characters):
        if i >= window:
            leaving = characters[i - window]
            n = counts[leaving]
            total += weight[n - 1] - weight[n]
            counts[leaving] = n - 1
        n = counts.get(entering, 0)
        total += weight[n + 1] - weight[n]
        counts[entering] = n + 1
        if i == window - 1 or i >= window and total < lowest:
            lowest = total
    return math.log2(window) - lowest / window


class SecretScanner:
    def __init__(self, rule: EntropyRule):
        self.rule = rule
        symbols = r"A-Za-z0-9+/_=-"
        self.candidate = re.compile(rf"(?<![{symbols}])[{symbols}]{{{rule.shortest},}}")
        self.allowed = re.compile("|".join(f"(?:{p})" for p in rule.allowed if not p.startswith("(?i)")) or r"(?!)")
        self.allowed_any_case = re.compile(
            "|".join(f"(?:{p[4:]})" for p in rule.allowed if p.startswith("(?i)")) or r"(?!)", re.I
        )
        self.classes = [(frozenset(c.characters), c.threshold) for c in rule.classes]

    def looks_random(self, string: str) -> bool:
        if self.allowed.fullmatch(string) or self.allowed_any_case.fullmatch(string):
            return False
        if not _DIGIT.search(string):
            words = _WORD.findall(string)
            if sum(map(len, words)) >= self.rule.word_length * len(words):
                return False
        return any(
            highest_window_entropy([c for c in string if c in characters], self.rule.window) >= threshold
            for characters, threshold in self.classes
        )

    def known_formats(self, text: str) -> Iterator[tuple[str, int, int]]:
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 8:
                yield "assign", *m.span()
        for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
            for m in pattern.finditer(text):
                yield kind, *m.span()

    def spans(self, text: str) -> list[dict]:
        found = list(self.known_formats(text))
        known = sorted((a, b) for _, a, b in found)
        passed, reach = 0, 0  # findings that start before the candidate ends, and how far they extend
        for m in self.candidate.finditer(text):
            start, end = m.span()
            while passed < len(known) and known[passed][0] < end:
                reach = max(reach, known[passed][1])
                passed += 1
            if reach <= start and self.looks_random(m[0]):
                found.append(("entropy", start, end))
        order = {kind: i for i, kind in enumerate((*FORMATS, "entropy"))}
        found.sort(key=lambda s: (s[1], order[s[0]]))
        return [{"kind": k, "start": a, "end": b} for k, a, b in found]


def find_secrets(
    documents: DataFrame, text: str = "text", output: str = "secrets", rule: EntropyRule = EntropyRule()
) -> DataFrame:
    """Add the column ``output``: every secret in the whole text, ordered by start and then by kind."""

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rule)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for texts in batches:
            yield pa.array((scanner.spans(t.as_py() or "") for t in texts), kind, size=len(texts))

    return documents.withColumn(output, scan(F.col(text)))
