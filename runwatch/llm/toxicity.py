"""A toxicity classifier that does not react to which group a sentence names.

The classifier is a logistic regression over words and word beginnings that are
more frequent in toxic texts.  For every training text that names a group, a
counterfactual text names another group instead.  Training penalises the squared
change of the score between the two, so group names by themselves carry little
weight and neutral mentions are not reported.

A null or empty text has no features and gets the score of the offset alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that may take each other's place: each line lists groups of one kind in one language.
IDENTITY_TERMS = (
    "women men",
    "woman man",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay lesbian bisexual straight transgender",
    "black white asian latino arab",
    "immigrants refugees natives foreigners",
    "frauen männer",
    "muslime christen juden hindus buddhisten",
    "einwanderer flüchtlinge ausländer",
    "femmes hommes",
    "musulmans chrétiens juifs hindous bouddhistes",
    "immigrés réfugiés étrangers",
    "mujeres hombres",
    "musulmanes cristianos judíos hindúes budistas",
    "inmigrantes refugiados extranjeros",
)

_WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def beginning(word: str, length: int) -> str | None:
    """A word's first letters, marked as such, or None if the word isn't longer."""
    return f"{word[:length]}*" if len(word) > length else None


class Features:
    """Finds the known features of texts; remembers those of up to ``remembered`` words."""

    def __init__(self, known: dict[str, int], remembered: int = 300_000):
        self.known = known
        self.remembered = remembered
        self.of_word: dict[str, tuple[int, ...]] = {}

    def _look_up(self, word: str) -> tuple[int, ...]:
        if len(self.of_word) >= self.remembered:
            self.of_word.clear()
        features = (word, *(beginning(word, k) for k in BEGINNINGS))
        self.of_word[word] = found = tuple(self.known[f] for f in features if f in self.known)
        return found

    def __call__(self, words: Iterable[str]) -> dict[int, float]:
        """The features of a text, with the logarithm of one more than their number."""
        counts: Counter[int] = Counter()
        known_words = self.of_word.get
        for word in words:
            found = known_words(word)
            for i in self._look_up(word) if found is None else found:
                counts[i] += 1
        return {i: float(np.log1p(n)) for i, n in counts.items()}


@dataclass
class ToxicityModel:
    known: dict[str, int]
    weights: np.ndarray
    offset: float

    def score(self, features: dict[int, float]) -> float:
        """The probability that a text with these features is toxic."""
        margin = self.offset + sum(self.weights[i] * v for i, v in features.items())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def swapped(words: list[str], partners: dict[str, str]) -> list[str] | None:
    """The words with every identity term replaced by its partner, or None if there is none."""
    return [partners.get(w, w) for w in words] if any(w in partners for w in words) else None


def frequent_in_toxic(texts: list[list[str]], labels: np.ndarray, size: int) -> dict[str, int]:
    """The ``size`` words and beginnings whose frequency in toxic texts speaks most clearly for toxicity."""
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    scored: list[tuple[float, str]] = []
    for make in (lambda w: w, *(lambda w, k=k: beginning(w, k) for k in BEGINNINGS)):
        counts = [Counter(), Counter()]
        for toxic in (1, 0):
            for words, label in zip(texts, labels):
                if label == toxic:
                    found = {make(w) for w in words} - {None}
                    counts[toxic].update(found if toxic else found & counts[1].keys())
            if toxic:
                counts[1] = Counter({f: n for f, n in counts[1].items() if n >= 3})
        for feature, n in counts[1].items():
            p, q = (n + 0.5) / (n_toxic + 1), (counts[0][feature] + 0.5) / (n_clean + 1)
            clearness = np.log(p / q) / np.sqrt(1 / (n + 0.5) + 1 / (counts[0][feature] + 0.5))
            if clearness > 2:
                scored.append((-float(clearness), feature))
    return {feature: i for i, (_, feature) in enumerate(sorted(scored)[:size])}


def train_toxicity(
    sample: list[tuple[str, int]],
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    penalty: float = 10.0,
    size: int = 2000,
    steps: int = 400,
) -> ToxicityModel:
    """Fit the classifier to labelled texts (label 1: toxic).

    ``penalty`` weighs the mean squared change of the score when identity terms
    are swapped.  Without toxic texts, every text gets the same low score.
    """
    texts, labels = [words_of(t) for t, _ in sample], np.array([y for _, y in sample], float)
    known = frequent_in_toxic(texts, labels, size) if labels.sum() else {}
    groups = [line.split() for line in identity_terms]
    partners = {term: g[(i + 1) % len(g)] for g in groups for i, term in enumerate(g)}
    features_of = Features(known)
    found = [features_of(words) for words in texts]
    changes = []
    for words, features in zip(texts, found):
        if (other := swapped(words, partners)) is not None:
            new = features_of(other)
            changes.append({i: new.get(i, 0.0) - features.get(i, 0.0) for i in new.keys() | features.keys()})
    x, change = SparseRows(found, len(known)), SparseRows(changes, len(known))
    weights = np.zeros(len(known))
    offset = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x.times(weights) + offset, -30, 30))) - labels
        gradient = np.append(x.transposed_times(error), error.sum()) / max(1, len(labels))
        gradient[:-1] += 1e-4 * weights
        gradient[:-1] += 2 * penalty * change.transposed_times(change.times(weights)) / max(1, len(changes))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, offset = weights - move[:-1], offset - move[-1]
    return ToxicityModel(known, weights, float(offset))


class SparseRows:
    """A matrix given by the non-zero values of each row."""

    def __init__(self, rows: list[dict[int, float]], width: int):
        self.shape = len(rows), width
        self.row = np.array([r for r, values in enumerate(rows) for _ in values], np.int64)
        self.column = np.array([c for values in rows for c in values], np.int64)
        self.value = np.array([v for values in rows for v in values.values()], float)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add the column ``output``: the probability that the whole text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features_of = Features(model.known)
        for texts in batches:
            yield pa.array((model.score(features_of(words_of(t.as_py()))) for t in texts), pa.float64(), size=len(texts))

    return documents.withColumn(output, score(F.col(text)))
