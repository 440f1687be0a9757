"""Document quality from a linear-chain conditional random field over lines.

Each line is described by shares of character classes, repeated words and
repeated lines, for itself and for the lines before and after it.  The chain
gives every line a probability of being good that also depends on its
neighbours' labels.  The document's quality is the mean of these probabilities,
weighted by the lines' lengths and calibrated on the training documents.

Training needs labels of documents only.  Every line starts with its document's
label; then lines of bad documents that look good by themselves are relabelled.

A null text, or one of white space only, scores the share of good training documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm import chains

_CLASSES = {"upper": 0, "lower": 1, "digit": 2, "space": 3, "mark": 4, "pipe": 5, "symbol": 6}
_CLASS_OF = np.array(
    [
        _CLASSES[
            "upper" if c.isupper() else "lower" if c.isalpha() else "digit" if c.isdigit() else "space" if c.isspace()
            else "mark" if c in ".,;:'\"-?()" else "pipe" if c == "|" else "symbol"
        ]
        for c in map(chr, range(256))
    ]
)
N_FEATURES = 12
#: Lines whose chains are computed together, at least; a document is not split.
LINES = 50_000


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a text's non-blank lines and, as rows, their features with those of both neighbours."""
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(codes < 256, _CLASS_OF[np.minimum(codes, 255)], _CLASSES["lower"])
    lengths = np.array([len(line) for line in lines], np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths[:-1])]).astype(np.int64)
    upper, lower, digit, space, mark, pipe, symbol = (
        np.add.reduceat(classes == k, starts, dtype=np.float64) for k in range(len(_CLASSES))
    )
    own = np.ones((len(lines), N_FEATURES))
    own[:, 1] = upper / np.maximum(upper + lower, 1)
    own[:, 2] = digit / lengths
    own[:, 3] = mark / lengths
    own[:, 4] = np.minimum(1, 5 * pipe / lengths)
    own[:, 5] = np.minimum(1, 5 * symbol / lengths)
    own[:, 6] = space / lengths
    own[:, 7] = np.log1p(lengths) / 10
    times: dict[str, int] = {}
    for line in lines:
        times[line] = times.get(line, 0) + 1
    for i, line in enumerate(lines):
        words = line.split()
        own[i, 8] = 1 - len(set(words)) / len(words)
        own[i, 9] = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        own[i, 10] = times[line] > 1
        own[i, 11] = line.rstrip()[-1] in ".!?:"
    around = np.zeros((len(lines) + 2, N_FEATURES))
    around[1:-1] = own
    return lengths, np.hstack([own, around[:-2], around[2:]])


@dataclass
class QualityModel:
    chain: chains.Chain
    slope: float
    offset: float
    base: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The calibrated quality of each text, from 0 to 1."""
        filled, shares, n_texts, n_lines, described = [], [], 0, 0, []
        for text in texts:
            if text and not text.isspace():
                filled.append(n_texts)
                described.append(line_features(text))
                n_lines += len(described[-1][0])
            n_texts += 1
            if n_lines >= LINES:
                shares.append(good_shares(self.chain, described))
                n_lines, described = 0, []
        if described:
            shares.append(good_shares(self.chain, described))
        result = np.full(n_texts, self.base)
        if filled:
            result[filled] = 1 / (1 + np.exp(-(self.slope * np.concatenate(shares) + self.offset)))
        return result


def good_shares(chain: chains.Chain, described: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each document's mean probability of a good line, weighted by length."""
    n_lines = np.array([len(lengths) for lengths, _ in described])
    probability, _ = chain.marginals(np.concatenate([features for _, features in described]), n_lines)
    lengths, starts = np.concatenate([lengths for lengths, _ in described]), np.cumsum(n_lines) - n_lines
    return np.add.reduceat(probability * lengths, starts) / np.add.reduceat(lengths, starts)


def train_quality(sample: list[tuple[str, int]], steps: int = 80, rounds: int = 2) -> QualityModel:
    """Fit the chain to labelled texts (label 1: good).  Without texts of both labels, every text scores their share."""
    base = float(np.mean([y for _, y in sample])) if sample else 0.5
    sample = [(t, y) for t, y in sample if not t.isspace() and t]
    chain = chains.Chain(np.zeros(3 * N_FEATURES), np.zeros(2))
    if len({y for _, y in sample}) < 2:
        return QualityModel(chain, 0.0, float(np.log((base + 1e-3) / (1 - base + 1e-3))), base)
    described, labels = [line_features(t) for t, _ in sample], np.array([y for _, y in sample], float)
    features, n_lines = np.concatenate([f for _, f in described]), np.array([len(n) for n, _ in described])
    of_documents = of_lines = np.repeat(labels, n_lines)
    for _ in range(rounds):
        chains.fit(chain, [(features, n_lines, of_lines)], steps)
        of_lines = np.where(of_documents == 1, 1.0, chain.alone(features) > 0.9)
    slope, offset = _fit_logistic(good_shares(chain, described), labels)
    return QualityModel(chain, slope, offset, base)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression on one variable, by Newton steps."""
    design, w = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    ridge = np.diag([1e-2, 1e-3]) * 10
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        change = np.linalg.solve(hessian, design.T @ (y - p) - ridge @ w)
        w = w + np.clip(change, -3, 3)
    return float(w[0]), float(w[1])


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", output: str = "quality") -> DataFrame:
    """Add the column ``output``: the quality of the whole text, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(text.as_py() for text in texts), pa.float64())

    return documents.withColumn(output, score(F.col(text)).cast("double"))
