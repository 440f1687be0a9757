"""Linear-chain conditional random fields with two labels, over many chains of any length at once.

Rows are the elements of all chains, chain after chain.  Computations step along the
positions of all chains together.  For that, rows are put in the order of their position,
longest chain first: the chains that still go on at a position are then neighbours, and
no chain is padded.  Memory grows with the number of rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Positions:
    """The rows of several chains in the order of their positions.  Every chain has at least one row."""

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        place = np.empty_like(longest_first)
        place[longest_first] = np.arange(len(lengths))
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        #: Number of chains at each position, and where their rows start.
        self.going = np.bincount(position)
        self.starts = np.cumsum(self.going) - self.going
        #: Where each row, counted chain after chain, is stored.
        self.stored = self.starts[position] + np.repeat(place, lengths)

    def rows(self, position: int, chains: int | None = None) -> slice:
        """The stored rows at a position, of all chains that reach it or of the longest ``chains``."""
        start = self.starts[position]
        return slice(start, start + (self.going[position] if chains is None else chains))

    def arranged(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self.stored] = values
        return result

    def before(self) -> np.ndarray:
        """For each stored row after the first position, the stored row before it in its chain."""
        return np.arange(self.going[0], self.going.sum()) - np.repeat(self.going[:-1], self.going[1:])


@dataclass
class Chain:
    """Weights of a row's features for label 1, and what two equal labels in a row add, for 0 and 1."""

    weights: np.ndarray
    stay: np.ndarray

    def alone(self, features: np.ndarray) -> np.ndarray:
        """Each row's probability of label 1 without regard to its neighbours."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's probability of label 1, and for both labels the expected number of equal labels in a row."""
        positions = Positions(lengths)
        one = positions.arranged(self.alone(features))
        emit = np.stack([1 - one, one], axis=1)
        step = np.exp(np.diag(self.stay))
        forward, backward = emit.copy(), np.ones_like(emit)
        for t in range(1, len(positions.going)):
            here = positions.rows(t)
            scores = forward[here] * (forward[positions.rows(t - 1, positions.going[t])] @ step)
            forward[here] = scores / scores.sum(axis=1, keepdims=True)
        for t in range(len(positions.going) - 2, -1, -1):
            after = positions.rows(t + 1)
            scores = (emit[after] * backward[after]) @ step
            backward[positions.rows(t, positions.going[t + 1])] = scores / scores.sum(axis=1, keepdims=True)
        both = forward * backward
        first = positions.going[0]
        joint = forward[positions.before(), :, None] * step * (emit * backward)[first:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        return (both[:, 1] / both.sum(axis=1))[positions.stored], np.array([joint[:, 0, 0].sum(), joint[:, 1, 1].sum()])

    def best_labels(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely labels of whole chains, by Viterbi's algorithm."""
        positions = Positions(lengths)
        score = np.zeros((len(features), 2))
        score[:, 1] = positions.arranged(features @ self.weights)
        kept = np.zeros(score.shape, bool)  # whether the best way to a label comes from the same label
        for t in range(1, len(positions.going)):
            here, before = positions.rows(t), score[positions.rows(t - 1, positions.going[t])]
            same, other = before + self.stay, before[:, ::-1]
            kept[here] = same >= other
            score[here] += np.maximum(same, other)
        label = (score[:, 1] > score[:, 0]).astype(np.int8)
        for t in range(len(positions.going) - 1, 0, -1):
            here, before = positions.rows(t), positions.rows(t - 1, positions.going[t])
            stays = np.take_along_axis(kept[here], label[here, None].astype(np.int64), axis=1)[:, 0]
            label[before] = np.where(stays, label[here], 1 - label[here])
        return label[positions.stored]


#: Features of all rows, lengths of the chains, and labels between 0 and 1 of all rows.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit(chain: Chain, batches: list[Batch], steps: int, rate: float = 0.15, ridge: float = 1e-4) -> None:
    """Raise the labels' likelihood by Adam steps over all batches; ``ridge`` holds parameters near where they start."""
    n_rows = sum(len(labels) for _, _, labels in batches)
    inside = [np.setdiff1d(np.arange(len(y)), np.cumsum(lengths) - lengths) for _, lengths, y in batches]
    parameters = start = np.concatenate([chain.weights, chain.stay])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = ridge * n_rows * (start - parameters)
        for (features, lengths, y), later in zip(batches, inside):
            probability, equal = chain.marginals(features, lengths)
            gradient[:-2] += features.T @ (y - probability)
            for label in (0, 1):
                gradient[label - 2] += ((y[later] == label) & (y[later - 1] == label)).sum() - equal[label]
        gradient /= n_rows
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        chain.weights, chain.stay = parameters[:-2], parameters[-2:]
