"""A linear-chain conditional random field over short sequences, written with numpy.

Sequences of different lengths lie one after another in one feature matrix. The recursions advance
all sequences together, one position at a time, so their cost in Python is that of the longest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def positions(lengths: np.ndarray) -> list[np.ndarray]:
    """For each position, the rows of all sequences that reach it, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    firsts = (np.cumsum(lengths) - lengths)[order]
    reach = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return [firsts[:count] + at for at, count in enumerate(reach)]


@dataclass
class ChainModel:
    """Weights of features by label, and scores of neighbouring labels."""

    weights: np.ndarray  # features x labels
    transitions: np.ndarray  # label x next label

    def _forward_backward(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Marginals of each row, summed marginals of neighbouring labels, log of the partition function."""
        scores = features @ self.weights
        top = scores.max(axis=1, keepdims=True)
        local, step = np.exp(scores - top), np.exp(self.transitions)
        forward, backward, scale = np.empty_like(local), np.ones_like(local), np.empty(len(local))
        rows = positions(lengths)
        for at, here in enumerate(rows):
            value = local[here] if at == 0 else (forward[rows[at - 1][: len(here)]] @ step) * local[here]
            scale[here] = value.sum(axis=1)
            forward[here] = value / scale[here, None]
        pairs = np.zeros_like(step)
        for here, after in zip(reversed(rows[:-1]), reversed(rows[1:])):
            here = here[: len(after)]
            ahead = local[after] * backward[after] / scale[after, None]
            backward[here] = ahead @ step.T
            pairs += forward[here].T @ ahead * step
        return forward * backward, pairs, float(np.log(scale).sum() + top.sum())

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each label for each row, given its whole sequence."""
        return self._forward_backward(features, lengths)[0] if len(features) else np.empty((0, len(self.transitions)))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely label sequences (Viterbi); ties go to the smaller label."""
        best, came = features @ self.weights, np.zeros((len(features), len(self.transitions)), np.int64)
        rows = positions(lengths)
        for before, here in zip(rows, rows[1:]):
            paths = best[before[: len(here)], :, None] + self.transitions
            came[here] = paths.argmax(axis=1)
            best[here] += paths.max(axis=1)
        labels = best.argmax(axis=1)
        for before, here in zip(reversed(rows[:-1]), reversed(rows[1:])):
            labels[before[: len(here)]] = came[here, labels[here]]
        return labels


def train(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, n_labels: int = 2,
          steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> ChainModel:
    """Fit by gradient steps (Adam) on the penalised likelihood of the labelled sequences."""
    truth = np.eye(n_labels)[labels]
    follows = np.zeros((n_labels, n_labels))
    rows = positions(lengths)
    for before, here in zip(rows, rows[1:]):
        np.add.at(follows, (labels[before[: len(here)]], labels[here]), 1)
    size = features.shape[1]
    values = np.zeros((size + n_labels, n_labels))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        found, pairs, _ = ChainModel(values[:size], values[size:])._forward_backward(features, lengths)
        slope = np.vstack([features.T @ (found - truth), pairs - follows]) / len(features) + penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ChainModel(values[:size], values[size:])
