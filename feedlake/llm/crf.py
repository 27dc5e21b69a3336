"""A linear-chain conditional random field with two labels, on numpy arrays.

A sequence is a run of feature rows.  ``emission`` scores label 1 against label 0 for
each row, ``transition[a, b]`` scores label b after label a.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, features: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """The best labels of sequences stored back to back (``sequence``: ascending, one number per row)."""
        score = features @ self.emission
        starts = np.flatnonzero(np.diff(sequence, prepend=sequence[:1] - 1)) if len(sequence) else np.zeros(0, int)
        lengths = np.diff(np.append(starts, len(sequence)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        came_from = np.zeros((len(sequence), 2), dtype=np.int8)
        best = np.zeros((len(starts), 2))
        active = len(starts)
        for step in range(lengths[0] if len(lengths) else 0):
            active = int(np.searchsorted(-lengths[:active], -step, side="left"))
            rows = starts[:active] + step
            if step:
                options = best[:active, :, None] + self.transition
                came_from[rows] = options.argmax(axis=1)
                best[:active] = options.max(axis=1)
            best[:active, 1] += score[rows]
        labels = np.zeros(len(sequence), dtype=np.int8)
        state = best.argmax(axis=1).astype(np.int8) if len(best) else np.zeros(0, np.int8)
        for step in range(lengths[0] - 1 if len(lengths) else -1, -1, -1):
            active = int(np.searchsorted(-lengths, -step, side="left"))
            rows = starts[:active] + step
            labels[rows] = state[:active]
            state[:active] = came_from[rows, state[:active]]
        return labels


def fit_chain(sequences: list[tuple[np.ndarray, np.ndarray]], n_features: int, rounds: int = 300, penalty: float = 1e-3) -> ChainModel:
    """Maximise the conditional likelihood of the labels by forward-backward and gradient steps.

    Without sequences of both labels, the model takes every row for label 1.
    """
    labels_seen = {int(label) for _, labels in sequences for label in np.unique(labels)}
    if labels_seen != {0, 1}:
        return ChainModel(np.eye(1, n_features)[0], np.zeros((2, 2)))
    longest = max(len(labels) for _, labels in sequences)
    n = len(sequences)
    x = np.zeros((n, longest, n_features))
    y = np.zeros((n, longest), dtype=int)
    real = np.zeros((n, longest), dtype=bool)
    for i, (features, labels) in enumerate(sequences):
        x[i, : len(labels)], y[i, : len(labels)], real[i, : len(labels)] = features, labels, True
    total = real.sum()
    pair = real[:, 1:]
    seen_pairs = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, moment, speed = (np.zeros(n_features + 4) for _ in range(3))
    for step in range(1, rounds + 1):
        transition = weights[n_features:].reshape(2, 2)
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = x @ weights[:n_features]
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            arrived = np.logaddexp(forward[:, t - 1, :1] + transition[0], forward[:, t - 1, 1:] + transition[1])
            forward[:, t] = np.where(real[:, t, None], arrived + score[:, t], forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = backward[:, t + 1] + score[:, t + 1]
            left = np.logaddexp(transition[:, 0] + ahead[:, :1], transition[:, 1] + ahead[:, 1:])
            backward[:, t] = np.where(real[:, t + 1, None], left, 0)
        log_z = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        chance = np.exp(forward[:, :, 1] + backward[:, :, 1] - log_z[:, None]) * real
        ahead = (backward + score)[:, 1:]
        pairs = np.exp(forward[:, :-1, :, None] + transition + ahead[:, :, None, :] - log_z[:, None, None, None])
        gradient = np.concatenate([
            np.einsum("nt,ntf->f", (y * real - chance), x),
            (seen_pairs - (pairs * pair[:, :, None, None]).sum(axis=(0, 1))).ravel(),
        ]) / total - penalty * weights
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        weights += 0.1 * moment / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights[:n_features], weights[n_features:].reshape(2, 2))
