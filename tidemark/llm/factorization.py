"""Factorization machines over sparse binary rows, in numpy.

The score of a row with features S is ``b + sum(w_i) + sum(<v_i, v_j>)`` over
its features i and pairs i < j. The pair term takes linear time as half of
``sum_f (sum_i v_if)^2 - sum_i v_if^2``.

Rows come as two arrays: the feature numbers of all rows one after the other,
and how many each row has. Every row has at least one feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: What a feature counts for in pairs; one that says nothing alone may say much beside another.
PAIR_INPUT = 0.35


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


@dataclass
class Machine:
    """Bias, and for each feature its weight (first column) and its factors."""

    bias: float
    table: np.ndarray

    def log_odds(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        starts = _starts(counts)
        own = self.table[features]
        sums = np.add.reduceat(own, starts, axis=0)
        squares = np.add.reduceat(np.square(own[:, 1:]), starts, axis=0)
        return self.bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]) - squares).sum(1)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30).astype(np.float64)))


def contrast(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_features: int, least: int) -> np.ndarray:
    """How differently the labels use each feature: the size of its smoothed log-ratio.

    Features in fewer than ``least`` rows get 0 and so play no part.
    """
    positive = np.repeat(labels > 0, counts)
    p = np.bincount(features[positive], minlength=n_features)
    q = np.bincount(features[~positive], minlength=n_features)
    ratio = np.log((p + 1) / (p.sum() + n_features)) - np.log((q + 1) / (q.sum() + n_features))
    return np.where(p + q >= least, np.abs(ratio), 0).astype(np.float32)


def fit(
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    least: int = 8,
    rank: int = 4,
    epochs: int = 8,
    rate: float = 0.1,
    decay: float = 1e-3,
    batch: int = 64,
    seed: int = 7,
) -> Machine:
    """Fit by stochastic gradient descent with a rate of its own for each number (Adagrad).

    For its weight, a feature enters with its ``contrast`` as value, which keeps
    the many features that say nothing alone from drowning the few that do. For
    its factors, all features in at least ``least`` rows have the same value.
    The returned table has these values multiplied in. Both labels weigh the same in all,
    however rare one is. Without rows the machine scores 0.
    """
    rng = np.random.default_rng(seed)
    if not len(labels):
        return Machine(0.0, np.zeros((n_features, rank + 1), np.float32))
    often = np.bincount(features, minlength=n_features) >= least
    scale = np.repeat(PAIR_INPUT * often[:, None], rank + 1, axis=1).astype(np.float32)
    scale[:, 0] = contrast(features, counts, labels, n_features, least)
    table = np.zeros((n_features, rank + 1), np.float32)
    table[:, 1:] = rng.normal(0, 0.01, (n_features, rank))
    seen = np.full(table.shape, 1e-2, np.float32)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    bias, bias_seen = 0.0, 1e-2
    starts = _starts(counts)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            n = counts[rows]
            first = _starts(n)
            f = features[np.repeat(starts[rows] - first, n) + np.arange(n.sum())]
            x = scale[f]
            own = table[f]
            terms = own * x
            sums = np.add.reduceat(terms, first, axis=0)
            squares = np.add.reduceat(np.square(terms[:, 1:]), first, axis=0)
            odds = bias + sums[:, 0] + 0.5 * (np.square(sums[:, 1:]) - squares).sum(1)
            error = (probability(odds) - labels[rows]) * weight[rows]
            slope = np.repeat(error, n)[:, None] * x
            slope[:, 1:] *= np.repeat(sums[:, 1:], n, axis=0) - terms[:, 1:]
            used, place = np.unique(f, return_inverse=True)
            step = np.stack([np.bincount(place, s, len(used)) for s in slope.T], axis=1)
            step = step / len(rows) + decay * table[used]
            seen[used] += np.square(step)
            table[used] -= rate * step / np.sqrt(seen[used])
            bias_seen += float(error.mean()) ** 2
            bias -= rate * float(error.mean()) / bias_seen**0.5
    return Machine(bias, table * scale)
