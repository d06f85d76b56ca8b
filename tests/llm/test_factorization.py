"""Factorization machines against explicit sums, and on words that matter only together."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tidemark.llm import factorization, toxicity
from tidemark.llm.text_features import features_of


def test_pair_term_equals_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    machine = factorization.Machine(0.25, rng.normal(0, 1, (50, 5)))
    rows = [rng.choice(50, n, replace=False) for n in (1, 2, 7, 30)]
    want = [
        0.25 + machine.table[r, 0].sum() + sum(machine.table[i, 1:] @ machine.table[j, 1:] for i, j in combinations(r, 2))
        for r in rows
    ]
    assert np.allclose(machine.log_odds(np.concatenate(rows), np.array([len(r) for r in rows])), want)


def test_learns_words_that_say_nothing_alone(prose):
    """Made-up texts with label 1 if exactly one of two words occurs."""
    rnd, texts, labels = random.Random(2), [], []
    for _ in range(3000):
        has = [w for w in ("alpha", "omega") if rnd.random() < 0.5]
        texts.append(f"{prose(12)} {' '.join(has)} {prose(12)}")
        labels.append(float(len(has) == 1))
    i, labels = toxicity.INPUTS, np.array(labels)
    features, counts = features_of(pa.array(texts), i.bits, i.structure, (), i.stems)
    cut, rows = counts[:2200].sum(), 2200
    machine = factorization.fit(features[:cut], counts[:rows], labels[:rows], i.size)
    scores = factorization.probability(machine.log_odds(features[cut:], counts[rows:]))
    assert np.mean((scores >= 0.5) == (labels[rows:] == 1)) > 0.9
