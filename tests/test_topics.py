"""Pairing of topics, their agreement and the choice of a topic count."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from nnfactor.operators import topics as T


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6])
def test_best_pairing_equals_the_best_of_all_orders(n):
    rng = np.random.default_rng(n)
    for _ in range(60):
        gain = rng.integers(0, 5, (n, n)) / rng.integers(5, 20, (n, n))
        column = T.best_pairing(gain)
        assert sorted(column) == list(range(n))
        best = max(sum(gain[r, c] for r, c in enumerate(order)) for order in itertools.permutations(range(n)))
        assert gain[np.arange(n), column].sum() == pytest.approx(best, abs=1e-9)


def test_agreement_ignores_the_order_of_topics_and_counts_empty_ones_as_unlike():
    a = [["sea", "ship"], ["", "ship"], []]
    assert T.agreement(a, a[::-1]) == pytest.approx(2 / 3)
    assert T.agreement(a, [["x"], [], ["ship", "sea", "crew"]]) == pytest.approx(2 / 9)
    # The first and last share one topic of two (1/2); either shares half a topic with the second (1/4).
    assert T.mean_agreements([[["sea", "ship"], []], [["x"], ["ship"]], [[], ["sea", "ship"]]]) == pytest.approx([0.375, 0.25, 0.375])
