"""How alike the topics of two factorizations are, whatever order their components came in.

A topic is the list of its strongest terms. Only these lists are compared: a
factorization of rank ``r`` gives ``r`` of them, however large its matrix was.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Topics = Sequence[Sequence[str]]


def likeness(a: Sequence[str], b: Sequence[str]) -> float:
    """The share of the distinct terms of two lists that both hold; 0 if both are empty."""
    either = set(a) | set(b)
    return len(set(a) & set(b)) / len(either) if either else 0.0


def best_pairing(gain: np.ndarray) -> np.ndarray:
    """The column of each row in the one-to-one pairing with the largest total ``gain``.

    Rows pass their columns on in a ring as long as that raises the total. A
    pairing that no ring improves is a best one. Rings are found as paths
    that still get longer after as many steps as there are rows.
    """
    n = len(gain)
    rows, column = np.arange(n), np.arange(n)
    while True:
        # step[r, s]: what row r gains by taking the column of row s.
        step = gain[:, column] - gain[rows, column][:, None]
        length, before = np.zeros(n), rows.copy()
        for _ in range(n + 1):
            through = length[:, None] + step
            longer = through.max(axis=0, initial=-np.inf) > length + 1e-12
            if not longer.any():
                return column
            before[longer] = through.argmax(axis=0)[longer]
            length = np.where(longer, through.max(axis=0), length)
        at = int(np.flatnonzero(longer)[0])
        for _ in range(n):
            at = int(before[at])
        ring = [at]
        while before[ring[-1]] != at:
            ring.append(int(before[ring[-1]]))
        column[before[ring]] = column[ring]


def agreement(a: Topics, b: Topics) -> float:
    """The mean likeness of the topics of two factorizations, paired one to one as well as possible."""
    gain = np.array([[likeness(x, y) for y in b] for x in a])
    return float(gain[np.arange(len(a)), best_pairing(gain)].mean())


def mean_agreements(trials: Sequence[Topics]) -> list[float]:
    """For each of two or more trials, the mean of its agreements with all others."""
    pairs = np.array([[0.0 if m == n else agreement(trials[min(m, n)], trials[max(m, n)]) for m in range(len(trials))] for n in range(len(trials))])
    return (pairs.sum(axis=1) / (len(trials) - 1)).tolist()
