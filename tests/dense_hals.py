"""A dense NumPy statement of HALS, used only to check the distributed version.

R is a dense users × items matrix with missing cells as zeros and repeated
pairs summed. One round updates H, rescales H's columns to sum to one (W takes
the scale), updates W and rescales W's columns likewise; a zero sum counts as 1.
"""

from __future__ import annotations

import numpy as np


def half_step(x: np.ndarray, b: np.ndarray, c: np.ndarray, sweeps: int) -> np.ndarray:
    x = x.copy()
    for _ in range(sweeps):
        for j in range(b.shape[0]):
            if b[j, j] == 0:
                continue
            x[:, j] = np.maximum(0.0, x[:, j] + (c[:, j] - x @ b[j]) / b[j, j])
    return x


def normalize(x: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = x.sum(axis=0)
    s[s == 0] = 1.0
    return x / s, other * s


def hals(r: np.ndarray, w: np.ndarray, h: np.ndarray, rounds: int, sweeps: int, trace=None):
    w, h = w.astype(float).copy(), h.astype(float).copy()
    if trace is not None:
        trace(0, w, h)
    for k in range(1, rounds + 1):
        h = half_step(h, w.T @ w, r.T @ w, sweeps)
        h, w = normalize(h, w)
        w = half_step(w, h.T @ h, r @ h, sweeps)
        w, h = normalize(w, h)
        if trace is not None:
            trace(k, w, h)
    return w, h


def projected_gradient(x: np.ndarray, b: np.ndarray, c: np.ndarray) -> float:
    g = x @ b - c
    mask = (g < 0) | (x > 0)
    return float(np.sqrt(np.sum(np.where(mask, g * g, 0.0))))
