"""Logistic regression on small weighted tables, for models that a bounded sample trains."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(
    features: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray | None = None,
    l1: float = 0.0,
    l2: float = 0.0,
    steps: int = 400,
) -> np.ndarray:
    """Coefficients, the intercept last, that minimise the mean log loss plus penalties.

    ``target`` may hold probabilities.  ``l1`` drives weak coefficients to
    exactly zero.  The intercept is not penalised.  Accelerated proximal gradient steps,
    or Newton's method if there is no ``l1``.
    """
    weight = np.ones(len(target)) if weight is None else np.asarray(weight, float)
    weight = weight / weight.sum()
    x = np.column_stack([features, np.ones(len(target))]).astype(float)
    penalised = np.r_[np.ones(x.shape[1] - 1), 0.0]
    if not l1:
        return _newton(x, target, weight, l2 * penalised)
    gram = (x * weight[:, None]).T @ x
    step = 1 / (0.25 * np.linalg.eigvalsh(gram)[-1] + l2 + 1e-12)
    at = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slope = x.T @ (weight * (sigmoid(x @ ahead) - target)) + l2 * penalised * ahead
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * l1 * penalised, 0)
        ahead = moved + k / (k + 3) * (moved - at)
        at = moved
    return at


def _newton(x: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    def loss(at: np.ndarray) -> float:
        score = x @ at
        return weight @ (np.logaddexp(0, score) - target * score) + ridge @ at**2 / 2

    at = np.zeros(x.shape[1])
    now = loss(at)
    for _ in range(60):
        guess = sigmoid(x @ at)
        slope = x.T @ (weight * (guess - target)) + ridge * at
        curve = np.diag(ridge + 1e-9)
        for rows in np.array_split(np.arange(len(x)), len(x) // 4096 + 1):
            curve += (x[rows] * (weight * guess * (1 - guess))[rows, None]).T @ x[rows]
        move = np.linalg.solve(curve, slope)
        while (after := loss(at - move)) > now and np.abs(move).max() > 1e-9:
            move /= 2
        if after > now:
            break
        at, gain, now = at - move, now - after, after
        if gain < 1e-10:
            break
    return at
