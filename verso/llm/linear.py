"""Small linear classifiers, fitted with numpy on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np


def _descend(x: np.ndarray, slope, weight: np.ndarray, l2: float, steps: int) -> np.ndarray:
    """Accelerated gradient descent from zero; the last coefficient is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    weight = weight.astype(x.dtype)
    v = np.ones(x.shape[1], dtype=x.dtype)
    for _ in range(20):  # largest curvature, by power iteration
        v = x.T @ (weight * (x @ v))
        top = np.linalg.norm(v)
        v /= top
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for k in range(steps):
        new = ahead - (x.T @ (weight * slope(x @ ahead)) + l2 * ahead) / x.dtype.type(1.1 * top + l2)
        ahead = new + x.dtype.type(k / (k + 3)) * (new - w)
        w = new
    return w


def linear_svm(x: np.ndarray, y: np.ndarray, l2: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Coefficients and intercept of a linear SVM (squared hinge loss); ``y`` is +1 or -1, each side weighing half."""
    y = y.astype(x.dtype)
    side = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    return _descend(x, lambda m: -y * np.maximum(0, 1 - y * m), side, l2, steps)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, l2: float = 1e-3, steps: int = 500) -> np.ndarray:
    """Coefficients and intercept of a logistic regression; ``y`` is 1 or 0."""
    return _descend(x, lambda m: 1 / (1 + np.exp(-np.clip(m, -30, 30))) - y, weight / weight.sum(), l2, steps)
