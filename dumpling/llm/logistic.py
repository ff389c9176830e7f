"""Logistic regression with an L1 penalty, for models that must stay small."""

from __future__ import annotations

import numpy as np


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient descent; most weights come out as zero.

    The intercept carries no penalty. With one class only, it is that class's smoothed log-odds.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    weights, intercept = np.zeros(x.shape[1]), float(np.log(rate / (1 - rate)))
    if not x.size or y.min() == y.max():
        return weights, intercept
    design = np.hstack([x, np.ones((len(x), 1))])
    probe = np.ones(design.shape[1])
    for _ in range(30):  # the largest curvature bounds the step
        probe = design.T @ (design @ probe)
        probe /= np.linalg.norm(probe)
    step = 4 * len(y) / np.linalg.norm(design @ probe) ** 2
    now = ahead = np.append(weights, intercept)
    pace = 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(design @ ahead, -30, 30))) - y
        new = ahead - step * (design.T @ error) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, now, pace = new + (pace - 1) / faster * (new - now), new, faster
    return now[:-1], float(now[-1])
