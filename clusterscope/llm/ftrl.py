"""Follow-the-regularised-leader training of logistic models on sparse rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate (alpha, beta), penalties and passes over the rows."""

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    epochs: int = 4
    seed: int = 7


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Class probabilities; a single column is the logit of the positive class."""
    if logits.shape[-1] == 1:
        return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))
    exps = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exps / exps.sum(axis=-1, keepdims=True)


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, dimensions: int,
        settings: FtrlSettings) -> np.ndarray:
    """Weights (dimensions x outputs) of a logistic model, most of them exactly zero.

    ``rows`` holds (feature indexes without repeats, values); ``targets`` has a
    row of 0/1 outputs for each: one column for a binary model, one per class
    for a multinomial one.  Every coordinate has its own learning rate.
    """
    outputs = targets.shape[1]
    z, n = np.zeros((dimensions, outputs)), np.zeros((dimensions, outputs))

    def weights(z_part, n_part):
        shrunk = np.sign(z_part) * np.maximum(np.abs(z_part) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n_part)) / settings.alpha + settings.l2)

    order = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            index, values = rows[i]
            z_part, n_part = z[index], n[index]
            w = weights(z_part, n_part)
            gradient = values[:, None] * (probabilities(values @ w) - targets[i])
            squares = gradient * gradient
            z[index] = z_part + gradient - (np.sqrt(n_part + squares) - np.sqrt(n_part)) / settings.alpha * w
            n[index] = n_part + squares
    return weights(z, n)
