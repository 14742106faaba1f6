"""Sparse multinomial logistic regression trained with follow-the-regularised-leader."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Row = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    """Weights of buckets and classes, a bias per class, and the temperature that divides the logits."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, row: Row) -> np.ndarray:
        at, values = row
        return (values @ self.weights[at] + self.bias) / self.temperature

    def probabilities(self, row: Row) -> np.ndarray:
        return softmax(self.logits(row))


def train(rows: list[Row], labels: np.ndarray, classes: int, size: int, l1: float = 0.02, l2: float = 0.05, rate: float = 1.0, passes: int = 4, seed: int = 0) -> Model:
    """Fits by one FTRL-Proximal update per row and pass, with an elastic-net penalty.

    ``l1`` keeps a weight at exactly zero until its gradients add up; ``l2`` shrinks the others. The bias
    is a bucket of its own without penalty. The order of rows is shuffled by ``seed``.
    """
    z, n = np.zeros((size + 1, classes)), np.zeros((size + 1, classes))

    def leader(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size, 0.0, l1)[:, None]
        shrink = np.where(at == size, 0.0, l2)[:, None]
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty, 0)
        return -pull / ((1.0 + np.sqrt(n[at])) / rate + shrink)

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at, values = np.append(rows[k][0], size), np.append(rows[k][1], 1.0)
            w = leader(at)
            error = softmax(values @ w)
            error[labels[k]] -= 1
            g = values[:, None] * error
            squares = n[at] + g * g
            z[at] += g - (np.sqrt(squares) - np.sqrt(n[at])) * rate**-1 * w
            n[at] = squares
    w = leader(np.arange(size + 1))
    return Model(w[:-1].astype(np.float32), w[-1])


def calibrate(model: Model, rows: list[Row], labels: np.ndarray) -> Model:
    """Sets the temperature under which held-back rows are likeliest; unchanged without any."""
    if not rows:
        return model
    logits = np.array([model.logits(r) for r in rows]) * model.temperature
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model
