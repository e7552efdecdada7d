"""Training a small neural classifier in rounds, on all rows at once.

In each round every task goes once through its rows in batches, from the shared weights
on, and the tasks' results are averaged by their numbers of rows. The optimiser's
running means (Adam) are averaged and passed on likewise, so no round starts afresh.
Only one set of weights and two sums of losses per round reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.session import ship_package

BATCH = 64
LEARNING_RATE = 0.01
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


class Network:
    """A network with sigmoid hidden layers and a softmax at the end.

    Weights are one array in the order of Spark's multilayer perceptron: per layer
    those of each input in turn, then the offsets.
    """

    def __init__(self, layers: list[int]):
        self.layers = layers
        self.shapes = list(zip(layers, layers[1:]))
        self.size = sum(a * b + b for a, b in self.shapes)

    def start(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        return np.concatenate([np.r_[rng.uniform(-1, 1, a * b) * np.sqrt(6 / (a + b)), np.zeros(b)]
                               for a, b in self.shapes])

    def _split(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, at = [], 0
        for a, b in self.shapes:
            out.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]))
            at += a * b + b
        return out

    def outputs(self, weights: np.ndarray, x: np.ndarray) -> list[np.ndarray]:
        """The values of all layers; the last ones are logarithms of probabilities."""
        values = [x]
        for w, offset in self._split(weights):
            values.append(values[-1] @ w + offset)
            if len(values) < len(self.layers):
                values[-1] = 1 / (1 + np.exp(-np.clip(values[-1], -500, 500)))
        top = values[-1] - values[-1].max(1, keepdims=True)
        values[-1] = top - np.log(np.exp(top).sum(1, keepdims=True))
        return values

    def losses(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Cross-entropy of each row."""
        return -self.outputs(weights, x)[-1][np.arange(len(y)), y]

    def gradient(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Of the mean cross-entropy."""
        values = self.outputs(weights, x)
        error = np.exp(values[-1])
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        parts = []
        for (w, _), below in zip(reversed(self._split(weights)), reversed(values[:-1])):
            parts += [error.sum(0), (below.T @ error).ravel()]
            error = error @ w.T * below * (1 - below)
        return np.concatenate(parts[::-1])


def _one_pass(network: Network, state: np.ndarray, x: np.ndarray, y: np.ndarray, step: int, seed: int) -> np.ndarray:
    """Adam over one shuffled pass; ``state`` holds the weights and the two running means."""
    weights, mean, square = state.reshape(3, -1).copy()
    order = np.random.default_rng(seed).permutation(len(y))
    for k, start in enumerate(range(0, len(y), BATCH), step + 1):
        rows = order[start:start + BATCH]
        slope = network.gradient(weights, x[rows], y[rows])
        mean = MEAN_DECAY * mean + (1 - MEAN_DECAY) * slope
        square = SQUARE_DECAY * square + (1 - SQUARE_DECAY) * slope ** 2
        size = LEARNING_RATE * np.sqrt(1 - SQUARE_DECAY ** k) / (1 - MEAN_DECAY ** k)
        weights = weights - size * mean / (np.sqrt(square) + 1e-8)
    return np.concatenate([weights, mean, square])


def training_rounds(rows: DataFrame, layers: list[int], seed: int, passes: int = 1
                    ) -> Iterator[tuple[np.ndarray, float, float]]:
    """(weights, training loss, validation loss) after each round, without end.

    ``rows`` (x array<double>, y int, validates boolean) should be stored and have
    partitions that fit in memory; every round reads them once.
    """
    ship_package(rows.sparkSession)
    network = Network(layers)
    state, step = np.concatenate([network.start(seed), np.zeros(2 * network.size)]), 0
    longest = 1
    for round_no in range(10 ** 9):
        now, at = state, step

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held = [b for b in batches if len(b)]
            if not held:
                return
            part = pd.concat(held)
            x, y = np.array(part["x"].tolist()), part["y"].to_numpy()
            apart = part["validates"].to_numpy()
            loss = network.losses(now[:network.size], x, y)
            result, x, y = now, x[~apart], y[~apart]
            for i in range(passes if len(y) else 0):
                result = _one_pass(network, result, x, y, at + i * -(-len(y) // BATCH), hash((seed, round_no, i)) % 2 ** 32)
            yield pd.DataFrame({"state": [result], "n": [len(y)], "loss": [loss[~apart].sum()],
                                "others": [int(apart.sum())], "other_loss": [loss[apart].sum()]})

        done = rows.mapInPandas(work, "state array<double>, n bigint, loss double, others bigint, other_loss double")
        mean, n, loss, others, other_loss, longest = done.agg(
            Summarizer.mean(array_to_vector("state"), F.col("n").cast("double")), F.sum("n"), F.sum("loss"),
            F.sum("others"), F.sum("other_loss"), F.max("n")).first()
        if round_no:
            yield now[:network.size], loss / n, other_loss / others
        state, step = mean.toArray(), step + passes * -(-longest // BATCH)
