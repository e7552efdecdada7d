"""The round-wise trained network: slopes, weight order and learning over several tasks."""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from stationlens.operators.network import Network, training_rounds


def test_gradient_equals_differences():
    network = Network([4, 5, 3, 2])
    rng = np.random.default_rng(0)
    x, y, weights = rng.normal(size=(9, 4)), rng.integers(0, 2, 9), network.start(1)
    want = [(network.losses(weights + d, x, y).mean() - network.losses(weights - d, x, y).mean()) / 2e-6
            for d in np.eye(network.size) * 1e-6]
    assert np.allclose(network.gradient(weights, x, y), want, atol=1e-7)


def test_weights_mean_the_same_to_spark(spark):
    network = Network([3, 4, 2])
    weights = network.start(2)
    x = np.random.default_rng(3).normal(size=(20, 3))
    rows = spark.createDataFrame([(Vectors.dense(v), float(i % 2)) for i, v in enumerate(x)], ["features", "label"])
    model = MultilayerPerceptronClassifier(layers=[3, 4, 2], maxIter=0).setInitialWeights(Vectors.dense(weights)).fit(rows)
    got = [r.probability.toArray() for r in model.transform(rows).select("probability").collect()]
    assert np.allclose(got, np.exp(network.outputs(weights, x)[-1]))


def test_tasks_learn_together(spark):
    x = np.random.default_rng(4).normal(size=(3000, 2))
    rows = [(v.tolist(), int(v[0] * v[1] > 0), i % 5 == 0) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "x array<double>, y int, validates boolean").repartition(3).persist()
    losses = [validation for _, _, validation in islice(training_rounds(table, [2, 16, 2], 1, passes=10), 12)]
    assert losses[-1] < 0.25 < losses[0]
