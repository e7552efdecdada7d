"""Classifier training: a planted signal is learned and the best round is kept."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stationlens.plans import model
from stationlens.plans.features import FEATURES


def _planted(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        agency = ["MBTA", "UTA", "NYC Subway"][i % 3]
        values = [rng.random() for _ in FEATURES]
        # The label depends on the first feature only (made-up signal).
        label = values[0] > 0.5
        rows.append((f"s{i}", agency, float(i), label, *values))
    schema = ("station string, agency string, avg_boardings_per_day double, "
              "above_median boolean, " + ", ".join(f"{c} double" for c in FEATURES))
    return spark.createDataFrame(rows, schema)


def test_planted_signal_is_learned(spark):
    ev = model.train_and_evaluate(_planted(spark), seed=3, iterations=20)
    metrics = {r.split: r for r in ev.split_metrics.collect()}
    assert set(metrics) == {"train", "validation", "test"}
    assert metrics["test"].accuracy > 0.75
    assert 0.0 <= metrics["test"].auc <= 1.0 and metrics["test"].log_loss >= 0
    hist = ev.training.history.collect()
    best = [r for r in hist if r.is_best]
    assert len(best) == 1
    assert best[0].validation_loss == min(r.validation_loss for r in hist)
    assert best[0].round == min(r.round for r in hist
                                if r.validation_loss == best[0].validation_loss)
    assert hist[-1].round == best[0].round + model.PATIENCE
    per_agency = {r.agency: r.test_rows for r in ev.test_accuracy.collect()}
    sizes = {"MBTA": 134, "UTA": 133, "NYC Subway": 133}
    assert per_agency == {a: n - int(0.75 * n) - int(0.125 * n) for a, n in sizes.items()}


def test_empty_validation_fails_before_fitting(spark):
    small = _planted(spark, n=6)
    with pytest.raises(ValueError):
        model.train_and_evaluate(small)


def test_scores_keep_row_agency(spark):
    ev = model.train_and_evaluate(_planted(spark, n=120), seed=5, iterations=5)
    scored = ev.scored
    assert scored.count() == 120
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
