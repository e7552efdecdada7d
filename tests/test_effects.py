"""Effect models against plain NumPy solutions, and models for agencies that were held out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.plans import effects, model
from stationlens.plans.features import FEATURES, FRACTIONS, RANKED

SCHEMA = ("station string, agency string, avg_boardings_per_day double, above_median boolean, "
          + ", ".join(f"{c} double" for c in FEATURES))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    x = rng.normal(5, 2, (300, len(FEATURES)))
    x[:, 3] = 0.1                                    # constant, with a rounding error in its mean
    busy = x[:, 0] - x[:, 5] + rng.normal(0, 2, 300) > 0
    return [(f"s{i // 2}", "ABC"[i % 7 % 3], None if i % 50 == 9 else float(rng.integers(100)), bool(b),
             *[None if k == 4 else float(v) for k, v in enumerate(values)]) for i, (values, b) in enumerate(zip(x, busy))]


def scaled(values):
    values = np.array(values, float)
    out = np.zeros_like(values)
    for k, column in enumerate(values.T):
        if np.nanmin(np.nan_to_num(column)) < np.nanmax(np.nan_to_num(column)):
            out[:, k] = (column - column.mean()) / column.std()
    return out


def test_effects_equal_the_exact_minimum(spark, rows):
    x = np.c_[np.ones(len(rows)), scaled([r[4:] for r in rows])]
    y, b = np.array([r[3] for r in rows], float), np.zeros(len(FEATURES) + 1)
    ridge = np.diag([0.0] + [0.01] * len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ b)
    got = {r.feature: (r.coefficient, r.odds_ratio) for r in effects.demographic_effects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[c][0] for c in FEATURES] == pytest.approx(b[1:], abs=1e-5)
    assert [got[c][1] for c in FEATURES] == pytest.approx(np.exp(b[1:]), rel=1e-4)
    assert got[FEATURES[3]] == got[FEATURES[4]] == (0.0, 1.0)


def test_effects_without_two_labels_are_null(spark, rows):
    same = spark.createDataFrame(rows, SCHEMA).withColumn("above_median", F.lit(False))
    assert {(r.coefficient, r.odds_ratio) for r in effects.demographic_effects(same).collect()} == {(None, None)}


def test_expected_ranks_leave_the_station_out(spark, rows):
    columns = RANKED + FRACTIONS
    x = np.c_[np.ones(len(rows)), scaled([r[4:4 + len(columns)] for r in rows])]
    actual = np.full(len(rows), np.nan)
    for agency in "ABC":
        own = [i for i, r in enumerate(rows) if r[1] == agency and r[2] is not None]
        values = np.array([rows[i][2] for i in own])
        actual[own] = [((values < v).sum() + ((values == v).sum() + 1) / 2) / len(own) for v in values]
    want = []
    for i, r in enumerate(rows):
        use = np.array([(o[0], o[1]) != (r[0], r[1]) for o in rows]) & ~np.isnan(actual)
        ridge = np.diag([0.0] + [0.01] * len(columns))
        b = np.linalg.solve(x[use].T @ x[use] / use.sum() + ridge, x[use].T @ actual[use] / use.sum())
        want.append((r[0], r[1], r[2] or -1, round(float(x[i] @ b), 6)))
    got = effects.ridership_vs_expected(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.station, r.agency, r.avg_boardings_per_day or -1, round(r.expected, 6)) for r in got) == sorted(want)
    assert all((r.delta is None) == (r.actual is None) for r in got)


def test_held_out_labels_do_not_reach_their_model(spark, rows):
    table = spark.createDataFrame([*rows, ("only", "D", 1.0, True, *[1.0] * len(FEATURES))], SCHEMA)
    got = {r.agency: r for r in model.leave_one_agency_out(table, iterations=3).collect()}
    sizes = {a: sum(r[1] == a for r in rows) for a in "ABC"} | {"D": 1}
    for agency, r in got.items():
        validation = sum(n // 8 for a, n in sizes.items() if a != agency)
        assert (r.test_rows, r.validation_rows, r.train_rows + r.validation_rows) == (
            sizes[agency], validation, 301 - sizes[agency])
    assert set(got) == set("ABCD") and got["D"].baseline == 1.0 and got["D"].auc is None
    turned = table.withColumn("above_median", F.when(F.col("agency") == "A", ~F.col("above_median")).otherwise(F.col("above_median")))
    again = {r.agency: r for r in model.leave_one_agency_out(turned, iterations=3).collect()}
    assert again["A"].accuracy == pytest.approx(1 - got["A"].accuracy)
    assert again["A"].auc == pytest.approx(1 - got["A"].auc)
