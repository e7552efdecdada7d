"""Scores of tracts without a station, against a plain Python version on made-up rows."""

from __future__ import annotations

import math
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_SENTINEL
from stationlens.plans import effects, siting
from stationlens.plans.features import AGENCY_LABELS, FEATURES, FRACTIONS, RANKED

MEASURES = RANKED + FRACTIONS
KEYS = "state string, county string, tract string"


def doubles(names):
    return ", ".join(f"{c} double" for c in names)


@pytest.fixture(scope="module")
def world(spark):
    rng = np.random.default_rng(4)
    placed = [("1", "1", str(i % 3), "MBTA" if i % 4 else "UTA", *map(float, rng.integers(0, 6, len(RANKED))))
              for i in range(40)]
    placed.append((None, None, None, "MBTA", float(CENSUS_SENTINEL), *[None] * (len(RANKED) - 1)))
    tracts = [(f"g{i}", "1", "1", str(i)) for i in range(12)]
    values = {str(i): [*map(float, rng.integers(0, 6, len(RANKED))), *map(float, rng.uniform(0, 100, len(FRACTIONS)))]
              for i in range(10)}                        # the last two tracts have no census row
    values["5"][0] = values["5"][7] = float(CENSUS_SENTINEL)
    near = {f"g{i}": "UTA" if i % 2 else "MBTA" for i in range(12)} | {"g6": None, "g8": "Elsewhere"}
    x = rng.normal(0.5, 0.2, (60, len(FEATURES)))
    x[:, 2] = 0.5
    table = [(bool(row[0] > row[6]), *map(float, row)) for row in x]
    medians = tuple(float(np.median(column)) for column in x.T)
    frames = (spark.createDataFrame(placed, f"{KEYS}, agency string, {doubles(RANKED)}"),
              spark.createDataFrame(tracts, f"geoid string, {KEYS}"),
              spark.createDataFrame([("1", "1", t, *v) for t, v in values.items()], f"{KEYS}, {doubles(MEASURES)}"),
              spark.createDataFrame(list(near.items()), "geoid string, agency string"),
              spark.createDataFrame(table, f"above_median boolean, {doubles(FEATURES)}"),
              spark.createDataFrame([medians], doubles(FEATURES)))
    return placed, values, near, table, dict(zip(FEATURES, medians)), frames


def test_scores_equal_plain_python(world):
    placed, values, near, table, medians, frames = world
    intercept, b = effects.fit_effects(frames[4])
    got = {r.geoid: r for r in siting.new_station_potential(*frames).collect()}
    assert set(got) == {f"g{i}" for i in range(3, 12)}
    for geoid, row in got.items():
        agency, own = near[geoid], values.get(geoid[1:], [None] * len(MEASURES))
        own = [None if v == CENSUS_SENTINEL else v for v in own]
        x = {}
        for k, c in enumerate(RANKED):
            others = [r[4 + k] for r in placed if r[3] == agency and r[4 + k] not in (None, CENSUS_SENTINEL)]
            x[c] = None if own[k] is None or not others else (
                sum(o < own[k] for o in others) + sum(o == own[k] for o in others) / 2) / len(others)
        x |= {c: None if v is None else v / 100 for c, v in zip(FRACTIONS, own[len(RANKED):])}
        assert row.known_features == sum(v is not None for v in x.values())
        x |= {name: float(agency == label) for name, label in AGENCY_LABELS}
        total = intercept
        for k, c in enumerate(FEATURES):
            column = [r[1 + k] for r in table]
            if min(column) < max(column):
                total += b[c] * ((medians[c] if x[c] is None else x[c]) - fmean(column)) / pstdev(column)
        if agency is None:
            assert row.probability is None
        else:
            assert row.probability == pytest.approx(1 / (1 + math.exp(-total)), rel=1e-9)


def test_one_label_gives_no_chance(world):
    *tables, features, medians = world[-1]
    same = features.withColumn("above_median", F.lit(True))
    got = siting.new_station_potential(*tables, same, medians).collect()
    assert len(got) == 9 and {r.probability for r in got} == {None}
