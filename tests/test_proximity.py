"""Distance joins against all pairs on made-up points."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlens.functions.geometry import ring_centre
from stationlens.operators.proximity import EARTH_RADIUS_M, nearest, within_distance
from stationlens.plans.access import station_catchment_census, tract_nearest_station
from stationlens.plans.features import FRACTIONS


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (np.radians(p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(11)
    cities = [(40.7, -74.0), (61.2, -149.9), (0.0, 180.0), (-89.99, 10.0), (47.6, -122.3)]
    spots = [(lat + dy, lon + dx) for lat, lon in cities for dy, dx in rng.normal(0, 0.03, (60, 2))]
    spots = [(max(lat, -90.0), (lon + 180) % 360 - 180) for lat, lon in spots]
    return spots, [*spots[::7], *zip(rng.uniform(-90, 90, 80), rng.uniform(-180, 180, 80)), (90.0, 0.0), (0.0, -180.0)]


def test_pairs_within_a_distance(spark, points):
    right, left = points
    got = within_distance(
        spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(left)] + [(-1, None, 1.0)], "i int, lat double, lon double"),
        spark.createDataFrame([(j, float(a), float(b)) for j, (a, b) in enumerate(right)] + [(-1, 1.0, None)], "j int, lat2 double, lon2 double"),
        2500.0)
    want = {(i, j): metres(a, b) for i, a in enumerate(left) for j, b in enumerate(right) if metres(a, b) <= 2500}
    found = {(r.i, r.j): r.distance_m for r in got.collect()}
    assert found == pytest.approx(want, abs=1e-3) and len(want) > 50


def test_nearest_of_all_places(spark, points):
    places, queries = points
    rows = [("a", f"s{j}", float(a), float(b)) for j, (a, b) in enumerate(places)]
    rows += [("0", "twin", *rows[5][2:]), ("0", "twin", *rows[5][2:]), ("0", "nowhere", None, 1.0)]
    got = nearest(spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(queries)] + [(-1, 5.0, None)], "i int, lat double, lon double"),
                  "i", spark.createDataFrame(rows, "agency string, station string, lat2 double, lon2 double"), ["agency", "station"])
    found = {r.i: (r.agency, r.station, r.distance_m) for r in got.collect()}
    assert set(found) == set(range(len(queries)))
    for i, q in enumerate(queries):
        best = min((metres(q, r[2:]), r[0], r[1]) for r in rows if r[2] is not None)
        assert found[i][2] == pytest.approx(best[0], abs=1e-3) and found[i][:2] == best[1:]


def test_nearest_without_places(spark):
    query = spark.createDataFrame([(1, 2.0, 3.0)], "i int, lat double, lon double")
    assert nearest(query, "i", spark.createDataFrame([], "n string, lat2 double, lon2 double"), ["n"]).collect() == []


def ring(*corners):
    return [{"x": float(x), "y": float(y)} for x, y in corners]


def test_centres_of_rings(spark):
    shapes = [[ring((1, 1), (3, 1), (3, 2), (1, 2), (1, 1)), ring((0, 0), (9, 9), (0, 9))],
              [ring((-73, 40), (-73, 43), (-70, 40))], [ring((0.1, 0.1), (0.2, 0.2), (0.7, 0.7), (0.1, 0.1))], [ring((1, 1))], [[]], []]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(shapes)], "i int, rings array<array<struct<x: double, y: double>>>")
    got = [tuple(r.c) if r.c else None for r in rows.select("i", ring_centre("rings").alias("c")).orderBy("i").collect()]
    assert got == [(2.0, 1.5), pytest.approx((-72.0, 41.0)), None, None, None, None]


def test_people_around_stations(spark):
    # Three square tracts along the equator, 0.01 degrees (1,112 m) apart, and one without area.
    square = [ring((x, 0), (x + 0.01, 0), (x + 0.01, 0.01), (x, 0.01), (x, 0)) for x in (0, 0.01, 0.02)]
    tracts = spark.createDataFrame([(f"g{i}", "s", "c", f"{i}", [r]) for i, r in enumerate(square + [ring((0, 0), (1, 0))])],
                                   "geoid string, state string, county string, tract string, rings array<array<struct<x: double, y: double>>>")
    shares = ", ".join(f"{c} double" for c in FRACTIONS)
    empty = [None] * (len(FRACTIONS) - 1)
    indicators = spark.createDataFrame([("s", "c", "0", 100, 10.0, *empty), ("s", "c", "1", 300, 20.0, *empty),
                                        ("s", "c", "2", -666666666, 50.0, *empty)],
                                       f"state string, county string, tract string, population bigint, {shares}")
    stations = spark.createDataFrame([("A", "x", 0.005, 0.005), ("A", "x", 0.005, 0.005), ("B", "y", 0.005, 0.025), ("C", "z", None, 1.0)],
                                     "agency string, station string, latitude double, longitude double")
    got = station_catchment_census(stations, tracts, indicators).select("agency", "tracts", "population", "percent_under_5")
    assert sorted(map(tuple, got.collect())) == [("A", 2, 400, 17.5), ("A", 2, 400, 17.5), ("B", 2, 300, 20.0), ("C", 0, None, None)]
    near = {r.geoid: (r.population, r.agency, r.station, r.distance_m and round(r.distance_m)) for r in
            tract_nearest_station(stations, tracts, indicators).collect()}
    assert near == {"g0": (100, "A", "x", 0), "g1": (300, "A", "x", 1112), "g2": (None, "B", "y", 0), "g3": (None, None, None, None)}
