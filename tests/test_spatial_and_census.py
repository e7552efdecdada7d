"""Point-in-tract lookup, tract checks, census parsing and the station table."""

from __future__ import annotations

import json

import pytest

import duckdb
from pyspark.sql import functions as F

from stationlens.plans import census, jobs, stations
from stationlens.sources.census import latest_tract_rows
from stationlens.sources.schemas import ACS_RESPONSES, TRACT_SHAPES


def _pt(x, y):
    return {"x": float(x), "y": float(y)}


def _square(x0, y0, x1, y1):
    return [_pt(a["x"], a["y"]) for a in [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
            {"x": x0, "y": y0}]]


def _tracts(spark):
    # Made-up tracts: two unit squares sharing an edge, the left one with a hole
    # that a third tract fills, and a triangle.
    rows = [
        ("01001000100", "01", "001", "000100", 1, [_square(0, 0, 1, 1), _square(0.25, 0.25, 0.5, 0.5)]),
        ("01001000200", "01", "001", "000200", 1, [_square(1, 0, 2, 1)]),
        ("01001000300", "01", "001", "000300", 1, [_square(0.25, 0.25, 0.5, 0.5)]),
        ("01001000400", "01", "001", "000400", 1,
         [[_pt(3, 0), _pt(4, 0), _pt(3, 1), _pt(3, 0)]]),
    ]
    return spark.createDataFrame(rows, TRACT_SHAPES)


def test_point_in_tract_rules(spark):
    tracts = _tracts(spark)
    stops = spark.createDataFrame([
        ("inside", 0.1, 0.1), ("shared_edge", 1.0, 0.5), ("in_hole", 0.3, 0.3),
        ("hole_edge", 0.25, 0.3), ("outside", 5.0, 5.0), ("null", None, 0.5),
        ("triangle", 3.2, 0.2), ("past_diagonal", 3.8, 0.8), ("corner", 0.0, 0.0),
    ], "stop_id string, stop_lon double, stop_lat double")
    got = {r.stop_id: r.tract for r in census.stop_tract_lookup(stops, tracts, 0.3).collect()}
    assert got == {"inside": "000100", "shared_edge": "000100", "in_hole": "000300",
                   "hole_edge": "000100", "outside": None, "null": None,
                   "triangle": "000400", "past_diagonal": None, "corner": "000100"}


def test_tract_shape_checks(spark):
    out = {r.geoid: r for r in census.tract_shape_checks(_tracts(spark)).collect()}
    assert out["01001000100"].area == 1.0 - 0.0625
    assert out["01001000100"].rings == 2 and out["01001000100"].vertices == 10
    assert out["01001000400"].area == 0.5 and out["01001000400"].closed


def test_census_parse_rules(spark):
    header = ["B01003_001E", "B19013_001E", "state", "county", "tract"]
    body = json.dumps([header, ["100", None, "01", "001", "000100"]])
    newer = json.dumps([list(reversed(header)), ["000100", "001", "01", "-666666666", "200"]])
    rows = [
        (1, "01", "001", None, 200, body),
        (2, "01", "001", None, 200, newer),
        (3, "01", "001", None, 429, "rate limited"),  # made-up failure text
        (4, "01", "001", None, 200, json.dumps([header])),
        (5, "01", "001", None, 200, "not json"),
    ]
    import datetime as dt
    rows = [(i, s, c, dt.datetime(2025, 1, 1, 0, 0, i), st, b) for i, s, c, _, st, b in rows]
    df = spark.createDataFrame(rows, ACS_RESPONSES)
    parsed = latest_tract_rows(df).collect()
    assert len(parsed) == 1
    assert parsed[0]["B01003_001E"] == "200" and parsed[0]["B19013_001E"] == "-666666666"
    retries = census.census_response_retries(df).first()
    assert (retries.attempts, retries.failures, retries.last_status, retries.usable) == (
        5, 2, 200, True)


def _inside(px, py, rings):
    def crosses(ring):
        n, c = len(ring), 0
        for i in range(n):
            (x1, y1), (x2, y2) = (ring[i]["x"], ring[i]["y"]), (ring[(i + 1) % n]["x"],
                                                                 ring[(i + 1) % n]["y"])
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                c += 1
        return c % 2 == 1

    def on_edge(ring):
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = (ring[i]["x"], ring[i]["y"]), (ring[(i + 1) % n]["x"],
                                                                 ring[(i + 1) % n]["y"])
            length = max(((x2 - x1) ** 2 + (y2 - y1) ** 2) ** 0.5, 1e-300)
            if (abs((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) <= 1e-9 * length
                    and min(x1, x2) - 1e-9 <= px <= max(x1, x2) + 1e-9
                    and min(y1, y2) - 1e-9 <= py <= max(y1, y2) + 1e-9):
                return True
        return False

    outer = rings[0]
    if not (on_edge(outer) or crosses(outer)):
        return False
    return not any(crosses(h) and not on_edge(h) for h in rings[1:])


def test_stop_lookup_matches_brute_force(spark, sf01):
    con = duckdb.connect()
    tracts = con.execute(f"SELECT geoid, state, county, tract, rings FROM "
                         f"read_parquet('{sf01}/tract_shapes.parquet')").fetchall()
    stops = con.execute(f"SELECT stop_id, stop_lon, stop_lat FROM "
                        f"read_parquet('{sf01}/gtfs_stops.parquet')").fetchall()
    want = {}
    for sid, lon, lat in stops:
        hits = [] if lon is None or lat is None else sorted(
            t for t in tracts if _inside(lon, lat, t[4]))
        want[sid] = hits[0][3] if hits else None
    got = {r.stop_id: r.tract for r in jobs.stop_tract_lookup(spark, sf01).collect()}
    assert got == want


def test_station_table_keeps_every_row(spark, sf01):
    parts = stations.agency_parts(spark, sf01)
    stacked = sum(p.count() for p in parts)
    table = jobs.station_census_table(spark, sf01)
    assert table.count() == stacked
    assert table.columns == stations.STATION_TABLE_COLUMNS


def test_station_table_csv_round_trip(spark, sf01, tmp_dir):
    table = jobs.station_census_table(spark, sf01)
    out = f"{tmp_dir}/stations"
    stations.write_station_table(table, out)
    back = stations.read_station_table(spark, out)
    assert back.schema == stations.STATION_TABLE_SCHEMA

    def rows(df):
        return sorted(tuple("" if v is None else str(v) for v in r)
                      for r in df.select(*stations.STATION_TABLE_COLUMNS).collect())
    assert rows(back) == rows(table)
    # A second write is published and read instead of the first.
    stations.write_station_table(table.limit(3), out)
    assert stations.read_station_table(spark, out).count() == 3


def test_indicator_formulas(spark):
    import datetime as dt

    from stationlens.functions.census import CENSUS_VARIABLES
    values = {v: "100" for v in CENSUS_VARIABLES}
    values.update({"B01001_003E": "5", "B01001_027E": "5", "B25003_001E": "0",
                   "B19013_001E": "-666666666", "B19301_001E": "", "B27010_001E": "200",
                   "B27010_017E": "10", "B27010_033E": "10", "B27010_050E": None,
                   "B01003_001E": "99999999999999999999"})
    header = CENSUS_VARIABLES + ["state", "county", "tract"]
    row = [values[v] for v in CENSUS_VARIABLES] + ["01", "001", "000100"]
    body = json.dumps([header, row])
    df = spark.createDataFrame([(1, "01", "001", dt.datetime(2025, 1, 1), 200, body)],
                               ACS_RESPONSES)
    out = census.tract_indicators(df).first()
    assert out.median_income == -666666666 and out.per_capita_income is None
    assert out.population is None  # too large for a count: NULL, not an error
    assert out.percent_under_5 == pytest.approx(100.0 * 10 / 99999999999999999999.0)
    assert out.pct_renter_occupied is None  # zero denominator
    assert out.pct_with_health_insurance is None  # one part missing
    assert out.pct_with_internet == pytest.approx(0.0)


def test_order_stations_follows_agency_order(spark):
    rows = [("b", 1.0, 0.0, 0.0, "UTA"), ("a", 2.0, 0.0, 0.0, "Chicago CTA"),
            ("c", 3.0, 0.0, 0.0, "Seattle Link"), ("d", 4.0, 0.0, 0.0, "Elsewhere")]
    df = spark.createDataFrame(rows, "station string, avg_boardings_per_day double, "
                                     "latitude double, longitude double, agency string")
    got = [r.agency for r in stations.order_stations(df).collect()]
    assert got == ["Seattle Link", "UTA", "Chicago CTA", "Elsewhere"]


def test_command_line_writes_a_job_result(sf01, tmp_dir):
    import subprocess
    import sys
    out = f"{tmp_dir}/result"
    root = __file__.rsplit("/tests/", 1)[0]
    done = subprocess.run([sys.executable, "-m", "stationlens", "cta_monthly_ridership", sf01,
                           out], cwd=root, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    import os
    assert any(f.endswith(".parquet") for f in os.listdir(out))


def test_random_points_match_brute_force(spark, sf01):
    import random

    from stationlens.operators.spatial import locate_points
    con = duckdb.connect()
    tracts = con.execute(f"SELECT geoid, state, county, tract, rings FROM "
                         f"read_parquet('{sf01}/tract_shapes.parquet')").fetchall()
    xs = [p["x"] for t in tracts for r in t[4] for p in r]
    ys = [p["y"] for t in tracts for r in t[4] for p in r]
    rng = random.Random(17)
    points = [(i, rng.uniform(min(xs) - 0.01, max(xs) + 0.01),
               rng.uniform(min(ys) - 0.01, max(ys) + 0.01)) for i in range(300)]
    # Vertices themselves: points on shared borders and corners.
    points += [(1000 + i, x, y) for i, (x, y) in enumerate(zip(xs[:100], ys[:100]))]
    df = spark.createDataFrame(points, "pid int, x double, y double")
    got = {r.pid: r.geoid for r in locate_points(
        df, spark.read.parquet(f"{sf01}/tract_shapes.parquet"), "pid", "x", "y").collect()}
    for pid, x, y in points:
        hits = sorted(t[0] for t in tracts if _inside(x, y, t[4]))
        assert got.get(pid) == (hits[0] if hits else None), (pid, x, y)
