"""Station names, causes of missing features and estimates from adjoining tracts."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_SENTINEL, CENSUS_VARIABLES, INDICATOR_COLUMNS
from stationlens.plans import gaps, jobs, reports
from stationlens.plans.stations import STATION_TABLE_SCHEMA
from stationlens.sources.schemas import METRO_MONTHS, TRACT_SHAPES


def test_station_names_match_by_text_words_and_abbreviations(spark):
    # Made-up names.
    stops = spark.createDataFrame([
        ("cta", "Oak Street", 1, 1.0, None), ("cta", "Oak Street", 2, 9.0, 2.0), ("cta", "Main St.", 3, 3.0, 3.0),
        ("cta", "MAIN ST", 4, 4.0, 4.0), ("cta", "Park Lane", 5, 5.0, 5.0), ("cta", "Park Landing", 6, 6.0, 6.0),
        ("cta", "Pier 12", 7, 7.0, 7.0), ("cta", "--", 8, 8.0, 8.0), ("uta", "Elm", 9, 9.0, 9.0),
        ("cta", "École Nord", 10, 1.5, 1.5)],
        "feed string, station string, src_order bigint, stop_lat double, stop_lon double")
    names = ["Oak Street", "oak st", "main-st", "Park La", "Pier 1", "pier (12)", "--", "-", "Elm", "ÉCOLE N", None,
             "Main", "Oak Street"]
    feed = spark.createDataFrame([("cta", n) for n in names], "feed string, station string")
    got = {r.station: tuple(r)[2:] for r in gaps.station_name_matching(feed, stops).collect()}
    assert got == {
        "Oak Street": ("exact", "Oak Street", 1.0, 2.0), "oak st": ("abbreviated", "Oak Street", 1.0, 2.0),
        "main-st": ("words", "MAIN ST", 4.0, 4.0), "Park La": ("ambiguous", None, None, None),
        "Pier 1": ("none", None, None, None), "pier (12)": ("words", "Pier 12", 7.0, 7.0),
        "--": ("exact", "--", 8.0, 8.0), "-": ("none", None, None, None), "Elm": ("none", None, None, None),
        "ÉCOLE N": ("abbreviated", "École Nord", 1.5, 1.5), "Main": ("none", None, None, None)}


def _words(name: str) -> list[str]:
    return re.findall(r"[^\W_]+", name.lower())


def _match(name: str, known: list[str]) -> tuple[str, str | None]:
    """The same rules, each name against all."""
    if name in known:
        return "exact", name
    mine = _words(name)
    same = [k for k in known if mine and _words(k) == mine]
    if same:
        return "words", min(same)
    fits = [k for k in known if mine and len(_words(k)) == len(mine) and all(
        a == b or (not re.search(r"\d", a + b) and (a.startswith(b) or b.startswith(a)))
        for a, b in zip(mine, _words(k)))]
    if not fits:
        return "none", None
    return ("abbreviated", min(fits)) if len({tuple(_words(k)) for k in fits}) == 1 else ("ambiguous", None)


def test_station_names_equal_a_search_through_all_stops(spark, sf01):
    stops: dict[str, list[str]] = {}
    for r in spark.read.parquet(f"{sf01}/gtfs_stops.parquet").select("feed", "station").distinct().collect():
        stops.setdefault(r.feed, []).append(r.station)
    rows = jobs.station_name_matching(spark, sf01).collect()
    assert rows
    for r in rows:
        assert (r.level, r.matched_station) == _match(r.station, stops.get(r.feed, [])), r


def test_each_gap_has_the_first_cause_that_applies(spark):
    census_row = dict.fromkeys(CENSUS_VARIABLES, "10")
    tracts = [
        census_row | {"state": "01", "county": "001", "tract": "1"},
        census_row | {"state": "01", "county": "001", "tract": "2", "B25003_001E": "0", "B28001_002E": None}]
    tract_rows = spark.createDataFrame(tracts, ", ".join(f"{c} string" for c in tracts[1]))

    def station(tract=None, county="001", latitude=1.0, **values):
        filled = dict.fromkeys(gaps.GAP_FEATURES, None if values.pop("empty", False) else 1) | values
        row = {f.name: None for f in STATION_TABLE_SCHEMA} | filled | {
            "agency": "A", "latitude": latitude, "longitude": 1.0, "state": tract and "01", "county": tract and county,
            "tract": tract}
        kinds = {f.name: float if f.dataType.simpleString() == "double" else int for f in STATION_TABLE_SCHEMA
                 if f.name in filled}
        return {k: kinds[k](v) if k in kinds and v is not None else v for k, v in row.items()}

    rows = [station("1"), station("1", median_rent=CENSUS_SENTINEL),
            station("2", pct_renter_occupied=None, pct_with_computer=None), station("3", empty=True),
            station("1", county="009", empty=True), station(empty=True), station(latitude=None, empty=True),
            station(latitude=None, empty=True)]
    schema = STATION_TABLE_SCHEMA.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    placed = spark.createDataFrame(rows, schema + ", state string, county string, tract string")
    got = {(r.feature, r.cause): (r.station_rows, r.share) for r in gaps.feature_gap_causes(placed, tract_rows).collect()}
    expected = {(f, c): (n, n / 8) for f in gaps.GAP_FEATURES for c, n in [
        ("no_coordinates", 2), ("no_tract", 1), ("no_county", 1), ("not_in_county", 1)]}
    assert got == expected | {("median_rent", "suppressed"): (1, 1 / 8), ("pct_renter_occupied", "zero_total"): (1, 1 / 8),
                              ("pct_with_computer", "missing_value"): (1, 1 / 8)}
    assert len(gaps.GAP_FEATURES) == 19


def test_gap_causes_add_up_to_the_gaps(spark, sf01):
    table = jobs._station_table(spark, sf01)
    rows = jobs.feature_gap_causes(spark, sf01).collect()
    for feature in ("population", "pct_married"):
        gap = F.col(feature).isNull() | (F.col(feature) == CENSUS_SENTINEL)
        assert sum(r.station_rows for r in rows if r.feature == feature) == table.where(gap).count()


def _square(x, y):
    return [{"x": float(a), "y": float(b)} for a, b in [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]]


def test_tract_gaps_fill_from_the_rim_inwards(spark):
    # Made-up tracts: a row of five squares, one that touches the first at a corner only, and one far away.
    places = {"a": (0, 0), "b": (1, 0), "c": (2, 0), "d": (3, 0), "e": (4, 0), "corner": (-1, 1), "far": (9, 9)}
    tracts = spark.createDataFrame([(g, "01", "001", g, 1, [_square(*at)]) for g, at in places.items()], TRACT_SHAPES)
    population = {"a": 10, "b": None, "c": None, "d": CENSUS_SENTINEL, "e": 40, "far": None}
    columns = ", ".join(f"{c} double" for c in INDICATOR_COLUMNS)
    indicators = spark.createDataFrame(
        [("01", "001", t, *[None if v is None else float(v)] * len(INDICATOR_COLUMNS)) for t, v in population.items()],
        "state string, county string, tract string, " + columns)
    got = gaps.tract_gap_estimates(tracts, indicators).collect()
    assert len(got) == 5 * len(INDICATOR_COLUMNS)
    assert {r.geoid: (r.estimate, r.round) for r in got if r.indicator == "median_rent"} == {
        "b": (10.0, 1), "d": (40.0, 1), "c": (25.0, 2), "corner": (None, None), "far": (None, None)}


def test_tract_gaps_equal_plain_rounds(spark, sf01):
    shapes = {r.geoid: r for r in spark.read.parquet(f"{sf01}/tract_shapes.parquet").collect()}
    edges = {g: {frozenset([tuple(a), tuple(b)]) for ring in r.rings for a, b in zip(ring, ring[1:]) if a != b}
             for g, r in shapes.items()}
    given = {(r.state, r.county, r.tract): r.asDict()
             for r in jobs.tract_indicators(spark, sf01).collect()}
    expected = {}
    for name in INDICATOR_COLUMNS:
        values = {g: given.get((r.state, r.county, r.tract), {}).get(name) for g, r in shapes.items()}
        values = {g: v for g, v in values.items() if v is not None and v != CENSUS_SENTINEL}
        missing = set(shapes) - set(values)
        expected |= {(g, name): (None, None) for g in missing}
        step = 1
        while True:
            filled = {}
            for g in missing - set(values):
                near = [v for n, v in values.items() if edges[n] & edges[g]]
                if near:
                    filled[g] = sum(near) / len(near)
            if not filled:
                break
            expected |= {(g, name): (v, step) for g, v in filled.items()}
            values |= filled
            step += 1
    got = {(r.geoid, r.indicator): (r.estimate, r.round) for r in jobs.tract_gap_estimates(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    for key, (value, step) in expected.items():
        assert got[key] == (pytest.approx(value), step)


def test_feed_coverage_is_in_boardings_a_day(spark):
    # Made-up feeds: two daily ones with gaps, and a monthly one that holds daily means.
    nyc = spark.sql("SELECT date_add(DATE'2024-01-01', d) AS date, c AS station_complex_id, 100D AS ridership "
                    "FROM VALUES (0, 'a'), (0, 'b'), (1, 'a') AS t(d, c)")
    cta = spark.sql("SELECT DATE'2024-01-05' AS date, 7 AS station_id, 30D AS rides UNION ALL SELECT DATE'2024-01-06', 8, NULL")
    uta = spark.sql("SELECT 'Elm' AS stopname, 2024 AS year_, 'January' AS month_, 55D AS avgboardings")
    metro = spark.createDataFrame([], "feature_offset bigint, " + ", ".join(f"{m.lower()} string" for m in METRO_MONTHS))
    rows = reports.feed_coverage_by_month(nyc, cta, uta, metro).collect()
    assert {r.agency: tuple(r)[2:] for r in rows} == {
        "NYC Subway": (2, 150.0), "Chicago CTA": (1, 30.0), "UTA": (1, 55.0)}
