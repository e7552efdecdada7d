"""Feed jobs on small made-up rows covering cases the sample tables lack."""

from __future__ import annotations

import datetime as dt

from stationlens.plans import feeds
from stationlens.sources.schemas import MONTHLY_PAGES, STATION_DAILY


def test_renamed_stations_first_last_and_ties(spark):
    d = dt.datetime
    rows = [
        (1, "Old Name", d(2023, 1, 1), "W", 10.0),
        (1, "Old Name", d(2023, 1, 2), "W", 11.0),
        (1, "New Name", d(2024, 7, 1), "W", 12.0),
        (1, "New Name", d(2024, 7, 2), "W", 13.0),
        (2, "B", d(2023, 1, 1), "W", 1.0),   # two names on the earliest date
        (2, "A", d(2023, 1, 1), "W", 1.0),
        (2, "C", d(2023, 2, 1), "W", 1.0),   # and two on the latest
        (2, "D", d(2023, 2, 1), "W", 1.0),
        (2, "D", d(2023, 1, 15), "W", 1.0),
        (3, "Same", d(2023, 1, 1), "W", 1.0),
    ]
    out = {r.station_id: r for r in feeds.cta_renamed_stations(
        spark.createDataFrame(rows, STATION_DAILY)).collect()}
    assert set(out) == {1, 2}
    assert (out[1].names, out[1].first_name, out[1].last_name, out[1].last_name_since) == (
        2, "Old Name", "New Name", d(2024, 7, 1))
    assert (out[2].names, out[2].first_name, out[2].last_name, out[2].last_name_since) == (
        4, "A", "C", d(2023, 2, 1))


def _page(features, offset=0):
    return (1, offset, dt.datetime(2025, 1, 1), features)


def _feature(mode, stop, month, year, boardings):
    attrs = (1, mode, "R1", stop, "S", "Weekday", month, year, boardings, 0.0)
    return (attrs, None)


def test_two_mode_stops_and_uta_rows(spark):
    feats = [
        _feature("Light Rail", "Central", "January", 2024, 10.0),
        _feature("Light Rail", "Central", "February", 2024, 20.0),
        _feature("Streetcar", "Central", "January", 2024, 5.0),
        _feature("Light Rail", "North", "January", 2024, None),
        _feature("Commuter Rail", "North", "January", 2024, 7.0),
    ]
    pages = spark.createDataFrame([_page(feats)], MONTHLY_PAGES)
    two = [tuple(r) for r in feeds.uta_two_mode_stops(pages).collect()]
    assert two == [("Central", 2, 1)]
    stops = spark.createDataFrame(
        [("s1", 0, "uta", "Central", 1.0, 2.0, 0, None, None, 0),
         ("s2", 1, "uta", "Central", 1.5, 2.5, 0, None, None, 0)],
        "stop_id string, src_order bigint, feed string, station string, stop_lat double, "
        "stop_lon double, location_type int, parent_station string, platform_code string, "
        "wheelchair_boarding int")
    rows = sorted(tuple(r) for r in feeds.uta_station_ridership(pages, stops).collect())
    # Light rail: mean of 10 and 20; streetcar: 5; North light rail: all-NULL month sums to 0;
    # each Central result joins both stop rows, North has none.
    assert rows == sorted([
        ("Central", 15.0, 1.0, 2.0, "UTA"), ("Central", 15.0, 1.5, 2.5, "UTA"),
        ("Central", 5.0, 1.0, 2.0, "UTA"), ("Central", 5.0, 1.5, 2.5, "UTA"),
        ("North", 0.0, None, None, "UTA")])


def test_year_over_year_rules(spark):
    d = dt.datetime
    rows = [
        (1, "A", d(2023, 5, 1), "W", 100.0), (1, "A", d(2024, 5, 1), "W", 150.0),
        (1, "A", d(2024, 5, 1), "W", 150.0),  # a re-delivered copy counts once
        (2, "B", d(2023, 5, 1), "W", 0.0), (2, "B", d(2024, 5, 1), "W", 5.0),
        (3, "C", d(2024, 5, 1), "W", None),
        (4, "D", d(2022, 5, 1), "W", 9.0),
    ]
    out = {r.station_id: (r.rides_2023, r.rides_2024, r.change_pct) for r in
           feeds.cta_year_over_year(spark.createDataFrame(rows, STATION_DAILY)).collect()}
    assert out == {1: (100.0, 150.0, 50.0), 2: (0.0, 5.0, None), 3: (None, None, None)}


def test_name_variants_tie_goes_to_smaller_text(spark):
    from stationlens.plans import subway
    from stationlens.sources.schemas import SUBWAY_HOURLY

    def rec(order, cid, name):
        return (order, "2024-10-07T01:00:00.000", "subway", cid, name, "X", "u", "omny",
                "full", "1", "0", "33.0", "-118.0")
    rows = [rec(0, "7", "7 St"), rec(1, "7", "7 St "), rec(2, "7", "7 ST"), rec(3, "7", "7 ST"),
            rec(4, "7", "7 St"), rec(4, "7", "7 St"),  # a re-delivered copy
            rec(5, "8", "Only")]
    out = [tuple(r) for r in subway.name_variants(spark.createDataFrame(rows, SUBWAY_HOURLY))
           .collect()]
    # "7 ST" and "7 St" both hold two records; "7 ST" is smaller in binary order.
    assert out == [("7", 3, "7 ST", 0.4)]


def test_wmata_rows_need_coordinates_and_a_month(spark):
    from stationlens.sources.schemas import METRO_PAGES

    def feat(name, months, geometry):
        return ((1, name, "Red", "addr", *months), geometry)
    twelve = [" 1,000 ", "N/A", "", None, "20", "40"] + [None] * 6
    feats = [feat("A", twelve, (-77.0, 38.9)),
             feat("B", ["5"] + [None] * 11, None),            # no geometry
             feat("C", ["5"] + [None] * 11, (-77.0, None)),   # no latitude
             feat("D", [None] * 12, (-77.0, 38.9)),          # no month value
             feat("A", ["8"] + [None] * 11, (-77.1, 38.8))]  # repeated name stays
    pages = spark.createDataFrame([(1, 0, dt.datetime(2025, 1, 1), feats)], METRO_PAGES)
    rows = sorted(tuple(r) for r in feeds.wmata_station_ridership(pages).collect())
    assert rows == [("A", 8.0, 38.8, -77.1, "WMATA"), ("A", 30.0, 38.9, -77.0, "WMATA")]


def test_service_days_and_per_service_day(spark):
    from stationlens.sources.schemas import ONS_PAGES

    def feat(day_type, stop, ons, days):
        attrs = (1, "R", "Route", 0, day_type, "weekday", "t1", "AM", stop, "p1", ons, 0.0,
                 0.0, 0.0, days)
        return (attrs, None)
    page0 = [feat("w", "Alder", 10.0, 60), feat("w", "Alder", None, None),
             feat("s", "Birch", 4.0, 20), feat(None, "Birch", 6.0, 99)]
    # The first page fetched twice and an empty last page.
    pages = spark.createDataFrame([(1, 0, dt.datetime(2025, 1, 1), page0),
                                   (2, 0, dt.datetime(2025, 1, 2), page0),
                                   (3, 4, dt.datetime(2025, 1, 2), [])], ONS_PAGES)
    days = {r.day_type_id: (r.max_service_days, r.total_service_days)
            for r in feeds.mbta_service_days(pages).collect()}
    assert days == {"w": (60, 80), "s": (20, 80)}
    stops = spark.createDataFrame([], "stop_id string, src_order bigint, feed string, "
                                      "station string, stop_lat double, stop_lon double, "
                                      "location_type int, parent_station string, "
                                      "platform_code string, wheelchair_boarding int")
    got = {r.station: r.avg_boardings_per_day
           for r in feeds.mbta_station_ridership(pages, stops).collect()}
    assert got == {"Alder": 10.0 / 80, "Birch": 10.0 / 80}


def test_heavy_hitters_threshold(spark):
    from stationlens.plans import subway
    from stationlens.sources.schemas import SUBWAY_HOURLY

    def rec(order, cid, ridership):
        return (order, "2024-10-07T01:00:00.000", "subway", cid, "n", "X", "u", "omny",
                "full", ridership, "0", "33.0", "-118.0")
    rows = [rec(0, "big", "9000"), rec(1, "edge", "100"), rec(2, "small", "40"),
            rec(3, "bad", "1,204"), rec(4, "rest", " 860 ")]
    # Total parsed ridership is 10,000: "edge" holds exactly one percent.
    got = {r.station_complex_id: r.share_estimate
           for r in subway.heavy_hitters(spark.createDataFrame(rows, SUBWAY_HOURLY)).collect()}
    assert got == {"big": 0.9, "edge": 0.01, "rest": 0.086}


def test_weekday_weekend_ratio_rules(spark):
    from stationlens.plans import subway
    d = dt.date
    daily = spark.createDataFrame([
        ("a", d(2024, 10, 7), 10.0, 1), ("a", d(2024, 10, 8), 30.0, 1),   # Mon, Tue
        ("a", d(2024, 10, 12), 10.0, 1),                                  # Sat
        ("b", d(2024, 10, 7), 5.0, 1),                                    # weekdays only
        ("c", d(2024, 10, 13), 0.0, 1), ("c", d(2024, 10, 9), 4.0, 1),    # weekend mean 0
    ], "station_complex_id string, date date, ridership double, records long")
    out = {r.station_complex_id: (r.weekday_mean, r.weekend_mean, r.ratio)
           for r in subway.weekday_weekend_ratio(daily).collect()}
    assert out == {"a": (20.0, 10.0, 2.0), "b": (5.0, None, None), "c": (4.0, 0.0, None)}
