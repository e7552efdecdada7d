"""Jobs over the hourly export and the daily feed against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import fmean

import pytest

from stationlens.operators import dedup
from stationlens.plans import feeds, subway
from stationlens.sources.schemas import STATION_DAILY, SUBWAY_HOURLY


@pytest.fixture(scope="module")
def export():
    """Records by position, among them unreadable timestamps and ridership."""
    rng = random.Random(3)
    rows = []
    for order in range(400):
        cid = rng.choice("123")
        stamp = dt.datetime(2024, 10, 5) + dt.timedelta(hours=rng.randrange(24 * 11))
        text = rng.choice([None, "10/07/2024"]) if order % 37 == 5 else f"{stamp:%Y-%m-%dT%H:%M:%S.000}"
        rides = rng.choice([None, "1,204", "n/a"]) if order % 23 == 7 else str(rng.randrange(50))
        rows.append((order, text, "subway", cid, f"Station {cid}", rng.choice(["Bronx", "Queens"]), "unit",
                     rng.choice(["omny", "metrocard"]), "full", rides, "0", f"4{cid}.5", "-73.5"))
    return rows


@pytest.fixture(scope="module")
def hourly(spark, export):
    return spark.createDataFrame(export + export[::9], SUBWAY_HOURLY)       # every ninth record delivered twice


def _parsed(export):
    for row in export:
        try:
            stamp = dt.datetime.fromisoformat(row[1]) if row[1] and "T" in row[1] else None
            rides = float(row[9]) if row[9] else None
        except ValueError:
            rides = None
        yield row, stamp, rides


def _sums(export, key):
    sums = defaultdict(float)
    for row, stamp, rides in _parsed(export):
        if (k := key(row, stamp)) is not None:
            sums[k] += rides or 0.0
    return sums


def _means(sums):
    groups = defaultdict(list)
    for key, value in sums.items():
        groups[key[:-1]].append(value)
    return groups


def test_station_week(hourly, export):
    start, end = subway.NYC_WEEK
    days = _means(_sums(export, lambda r, t: (r[4], t.date()) if t and start <= t < end else None))
    got = {(r.station,): r.avg_boardings_per_day for r in subway.station_week_ridership(hourly).collect()}
    assert got == pytest.approx({k: fmean(v) for k, v in days.items()})
    places = {(r.station, r.latitude, r.longitude) for r in subway.station_week_ridership(hourly).collect()}
    assert places == {(f"Station {c}", float(f"4{c}.5"), -73.5) for c in "123"}


def test_hourly_profile(hourly, export):
    hours = _means(_sums(export, lambda r, t: (r[3], t.hour, t) if t else None))
    got = {(r.station_complex_id, r.hour_of_day): (r.observed_hours, r.avg_ridership)
           for r in subway.hourly_profile(hourly).collect()}
    assert set(got) == set(hours)
    for key, values in hours.items():
        assert got[key] == (len(values), pytest.approx(fmean(values)))


@pytest.mark.parametrize("job", [subway.daily_ridership, subway.hourly_profile, subway.late_arrivals])
def test_more_rows_are_shared_by_more_tasks(hourly, monkeypatch, job):
    tasks = []

    def one_per_key(df, keys, n=None):
        tasks.append(n)
        return dedup.one_per_key(df, keys, n)

    want = sorted(map(str, job(hourly).collect()))
    monkeypatch.setattr(subway, "one_per_key", one_per_key)
    monkeypatch.setattr(subway, "TASK_ROWS", 10)
    assert sorted(map(str, job(hourly).collect())) == want
    assert len(tasks) == 1 and tasks[0] > 40              # for more than 400 rows


def test_late_arrivals(hourly, export):
    seen, want = None, {}
    for row, stamp, _ in _parsed(export):
        if stamp:
            if seen and seen - stamp > dt.timedelta(hours=24):
                want[row[0]] = (stamp, (seen - stamp) / dt.timedelta(hours=1))
            seen = max(seen or stamp, stamp)
    for block in (7, subway.LATE_BLOCK):
        got = {r.src_order: (r.transit_timestamp, r.lateness_hours)
               for r in subway.late_arrivals(hourly, block=block).collect()}
        assert got == want


def test_payment_mix(hourly, export):
    sums = _sums(export, lambda r, t: (r[3], r[7]))
    totals = {k: sum(v) for k, v in _means(sums).items()}
    got = {(r.station_complex_id, r.payment_method): (r.ridership, r.share)
           for r in subway.payment_mix(hourly).collect()}
    assert got == {k: (v, pytest.approx(v / totals[k[:1]])) for k, v in sums.items()}


def test_borough_days(hourly, export):
    sums = _sums(export, lambda r, t: (r[5], t.date()) if t else None)
    active = defaultdict(set)
    for row, stamp, _ in _parsed(export):
        if stamp:
            active[row[5], stamp.date()].add(row[3])
    got = {(r.borough, r.date): (r.ridership, r.complexes) for r in subway.borough_daily(hourly).collect()}
    assert got == {k: (v, len(active[k])) for k, v in sums.items()}


def test_daytype_profile_and_station_means(spark):
    d = dt.datetime
    rows = [(1, "Elm", d(2024, 10, 7), "W", 10.0), (1, "Elm", d(2024, 10, 8), "W", 20.0),
            (1, "Elm", d(2024, 10, 8), "W", 20.0),                          # delivered twice
            (1, "Elm", d(2024, 10, 12), "A", None), (2, "Oak", d(2024, 10, 7), "W", 6.0),
            (1, "Elm", d(2031, 1, 1), "W", 900.0)]                          # outside the dates asked for
    daily = spark.createDataFrame(rows, STATION_DAILY)
    bounds = (d(2024, 10, 7), d(2024, 10, 13))
    got = {(r.station_id, r.daytype): (r.days, r.avg_rides) for r in feeds.cta_daytype_profile(daily, bounds).collect()}
    assert got == {(1, "W"): (2, 15.0), (1, "A"): (1, None), (2, "W"): (1, 6.0)}
    monthly = {(r.station_id, r.month): (r.rides, r.days) for r in feeds.cta_monthly_ridership(daily).collect()}
    assert monthly == {(1, dt.date(2024, 10, 1)): (30.0, 3), (2, dt.date(2024, 10, 1)): (6.0, 1),
                       (1, dt.date(2031, 1, 1)): (900.0, 1)}
