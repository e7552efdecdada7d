"""Approximate jobs stay inside their stated error bounds (checked against exact answers)."""

from __future__ import annotations

import math

import duckdb

from stationlens.plans import jobs


def test_distinct_units_within_error(spark, sf01):
    got = {(r.borough, r.date): r.units_estimate
           for r in jobs.nyc_distinct_units_approx(spark, sf01).collect()}
    con = duckdb.connect()
    exact = dict(((b, d), n) for b, d, n in con.execute(f"""
        SELECT borough, CAST(try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S.%g') AS DATE) d,
               count(DISTINCT unit_id)
        FROM read_parquet('{sf01}/subway_hourly.parquet')
        WHERE transit_timestamp IS NOT NULL GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_indicator_quantiles_within_rank_error(spark, sf01):
    from stationlens.functions.census import CENSUS_SENTINEL, INDICATOR_COLUMNS
    exact = jobs.tract_indicators(spark, sf01).collect()
    got = jobs.indicator_quantiles_approx(spark, sf01).collect()
    assert len(got) == 5 * len(INDICATOR_COLUMNS)
    for row in got:
        values = sorted(v for v in (float(r[row.indicator]) for r in exact
                                    if r[row.indicator] is not None)
                        if v != CENSUS_SENTINEL)
        n = len(values)
        if n == 0:
            assert row.value is None
            continue
        target = math.ceil(row.q * n)
        allowed = {values[r - 1] for r in range(1, n + 1) if abs(r - target) <= 0.01 * n}
        assert row.value in allowed


def test_agency_median_estimate_rank(spark, sf01):
    rows = jobs.station_census_table(spark, sf01).collect()
    for r in jobs.agency_median_approx(spark, sf01).collect():
        values = sorted(x.avg_boardings_per_day for x in rows
                        if x.agency == r.agency and x.avg_boardings_per_day is not None)
        n = len(values)
        assert r.rows == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_estimate]
        assert any(abs(k - n / 2) <= 0.01 * n + 1 for k in ranks)
