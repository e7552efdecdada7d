"""Physical plans: no Python UDFs in relational jobs, no cartesian products,
filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest

from stationlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "nyc_station_ridership", "nyc_daily_ridership", "nyc_late_arrivals", "mbta_station_ridership",
    "uta_station_ridership", "cta_station_ridership", "wmata_station_ridership",
    "tract_indicators", "stop_tract_lookup", "station_census_table", "agency_percentile_ranks",
    "busiest_stations_top_k",
])
def test_no_python_and_no_cartesian(spark, sf01, name):
    plan = _plan(getattr(jobs, name)(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan


def test_week_filter_and_columns_reach_the_scan(spark, sf01):
    df = jobs.nyc_station_ridership(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transit_timestamp,2024-10-07T00:00:00.000)" in text
    assert "unit_id" not in text and "fare_class_category" not in text
