"""Replacing one agency's rows in a stored table, and subway fares by poverty."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stationlens.plans.access import fare_class_by_poverty
from stationlens.sources.csv_files import latest_folder, replace_rows, write_table

SCHEMA = "agency string, station string, n int"


def test_only_the_agency_s_rows_change(spark, tmp_dir):
    folder = f"{tmp_dir}/{uuid.uuid4().hex}"
    others = [("B", "NA", None), ("B", "NA", None), (None, "x", 1), ("a", "x", 2), ("", None, 3)]
    write_table(spark.createDataFrame([("A", "old", 1), *others], SCHEMA), folder)
    new = [("A", "new", 5), ("A", "new", 5)]
    for _ in range(2):
        table = replace_rows(spark.createDataFrame(new, SCHEMA).select("n", "station", "agency"), folder, "agency", "A")
        assert sorted(map(str, table.collect())) == sorted(str(r) for r in spark.createDataFrame(new + others, SCHEMA).collect())


def test_a_stopped_refresh_leaves_the_earlier_table(spark, tmp_dir):
    folder = f"{tmp_dir}/{uuid.uuid4().hex}"
    write_table(spark.createDataFrame([("A", "old", 1)], SCHEMA), folder)
    failing = spark.createDataFrame([("A", "new", 1)], SCHEMA).withColumn("n", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        replace_rows(failing, folder, "agency", "A")
    assert [tuple(r) for r in spark.read.parquet(latest_folder(spark, folder)).collect()] == [("A", "old", 1)]


def test_fares_by_poverty(spark):
    square = [{"x": float(x), "y": float(y)} for x, y in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    tracts = spark.createDataFrame([("g", "s", "c", "t", [square])], "geoid string, state string, county string, tract string, "
                                   "rings array<array<struct<x: double, y: double>>>")
    rates = spark.createDataFrame([("s", "c", "t", 29.9)], "state string, county string, tract string, percent_below_poverty double")
    hourly = spark.createDataFrame([
        (1, "p", "full", "10", None, "0.5"), (1, "p", "full", "10", None, "0.5"), (2, "p", "half", " 30 ", "0.5", "7"),
        (3, "p", "full", "n/a", "9", "9"), (4, "q", "full", "5", "5", "5"), (5, "r", "half", None, None, None)],
        "src_order bigint, station_complex_id string, fare_class_category string, ridership string, latitude string, longitude string")
    got = {tuple(r) for r in fare_class_by_poverty(hourly, tracts, rates).collect()}
    assert got == {(20, "full", 1, 10.0, 0.25), (20, "half", 1, 30.0, 0.75), (None, "full", 1, 5.0, 1.0), (None, "half", 1, 0.0, 0.0)}
