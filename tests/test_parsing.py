"""Lenient parsing, timestamps, row means and the missing-value rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationlens.functions.parsing import export_timestamp, lenient_double
from stationlens.operators.aggregates import first_non_null, row_mean, sum_or_zero


def test_lenient_double(spark):
    texts = ["12", " 3 ", "1e3", "1,200", "", "abc", "NaN", "1d", "12.0", "-4.5", ".5",
             "n/a", None, "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [12.0, 3.0, 1000.0, None, None, None, None, None, 12.0, -4.5, 0.5, None,
                   None, 7.0]


def test_export_timestamp(spark):
    texts = ["2024-10-07T01:00:00.000", "2024-02-30T01:00:00.000", "2024-10-07 01:00:00",
             None, "2024-10-07T23:59:59.999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(export_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 10, 7, 1), None, None, None,
                   dt.datetime(2024, 10, 7, 23, 59, 59, 999000)]


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(10.0, None, 20.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(row_mean([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [15.0, None]


def test_sum_of_all_null_group_is_zero(spark):
    df = spark.createDataFrame([("k", None), ("k", None)], "k string, v double")
    assert df.groupBy("k").agg(sum_or_zero("v")).first()[1] == 0.0


def test_first_non_null_per_column(spark):
    # Two rows for one key; latitude and longitude come from different rows.
    df = spark.createDataFrame([("s", 1, None, 5.0), ("s", 2, 2.0, 6.0), (None, 0, 9.0, 9.0)],
                               "k string, o int, lat double, lon double")
    out = (df.where(F.col("k").isNotNull()).groupBy("k")
           .agg(first_non_null("lat", "o").alias("lat"), first_non_null("lon", "o").alias("lon"))
           .collect())
    assert [(r.lat, r.lon) for r in out] == [(2.0, 5.0)]


def test_json_records_round_trip(spark, tmp_dir):
    import json
    import os

    from stationlens.sources.json_files import read_json_records
    # Made-up export records, one with a missing field.
    records = [{"station_complex_id": "1", "ridership": "12"}, {"station_complex_id": "2"}]
    path = os.path.join(tmp_dir, "export.json")
    with open(path, "w") as fh:
        json.dump(records, fh)
    df = read_json_records(spark, path, "station_complex_id string, ridership string")
    assert [tuple(r) for r in df.collect()] == [("1", "12"), ("2", None)]


def test_csv_reader_nulls_na_tokens_and_keeps_text(spark, tmp_dir):
    from pyspark.sql import types as T

    from stationlens.sources.csv_files import latest_folder, read_csv, write_csv
    schema = T.StructType([T.StructField("station", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    rows = [("Oak St, North ", 1.5), ("NA", None), ('say "hi"', float("nan")), (" lead", 2.0)]
    out = f"{tmp_dir}/csv"
    write_csv(spark.createDataFrame(rows, schema), out)
    back = read_csv(spark, latest_folder(spark, out), schema).collect()
    got = sorted((r.station or "", r.value if r.value is not None else -1.0) for r in back)
    assert got == sorted([("Oak St, North ", 1.5), ("", -1.0), ('say "hi"', -1.0),
                          (" lead", 2.0)])
