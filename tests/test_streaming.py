"""Streaming jobs: batch boundaries and restarts do not change the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stationlens.plans import feeds, subway
from stationlens.streaming import streams


def _chunks(spark, table_path, out_dir, order, n_chunks):
    """Write a table as n files in ``order`` so a file stream sees n batches."""
    df = spark.read.parquet(table_path)
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // n_chunks + 1
    paths = []
    for i in range(n_chunks):
        part = df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step))
        path = os.path.join(out_dir, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _link_files(paths, source_dir, upto):
    os.makedirs(source_dir, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(source_dir, f"{os.path.basename(p)}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_daily_stream_survives_batches_and_restart(spark, sf01, tmp_dir):
    paths = _chunks(spark, f"{sf01}/subway_hourly.parquet", f"{tmp_dir}/chunks", "src_order", 4)
    source = f"{tmp_dir}/source"
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    _link_files(paths, source, 2)
    streams.run_daily_ridership(spark, source, run, max_files=1)
    _link_files(paths, source, 4)  # restart on the same checkpoint with more input
    got = streams.run_daily_ridership(spark, source, run, max_files=1)
    want = subway.daily_ridership(spark.read.parquet(f"{sf01}/subway_hourly.parquet"))
    cols = ["station_complex_id", "date", "records"]
    assert _rows(got, cols) == _rows(want, cols)
    ridership = {(r.station_complex_id, r.date): r.ridership for r in got.collect()}
    for r in want.collect():
        assert abs(ridership[(r.station_complex_id, r.date)] - r.ridership) < 1e-6


def test_station_totals_stream(spark, sf01, tmp_dir):
    paths = _chunks(spark, f"{sf01}/subway_hourly.parquet", f"{tmp_dir}/chunks", "src_order", 3)
    source = f"{tmp_dir}/source"
    _link_files(paths, source, 3)
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    got = streams.run_station_totals(spark, source, run, max_files=1)
    hourly = spark.read.parquet(f"{sf01}/subway_hourly.parquet").dropDuplicates(["src_order"])
    want = hourly.groupBy("station_complex_id").agg(F.count(F.lit(1)).alias("records"),
                                                    F.max("src_order").alias("last_src_order"))
    cols = ["station_complex_id", "records", "last_src_order"]
    assert _rows(got, cols) == _rows(want, cols)


def test_monthly_stream_any_order(spark, sf01, tmp_dir):
    # Files cut by station id, not by date: every batch mixes months.
    paths = _chunks(spark, f"{sf01}/station_daily.parquet", f"{tmp_dir}/chunks", "station_id", 3)
    source = f"{tmp_dir}/source"
    _link_files(paths + paths[:1], source, 3)
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    got = streams.run_monthly_rides(spark, source, run, max_files=1)
    want = feeds.cta_monthly_ridership(spark.read.parquet(f"{sf01}/station_daily.parquet"))
    cols = ["station_id", "month", "rides", "days", "avg_daily_rides"]
    assert _rows(got, cols) == _rows(want, cols)


def test_late_split_matches_batch_definition(spark, sf01, tmp_dir):
    paths = _chunks(spark, f"{sf01}/subway_hourly.parquet", f"{tmp_dir}/chunks", "src_order", 3)
    source = f"{tmp_dir}/source"
    _link_files(paths, source, 3)
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    main, late = streams.run_late_split(spark, source, run, max_files=1)
    hourly = spark.read.parquet(f"{sf01}/subway_hourly.parquet")
    want_late = subway.late_arrivals(hourly)
    assert sorted(r.src_order for r in late.collect()) == sorted(
        r.src_order for r in want_late.collect())
    recs = subway.with_parsed(subway.records(hourly, ["transit_timestamp", "borough",
                                                      "ridership"]))
    late_ids = want_late.select("src_order")
    on_time = recs.where(F.col("ts").isNotNull()).join(late_ids, "src_order", "left_anti")
    want_main = on_time.groupBy("borough", F.col("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"))
    assert _rows(main, ["borough", "hour", "records"]) == _rows(
        want_main, ["borough", "hour", "records"])


def test_late_split_restart_gives_same_result(spark, sf01, tmp_dir):
    paths = _chunks(spark, f"{sf01}/subway_hourly.parquet", f"{tmp_dir}/chunks", "src_order", 4)
    source = f"{tmp_dir}/source"
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    _link_files(paths, source, 2)
    streams.run_late_split(spark, source, run, max_files=1)
    _link_files(paths, source, 4)
    main, late = streams.run_late_split(spark, source, run, max_files=1)
    whole = streams.StreamRun(checkpoint=f"{tmp_dir}/ck2", output=f"{tmp_dir}/out2")
    main_once, late_once = streams.run_late_split(spark, source, whole)
    cols = ["borough", "hour", "records"]
    assert _rows(main, cols) == _rows(main_once, cols)
    assert sorted(r.src_order for r in late.collect()) == sorted(
        r.src_order for r in late_once.collect())


def test_positions_seen_are_kept_on_disk(spark, sf01, tmp_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    streams.run_late_split(spark, f"{sf01}/subway_hourly.parquet", run)
    assert spark.conf.get(provider, None) == before
    with open(f"{tmp_dir}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_monthly_stream_drops_copies_across_batches(spark, sf01, tmp_dir):
    daily = spark.read.parquet(f"{sf01}/station_daily.parquet")
    source = f"{tmp_dir}/source"
    # The same rows delivered again in a later file.
    daily.coalesce(1).write.parquet(f"{tmp_dir}/chunks/a")
    daily.limit(100).coalesce(1).write.parquet(f"{tmp_dir}/chunks/b")
    _link_files([f"{tmp_dir}/chunks/a", f"{tmp_dir}/chunks/b"], source, 2)
    assert len(os.listdir(source)) == 2
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    got = streams.run_monthly_rides(spark, source, run, max_files=1)
    # Two micro-batches ran; the second held only copies and changed nothing.
    commits = [f for f in os.listdir(f"{run.checkpoint}/commits") if f.isdigit()]
    assert sorted(commits) == ["0", "1"]
    want = feeds.cta_monthly_ridership(daily)
    cols = ["station_id", "month", "rides", "days"]
    assert _rows(got, cols) == _rows(want, cols)


def test_streams_over_empty_input(spark, sf01, tmp_dir):
    # An export with no rows at all still gives an (empty) result.
    empty = spark.read.parquet(f"{sf01}/subway_hourly.parquet").limit(0)
    empty.write.parquet(f"{tmp_dir}/source")
    run = streams.StreamRun(checkpoint=f"{tmp_dir}/ck", output=f"{tmp_dir}/out")
    assert streams.run_daily_ridership(spark, f"{tmp_dir}/source", run).count() == 0
    run2 = streams.StreamRun(checkpoint=f"{tmp_dir}/ck2", output=f"{tmp_dir}/out2")
    main, late = streams.run_late_split(spark, f"{tmp_dir}/source", run2)
    assert main.count() == 0 and late.count() == 0


def test_registered_stream_goes_on_where_it_stopped(spark, sf01, tmp_dir):
    hourly = spark.read.parquet(f"{sf01}/subway_hourly.parquet")
    hourly.where("src_order < 3000").repartition(3).write.parquet(f"{tmp_dir}/subway_hourly.parquet")

    def run():
        return streams.StreamRun.over_table(spark, "nyc-totals", tmp_dir, "subway_hourly")

    def stop(batch, batch_id):
        raise RuntimeError("stopped for the test")

    stream = streams.station_totals_stream(streams.table_stream(
        spark, f"{tmp_dir}/subway_hourly.parquet", streams.SUBWAY_HOURLY, max_files=1))
    with pytest.raises(Exception, match="stopped for the test"):
        streams._run(stream, run(), stop)
    want = hourly.where("src_order < 3000").dropDuplicates(["src_order"]).groupBy("station_complex_id").count()
    for _ in range(2):                     # the second call finds nothing left to do
        got = streams.nyc_stream_station_totals(spark, tmp_dir)
        assert _rows(got, ["station_complex_id", "records"]) == _rows(want, ["station_complex_id", "count"])
        offsets = sorted(f for f in os.listdir(run().checkpoint.removeprefix("file:") + "/offsets") if f.isdigit())
    assert offsets[0] == "0" and len(offsets) == 2        # the stopped batch of one file, then the rest

    before = run()
    hourly.where("src_order < 10").write.mode("overwrite").parquet(f"{tmp_dir}/subway_hourly.parquet")
    assert run() != before
    got = streams.nyc_stream_station_totals(spark, tmp_dir)
    assert sum(r.records for r in got.collect()) == hourly.where("src_order < 10").select("src_order").distinct().count()
