"""Ranks, medians, splits, indicators, imputation, metrics and top-k."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stationlens.operators.metrics import binary_metrics
from stationlens.operators.ranking import (exact_column_medians, exact_medians,
                                           percentile_ranks)
from stationlens.operators.splitting import stratified_split
from stationlens.plans import subway
from stationlens.plans.features import median_label, one_hot
from stationlens.plans.reports import top_k_per_group
from stationlens.sources.tables import files_state


def test_exact_median_and_label(spark):
    rows = [("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("a", None), ("b", 5.0),
            (None, 7.0)]
    df = spark.createDataFrame(rows, "agency string, avg_boardings_per_day double")
    med = {r.agency: r.median for r in
           exact_medians(df, ["agency"], "avg_boardings_per_day").collect()}
    assert med == {"a": 25.0, "b": 5.0}
    labelled = median_label(df).collect()
    got = sorted((r.agency or "", r.avg_boardings_per_day or -1, r.above_median)
                 for r in labelled)
    assert got == sorted([("a", 10.0, False), ("a", 20.0, False), ("a", 30.0, True),
                          ("a", 40.0, True), ("a", -1, False), ("b", 5.0, False),
                          ("", 7.0, False)])


def test_median_matches_brute_force_with_many_ties(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.randrange(3)}", float(rng.randrange(20))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()}
    for g in {"g0", "g1", "g2"}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert got[g] == want


def test_percentile_ranks_average_ties(spark):
    rows = [(1, "a", 10.0), (2, "a", 20.0), (3, "a", 20.0), (4, "a", 40.0), (5, "a", None),
            (6, "b", 3.0)]
    df = spark.createDataFrame(rows, "row_id long, agency string, x double")
    got = {r.row_id: r.x for r in percentile_ranks(df, "row_id", ["agency"], ["x"]).collect()}
    assert got.get(5) is None
    assert [got[i] for i in (1, 2, 3, 4, 6)] == [0.25, 0.625, 0.625, 1.0, 1.0]


@pytest.mark.parametrize("sizes", [[1, 2, 7, 8, 10, 100]])
def test_stratified_split_exact_sizes(spark, sizes):
    rows = []
    for g, n in enumerate(sizes):
        rows += [(f"g{g}", i % 3) for i in range(n)]  # repeated identical rows on purpose
    df = spark.createDataFrame(rows, "agency string, x int")
    out = stratified_split(df, "agency", seed=11)
    counts = {(r.agency, r.split): r["count"] for r in
              out.groupBy("agency", "split").count().collect()}
    expected = {1: (0, 0, 1), 2: (1, 0, 1), 7: (5, 0, 2), 8: (6, 1, 1), 10: (7, 1, 2),
                100: (75, 12, 13)}
    for g, n in enumerate(sizes):
        want = expected[n]
        got = tuple(counts.get((f"g{g}", s), 0) for s in ("train", "validation", "test"))
        assert got == want
    # Same seed, different layout: the same multiset of rows per split.
    again = stratified_split(df.repartition(5), "agency", seed=11)
    def key(r):
        return (r.agency, r.x, r.split)
    assert sorted(map(key, out.collect())) == sorted(map(key, again.collect()))


def test_one_hot_keeps_every_level(spark):
    df = spark.createDataFrame([("b",), ("A",), (None,)], "agency string")
    out = one_hot(df, "agency", [("agency_A", "A"), ("agency_b", "b")]).collect()
    assert [(r.agency_A, r.agency_b) for r in out] == [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]


def test_column_medians_fill_values(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None), (9.0, None),
                                (None, None)], "a double, b double")
    row = exact_column_medians(df, ["a", "b"]).first()
    assert row.a == 3.0 and row.b is None


def test_metrics_on_fixed_scores(spark):
    probs = [0.1, 0.4, 0.4, 0.5, 0.8, 0.9]
    labels = [0, 0, 1, 1, 1, 0]
    rows = [("x", math.log(p / (1 - p)), float(y)) for p, y in zip(probs, labels)]
    df = spark.createDataFrame(rows, "g string, logit double, label double")
    m = binary_metrics(df, ["g"]).first()
    assert m.rows == 6
    assert m.log_loss == pytest.approx(0.791892, abs=1e-6)
    assert m.accuracy == pytest.approx(0.5)
    assert m.f1 == pytest.approx(0.4)
    assert m.auc == pytest.approx(0.611111, abs=1e-6)


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([("x", 0.3, 1.0), ("x", -0.2, 1.0)],
                               "g string, logit double, label double")
    assert binary_metrics(df, ["g"]).first().auc is None


def test_top_k_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(f"a{rng.randrange(3)}", f"s{rng.randrange(50)}", float(rng.randrange(30)))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "agency string, station string, v double")
    out = top_k_per_group(df, "agency", [F.col("v").desc(), F.col("station").asc()], 10)
    got = sorted((r.agency, r["rank"], r.station, r.v) for r in out.collect())
    want = []
    for a in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == a), key=lambda r: (-r[2], r[1]))[:10]
        want += [(a, i + 1, s, v) for i, (_, s, v) in enumerate(ordered)]
    assert got == sorted(want)


def test_dummy_labels_discovered_in_sorted_order(spark):
    from stationlens.plans.features import dummy_labels
    df = spark.createDataFrame([("NYC Subway",), ("MBTA",), (None,), ("Chicago CTA",)],
                               "agency string")
    assert dummy_labels(df) == [("agency_chicago_cta", "Chicago CTA"), ("agency_mbta", "MBTA"),
                                ("agency_nyc_subway", "NYC Subway")]


def test_prefix_totals_match_plain_python(spark):
    from stationlens.operators import ranking
    rng = random.Random(9)
    weights: dict = {}
    for _ in range(3000):
        key = (f"g{rng.randrange(4)}", float(rng.randrange(50)))
        weights[key] = weights.get(key, 0) + 1
    keyed = spark.createDataFrame([(*k, w) for k, w in weights.items()], "g string, v double, w int")
    got = {tuple(r) for r in ranking.prefix_totals(keyed, ["g"], ["v"], "w").collect()}
    assert got == {(g, v, w, sum(x for (h, u), x in weights.items() if h == g and u < v),
                    sum(x for (h, _), x in weights.items() if h == g)) for (g, v), w in weights.items()}


def test_split_does_not_depend_on_layout(spark):
    from stationlens.operators.splitting import stratified_split
    rows = [(f"s{i % 60}", "a", 0.1 * k) for i in range(120) for k in range(7)]
    raw = spark.createDataFrame(rows, "station string, agency string, x double")

    def split(parts: int) -> list:
        means = raw.repartition(parts).groupBy("station", "agency").agg(F.avg("x").alias("mean"))
        return sorted((r.station, r.split) for r in stratified_split(means, "agency", 3).collect())

    assert split(3) == split(7)
    copies = spark.createDataFrame([("s", "a")] * 80, "station string, agency string")
    assert {r.split: r["count"] for r in stratified_split(copies, "agency", 3).groupBy("split").count().collect()} == {
        "train": 60, "validation": 10, "test": 10}


def test_constant_columns_have_no_correlation(spark):
    from stationlens.functions.census import STATION_INDICATORS
    from stationlens.plans.reports import indicator_correlation
    values = [f"0.1D AS {c}" for c in STATION_INDICATORS]
    rows = spark.range(0, 999, 1, 13).selectExpr("'a' AS agency", "cast(id AS double) AS avg_boardings_per_day", *values)
    assert {r.r for r in indicator_correlation(rows).collect()} == {None}


def test_second_60_and_text_after_a_body_are_rejected(spark):
    from stationlens.functions.parsing import export_timestamp, plain_integer
    from stationlens.sources.census import parsed_body
    row = spark.sql("""SELECT '2024-10-01T10:59:60.000' AS t, '[["a"],["1"]] rest' AS bad, '[["a"],["1"]]' AS good,
                       '9223372036854775807' AS n""").select(
        export_timestamp("t"), parsed_body("bad"), parsed_body("good"), plain_integer("n")).first()
    assert list(row) == [None, None, [["a"], ["1"]], 2**63 - 1]


def test_late_records_across_groups_of_blocks(spark, monkeypatch):
    # Made-up hours; blocks of 2 positions, two blocks to a group.
    monkeypatch.setattr(subway, "BLOCKS_PER_GROUP", 2)
    hours = [5, 90, 3, 91, 40, 200, 180, 100, 199, 201, 10, 176]
    start = dt.datetime(2024, 1, 1)
    rows = [(i, i // 2, start + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    recs = spark.createDataFrame(rows, "src_order long, _block long, ts timestamp")
    late = {r.src_order for r in subway.flag_late(recs, 24.0).where("late").collect()}
    assert late == {i for i, h in enumerate(hours) if i and max(hours[:i]) - h > 24}


def test_files_state_notices_rewritten_tables(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/a.parquet")
    first = files_state(spark, tmp_dir, ["a"])
    assert files_state(spark, tmp_dir, ["a"]) == first
    spark.range(4).write.mode("append").parquet(f"{tmp_dir}/a.parquet")
    assert files_state(spark, tmp_dir, ["a"]) != first


def test_rows_that_differ_in_values_only_are_drawn_apart(spark):
    from stationlens.operators.splitting import stratified_split
    rows = spark.createDataFrame([("A", f"s{i // 2}", i / 7) for i in range(2000)], "agency string, station string, x double")

    def drawn(df):
        return {(r.station, r.x): r.split for r in stratified_split(df, "agency", 5).collect()}

    splits = drawn(rows)
    same = sum(splits[f"s{i // 2}", i / 7] == splits[f"s{i // 2}", (i + 1) / 7] for i in range(0, 2000, 2)) / 1000
    assert abs(same - (0.75 ** 2 + 2 * 0.125 ** 2)) < 0.06
    assert drawn(rows.repartition(7)) == splits
