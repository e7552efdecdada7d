"""Property checks: exact medians and ranks against Python, layout independence."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationlens.operators.ranking import exact_medians, percentile_ranks

values = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                            st.one_of(st.none(), st.integers(-5, 5).map(float))),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, parts=st.integers(1, 5))
def test_medians_match_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r.g: r.median for r in exact_medians(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_percentile_ranks_match_python(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_id long, g string, x double")
    got = {r.row_id: r.x for r in percentile_ranks(df, "row_id", ["g"], ["x"]).collect()}
    for i, g, v in data:
        if v is None:
            assert got.get(i) is None
            continue
        peers = [w for _, h, w in data if h == g and w is not None]
        below = sum(w < v for w in peers)
        ties = sum(w == v for w in peers)
        assert abs(got[i] - (below + (ties + 1) / 2) / len(peers)) < 1e-12
