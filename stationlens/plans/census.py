"""Census responses, tract indicators, tract shapes and the point-in-tract lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import (CENSUS_SENTINEL, CENSUS_VARIABLES,
                                          INDICATOR_COLUMNS, TRACT_KEYS, indicator_columns)
from stationlens.functions.geometry import polygon_area, ring_closed
from stationlens.functions.parsing import is_plain_number, lenient_double
from stationlens.operators.spatial import DEFAULT_CELL_SIZE, locate_points
from stationlens.sources.census import latest_tract_rows, parsed_body


def census_response_parse(responses: DataFrame) -> DataFrame:
    """One text row per tract: keys plus the 48 variables, latest fetch wins."""
    return latest_tract_rows(responses)


def tract_indicators(responses: DataFrame) -> DataFrame:
    """The 22 indicators for every tract found in a usable response."""
    rows = latest_tract_rows(responses)
    return rows.select(*TRACT_KEYS, *indicator_columns())


def census_response_retries(responses: DataFrame) -> DataFrame:
    """Attempts, failures, last status and usability per (state, county)."""
    parsed = responses.select("state", "county", "request_id", "fetched_at", "http_status",
                              parsed_body("body").alias("_json"))
    good = (F.col("http_status") == 200) & F.col("_json").isNotNull()
    return parsed.groupBy("state", "county").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.coalesce(good, F.lit(False))).alias("failures"),
        F.max_by("http_status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.coalesce(F.max(good & (F.size("_json") >= 2)), F.lit(False)).alias("usable"))


def census_quality_report(responses: DataFrame) -> DataFrame:
    """Missing, sentinel, zero and non-numeric counts per census variable."""
    rows = latest_tract_rows(responses)
    long = rows.unpivot(TRACT_KEYS, CENSUS_VARIABLES, "variable", "v")
    empty = F.col("v").isNull() | (F.col("v") == "")
    numeric = is_plain_number("v")
    return long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.count_if(empty).alias("nulls"),
        F.count_if(F.col("v") == str(CENSUS_SENTINEL)).alias("sentinels"),
        F.count_if(F.coalesce(numeric, F.lit(False)) & (lenient_double("v") == 0)).alias("zeros"),
        F.count_if(~empty & ~F.coalesce(numeric, F.lit(False))).alias("non_numeric"))


def indicator_long(indicators: DataFrame, columns: list[str] = INDICATOR_COLUMNS
                   ) -> DataFrame:
    """(indicator, value) rows with the census sentinel treated as NULL."""
    long = indicators.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "indicator", "value")
    return long.withColumn("value", F.when(F.col("value") != CENSUS_SENTINEL, F.col("value")))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def indicator_quantiles_approx(indicators: DataFrame, quantiles: list[float] = QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each indicator (Greenwald-Khanna summaries).

    Rank error is at most n / accuracy, well inside one percent of n; partial
    summaries merge map-side, so no column is gathered in one place.
    """
    long = indicator_long(indicators)
    per = long.groupBy("indicator").agg(
        F.percentile_approx("value", quantiles, accuracy).alias("_qs"))
    return per.select("indicator", F.posexplode(
        F.coalesce(F.col("_qs"), F.array_repeat(F.lit(None).cast("double"), len(quantiles))))
        .alias("_i", "value")).select(
        "indicator", F.element_at(F.array(*[F.lit(q) for q in quantiles]),
                                  F.col("_i") + 1).alias("q"), "value")


def tract_shape_checks(tracts: DataFrame) -> DataFrame:
    return tracts.select(
        "geoid", F.size("rings").alias("rings"),
        F.aggregate("rings", F.lit(0).cast("bigint"),
                    lambda acc, r: acc + F.size(r)).alias("vertices"),
        ring_closed("rings").alias("closed"),
        polygon_area("rings").alias("area"))


def stop_tract_lookup(stops: DataFrame, tracts: DataFrame,
                      cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Tract of every stop row (NULL keys when none contains its point)."""
    found = locate_points(stops.select("stop_id", "stop_lon", "stop_lat"), tracts,
                          "stop_id", "stop_lon", "stop_lat", cell_size)
    return stops.select("stop_id").join(found, "stop_id", "left").select(
        "stop_id", "state", "county", "tract")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.

_VAR_COLUMNS = ",\n    ".join(
    f"CASE WHEN list_position(h, '{v}') > 0 THEN r[list_position(h, '{v}')] END AS {v}"
    for v in TRACT_KEYS + CENSUS_VARIABLES)

_TRACT_ROWS_SQL = f"""(
  SELECT request_id, fetched_at, {_VAR_COLUMNS}
  FROM (
    SELECT request_id, fetched_at, j[1] AS h, unnest(j[2:]) AS r
    FROM (SELECT request_id, fetched_at, from_json(body, '[["VARCHAR"]]') AS j
          FROM acs_responses
          WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY')
    WHERE len(j) >= 2
  )
)"""

CENSUS_RESPONSE_PARSE_SQL = f"""
SELECT {", ".join(TRACT_KEYS + CENSUS_VARIABLES)} FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county, tract
                               ORDER BY fetched_at DESC, request_id DESC) AS rk
  FROM {_TRACT_ROWS_SQL}
  WHERE state IS NOT NULL AND county IS NOT NULL AND tract IS NOT NULL
) WHERE rk = 1
"""


def _num_sql(v: str) -> str:
    return (f"(CASE WHEN regexp_matches(regexp_replace({v}, '^\\s+|\\s+$', '', 'g'), "
            f"'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(regexp_replace({v}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)")


def _indicator_sql() -> str:
    from stationlens.functions.census import COMPLEMENTS, COPIED, GINI, SHARES
    exprs = {}
    for name, v in COPIED:
        exprs[name] = f"TRY_CAST({_num_sql(v)} AS BIGINT)"
    exprs[GINI[0]] = _num_sql(GINI[1])
    for name, parts, total in SHARES:
        num = " + ".join(_num_sql(p) for p in parts)
        exprs[name] = f"100.0 * ({num}) / (CASE WHEN {_num_sql(total)} > 0 THEN {_num_sql(total)} END)"
    for name, parts, total in COMPLEMENTS:
        num = " + ".join(_num_sql(p) for p in parts)
        exprs[name] = (f"100.0 * (1.0 - ({num}) / "
                       f"(CASE WHEN {_num_sql(total)} > 0 THEN {_num_sql(total)} END))")
    return ",\n  ".join(f"{exprs[c]} AS {c}" for c in INDICATOR_COLUMNS)


TRACT_INDICATORS_SQL = (f"SELECT state, county, tract,\n  {_indicator_sql()}\n"
                        f"FROM ({CENSUS_RESPONSE_PARSE_SQL})")

CENSUS_RESPONSE_RETRIES_SQL = """
SELECT state, county, count(*) AS attempts,
  count(*) FILTER (WHERE NOT coalesce(http_status = 200 AND json_valid(body)
                                      AND json_type(body) = 'ARRAY', false)) AS failures,
  arg_max(http_status, (fetched_at, request_id)) AS last_status,
  coalesce(bool_or(http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                   AND json_array_length(body) >= 2), false) AS usable
FROM acs_responses GROUP BY state, county
"""

CENSUS_QUALITY_REPORT_SQL = f"""
WITH p AS ({CENSUS_RESPONSE_PARSE_SQL}),
l AS ({" UNION ALL ".join(f"SELECT '{v}' AS variable, {v} AS v FROM p"
                          for v in CENSUS_VARIABLES)})
SELECT variable, count(*) AS tracts,
  count(*) FILTER (WHERE v IS NULL OR v = '') AS nulls,
  count(*) FILTER (WHERE v = '-666666666') AS sentinels,
  count(*) FILTER (WHERE {_num_sql('v')} = 0) AS zeros,
  count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND {_num_sql('v')} IS NULL) AS non_numeric
FROM l GROUP BY variable
"""

TRACT_SHAPE_CHECKS_SQL = """
WITH e AS (
  SELECT geoid, rings, len(rings) AS n_rings,
    list_transform(rings, lambda r: abs(list_sum(list_transform(range(1, len(r) + 1),
        lambda i: r[i].x * r[(i % len(r)) + 1].y - r[(i % len(r)) + 1].x * r[i].y))) / 2.0)
      AS areas
  FROM tract_shapes
)
SELECT geoid, CAST(n_rings AS INTEGER) AS rings,
  CAST(list_sum(list_transform(rings, lambda r: len(r))) AS BIGINT) AS vertices,
  list_bool_and(list_transform(rings, lambda r: len(r) >= 4 AND r[1].x = r[-1].x
                                                AND r[1].y = r[-1].y)) AS closed,
  CASE WHEN len(rings[1]) >= 3 THEN areas[1] - coalesce(list_sum(areas[2:]), 0) END AS area
FROM e
"""
