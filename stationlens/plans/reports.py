"""Reports over the station table: summaries, tract counts, data-quality lists,
correlations and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_SENTINEL, STATION_INDICATORS, TRACT_KEYS
from stationlens.functions.parsing import strip_whitespace
from stationlens.operators.ranking import exact_medians
from stationlens.plans.features import median_label, with_row_ids


def indicators_as_long(df: DataFrame, keep: list[str],
                       indicators: list[str] = STATION_INDICATORS) -> DataFrame:
    """(keep..., indicator, value) with the census sentinel as NULL."""
    long = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in indicators]).unpivot(
        keep, indicators, "indicator", "value")
    return long.withColumn("value", F.when(F.col("value") != CENSUS_SENTINEL, F.col("value")))


def agency_ridership_summary(stations: DataFrame) -> DataFrame:
    boardings = "avg_boardings_per_day"
    base = stations.groupBy("agency").agg(
        F.count(F.lit(1)).alias("station_rows"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .alias("located_rows"),
        F.count_if(F.col("population").isNotNull()).alias("census_rows"),
        F.avg(boardings).alias("mean_boardings"),
        F.max(boardings).alias("max_boardings"))
    medians = exact_medians(stations, ["agency"], boardings, alias="median_boardings")
    return base.join(medians.drop("median_boardings_n"), base["agency"].eqNullSafe(
        medians["agency"]), "left").select(
        base["agency"], "station_rows", "located_rows", "census_rows", "mean_boardings",
        "median_boardings", "max_boardings")


def tract_station_counts(placed: DataFrame) -> DataFrame:
    """Rows, distinct agencies and mean boardings per tract holding stations."""
    return (placed.where(F.col("tract").isNotNull())
            .groupBy(*TRACT_KEYS).agg(
                F.count(F.lit(1)).alias("station_rows"),
                F.count_distinct("agency").alias("agencies"),
                F.avg("avg_boardings_per_day").alias("mean_boardings")))


def fold_name(c: str) -> F.Column:
    """Trimmed, lower-cased, inner white space runs collapsed to one space."""
    return F.lower(F.regexp_replace(strip_whitespace(c), r"\s+", " "))


def unmatched_station_names(feed_names: DataFrame, stops: DataFrame) -> DataFrame:
    """Feed names without an exact stop match; whether a folded match exists.

    ``feed_names`` holds (feed, station) pairs; ``stops`` the stop list.
    """
    names = feed_names.where(F.col("station").isNotNull()).distinct()
    stop_names = stops.select("feed", "station").distinct()
    unmatched = names.join(stop_names, ["feed", "station"], "left_anti")
    folded = stop_names.select("feed", fold_name("station").alias("_folded")).distinct()
    out = unmatched.withColumn("_folded", fold_name("station")).join(
        folded.withColumn("folded_match", F.lit(True)), ["feed", "_folded"], "left")
    return out.select("feed", "station",
                      F.coalesce(F.col("folded_match"), F.lit(False)).alias("folded_match"))


def duplicate_station_rows(stations: DataFrame) -> DataFrame:
    return (stations.where(F.col("station").isNotNull())
            .groupBy("agency", "station").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("avg_boardings_per_day").alias("distinct_boardings"))
            .where(F.col("rows") > 1))


def indicator_correlation(stations: DataFrame) -> DataFrame:
    long = indicators_as_long(stations, ["agency", "avg_boardings_per_day"])
    both = F.col("value").isNotNull() & F.col("avg_boardings_per_day").isNotNull()
    x = F.when(both, F.col("avg_boardings_per_day"))
    y = F.when(both, F.col("value"))
    # Population covariance over the product of population deviations. A constant
    # side is told by its extremes: rounding can leave it a tiny deviation.
    out = long.groupBy("agency", "indicator").agg(
        F.count_if(both).alias("pairs"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r"))
    # GREATEST and LEAST skip NULLs, so the clamp only applies to defined values.
    r = F.when((F.col("pairs") >= 2) & F.col("_varies") & F.col("_r").isNotNull() & ~F.isnan("_r"),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_r"))))
    return out.select("agency", "indicator", "pairs", r.alias("r"))


def top_k_per_group(df: DataFrame, group: str, order: list[F.Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    Two levels: rows are first ranked inside (group, salt) buckets and cut to
    k, so a group holding most of the data is spread over many tasks; the final
    ranking sees at most k rows per bucket.
    """
    salted = df.withColumn("_salt", F.pmod(F.monotonically_increasing_id(),
                                           F.lit(salt_buckets)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return (cut.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k).drop("_salt", "_r"))


def busiest_stations_top_k(stations: DataFrame, k: int = 10) -> DataFrame:
    rows = stations.where(F.col("avg_boardings_per_day").isNotNull()).select(
        "agency", "station", "avg_boardings_per_day")
    top = top_k_per_group(rows, "agency", [F.col("avg_boardings_per_day").desc(),
                                           F.col("station").asc_nulls_last()], k)
    return top.select("agency", "rank", "station", "avg_boardings_per_day")


def agency_indicator_means(stations: DataFrame) -> DataFrame:
    rows = stations.groupBy("agency").agg(F.count(F.lit(1)).alias("rows"))
    long = indicators_as_long(stations, ["agency"])
    means = long.groupBy("agency").pivot("indicator", STATION_INDICATORS).agg(F.avg("value"))
    return rows.join(means, rows["agency"].eqNullSafe(means["agency"]), "left").select(
        rows["agency"], "rows", *[F.col(c).cast("double").alias(c) for c in STATION_INDICATORS])


def busy_vs_quiet_indicator_gap(stations: DataFrame) -> DataFrame:
    labelled = median_label(with_row_ids(stations))
    long = indicators_as_long(labelled, ["agency", "above_median"])
    present = F.col("value").isNotNull()
    out = long.groupBy("agency", "indicator").agg(
        F.count_if(F.col("above_median") & present).alias("busy_rows"),
        F.count_if(~F.col("above_median") & present).alias("quiet_rows"),
        F.avg(F.when(F.col("above_median"), F.col("value"))).alias("busy_mean"),
        F.avg(F.when(~F.col("above_median"), F.col("value"))).alias("quiet_mean"))
    return out.withColumn("gap", F.col("busy_mean") - F.col("quiet_mean"))


def agency_median_approx(stations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per agency from mergeable quantile summaries."""
    rows = stations.where(F.col("avg_boardings_per_day").isNotNull())
    return rows.groupBy("agency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("avg_boardings_per_day", 0.5, accuracy).alias("median_estimate"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the reports return.

def _with_table(body: str, placed: bool = False) -> str:
    from stationlens.plans.stations import PLACED_STATIONS_SQL, STATION_CENSUS_TABLE_SQL
    table = PLACED_STATIONS_SQL if placed else STATION_CENSUS_TABLE_SQL
    return f"WITH t AS ({table})\n{body}"


def _clean(c: str) -> str:
    return f"CASE WHEN {c} = {CENSUS_SENTINEL} THEN NULL ELSE {c} END"


AGENCY_RIDERSHIP_SUMMARY_SQL = _with_table("""
SELECT agency, count(*) AS station_rows,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located_rows,
  count(*) FILTER (WHERE population IS NOT NULL) AS census_rows,
  avg(avg_boardings_per_day) AS mean_boardings, median(avg_boardings_per_day) AS median_boardings,
  max(avg_boardings_per_day) AS max_boardings
FROM t GROUP BY agency
""")

TRACT_STATION_COUNTS_SQL = _with_table("""
SELECT state, county, tract, count(*) AS station_rows, count(DISTINCT agency) AS agencies,
       avg(avg_boardings_per_day) AS mean_boardings
FROM t WHERE tract IS NOT NULL GROUP BY state, county, tract
""", placed=True)

DUPLICATE_STATION_ROWS_SQL = _with_table("""
SELECT agency, station, count(*) AS rows, count(DISTINCT avg_boardings_per_day) AS distinct_boardings
FROM t WHERE station IS NOT NULL GROUP BY agency, station HAVING count(*) > 1
""")

BUSIEST_STATIONS_TOP_K_SQL = _with_table("""
SELECT agency, CAST(rk AS INTEGER) AS rank, station, avg_boardings_per_day FROM (
  SELECT *, row_number() OVER (PARTITION BY agency ORDER BY avg_boardings_per_day DESC,
                               station COLLATE "C" ASC NULLS LAST) AS rk
  FROM t WHERE avg_boardings_per_day IS NOT NULL)
WHERE rk <= 10
""")

AGENCY_INDICATOR_MEANS_SQL = _with_table(
    "SELECT agency, count(*) AS rows, "
    + ", ".join(f"avg({_clean(c)}) AS {c}" for c in STATION_INDICATORS)
    + " FROM t GROUP BY agency")

_LONG_SQL = " UNION ALL ".join(
    f"SELECT agency, avg_boardings_per_day AS b, '{c}' AS indicator, "
    f"CAST({_clean(c)} AS DOUBLE) AS v FROM t" for c in STATION_INDICATORS)

INDICATOR_CORRELATION_SQL = _with_table(f"""
, l AS ({_LONG_SQL})
SELECT agency, indicator, count(*) FILTER (WHERE b IS NOT NULL AND v IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE b IS NOT NULL AND v IS NOT NULL) >= 2
        AND stddev_pop(b) FILTER (WHERE v IS NOT NULL) > 0
        AND stddev_pop(v) FILTER (WHERE b IS NOT NULL) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(b, v) /
            (stddev_pop(b) FILTER (WHERE v IS NOT NULL) * stddev_pop(v) FILTER (WHERE b IS NOT NULL))))
  END AS r
FROM l GROUP BY agency, indicator
""")

UNMATCHED_STATION_NAMES_SQL = """
WITH names AS (
  SELECT DISTINCT 'mbta' AS feed, f.attributes.stop_name AS station
  FROM (SELECT unnest(features) AS f FROM ons_pages)
  UNION SELECT DISTINCT 'uta', f.attributes.stopname FROM (SELECT unnest(features) AS f FROM monthly_pages)
  UNION SELECT DISTINCT 'cta', stationname FROM station_daily
), stops AS (SELECT DISTINCT feed, station FROM gtfs_stops),
folded AS (
  SELECT DISTINCT feed, lower(regexp_replace(trim(station, ' \t\n\r\f' || chr(11)), '\\s+', ' ', 'g')) AS k
  FROM stops)
SELECT n.feed, n.station,
  EXISTS (SELECT 1 FROM folded f WHERE f.feed = n.feed AND
          f.k = lower(regexp_replace(trim(n.station, ' \t\n\r\f' || chr(11)), '\\s+', ' ', 'g')))
    AS folded_match
FROM names n
WHERE n.station IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stops s WHERE s.feed = n.feed AND s.station = n.station)
"""

BUSY_VS_QUIET_INDICATOR_GAP_SQL = _with_table(f"""
, m AS (SELECT agency, median(avg_boardings_per_day) AS med FROM t GROUP BY agency),
lab AS (SELECT t.*, coalesce(t.avg_boardings_per_day > m.med, false) AS busy
        FROM t LEFT JOIN m ON t.agency = m.agency),
l AS ({_LONG_SQL.replace(" FROM t", " , busy FROM lab")})
SELECT agency, indicator,
  count(v) FILTER (WHERE busy) AS busy_rows, count(v) FILTER (WHERE NOT busy) AS quiet_rows,
  avg(v) FILTER (WHERE busy) AS busy_mean, avg(v) FILTER (WHERE NOT busy) AS quiet_mean,
  avg(v) FILTER (WHERE busy) - avg(v) FILTER (WHERE NOT busy) AS gap
FROM l GROUP BY agency, indicator
""")


def feed_coverage_by_month(nyc_daily: DataFrame, cta_daily: DataFrame, uta_features: DataFrame,
                           metro_features: DataFrame) -> DataFrame:
    """Per agency and calendar month: stations reporting and mean daily boardings.

    Reads each feed at its own grain (daily complexes, daily station ids,
    monthly stops, monthly metro columns) and reduces it to one row per
    (agency, month), so gaps in a feed show before anything is averaged. Monthly
    feeds hold daily means already; daily ones are divided by the days they report.
    """
    from stationlens.functions.parsing import lenient_double
    from stationlens.plans.feeds import METRO_MONTHS
    nyc = nyc_daily.select(F.lit("NYC Subway").alias("agency"),
                           F.trunc("date", "month").alias("month"), F.to_date("date").alias("day"),
                           F.col("station_complex_id").alias("unit"),
                           F.col("ridership").alias("value"))
    cta = cta_daily.select(F.lit("Chicago CTA").alias("agency"),
                           F.trunc(F.to_date("date"), "month").alias("month"), F.to_date("date").alias("day"),
                           F.col("station_id").cast("string").alias("unit"),
                           F.col("rides").alias("value"))
    uta_month = F.try_to_date(F.concat_ws(" ", F.lit("1"), F.col("month_"),
                                          F.col("year_").cast("string")), "d MMMM yyyy")
    uta = uta_features.select(F.lit("UTA").alias("agency"), uta_month.alias("month"), uta_month.alias("day"),
                              F.col("stopname").alias("unit"),
                              F.col("avgboardings").alias("value"))
    metro = metro_features.select("feature_offset", F.explode(F.array(*[
        F.struct(F.to_date(F.lit(m), "MMM_yyyy").alias("month"),
                 lenient_double(m.lower()).alias("value"))
        for m in METRO_MONTHS])).alias("_m")).select(
        F.lit("WMATA").alias("agency"), F.col("_m.month").alias("month"), F.col("_m.month").alias("day"),
        F.col("feature_offset").cast("string").alias("unit"), F.col("_m.value").alias("value"))
    rows = nyc.unionByName(cta).unionByName(uta).unionByName(metro).where(
        F.col("month").isNotNull())
    return rows.groupBy("agency", "month").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("unit")))
        .alias("stations_reporting"),
        F.try_divide(F.sum("value"), F.count_distinct(F.when(F.col("value").isNotNull(), F.col("day"))))
        .alias("mean_daily_boardings"))


def _feed_coverage_sql() -> str:
    from stationlens.plans.feeds import (METRO_FEATURES_FLAT_SQL, METRO_MONTHS, _LENIENT,
                                         _features_sql)
    from stationlens.plans.subway import DAILY_RIDERSHIP_SQL
    metro = " UNION ALL ".join(
        f"SELECT 'WMATA' AS agency, CAST(strptime('{m}', '%b_%Y') AS DATE) "
        f"AS month, month AS day, CAST(feature_offset AS VARCHAR) AS unit, {_LENIENT.format(c=m.lower())} "
        f"AS value FROM mf" for m in METRO_MONTHS)
    return f"""
WITH d AS ({DAILY_RIDERSHIP_SQL}), mf AS ({METRO_FEATURES_FLAT_SQL}),
rows AS (
  SELECT 'NYC Subway' AS agency, CAST(date_trunc('month', date) AS DATE) AS month, CAST(date AS DATE) AS day,
         station_complex_id AS unit, ridership AS value FROM d
  UNION ALL
  SELECT 'Chicago CTA', CAST(date_trunc('month', date) AS DATE), CAST(date AS DATE), CAST(station_id AS VARCHAR),
         rides FROM (SELECT DISTINCT * FROM station_daily)
  UNION ALL
  SELECT 'UTA', CAST(try_strptime('1 ' || a.month_ || ' ' || CAST(a.year_ AS VARCHAR),
                                  '%d %B %Y') AS DATE) AS month, month AS day, a.stopname, a.avgboardings
  FROM {_features_sql('monthly_pages')}
  UNION ALL {metro}
)
SELECT agency, month, count(DISTINCT unit) FILTER (WHERE value IS NOT NULL) AS stations_reporting,
       sum(value) / nullif(count(DISTINCT day) FILTER (WHERE value IS NOT NULL), 0) AS mean_daily_boardings
FROM rows WHERE month IS NOT NULL GROUP BY agency, month
"""


FEED_COVERAGE_BY_MONTH_SQL = _feed_coverage_sql()
