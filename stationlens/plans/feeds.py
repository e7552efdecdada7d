"""Station ridership per agency feed, and the stop-list locations they use.

Each feed has its own shape; each function here reduces one to the common
station columns: station, avg_boardings_per_day, latitude, longitude, agency.
Aggregation always happens before the join to the stop list, so joins see one
row per station name rather than raw feed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.parsing import in_half_open, lenient_double, ntz_literal
from stationlens.operators.aggregates import first_non_null, period_sums, row_mean, sum_or_zero
from stationlens.operators.dedup import one_per_key
from stationlens.sources.pages import flatten_features
from stationlens.sources.schemas import (METRO_ADDRESS, METRO_LINE, METRO_MONTH_PREFIX,
                                         METRO_MONTHS, METRO_NAME)

STATION_COLUMNS = ["station", "avg_boardings_per_day", "latitude", "longitude", "agency"]

MBTA_AGENCY = "MBTA"
UTA_AGENCY = "UTA"
CTA_AGENCY = "Chicago CTA"
WMATA_AGENCY = "WMATA"
SEATTLE_AGENCY = "Seattle Link"
SEATTLE_DATASET = "daily_ridership"
UTA_MODES = ["Light Rail", "Streetcar"]
CTA_YEAR = (dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))


# ---------------------------------------------------------------- stop lists

def station_locations(stops: DataFrame) -> DataFrame:
    """One row per (feed, station): first non-NULL latitude and longitude in
    file order, chosen independently, and the number of stop rows."""
    return stops.groupBy("feed", "station").agg(
        first_non_null("stop_lat", "src_order").alias("latitude"),
        first_non_null("stop_lon", "src_order").alias("longitude"),
        F.count(F.lit(1)).alias("stop_rows"))


def feed_locations(stops: DataFrame, feed: str) -> DataFrame:
    """station -> (latitude, longitude) for one feed's stop list."""
    return station_locations(stops.where(F.col("feed") == feed)).select(
        "station", "latitude", "longitude")


# ---------------------------------------------------------------- MBTA

def layer_attributes(pages: DataFrame, *names: str) -> DataFrame:
    """One row per layer position with the attributes ``names``."""
    return flatten_features(pages, [(n, n) for n in names], point=False)


def service_days_by_day_type(features: DataFrame) -> DataFrame:
    """Maximum service days per non-NULL day type."""
    return (features.where(F.col("day_type_id").isNotNull())
            .groupBy("day_type_id")
            .agg(F.max("number_service_days").alias("max_service_days")))


def total_service_days(features: DataFrame) -> DataFrame:
    """One row: the feed-wide service days D (sum of the per-day-type maxima)."""
    return service_days_by_day_type(features).agg(
        F.sum("max_service_days").alias("service_days"))


def per_service_day(total: str, days: str = "service_days") -> F.Column:
    return F.try_divide(F.col(total), F.when(F.col(days) != 0, F.col(days)))


def mbta_station_ridership(pages: DataFrame, stops: DataFrame,
                           agency: str = MBTA_AGENCY) -> DataFrame:
    """Boardings per service day for each stop name; unmatched stops are kept
    with NULL coordinates."""
    feats = layer_attributes(pages, "day_type_id", "number_service_days", "stop_name", "total_ons")
    days = total_service_days(feats)
    per_stop = (feats.where(F.col("stop_name").isNotNull())
                .groupBy("stop_name").agg(sum_or_zero("total_ons").alias("_ons")))
    # D is a single row: broadcasting it is a size-proven scalar join.
    with_avg = per_stop.crossJoin(F.broadcast(days)).select(
        F.col("stop_name").alias("station"),
        per_service_day("_ons").alias("avg_boardings_per_day"))
    located = with_avg.join(feed_locations(stops, "mbta"), "station", "left")
    return located.select("station", "avg_boardings_per_day", "latitude", "longitude",
                          F.lit(agency).alias("agency"))


def mbta_service_days(pages: DataFrame) -> DataFrame:
    per_type = service_days_by_day_type(layer_attributes(pages, "day_type_id", "number_service_days"))
    total = per_type.agg(F.sum("max_service_days").alias("total_service_days"))
    return per_type.crossJoin(F.broadcast(total))


def mbta_route_ridership(pages: DataFrame) -> DataFrame:
    feats = layer_attributes(pages, "day_type_id", "number_service_days", "route_id", "stop_id", "total_ons")
    days = total_service_days(feats)
    routes = (feats.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        sum_or_zero("total_ons").alias("total_ons"),
        F.count_distinct("stop_id").alias("stops")))
    return routes.crossJoin(F.broadcast(days)).select(
        "route_id", "total_ons", per_service_day("total_ons").alias("per_service_day"),
        "stops")


def mbta_time_period_profile(pages: DataFrame) -> DataFrame:
    feats = layer_attributes(pages, "day_type_name", "time_period_name", "stop_id",
                             "total_ons", "average_ons")
    return (feats.where(F.col("day_type_name").isNotNull()
                        & F.col("time_period_name").isNotNull())
            .groupBy("day_type_name", "time_period_name").agg(
                sum_or_zero("total_ons").alias("total_ons"),
                sum_or_zero("average_ons").alias("average_ons"),
                F.count_distinct("stop_id").alias("stops")))


# ---------------------------------------------------------------- UTA

def uta_station_ridership(pages: DataFrame, stops: DataFrame, modes: list[str] = UTA_MODES,
                          agency: str = UTA_AGENCY) -> DataFrame:
    """Mean of monthly boardings sums per (mode, stop), joined to every stop row
    of the same name. Modes are kept apart, so a two-mode stop gives two rows
    (times its stop rows)."""
    feats = layer_attributes(pages, "mode", "stopname", "year_", "month_", "avgboardings").where(F.col("mode").isin(modes))
    monthly = period_sums(feats, ["mode", "stopname"], ["month_", "year_"], "avgboardings")
    per_stop = monthly.groupBy("mode", "stopname").agg(
        F.avg("period_sum").alias("avg_boardings_per_day"))
    uta_stops = stops.where(F.col("feed") == "uta").select(
        F.col("station").alias("stopname"), F.col("stop_lat").alias("latitude"),
        F.col("stop_lon").alias("longitude"))
    joined = per_stop.join(uta_stops, "stopname", "left")
    return joined.select(F.col("stopname").alias("station"), "avg_boardings_per_day",
                         "latitude", "longitude", F.lit(agency).alias("agency"))


def uta_stop_monthly_series(pages: DataFrame) -> DataFrame:
    feats = layer_attributes(pages, "mode", "stopname", "year_", "month_", "avgboardings", "route")
    keys = ["mode", "stopname", "year_", "month_"]
    return period_sums(feats, ["mode", "stopname"], ["year_", "month_"], "avgboardings",
                       extra=[F.count_distinct("route").alias("routes"),
                              F.count(F.lit(1)).alias("features")],
                       alias="boardings").select(*keys, "boardings", "routes", "features")


def uta_mode_monthly(pages: DataFrame) -> DataFrame:
    feats = layer_attributes(pages, "mode", "stopname", "year_", "month_", "avgboardings")
    return period_sums(feats, ["mode"], ["year_", "month_"], "avgboardings",
                       extra=[F.count_distinct("stopname").alias("stops")],
                       alias="boardings")


def uta_two_mode_stops(pages: DataFrame, modes: tuple[str, str] = ("Light Rail", "Streetcar")
                       ) -> DataFrame:
    feats = layer_attributes(pages, "mode", "stopname", "year_", "month_").where(F.col("stopname").isNotNull())
    month = F.struct("year_", "month_")
    both = feats.groupBy("stopname").agg(
        F.count_distinct(F.when(F.col("mode") == modes[0], month)).alias("light_rail_months"),
        F.count_distinct(F.when(F.col("mode") == modes[1], month)).alias("streetcar_months"),
        F.max(F.col("mode") == modes[0]).alias("_a"),
        F.max(F.col("mode") == modes[1]).alias("_b"))
    return both.where(F.col("_a") & F.col("_b")).drop("_a", "_b")


# ---------------------------------------------------------------- CTA

def daily_rows(station_daily: DataFrame) -> DataFrame:
    """Daily rows with re-delivered copies removed (copies share date and id)."""
    return one_per_key(station_daily, ["station_id", "date"])


def cta_station_ridership(station_daily: DataFrame, stops: DataFrame,
                          bounds: tuple[dt.datetime, dt.datetime] = CTA_YEAR,
                          agency: str = CTA_AGENCY) -> DataFrame:
    """Mean daily rides per station name in the date range; stations without a
    located stop are dropped."""
    rows = daily_rows(station_daily.select("station_id", "stationname", "date", "rides"))
    rows = rows.where(in_half_open("date", *bounds))
    per_name = (rows.where(F.col("stationname").isNotNull())
                .groupBy("stationname").agg(F.avg("rides").alias("avg_boardings_per_day"))
                .where(F.col("avg_boardings_per_day").isNotNull()))
    located = per_name.join(feed_locations(stops, "cta"),
                            per_name["stationname"] == F.col("station"), "inner")
    return located.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("stationname").alias("station"), "avg_boardings_per_day", "latitude",
        "longitude", F.lit(agency).alias("agency"))


def cta_daytype_profile(station_daily: DataFrame,
                        bounds: tuple[dt.datetime, dt.datetime] = CTA_YEAR) -> DataFrame:
    rows = daily_rows(station_daily)
    rows = rows.where(in_half_open("date", *bounds))
    return rows.groupBy("station_id", "daytype").agg(
        F.count_distinct("date").alias("days"), F.avg("rides").alias("avg_rides"))


def cta_monthly_ridership(station_daily: DataFrame) -> DataFrame:
    rows = daily_rows(station_daily)
    return monthly_rides(rows)


def monthly_rides(rows: DataFrame) -> DataFrame:
    """Rides, distinct days and mean rides per (station id, month) of de-duplicated rows."""
    return rows.groupBy("station_id", F.trunc(F.to_date("date"), "month").alias("month")).agg(
        sum_or_zero("rides").alias("rides"), F.count_distinct("date").alias("days"),
        F.avg("rides").alias("avg_daily_rides"))


def cta_year_over_year(station_daily: DataFrame) -> DataFrame:
    rows = daily_rows(station_daily).where(F.year("date").isin(2023, 2024))
    out = rows.groupBy("station_id").agg(
        F.sum(F.when(F.year("date") == 2023, F.col("rides"))).alias("rides_2023"),
        F.sum(F.when(F.year("date") == 2024, F.col("rides"))).alias("rides_2024"))
    change = F.try_divide(F.lit(100.0) * (F.col("rides_2024") - F.col("rides_2023")),
                          F.when(F.col("rides_2023") != 0, F.col("rides_2023")))
    return out.withColumn("change_pct", change)


def cta_renamed_stations(station_daily: DataFrame) -> DataFrame:
    rows = station_daily.where(F.col("stationname").isNotNull())
    per_name = rows.groupBy("station_id", "stationname").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"))
    # Earliest date first, then the smaller name; latest date first, then the
    # smaller name: both are min over a struct.
    ids = per_name.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("names"),
        F.min(F.struct("_first", "stationname")).alias("_f"),
        F.min(F.struct(F.timestamp_diff("MICROSECOND", F.col("_last"),
                                        ntz_literal(dt.datetime(1970, 1, 1))).alias("k"),
                       "stationname")).alias("_l"))
    named = ids.where(F.col("names") > 1).select(
        "station_id", "names", F.col("_f.stationname").alias("first_name"),
        F.col("_l.stationname").alias("last_name"))
    return named.join(per_name, (named["station_id"] == per_name["station_id"])
                      & (named["last_name"] == per_name["stationname"])).select(
        named["station_id"], "names", "first_name", "last_name",
        F.col("_first").alias("last_name_since"))


# ---------------------------------------------------------------- WMATA

METRO_ATTRS = ([("OBJECTID", "objectid"), (METRO_NAME, "station_name"),
                (METRO_LINE, "line"), (METRO_ADDRESS, "address")]
               + [(METRO_MONTH_PREFIX + m, m.lower()) for m in METRO_MONTHS])
METRO_MONTH_COLUMNS = [m.lower() for m in METRO_MONTHS]


def metro_features(pages: DataFrame) -> DataFrame:
    """One row per layer position, attributes renamed, values untouched."""
    flat = flatten_features(pages, METRO_ATTRS)
    return flat.select("feature_offset", "objectid", "station_name", "line", "address",
                       *METRO_MONTH_COLUMNS, "longitude", "latitude")


def wmata_station_ridership(pages: DataFrame, agency: str = WMATA_AGENCY) -> DataFrame:
    feats = metro_features(pages)
    avg = row_mean([lenient_double(c) for c in METRO_MONTH_COLUMNS])
    out = feats.select(F.col("station_name").alias("station"),
                       avg.alias("avg_boardings_per_day"), "latitude", "longitude",
                       F.lit(agency).alias("agency"))
    return out.dropna(subset=["latitude", "longitude", "avg_boardings_per_day"])


def wmata_month_profile(pages: DataFrame) -> DataFrame:
    feats = metro_features(pages)
    long = feats.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("month"), lenient_double(m.lower()).alias("v"))
        for m in METRO_MONTHS])).alias("_m")).select("_m.month", "_m.v")
    out = long.groupBy("month").agg(F.count("v").alias("stations_reporting"),
                                    sum_or_zero("v").alias("total"))
    return out.withColumn("mean", F.try_divide(
        F.col("total"), F.when(F.col("stations_reporting") > 0,
                               F.col("stations_reporting").cast("double"))))


# ---------------------------------------------------------------- Seattle

def seattle_station_ridership(link: DataFrame, agency: str = SEATTLE_AGENCY,
                              dataset: str = SEATTLE_DATASET) -> DataFrame:
    """Ready-made averages passed through with agency and dataset tags."""
    return link.withColumns({"agency": F.lit(agency), "dataset": F.lit(dataset)})


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the jobs above return.


def _features_sql(table: str) -> str:
    """One row per layer position (result_offset + 0-based index), copies removed."""
    return (f"(SELECT DISTINCT result_offset + i - 1 AS feature_offset, f.attributes AS a, "
            f"f.geometry AS g FROM (SELECT result_offset, unnest(features) AS f, "
            f"generate_subscripts(features, 1) AS i FROM {table}))")


_LENIENT = (r"CASE WHEN regexp_matches(regexp_replace({c}, '^\s+|\s+$', '', 'g'), "
            r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            r"THEN CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END")

_LOCATIONS_SQL = """(SELECT feed, station,
    arg_min(stop_lat, src_order) FILTER (WHERE stop_lat IS NOT NULL) AS latitude,
    arg_min(stop_lon, src_order) FILTER (WHERE stop_lon IS NOT NULL) AS longitude,
    count(*) AS stop_rows
  FROM gtfs_stops GROUP BY feed, station)"""

STATION_LOCATIONS_SQL = "SELECT * FROM " + _LOCATIONS_SQL

_SERVICE_DAYS_SQL = f"""(SELECT a.day_type_id AS day_type_id,
    max(a.number_service_days) AS max_service_days
  FROM {_features_sql('ons_pages')} WHERE a.day_type_id IS NOT NULL GROUP BY 1)"""

MBTA_SERVICE_DAYS_SQL = f"""
SELECT day_type_id, max_service_days, sum(max_service_days) OVER () AS total_service_days
FROM {_SERVICE_DAYS_SQL}
"""

MBTA_STATION_RIDERSHIP_SQL = f"""
WITH d AS (SELECT sum(max_service_days) AS days FROM {_SERVICE_DAYS_SQL}),
s AS (SELECT a.stop_name AS station, coalesce(sum(a.total_ons), 0) AS ons
      FROM {_features_sql('ons_pages')} WHERE a.stop_name IS NOT NULL GROUP BY 1),
l AS (SELECT * FROM {_LOCATIONS_SQL} WHERE feed = 'mbta')
SELECT s.station, s.ons / nullif(d.days, 0) AS avg_boardings_per_day, l.latitude, l.longitude,
       'MBTA' AS agency
FROM s CROSS JOIN d LEFT JOIN l ON s.station = l.station
"""

MBTA_ROUTE_RIDERSHIP_SQL = f"""
WITH d AS (SELECT sum(max_service_days) AS days FROM {_SERVICE_DAYS_SQL})
SELECT a.route_id AS route_id, coalesce(sum(a.total_ons), 0) AS total_ons,
       coalesce(sum(a.total_ons), 0) / nullif(any_value(d.days), 0) AS per_service_day,
       count(DISTINCT a.stop_id) AS stops
FROM {_features_sql('ons_pages')} CROSS JOIN d WHERE a.route_id IS NOT NULL GROUP BY 1
"""

MBTA_TIME_PERIOD_PROFILE_SQL = f"""
SELECT a.day_type_name AS day_type_name, a.time_period_name AS time_period_name,
       coalesce(sum(a.total_ons), 0) AS total_ons, coalesce(sum(a.average_ons), 0) AS average_ons,
       count(DISTINCT a.stop_id) AS stops
FROM {_features_sql('ons_pages')}
WHERE a.day_type_name IS NOT NULL AND a.time_period_name IS NOT NULL GROUP BY 1, 2
"""

UTA_STATION_RIDERSHIP_SQL = f"""
WITH m AS (
  SELECT a.mode AS mode, a.stopname AS stopname, coalesce(sum(a.avgboardings), 0) AS s
  FROM {_features_sql('monthly_pages')}
  WHERE a.mode IN ('Light Rail', 'Streetcar') AND a.stopname IS NOT NULL
    AND a.month_ IS NOT NULL AND a.year_ IS NOT NULL
  GROUP BY a.mode, a.stopname, a.month_, a.year_
), p AS (SELECT mode, stopname, avg(s) AS avg_boardings_per_day FROM m GROUP BY 1, 2)
SELECT p.stopname AS station, p.avg_boardings_per_day, g.stop_lat AS latitude,
       g.stop_lon AS longitude, 'UTA' AS agency
FROM p LEFT JOIN (SELECT * FROM gtfs_stops WHERE feed = 'uta') g ON g.station = p.stopname
"""

UTA_TWO_MODE_STOPS_SQL = f"""
SELECT a.stopname AS stopname,
  count(DISTINCT (a.year_, a.month_)) FILTER (WHERE a.mode = 'Light Rail') AS light_rail_months,
  count(DISTINCT (a.year_, a.month_)) FILTER (WHERE a.mode = 'Streetcar') AS streetcar_months
FROM {_features_sql('monthly_pages')} WHERE a.stopname IS NOT NULL GROUP BY 1
HAVING bool_or(a.mode = 'Light Rail') AND bool_or(a.mode = 'Streetcar')
"""

UTA_STOP_MONTHLY_SERIES_SQL = f"""
SELECT a.mode AS mode, a.stopname AS stopname, a.year_ AS year_, a.month_ AS month_,
       coalesce(sum(a.avgboardings), 0) AS boardings, count(DISTINCT a.route) AS routes,
       count(*) AS features
FROM {_features_sql('monthly_pages')}
WHERE a.mode IS NOT NULL AND a.stopname IS NOT NULL AND a.year_ IS NOT NULL
  AND a.month_ IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

UTA_MODE_MONTHLY_SQL = f"""
SELECT a.mode AS mode, a.year_ AS year_, a.month_ AS month_,
       coalesce(sum(a.avgboardings), 0) AS boardings, count(DISTINCT a.stopname) AS stops
FROM {_features_sql('monthly_pages')}
WHERE a.mode IS NOT NULL AND a.year_ IS NOT NULL AND a.month_ IS NOT NULL
GROUP BY 1, 2, 3
"""

_DAILY_SQL = "(SELECT DISTINCT * FROM station_daily)"

CTA_STATION_RIDERSHIP_SQL = f"""
WITH s AS (
  SELECT stationname, avg(rides) AS avg_boardings_per_day FROM {_DAILY_SQL}
  WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2025-01-01'
    AND stationname IS NOT NULL
  GROUP BY 1
)
SELECT s.stationname AS station, s.avg_boardings_per_day, l.latitude, l.longitude,
       'Chicago CTA' AS agency
FROM s JOIN (SELECT * FROM {_LOCATIONS_SQL} WHERE feed = 'cta') l ON l.station = s.stationname
WHERE s.avg_boardings_per_day IS NOT NULL AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
"""

CTA_DAYTYPE_PROFILE_SQL = f"""
SELECT station_id, daytype, count(DISTINCT date) AS days, avg(rides) AS avg_rides
FROM {_DAILY_SQL}
WHERE date >= TIMESTAMP '2024-01-01' AND date < TIMESTAMP '2025-01-01' GROUP BY 1, 2
"""

CTA_MONTHLY_RIDERSHIP_SQL = f"""
SELECT station_id, CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(rides), 0) AS rides, count(DISTINCT date) AS days,
       avg(rides) AS avg_daily_rides
FROM {_DAILY_SQL} GROUP BY 1, 2
"""

CTA_YEAR_OVER_YEAR_SQL = f"""
SELECT station_id, sum(rides) FILTER (WHERE year(date) = 2023) AS rides_2023,
       sum(rides) FILTER (WHERE year(date) = 2024) AS rides_2024,
       100.0 * (rides_2024 - rides_2023) / nullif(rides_2023, 0) AS change_pct
FROM {_DAILY_SQL} WHERE year(date) IN (2023, 2024) GROUP BY 1
"""

CTA_RENAMED_STATIONS_SQL = """
WITH n AS (
  SELECT station_id, stationname, min(date) AS first_d, max(date) AS last_d
  FROM station_daily WHERE stationname IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, count(*) OVER (PARTITION BY station_id) AS names,
    row_number() OVER (PARTITION BY station_id ORDER BY first_d, stationname COLLATE "C") AS f,
    row_number() OVER (PARTITION BY station_id ORDER BY last_d DESC, stationname COLLATE "C") AS l
  FROM n
)
SELECT a.station_id, a.names, a.stationname AS first_name, b.stationname AS last_name,
       b.first_d AS last_name_since
FROM r a JOIN r b ON a.station_id = b.station_id AND a.f = 1 AND b.l = 1
WHERE a.names > 1
"""

_METRO_MONTH_COLS = ", ".join(f'a."{METRO_MONTH_PREFIX}{m}" AS {m.lower()}' for m in METRO_MONTHS)

METRO_FEATURES_FLAT_SQL = f"""
SELECT feature_offset, a.OBJECTID AS objectid, a."{METRO_NAME}" AS station_name,
       a."{METRO_LINE}" AS line, a."{METRO_ADDRESS}" AS address, {_METRO_MONTH_COLS},
       g.x AS longitude, g.y AS latitude
FROM {_features_sql('metro_pages')}
"""

_METRO_VALUES = ", ".join(_LENIENT.format(c=m.lower()) for m in METRO_MONTHS)

WMATA_STATION_RIDERSHIP_SQL = f"""
WITH f AS ({METRO_FEATURES_FLAT_SQL}),
v AS (SELECT station_name, latitude, longitude,
             list_filter([{_METRO_VALUES}], lambda x: x IS NOT NULL) AS vals FROM f)
SELECT station_name AS station,
       CASE WHEN len(vals) > 0 THEN list_sum(vals) / len(vals) END AS avg_boardings_per_day,
       latitude, longitude, 'WMATA' AS agency
FROM v
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND len(vals) > 0
"""

WMATA_MONTH_PROFILE_SQL = "WITH f AS (" + METRO_FEATURES_FLAT_SQL + "), l AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS month, {_LENIENT.format(c=m.lower())} AS v FROM f" for m in METRO_MONTHS
) + """)
SELECT month, count(v) AS stations_reporting, coalesce(sum(v), 0) AS total,
       sum(v) / nullif(count(v), 0) AS mean
FROM l GROUP BY month
"""

SEATTLE_STATION_RIDERSHIP_SQL = """
SELECT *, 'Seattle Link' AS agency, 'daily_ridership' AS dataset FROM link_ridership
"""
