"""Hourly fare-gate export: records, station averages and reports.

The export is the largest input. Rows sharing ``src_order`` are re-deliveries
of one record, so every job first keeps one row per ``src_order`` (a shuffle
on a uniformly spread key), after selecting only the columns it needs so the
Parquet scan and the shuffle carry as little as possible. Hot station
complexes are handled by map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlens.functions.parsing import export_timestamp, in_half_open, lenient_double
from stationlens.operators.aggregates import first_non_null, sum_or_zero
from stationlens.operators.dedup import one_per_key

NYC_AGENCY = "NYC Subway"
# The week the station averages are taken over, [start, end).
NYC_WEEK = (dt.datetime(2024, 10, 7), dt.datetime(2024, 10, 14))
TASK_ROWS = 250_000           # rows that one task de-duplicates


def row_tasks(rows: DataFrame) -> int:
    """How many tasks share these rows, so that one task's memory does not grow with them."""
    return rows.count() // TASK_ROWS + 1


def records(hourly: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record (``src_order``), restricted to ``columns``.

    The rows are hash-partitioned on ``src_order`` first and de-duplicated
    after the exchange: record positions are almost all distinct, so a
    map-side partial aggregation would only cost memory.
    """
    cols = ["src_order"] + [c for c in columns if c != "src_order"]
    return one_per_key(hourly.select(*cols), ["src_order"], row_tasks(hourly))


def _timed(hourly: DataFrame) -> DataFrame:
    """Rows with a timestamp text; pushed to the scan, applied before de-duplication."""
    return hourly.where(F.col("transit_timestamp").isNotNull())


def with_parsed(df: DataFrame) -> DataFrame:
    """Add ``ts`` (zone-less timestamp) and ``rides`` (lenient double) when present."""
    out = df
    if "transit_timestamp" in df.columns:
        out = out.withColumn("ts", export_timestamp("transit_timestamp"))
    if "ridership" in df.columns:
        out = out.withColumn("rides", lenient_double("ridership"))
    return out


def station_week_ridership(hourly: DataFrame, start: dt.datetime = NYC_WEEK[0],
                           end: dt.datetime = NYC_WEEK[1], agency: str = NYC_AGENCY
                           ) -> DataFrame:
    """Average daily ridership per (complex id, complex name) over [start, end).

    Day sums per (id, name, date) with the day's first non-NULL coordinates in
    source order; then the mean of the observed day sums and the first
    non-NULL day coordinates in date order. Names are compared exactly.
    """
    # Text prefilter: a well-formed timestamp lies in [start, end) exactly when
    # its text does in string order, so this keeps every row the exact test
    # below keeps, and it reaches the Parquet scan (row groups and files
    # outside the week are skipped) and runs before the de-duplication
    # shuffle. Copies share their timestamp, so filtering first is safe.
    window = ((F.col("transit_timestamp") >= F.lit(f"{start:%Y-%m-%dT%H:%M:%S.000}"))
              & (F.col("transit_timestamp") < F.lit(f"{end:%Y-%m-%dT%H:%M:%S.000}")))
    recs = with_parsed(records(hourly.where(window), [
        "transit_timestamp", "station_complex_id", "station_complex", "ridership",
        "latitude", "longitude"]))
    recs = (recs.where(in_half_open("ts", start, end))
            .withColumn("date", F.to_date("ts"))
            .withColumn("lat", lenient_double("latitude"))
            .withColumn("lon", lenient_double("longitude")))
    keys = ["station_complex_id", "station_complex"]
    days = recs.groupBy(*keys, "date").agg(
        sum_or_zero("rides").alias("day_sum"),
        first_non_null("lat", "src_order").alias("day_lat"),
        first_non_null("lon", "src_order").alias("day_lon"))
    stations = days.groupBy(*keys).agg(
        F.avg("day_sum").alias("avg_boardings_per_day"),
        first_non_null("day_lat", "date").alias("latitude"),
        first_non_null("day_lon", "date").alias("longitude"))
    return stations.select(
        F.col("station_complex").alias("station"), "avg_boardings_per_day", "latitude",
        "longitude", F.lit(agency).alias("agency"))


def daily_ridership(hourly: DataFrame) -> DataFrame:
    """Ridership and record count per (complex id, date) over the whole export."""
    # Parsed values are shorter than their text, in the exchange and in memory.
    recs = records(with_parsed(_timed(hourly)), ["ts", "station_complex_id", "rides"])
    return (recs.where(F.col("ts").isNotNull())
            .groupBy("station_complex_id", F.to_date("ts").alias("date"))
            .agg(sum_or_zero("rides").alias("ridership"),
                 F.count(F.lit(1)).alias("records")))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Mean hourly total per (complex id, hour of day) over observed hours."""
    # Parsed values are shorter than their text, in the exchange and in memory.
    recs = records(with_parsed(_timed(hourly)), ["ts", "station_complex_id", "rides"])
    per_hour = (recs.where(F.col("ts").isNotNull())
                .groupBy("station_complex_id", "ts")
                .agg(sum_or_zero("rides").alias("hour_total")))
    return per_hour.groupBy("station_complex_id", F.hour("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.avg("hour_total").alias("avg_ridership"))


def payment_mix(hourly: DataFrame) -> DataFrame:
    """Ridership and share per (complex id, payment method), all records."""
    recs = with_parsed(records(hourly, ["station_complex_id", "payment_method",
                                        "ridership"]))
    per_method = recs.groupBy("station_complex_id", "payment_method").agg(
        sum_or_zero("rides").alias("ridership"))
    # The per-complex total is a second tiny aggregate joined back on the key,
    # rather than a window that would pull a whole complex into one task.
    totals = per_method.groupBy("station_complex_id").agg(
        F.sum("ridership").alias("_complex_total"))
    return per_method.join(totals, "station_complex_id").select(
        "station_complex_id", "payment_method", "ridership",
        F.try_divide(F.col("ridership"),
                     F.when(F.col("_complex_total") != 0, F.col("_complex_total"))
                     ).alias("share"))


def weekday_weekend_ratio(daily: DataFrame) -> DataFrame:
    """Mean weekday vs mean weekend daily ridership per complex id."""
    dow = F.dayofweek("date")  # 1 = Sunday, 7 = Saturday
    weekend = dow.isin(1, 7)
    out = daily.groupBy("station_complex_id").agg(
        F.avg(F.when(~weekend, F.col("ridership"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("ridership"))).alias("weekend_mean"))
    return out.withColumn("ratio", F.try_divide(
        F.col("weekday_mean"), F.when(F.col("weekend_mean") != 0, F.col("weekend_mean"))))


def borough_daily(hourly: DataFrame) -> DataFrame:
    """Ridership and distinct active complexes per (borough, date)."""
    recs = with_parsed(records(_timed(hourly), ["transit_timestamp", "borough",
                                                "station_complex_id", "ridership"]))
    return (recs.where(F.col("ts").isNotNull())
            .groupBy("borough", F.to_date("ts").alias("date"))
            .agg(sum_or_zero("rides").alias("ridership"),
                 F.count_distinct("station_complex_id").alias("complexes")))


def name_variants(hourly: DataFrame) -> DataFrame:
    """Complex ids whose name is spelled more than one way, with the main spelling."""
    recs = records(hourly, ["station_complex_id", "station_complex"])
    per_name = recs.groupBy("station_complex_id", "station_complex").agg(
        F.count(F.lit(1)).alias("n"))
    # Most records first, then the smaller text: max over (n, inverted text)
    # is expressed as min over (-n, text).
    return (per_name.groupBy("station_complex_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("station_complex").alias("name")))
        .alias("_main"),
        F.sum("n").alias("_records"))
        .where(F.col("spellings") > 1)
        .select("station_complex_id", "spellings",
                F.col("_main.name").alias("main_name"),
                (-F.col("_main.neg_n") / F.col("_records")).alias("main_share")))


def distinct_units_estimate(hourly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct fare control units per (borough, date) (HyperLogLog++)."""
    recs = with_parsed(hourly.select("transit_timestamp", "borough", "unit_id"))
    # Copies repeat a unit already counted, so no de-duplication is needed.
    return (recs.where(F.col("ts").isNotNull())
            .groupBy("borough", F.to_date("ts").alias("date"))
            .agg(F.approx_count_distinct("unit_id", rsd).alias("units_estimate")))


def heavy_hitters(hourly: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Complex ids carrying at least ``threshold`` of all parsed ridership.

    Per-complex sums are combined map-side, so only one small partial row per
    complex and task is shuffled; the grand total is a one-row aggregate.
    """
    recs = with_parsed(records(hourly, ["station_complex_id", "ridership"]))
    per = recs.groupBy("station_complex_id").agg(sum_or_zero("rides").alias("_r"))
    total = per.agg(F.sum("_r").alias("_total"))
    return (per.crossJoin(F.broadcast(total))
            .select("station_complex_id",
                    F.try_divide(F.col("_r"), F.when(F.col("_total") != 0, F.col("_total")))
                    .alias("share_estimate"))
            .where(F.col("share_estimate") >= threshold))


def page(hourly: DataFrame, offset: int = 10_000, size: int = 50_000) -> DataFrame:
    """Rows at positions [offset, offset + size) in ``src_order`` order."""
    return hourly.orderBy("src_order").offset(offset).limit(size)


def quarantine(hourly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid records, failed checks).

    Failed checks: one row per (src_order, reason) with the offending raw text.
    """
    recs = records(hourly, hourly.columns)
    checked = recs.select(
        "*",
        export_timestamp("transit_timestamp").isNull().alias("_bad_ts"),
        lenient_double("ridership").isNull().alias("_bad_r"),
        (lenient_double("latitude").isNull() | lenient_double("longitude").isNull())
        .alias("_bad_loc"))
    # Filtered here, sound records are left out before the rows are exchanged.
    failed = F.col("_bad_ts") | F.col("_bad_r") | F.col("_bad_loc")
    failures = checked.where(failed).select("src_order", F.explode(F.array_compact(F.array(
        F.when(F.col("_bad_ts"), F.struct(F.lit("bad_timestamp").alias("reason"),
                                          F.col("transit_timestamp").alias("raw_value"))),
        F.when(F.col("_bad_r"), F.struct(F.lit("bad_ridership").alias("reason"),
                                         F.col("ridership").alias("raw_value"))),
        F.when(F.col("_bad_loc"), F.struct(F.lit("bad_location").alias("reason"),
                                           F.col("latitude").alias("raw_value"))),
    ))).alias("_f")).select("src_order", "_f.reason", "_f.raw_value")
    valid = checked.where(~failed).drop(
        "_bad_ts", "_bad_r", "_bad_loc")
    return valid, failures


# Records are compared with everything earlier in the export; positions are cut
# into blocks so the running maximum needs no single-task window.
LATE_BLOCK = 1 << 16
BLOCKS_PER_GROUP = 1 << 16


def late_arrivals(hourly: DataFrame, late_hours: float = 24.0,
                  block: int = LATE_BLOCK) -> DataFrame:
    """Records whose hour is more than ``late_hours`` before the latest hour seen
    at any smaller ``src_order``.

    Running maximum in ``src_order`` order, computed in two levels: the maximum
    of each block of positions (a small table, prefixed in one cheap pass) and
    a running maximum inside each block (bounded size). Copies of a record fall
    into its block, so one exchange by block serves both steps.
    """
    timed = (with_parsed(_timed(hourly).select("src_order", "transit_timestamp"))
             .where(F.col("ts").isNotNull())
             .select("src_order", "ts", F.floor(F.col("src_order") / block).alias("_block")))
    recs = one_per_key(timed, ["_block"], row_tasks(hourly))
    return flag_late(recs, late_hours, with_copies=timed).where(F.col("late")).select(
        "src_order", F.col("ts").alias("transit_timestamp"), "lateness_hours")


def flag_late(recs: DataFrame, late_hours: float, carried_max: DataFrame | None = None,
              with_copies: DataFrame | None = None) -> DataFrame:
    """Add ``seen``, ``late`` and ``lateness_hours`` to records with ``ts`` and ``_block``.

    ``carried_max`` (one row, column ``seen_before``) carries the latest
    timestamp of records processed earlier (for example by a previous stream
    batch). ``with_copies`` may hold the same records before de-duplication; the
    blocks' maxima are then taken there, without waiting for it.
    """
    block_max = (recs if with_copies is None else with_copies).groupBy("_block").agg(F.max("ts").alias("_bmax"))
    # Blocks are grouped once more, so the only window over the whole export
    # sees one row per BLOCKS_PER_GROUP blocks (billions of positions).
    grouped = block_max.withColumn("_group", F.floor(F.col("_block") / BLOCKS_PER_GROUP))
    earlier_groups = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (grouped.groupBy("_group").agg(F.max("_bmax").alias("_gmax"))
              .select("_group", F.max("_gmax").over(earlier_groups).alias("_before")))
    earlier_blocks = (Window.partitionBy("_group").orderBy("_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    prefix = (grouped.withColumn("_near", F.max("_bmax").over(earlier_blocks))
              .join(before, "_group")
              .select("_block", F.greatest("_near", "_before").alias("_prev")))
    in_block = (Window.partitionBy("_block").orderBy("src_order")
                .rowsBetween(Window.unboundedPreceding, -1))
    out = (recs.withColumn("_local", F.max("ts").over(in_block))
           .join(prefix, "_block", "left"))
    seen = F.greatest(F.col("_local"), F.col("_prev"))
    if carried_max is not None:
        out = out.crossJoin(F.broadcast(carried_max))
        seen = F.greatest(seen, F.col("seen_before"))
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), seen)
    out = out.withColumn("seen", seen).withColumn("lateness_hours", micros / 3.6e9)
    return out.withColumn("late", F.coalesce(F.col("lateness_hours") > late_hours, F.lit(False)))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what the jobs above return; tests compare the two.

_RECORDS_SQL = r"""
records AS (
  SELECT DISTINCT * FROM subway_hourly
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(transit_timestamp,
              '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$')
         THEN try_strptime(transit_timestamp, '%Y-%m-%dT%H:%M:%S.%g') END AS ts,
    CASE WHEN regexp_matches(regexp_replace(ridership, '^\s+|\s+$', '', 'g'),
              '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(ridership, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rides,
    CASE WHEN regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'),
              '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'),
              '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
  FROM records
)"""

STATION_WEEK_RIDERSHIP_SQL = "WITH " + _RECORDS_SQL + r""", days AS (
  SELECT station_complex_id, station_complex, CAST(ts AS DATE) AS d,
         coalesce(sum(rides), 0) AS day_sum,
         arg_min(lat, src_order) FILTER (WHERE lat IS NOT NULL) AS day_lat,
         arg_min(lon, src_order) FILTER (WHERE lon IS NOT NULL) AS day_lon
  FROM parsed
  WHERE ts >= TIMESTAMP '2024-10-07 00:00:00' AND ts < TIMESTAMP '2024-10-14 00:00:00'
  GROUP BY ALL
)
SELECT station_complex AS station, avg(day_sum) AS avg_boardings_per_day,
       arg_min(day_lat, d) FILTER (WHERE day_lat IS NOT NULL) AS latitude,
       arg_min(day_lon, d) FILTER (WHERE day_lon IS NOT NULL) AS longitude,
       'NYC Subway' AS agency
FROM days GROUP BY station_complex_id, station_complex
"""

BUSIER_THAN_MEDIAN_SQL = ("WITH s AS (" + STATION_WEEK_RIDERSHIP_SQL + r"""),
m AS (SELECT agency, median(avg_boardings_per_day) AS med FROM s GROUP BY agency)
SELECT station, avg_boardings_per_day, s.agency,
       coalesce(avg_boardings_per_day > med, false) AS above_median
FROM s LEFT JOIN m ON s.agency = m.agency
""")

DAILY_RIDERSHIP_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT station_complex_id, CAST(ts AS DATE) AS date, coalesce(sum(rides), 0) AS ridership,
       count(*) AS records
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""

HOURLY_PROFILE_SQL = "WITH " + _RECORDS_SQL + r""", h AS (
  SELECT station_complex_id, ts, coalesce(sum(rides), 0) AS total
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT station_complex_id, CAST(hour(ts) AS INTEGER) AS hour_of_day,
       count(*) AS observed_hours, avg(total) AS avg_ridership
FROM h GROUP BY ALL
"""

PAYMENT_MIX_SQL = "WITH " + _RECORDS_SQL + r""", p AS (
  SELECT station_complex_id, payment_method, coalesce(sum(rides), 0) AS ridership
  FROM parsed GROUP BY ALL
)
SELECT station_complex_id, payment_method, ridership,
       ridership / nullif(sum(ridership) OVER (PARTITION BY station_complex_id), 0) AS share
FROM p
"""

WEEKDAY_WEEKEND_RATIO_SQL = "WITH d AS (" + DAILY_RIDERSHIP_SQL + r""")
SELECT station_complex_id,
       avg(ridership) FILTER (WHERE isodow(date) <= 5) AS weekday_mean,
       avg(ridership) FILTER (WHERE isodow(date) >= 6) AS weekend_mean,
       weekday_mean / nullif(weekend_mean, 0) AS ratio
FROM d GROUP BY station_complex_id
"""

BOROUGH_DAILY_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT borough, CAST(ts AS DATE) AS date, coalesce(sum(rides), 0) AS ridership,
       count(DISTINCT station_complex_id) AS complexes
FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
"""

NAME_VARIANTS_SQL = r"""
WITH records AS (SELECT DISTINCT * FROM subway_hourly),
n AS (SELECT station_complex_id, station_complex, count(*) AS c FROM records GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_complex_id
                               ORDER BY c DESC, station_complex COLLATE "C") AS rk,
         count(*) OVER (PARTITION BY station_complex_id) AS spellings,
         sum(c) OVER (PARTITION BY station_complex_id) AS total
  FROM n
)
SELECT station_complex_id, spellings, station_complex AS main_name, c / total AS main_share
FROM r WHERE rk = 1 AND spellings > 1
"""

LATE_ARRIVALS_SQL = "WITH " + _RECORDS_SQL + r""", s AS (
  SELECT src_order, ts,
         max(ts) OVER (ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seen
  FROM parsed WHERE ts IS NOT NULL
)
SELECT src_order, ts AS transit_timestamp,
       epoch_us(seen - ts) / 3600000000.0 AS lateness_hours
FROM s WHERE seen - ts > INTERVAL 24 HOUR
"""

PAGE_SQL = r"""
SELECT * FROM subway_hourly ORDER BY src_order LIMIT 50000 OFFSET 10000
"""

QUARANTINE_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT src_order, 'bad_timestamp' AS reason, transit_timestamp AS raw_value
FROM parsed WHERE ts IS NULL
UNION ALL
SELECT src_order, 'bad_ridership', ridership FROM parsed WHERE rides IS NULL
UNION ALL
SELECT src_order, 'bad_location', latitude FROM parsed WHERE lat IS NULL OR lon IS NULL
"""

HEAVY_HITTERS_SQL = "WITH " + _RECORDS_SQL + r""", c AS (
  SELECT station_complex_id, coalesce(sum(rides), 0) AS r FROM parsed GROUP BY ALL
)
SELECT station_complex_id, r / nullif(sum(r) OVER (), 0) AS share_estimate
FROM c QUALIFY share_estimate >= 0.01
"""


def write_quarantine(hourly: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate the export and write valid records and failed checks as two tables.

    Returns the (valid, quarantine) folders below ``out_dir``, which must not
    exist yet; each is one Spark write, committed as a whole.
    """
    valid, failures = quarantine(hourly)
    valid_dir, failed_dir = f"{out_dir.rstrip('/')}/valid", f"{out_dir.rstrip('/')}/quarantine"
    valid.write.mode("errorifexists").parquet(valid_dir)
    failures.write.mode("errorifexists").parquet(failed_dir)
    return valid_dir, failed_dir
