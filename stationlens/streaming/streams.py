"""Streaming versions of the hourly and daily aggregations.

Sources are Parquet folders read as file streams (new files become new
micro-batches). Every query keeps its offsets and operator state in a
checkpoint folder, and writes through an idempotent change-log sink, so a
restarted query resumes where it stopped without losing or double counting
records. The functions with a (spark, base_dir) signature run the stream over
a table to completion (``availableNow``) and return the final result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.functions.parsing import export_timestamp, lenient_double
from stationlens.operators.aggregates import sum_or_zero
from stationlens.plans.subway import LATE_BLOCK, flag_late, row_tasks
from stationlens.session import checkpoint_root
from stationlens.sources.schemas import STATION_DAILY, SUBWAY_HOURLY
from stationlens.sources.tables import files_state, table_path
from stationlens.streaming.sinks import (BATCH, changelog_writer, latest_per_key, read_log,
                                        write_batch)


# State grows with the records seen, so it is kept on the executors' disks with bounded memory.
_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false"}       # which would look up each record once more
STATE_FORM = 2     # to be raised when a stream's columns or state change, so that it starts over


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its output."""
    checkpoint: str
    output: str

    @classmethod
    def over_table(cls, spark: SparkSession, name: str, base_dir: str, table: str) -> "StreamRun":
        """The folders of stream ``name`` over a table, the same ones on every call.

        A run that was stopped goes on where it stopped. A table whose files were
        added to, removed or rewritten is a new export and starts over. Only one run
        of a stream may be active at a time.
        """
        files = files_state(spark, base_dir, [table])
        root = f"{checkpoint_root(spark)}/stationlens/streams/{name}-{STATE_FORM}-{files}"
        return cls(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def table_stream(spark: SparkSession, path: str, schema, max_files: int | None = None
                 ) -> DataFrame:
    """A Parquet file or folder as a file stream (a file is matched by a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def _run(query_df: DataFrame, run: StreamRun, sink, mode: str = "update") -> None:
    conf = query_df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            conf.set(key, value)
        # A stream takes over the session's settings when it starts.
        q = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", run.checkpoint)
             .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    q.awaitTermination()


def deduplicated_records(hourly: DataFrame) -> DataFrame:
    """Streamed hourly rows with re-delivered copies (same src_order) dropped.

    Files may arrive in any order, so every position seen stays in the keyed
    state, which is spread over the state partitions; no record is too late.
    """
    return hourly.dropDuplicates(["src_order"])


# ------------------------------------------------------------ daily per complex

def daily_ridership_stream(hourly: DataFrame) -> DataFrame:
    recs = deduplicated_records(hourly.select(
        "src_order", "transit_timestamp", "station_complex_id", "ridership"))
    parsed = recs.select("station_complex_id",
                         export_timestamp("transit_timestamp").alias("ts"),
                         lenient_double("ridership").alias("rides"))
    return (parsed.where(F.col("ts").isNotNull())
            .groupBy("station_complex_id", F.to_date("ts").alias("date"))
            .agg(sum_or_zero("rides").alias("ridership"), F.count(F.lit(1)).alias("records")))


def run_daily_ridership(spark: SparkSession, source: str, run: StreamRun,
                        max_files: int | None = None) -> DataFrame:
    query = daily_ridership_stream(table_stream(spark, source, SUBWAY_HOURLY, max_files))
    _run(query, run, changelog_writer(run.output))
    return latest_per_key(spark, run.output, ["station_complex_id", "date"],
                          ["ridership", "records"], query.schema)


def nyc_stream_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ridership per complex, maintained over the streamed hourly export."""
    return run_daily_ridership(spark, table_path(base_dir, "subway_hourly"),
                               StreamRun.over_table(spark, "nyc-daily", base_dir, "subway_hourly"))


# ------------------------------------------------------------ running totals

def station_totals_stream(hourly: DataFrame) -> DataFrame:
    recs = deduplicated_records(hourly.select("src_order", "station_complex_id", "ridership"))
    return recs.groupBy("station_complex_id").agg(
        sum_or_zero(lenient_double("ridership")).alias("ridership"),
        F.count(F.lit(1)).alias("records"),
        F.max("src_order").alias("last_src_order"))


def run_station_totals(spark: SparkSession, source: str, run: StreamRun,
                       max_files: int | None = None) -> DataFrame:
    query = station_totals_stream(table_stream(spark, source, SUBWAY_HOURLY, max_files))
    _run(query, run, changelog_writer(run.output))
    return latest_per_key(spark, run.output, ["station_complex_id"],
                          ["ridership", "records", "last_src_order"], query.schema)


def nyc_stream_station_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running ridership and record count per complex over the streamed export."""
    return run_station_totals(spark, table_path(base_dir, "subway_hourly"),
                              StreamRun.over_table(spark, "nyc-totals", base_dir, "subway_hourly"))


# ------------------------------------------------------------ monthly CTA

def monthly_rides_stream(daily: DataFrame) -> DataFrame:
    """Monthly rides per station id; copies (same id and date) count once.

    Rows may arrive in any order, so the dedup state holds every (id, date)
    seen; it is keyed and spread over the state store partitions.
    """
    rows = daily.select("station_id", "date", "rides").dropDuplicates(["station_id", "date"])
    return rows.groupBy("station_id", F.trunc(F.to_date("date"), "month").alias("month")).agg(
        sum_or_zero("rides").alias("rides"), F.count(F.lit(1)).alias("days"),
        F.avg("rides").alias("avg_daily_rides"))


def run_monthly_rides(spark: SparkSession, source: str, run: StreamRun,
                      max_files: int | None = None) -> DataFrame:
    query = monthly_rides_stream(table_stream(spark, source, STATION_DAILY, max_files))
    _run(query, run, changelog_writer(run.output))
    return latest_per_key(spark, run.output, ["station_id", "month"],
                          ["rides", "days", "avg_daily_rides"], query.schema)


def cta_stream_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rides per station id, maintained over the streamed daily feed."""
    return run_monthly_rides(spark, table_path(base_dir, "station_daily"),
                             StreamRun.over_table(spark, "cta-monthly", base_dir, "station_daily"))


# ------------------------------------------------------------ late split

LATE_HOURS = 24.0
LATE_SPLIT_MAIN_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("ridership", T.DoubleType()), T.StructField("records", T.LongType())])
LATE_RECORDS_SCHEMA = T.StructType([
    T.StructField("src_order", T.LongType()), T.StructField("borough", T.StringType()),
    T.StructField("transit_timestamp", T.TimestampNTZType()),
    T.StructField("ridership", T.StringType()), T.StructField("lateness_hours", T.DoubleType())])


def late_split_writer(spark: SparkSession, out: str, late_hours: float = LATE_HOURS):
    """foreachBatch function over de-duplicated records: per-borough hourly deltas, late records aside.

    Progress (the latest timestamp so far) is logged per batch next to the
    output; a batch reads
    the progress of earlier batches only, so a replayed batch recomputes the
    same result and overwrites its own partitions.
    """
    main, late, progress = f"{out}/main", f"{out}/late", f"{out}/progress"

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            prior = (spark.read.parquet(progress).where(F.col(BATCH) < batch_id)
                     .agg(F.max("max_ts").alias("seen_before")))
        except AnalysisException:  # no batch has finished yet
            prior = spark.createDataFrame([(None,)], "seen_before timestamp_ntz")
        # Stored once, as every further reading would run the stream's state again.
        recs = (batch.select("src_order", "borough", "ridership", export_timestamp("transit_timestamp").alias("ts"),
                             F.floor(F.col("src_order") / LATE_BLOCK).alias("_block"))
                .where(F.col("ts").isNotNull()).persist(StorageLevel.DISK_ONLY))
        flagged = flag_late(recs.repartition(row_tasks(recs), "_block"), late_hours, prior, with_copies=recs)
        deltas = flagged.where(~F.col("late")).groupBy("borough", F.col("ts").alias("hour")).agg(
            sum_or_zero(lenient_double("ridership")).alias("ridership"), F.count(F.lit(1)).alias("records"))
        write_batch(deltas, main, batch_id)
        write_batch(flagged.where(F.col("late")).select(
            "src_order", "borough", F.col("ts").alias("transit_timestamp"), "ridership",
            "lateness_hours"), late, batch_id)
        write_batch(recs.agg(F.max("ts").alias("max_ts")), progress, batch_id)
        recs.unpersist()
    return write


def run_late_split(spark: SparkSession, source: str, run: StreamRun,
                   max_files: int | None = None, late_hours: float = LATE_HOURS
                   ) -> tuple[DataFrame, DataFrame]:
    """(main per-borough hourly result, late records side table)."""
    stream = deduplicated_records(table_stream(spark, source, SUBWAY_HOURLY, max_files).select(
        "src_order", "transit_timestamp", "borough", "ridership"))
    _run(stream, run, late_split_writer(spark, run.output, late_hours), mode="append")
    main = (read_log(spark, f"{run.output}/main", LATE_SPLIT_MAIN_SCHEMA)
            .groupBy("borough", "hour")
            .agg(F.sum("ridership").alias("ridership"),
                 F.sum("records").cast("bigint").alias("records")))
    late = read_log(spark, f"{run.output}/late", LATE_RECORDS_SCHEMA).drop(BATCH)
    return main, late


def nyc_stream_late_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-borough hourly ridership of on-time records; late ones go to a side table."""
    main, _ = run_late_split(spark, table_path(base_dir, "subway_hourly"),
                             StreamRun.over_table(spark, "nyc-late-split", base_dir, "subway_hourly"))
    return main


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating the final streamed results.

STATION_TOTALS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM subway_hourly)
SELECT station_complex_id,
  coalesce(sum(CASE WHEN regexp_matches(regexp_replace(ridership, '^\s+|\s+$', '', 'g'),
                          '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
               THEN CAST(regexp_replace(ridership, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 0)
    AS ridership,
  count(*) AS records, max(src_order) AS last_src_order
FROM r GROUP BY station_complex_id
"""


def _late_split_sql() -> str:
    from stationlens.plans.subway import _RECORDS_SQL
    return "WITH " + _RECORDS_SQL + r""", s AS (
  SELECT *, max(ts) OVER (ORDER BY src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS seen
  FROM parsed WHERE ts IS NOT NULL
)
SELECT borough, ts AS hour, coalesce(sum(rides), 0) AS ridership, count(*) AS records
FROM s WHERE seen IS NULL OR NOT (seen - ts > INTERVAL 24 HOUR)
GROUP BY borough, ts
"""


LATE_SPLIT_MAIN_SQL = _late_split_sql()
