"""Raw quarterly ridership export: scanning lines and parsing them to records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.parsing import lenient_double, plain_integer
from stationlens.operators.aggregates import first_non_null, sum_or_zero

QUARTERLY_AGENCY = "Portland TriMet"
QUARTERLY_DATASET = "quarterly_ridership"
QUARTERLY_HEADER = "Quarter,Year,Stop ID,Stop Name,Line,Avg Weekday Ons,Avg Weekday Offs"
QUARTERLY_FIELDS = 7

# Split at commas that are followed by an even number of double quotes, i.e.
# commas outside quoted fields.
CSV_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def quarterly_lines_scan(lines: DataFrame, agency: str = QUARTERLY_AGENCY,
                         dataset: str = QUARTERLY_DATASET) -> DataFrame:
    """Every raw line unchanged, tagged with agency and dataset."""
    return lines.select("line_no", "value", F.lit(agency).alias("agency"),
                        F.lit(dataset).alias("dataset"))


def _unquote(field: F.Column) -> F.Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def quarterly_lines_parse(lines: DataFrame, header: str = QUARTERLY_HEADER
                          ) -> tuple[DataFrame, DataFrame]:
    """(typed stop records, malformed lines).

    Blank lines, comment lines ('#') and repeated headers are skipped; any
    other line that does not give seven fields with an integer year and stop
    id is malformed and returned separately with its raw text.
    """
    text = F.regexp_replace(F.col("value"), "\r$", "")
    body = lines.select("line_no", "value", text.alias("_text")).where(
        (F.col("_text") != "") & ~F.col("_text").startswith("#") & (F.col("_text") != header))
    fields = body.withColumn("_f", F.split(F.col("_text"), CSV_FIELD_SPLIT))
    f = [_unquote(F.try_element_at(F.col("_f"), F.lit(i + 1))) for i in range(QUARTERLY_FIELDS)]
    typed = fields.select(
        "line_no", "value", F.size("_f").alias("_n"),
        f[0].alias("quarter"), plain_integer(f[1]).try_cast("int").alias("year"),
        plain_integer(f[2]).alias("stop_id"), f[3].alias("stop_name"), f[4].alias("line"),
        lenient_double(f[5]).alias("avg_weekday_ons"),
        lenient_double(f[6]).alias("avg_weekday_offs"))
    ok = ((F.col("_n") == QUARTERLY_FIELDS) & F.col("year").isNotNull()
          & F.col("stop_id").isNotNull())
    records = typed.where(ok).select("line_no", "quarter", "year", "stop_id", "stop_name",
                                     "line", "avg_weekday_ons", "avg_weekday_offs")
    malformed = typed.where(~ok).select("line_no", "value")
    return records, malformed


# Reference SQL (DuckDB): the scan keeps every line unchanged.
QUARTERLY_LINES_SCAN_SQL = """
SELECT line_no, value, 'Portland TriMet' AS agency, 'quarterly_ridership' AS dataset
FROM quarterly_lines
"""


def quarterly_stop_ridership(records: DataFrame, agency: str = QUARTERLY_AGENCY) -> DataFrame:
    """Mean weekday boardings per stop over the parsed quarterly records.

    One row per stop id: the most common name (ties to the smaller text),
    the number of (year, quarter, line) records, and the mean of the non-NULL
    weekday ons and offs.
    """
    names = records.groupBy("stop_id", "stop_name").agg(F.count(F.lit(1)).alias("_n"))
    main = names.groupBy("stop_id").agg(
        F.min(F.struct((-F.col("_n")).alias("k"), F.col("stop_name").alias("name")))
        .getField("name").alias("stop_name"))
    stats = records.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("avg_weekday_ons").alias("avg_weekday_ons"),
        F.avg("avg_weekday_offs").alias("avg_weekday_offs"))
    return stats.join(main, "stop_id").select(
        "stop_id", "stop_name", "records", "avg_weekday_ons", "avg_weekday_offs",
        F.lit(agency).alias("agency"))


def quarterly_station_rows(records: DataFrame, stops: DataFrame, agency: str = QUARTERLY_AGENCY,
                           dataset: str = QUARTERLY_DATASET) -> DataFrame:
    """Average weekday boardings per station: the mean of its quarterly sums over all stops and lines.

    A stop belongs to the station that the stop list names for it; an unlisted
    one goes by the name on its earliest record. A station's coordinates are the
    first non-NULL ones of its listed stops, NULL if it has none.
    """
    # One row per stop and quarter before any join, whatever the number of lines.
    per_stop = records.groupBy("stop_id", "year", "quarter").agg(
        sum_or_zero("avg_weekday_ons").alias("ons"),
        F.min(F.struct("line_no", "stop_name")).alias("first_record"))
    written = per_stop.groupBy("stop_id").agg(F.min("first_record").getField("stop_name").alias("written"))
    order = F.struct("src_order", "stop_id")
    listed = stops.groupBy("stop_id").agg(F.min_by("station", order).alias("listed"))
    places = stops.groupBy("station").agg(first_non_null("stop_lat", order).alias("latitude"),
                                          first_non_null("stop_lon", order).alias("longitude"))
    return (per_stop.join(written, "stop_id").join(listed, "stop_id", "left")
            .withColumn("station", F.coalesce("listed", "written"))
            .groupBy("station", "year", "quarter").agg(F.sum("ons").alias("ons"))
            .groupBy("station").agg(F.avg("ons").alias("avg_boardings_per_day"))
            .join(places, "station", "left")
            .select("station", "avg_boardings_per_day", "latitude", "longitude",
                    F.lit(agency).alias("agency"), F.lit(dataset).alias("dataset")))


def write_parsed_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse the raw lines and write records and malformed lines as two tables."""
    records, malformed = quarterly_lines_parse(lines)
    rec_dir, bad_dir = f"{out_dir.rstrip('/')}/records", f"{out_dir.rstrip('/')}/malformed"
    records.write.mode("errorifexists").parquet(rec_dir)
    malformed.write.mode("errorifexists").parquet(bad_dir)
    return rec_dir, bad_dir
