"""The station table: all agencies stacked, placed in tracts, census attached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlens.functions.census import BIGINT_INDICATORS, STATION_INDICATORS, TRACT_KEYS
from stationlens.operators.lineage import freeze
from stationlens.operators.spatial import DEFAULT_CELL_SIZE, locate_points
from stationlens.plans import feeds, subway
from stationlens.plans.census import tract_indicators
from stationlens.sources.csv_files import latest_folder, read_csv, write_csv
from stationlens.sources.tables import read_table

BASE_COLUMNS = ["station", "avg_boardings_per_day", "latitude", "longitude", "agency",
                "dataset", "line", "period", "notes"]
STATION_TABLE_COLUMNS = BASE_COLUMNS + STATION_INDICATORS

STATION_TABLE_SCHEMA = T.StructType(
    [T.StructField("station", T.StringType()),
     T.StructField("avg_boardings_per_day", T.DoubleType()),
     T.StructField("latitude", T.DoubleType()),
     T.StructField("longitude", T.DoubleType()),
     T.StructField("agency", T.StringType()),
     T.StructField("dataset", T.StringType()),
     T.StructField("line", T.StringType()),
     T.StructField("period", T.StringType()),
     T.StructField("notes", T.StringType())]
    + [T.StructField(c, T.LongType() if c in BIGINT_INDICATORS else T.DoubleType())
       for c in STATION_INDICATORS])


def stack_stations(parts: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns a part lacks become NULL."""
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked


def locate_coordinates(df: DataFrame, tracts: DataFrame, x: str = "longitude",
                       y: str = "latitude", cell_size: float = DEFAULT_CELL_SIZE
                       ) -> DataFrame:
    """Add state, county and tract of the tract containing each row's point.

    Only distinct coordinate pairs go through the spatial join; the result is
    joined back on the pair, so duplicated rows cost nothing extra and the row
    count is preserved (rows without a tract get NULL keys).
    """
    points = (df.select(F.col(x).alias("_x"), F.col(y).alias("_y"))
              .where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
              .distinct()
              .withColumn("_pt", F.struct("_x", "_y")))
    found = locate_points(points, tracts, "_pt", "_x", "_y", cell_size)
    found = found.select(F.col("_pt._x").alias("_x"), F.col("_pt._y").alias("_y"),
                         *TRACT_KEYS)
    return df.join(found, (df[x] == found["_x"]) & (df[y] == found["_y"]), "left").drop(
        "_x", "_y")


def attach_census(stations: DataFrame, tracts: DataFrame, indicators: DataFrame,
                  cell_size: float = DEFAULT_CELL_SIZE, keep_keys: bool = False
                  ) -> DataFrame:
    """Station rows with their tract's 21 indicators (NULL when not found).

    With ``keep_keys`` the tract keys (state, county, tract) stay on the rows.
    """
    placed = locate_coordinates(stations, tracts, cell_size=cell_size)
    joined = placed.join(indicators.select(*TRACT_KEYS, *STATION_INDICATORS),
                         on=TRACT_KEYS, how="left")
    keys = TRACT_KEYS if keep_keys else []
    return joined.select(*[F.col(c) for c in STATION_TABLE_COLUMNS + keys])


def agency_parts(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    """Each agency's station rows, in the study's stacking order."""
    stops = read_table(spark, base_dir, "gtfs_stops")
    return [
        feeds.seattle_station_ridership(read_table(spark, base_dir, "link_ridership")),
        feeds.wmata_station_ridership(read_table(spark, base_dir, "metro_pages")),
        feeds.mbta_station_ridership(read_table(spark, base_dir, "ons_pages"), stops),
        feeds.uta_station_ridership(read_table(spark, base_dir, "monthly_pages"), stops),
        subway.station_week_ridership(read_table(spark, base_dir, "subway_hourly")),
        feeds.cta_station_ridership(read_table(spark, base_dir, "station_daily"), stops),
    ]


def station_census_table(spark: SparkSession, base_dir: str,
                         cell_size: float = DEFAULT_CELL_SIZE, keep_keys: bool = False
                         ) -> DataFrame:
    """All agencies' station rows with tract indicators.

    The stacked rows are materialised once (a reliable checkpoint): they are
    read twice, for the distinct points of the spatial join and for the join
    back, and six feed pipelines should not run twice. It also keeps the
    optimiser's work small, as the plan after it starts from a plain scan.
    """
    stacked = freeze(stack_stations(agency_parts(spark, base_dir)))
    tracts = read_table(spark, base_dir, "tract_shapes")
    indicators = tract_indicators(read_table(spark, base_dir, "acs_responses"))
    return attach_census(stacked, tracts, indicators, cell_size, keep_keys)


def with_census(rows: DataFrame, tracts: DataFrame, indicators: DataFrame) -> DataFrame:
    """One agency's station rows as rows of the station table; columns they lack are NULL."""
    lacking = [f for f in STATION_TABLE_SCHEMA if f.name in BASE_COLUMNS and f.name not in rows.columns]
    return attach_census(freeze(rows.withColumns({f.name: F.lit(None).cast(f.dataType) for f in lacking})),
                         tracts, indicators)


# Stacking order of the agencies, used to order the published table.
AGENCY_ORDER = ["Seattle Link", "WMATA", "MBTA", "UTA", "NYC Subway", "Chicago CTA"]


def order_stations(df: DataFrame) -> DataFrame:
    """Sort rows by agency in stacking order, then station and coordinates.

    A global sort (range-partitioned, so it spreads over tasks) that makes
    the published file order repeatable; unknown agencies go last.
    """
    position = F.array_position(F.array(*[F.lit(a) for a in AGENCY_ORDER]), F.col("agency"))
    rank = F.when(position > 0, position).otherwise(F.lit(len(AGENCY_ORDER) + 1))
    return df.orderBy(rank, F.col("agency"), F.col("station"), F.col("latitude"),
                      F.col("longitude"), F.col("avg_boardings_per_day"))


def write_station_table(df: DataFrame, out_dir: str, ordered: bool = True) -> str:
    """Write the station table as one headered CSV folder and publish it."""
    table = df.select(*STATION_TABLE_COLUMNS)
    return write_csv(order_stations(table) if ordered else table, out_dir)


def read_station_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the newest published station table back with its declared schema."""
    return read_csv(spark, latest_folder(spark, out_dir), STATION_TABLE_SCHEMA)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the station table holds.

def _contains_sql(px: str, py: str, rings: str, tol: float = 1e-9) -> str:
    def edges(ring: str) -> str:
        return (f"list_transform(range(1, len({ring}) + 1), lambda i: {{'x1': {ring}[i].x, "
                f"'y1': {ring}[i].y, 'x2': {ring}[(i % len({ring})) + 1].x, "
                f"'y2': {ring}[(i % len({ring})) + 1].y}})")

    def crossings(ring: str) -> str:
        return (f"len(list_filter({edges(ring)}, lambda e: ((e.y1 > {py}) <> (e.y2 > {py})) "
                f"AND ({px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1)))")

    def on_edge(ring: str) -> str:
        return (f"len(list_filter({edges(ring)}, lambda e: "
                f"abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1)) <= "
                f"{tol} * greatest(sqrt((e.x2 - e.x1) ^ 2 + (e.y2 - e.y1) ^ 2), 1e-300) "
                f"AND {px} BETWEEN least(e.x1, e.x2) - {tol} AND greatest(e.x1, e.x2) + {tol} "
                f"AND {py} BETWEEN least(e.y1, e.y2) - {tol} AND greatest(e.y1, e.y2) + {tol})) > 0")

    outer = f"{rings}[1]"
    return (f"(({on_edge(outer)}) OR {crossings(outer)} % 2 = 1) AND "
            f"len(list_filter({rings}[2:], lambda h: {crossings('h')} % 2 = 1 "
            f"AND NOT ({on_edge('h')}))) = 0")


def tract_of_points_sql(points: str, x: str, y: str) -> str:
    """SQL: (x, y, state, county, tract) for each distinct point inside some tract."""
    return f"""(
  SELECT px AS {x}, py AS {y}, arg_min(state, geoid) AS state, arg_min(county, geoid) AS county,
         arg_min(tract, geoid) AS tract
  FROM (SELECT DISTINCT {x} AS px, {y} AS py FROM {points}
        WHERE {x} IS NOT NULL AND {y} IS NOT NULL) p
  JOIN tract_shapes t ON {_contains_sql('px', 'py', 't.rings')}
  GROUP BY px, py
)"""


def _station_parts_sql() -> str:
    from stationlens.plans import feeds, subway
    parts = [
        "SELECT station, avg_boardings_per_day, latitude, longitude, 'Seattle Link' AS agency, "
        "'daily_ridership' AS dataset, line, period, notes FROM link_ridership",
        feeds.WMATA_STATION_RIDERSHIP_SQL, feeds.MBTA_STATION_RIDERSHIP_SQL,
        feeds.UTA_STATION_RIDERSHIP_SQL, subway.STATION_WEEK_RIDERSHIP_SQL,
        feeds.CTA_STATION_RIDERSHIP_SQL,
    ]
    return " UNION ALL BY NAME ".join(f"({p})" for p in parts)


def _station_table_sql(keep_keys: bool) -> str:
    keys = ", k.state, k.county, k.tract" if keep_keys else ""
    indicators = ", ".join(f"i.{c}" for c in STATION_INDICATORS)
    from stationlens.plans.census import TRACT_INDICATORS_SQL
    return f"""
WITH s AS ({_station_parts_sql()}),
k AS {tract_of_points_sql('s', 'longitude', 'latitude')},
i AS ({TRACT_INDICATORS_SQL})
SELECT s.station, s.avg_boardings_per_day, s.latitude, s.longitude, s.agency, s.dataset,
       s.line, s.period, s.notes, {indicators}{keys}
FROM s
LEFT JOIN k ON s.longitude = k.longitude AND s.latitude = k.latitude
LEFT JOIN i ON k.state = i.state AND k.county = i.county AND k.tract = i.tract
"""


STATION_CENSUS_TABLE_SQL = _station_table_sql(keep_keys=False)
PLACED_STATIONS_SQL = _station_table_sql(keep_keys=True)

STOP_TRACT_LOOKUP_SQL = f"""
SELECT g.stop_id, k.state, k.county, k.tract
FROM gtfs_stops g
LEFT JOIN {tract_of_points_sql('gtfs_stops', 'stop_lon', 'stop_lat')} k
  ON g.stop_lon = k.stop_lon AND g.stop_lat = k.stop_lat
"""

STATION_TRACT_ASSIGNMENT_SQL = f"""
SELECT station, agency, avg_boardings_per_day, latitude, longitude, state, county, tract
FROM ({PLACED_STATIONS_SQL})
"""
