"""Declared schemas of the raw inputs.

Reading with a declared schema (rather than trusting whatever a file carries)
pins column types, keeps nested page layouts stable across files and lets
Spark prune nested fields it does not need.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POINT = _struct([("x", _D), ("y", _D)])


def page_schema(attributes: T.StructType) -> T.StructType:
    """A fetched page: one row per request, features as an array of structs."""
    feature = _struct([("attributes", attributes), ("geometry", POINT)])
    return _struct([("fetch_id", _L), ("result_offset", _L), ("fetched_at", _TS),
                    ("features", T.ArrayType(feature, True))])


ONS_ATTRIBUTES = _struct([
    ("ObjectId", _L), ("route_id", _S), ("route_name", _S), ("direction_id", _L),
    ("day_type_id", _S), ("day_type_name", _S), ("time_period_id", _S),
    ("time_period_name", _S), ("stop_name", _S), ("stop_id", _S), ("total_ons", _D),
    ("total_offs", _D), ("average_ons", _D), ("average_offs", _D),
    ("number_service_days", _L),
])

MONTHLY_ATTRIBUTES = _struct([
    ("ObjectId", _L), ("mode", _S), ("route", _S), ("stopname", _S), ("stopabbr", _S),
    ("servicetype", _S), ("month_", _S), ("year_", _I), ("avgboardings", _D),
    ("avgalightings", _D),
])

# Fiscal-year 2019 month columns of the metro layer, July 2018 to June 2019.
METRO_MONTHS = ["Jul_2018", "Aug_2018", "Sep_2018", "Oct_2018", "Nov_2018", "Dec_2018",
                "Jan_2019", "Feb_2019", "Mar_2019", "Apr_2019", "May_2019", "Jun_2019"]
METRO_MONTH_PREFIX = "MetrorailRidershipFY19."
METRO_NAME = "Metro_Stations.Station_Name"
METRO_LINE = "Metro_Stations.Line"
METRO_ADDRESS = "Metro_Stations.Address"

METRO_ATTRIBUTES = _struct(
    [("OBJECTID", _L), (METRO_NAME, _S), (METRO_LINE, _S), (METRO_ADDRESS, _S)]
    + [(METRO_MONTH_PREFIX + m, _S) for m in METRO_MONTHS])

ONS_PAGES = page_schema(ONS_ATTRIBUTES)
MONTHLY_PAGES = page_schema(MONTHLY_ATTRIBUTES)
METRO_PAGES = page_schema(METRO_ATTRIBUTES)

SUBWAY_HOURLY = _struct([
    ("src_order", _L), ("transit_timestamp", _S), ("transit_mode", _S),
    ("station_complex_id", _S), ("station_complex", _S), ("borough", _S), ("unit_id", _S),
    ("payment_method", _S), ("fare_class_category", _S), ("ridership", _S),
    ("transfers", _S), ("latitude", _S), ("longitude", _S),
])

STATION_DAILY = _struct([("station_id", _L), ("stationname", _S), ("date", _TS),
                         ("daytype", _S), ("rides", _D)])

LINK_RIDERSHIP = _struct([("station", _S), ("avg_boardings_per_day", _D), ("latitude", _D),
                          ("longitude", _D), ("line", _S), ("period", _S), ("notes", _S)])

GTFS_STOPS = _struct([
    ("stop_id", _S), ("src_order", _L), ("feed", _S), ("station", _S), ("stop_lat", _D),
    ("stop_lon", _D), ("location_type", _I), ("parent_station", _S), ("platform_code", _S),
    ("wheelchair_boarding", _I),
])

TRACT_SHAPES = _struct([("geoid", _S), ("state", _S), ("county", _S), ("tract", _S),
                        ("aland", _L), ("rings", T.ArrayType(T.ArrayType(POINT, True), True))])

ACS_RESPONSES = _struct([("request_id", _L), ("state", _S), ("county", _S),
                         ("fetched_at", _TS), ("http_status", _I), ("body", _S)])

QUARTERLY_LINES = _struct([("line_no", _L), ("value", _S)])

QUARTERLY_STOPS = _struct([("stop_id", _L), ("src_order", _L), ("station", _S), ("stop_lat", _D),
                           ("stop_lon", _D)])

TABLE_SCHEMAS = {
    "subway_hourly": SUBWAY_HOURLY,
    "ons_pages": ONS_PAGES,
    "monthly_pages": MONTHLY_PAGES,
    "metro_pages": METRO_PAGES,
    "station_daily": STATION_DAILY,
    "link_ridership": LINK_RIDERSHIP,
    "gtfs_stops": GTFS_STOPS,
    "tract_shapes": TRACT_SHAPES,
    "acs_responses": ACS_RESPONSES,
    "quarterly_lines": QUARTERLY_LINES,
    "quarterly_stops": QUARTERLY_STOPS,
}
