"""Who rail serves: people around each station, each tract's nearest station, fares by poverty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_SENTINEL, TRACT_KEYS
from stationlens.functions.geometry import ring_centre
from stationlens.functions.parsing import lenient_double
from stationlens.operators.aggregates import first_non_null, sum_or_zero
from stationlens.operators.lineage import freeze
from stationlens.operators.proximity import nearest, within_distance
from stationlens.plans.features import FRACTIONS, null_sentinels
from stationlens.plans.stations import locate_coordinates
from stationlens.plans.subway import records

MILE_M = 1_609.344


def tract_centres(tracts: DataFrame) -> DataFrame:
    """(geoid, state, county, tract, lat, lon) of each tract; null coordinates where its first ring has no area."""
    centre = tracts.select("geoid", *TRACT_KEYS, ring_centre("rings").alias("centre"))
    return centre.select("geoid", *TRACT_KEYS, F.col("centre.y").alias("lat"), F.col("centre.x").alias("lon"))


def tract_nearest_station(stations: DataFrame, tracts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every tract with its population and the nearest station, in or outside the tract, however far."""
    centres = freeze(tract_centres(tracts))
    places = stations.select("agency", "station", F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    found = nearest(centres, "geoid", places, ["agency", "station"])
    population = indicators.select(*TRACT_KEYS, F.when(F.col("population") != CENSUS_SENTINEL, F.col("population"))
                                   .cast("bigint").alias("population"))
    return (centres.join(population, TRACT_KEYS, "left").join(found, "geoid", "left")
            .select("geoid", "population", "agency", "station", "distance_m"))


def station_catchment_census(stations: DataFrame, tracts: DataFrame, indicators: DataFrame,
                             metres: float = MILE_M) -> DataFrame:
    """Every station row with the number, people and demographics of the tracts whose centre is within ``metres``.

    Percentages are means over those tracts, weighted by population. Tracts
    without indicators count as tracts only.
    """
    values = null_sentinels(indicators.select(*TRACT_KEYS, "population", *FRACTIONS), ["population", *FRACTIONS])
    around = tract_centres(tracts).join(values, TRACT_KEYS, "left").withColumnsRenamed({"lat": "lat2", "lon": "lon2"})
    spots = stations.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()

    def weighted_mean(name: str) -> F.Column:
        people = F.when(F.col(name).isNotNull(), F.col("population")).cast("double")
        total = F.sum(people)
        return F.when(total != 0, F.sum(people * F.col(name)) / total).alias(name)

    reached = within_distance(spots, around, metres).groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("population").cast("bigint").alias("population"),
        *[weighted_mean(c) for c in FRACTIONS])
    rows = stations.select("agency", "station", "latitude", "longitude")
    return rows.join(reached, (rows["latitude"] == reached["lat"]) & (rows["longitude"] == reached["lon"]), "left").select(
        *rows.columns, F.coalesce("tracts", F.lit(0)).alias("tracts"), "population", *FRACTIONS)


def fare_class_by_poverty(hourly: DataFrame, tracts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Ridership of each fare class by the poverty rate around its station complexes, in steps of ten percent.

    A complex lies where its first known latitude and longitude place it. Those
    without a tract or rate form a level of their own (null).
    """
    recs = records(hourly, ["station_complex_id", "fare_class_category", "ridership", "latitude", "longitude"])
    # One row per complex and fare class, before anything is joined.
    sums = freeze(recs.groupBy("station_complex_id", "fare_class_category").agg(
        sum_or_zero(lenient_double("ridership")).alias("ridership"),
        first_non_null(lenient_double("latitude"), "src_order").alias("lat"),
        first_non_null(lenient_double("longitude"), "src_order").alias("lon"),
        *[F.min(F.when(lenient_double(c).isNotNull(), F.col("src_order"))).alias(f"{c}_at") for c in ("latitude", "longitude")]))
    complexes = sums.groupBy("station_complex_id").agg(first_non_null("lat", "latitude_at").alias("latitude"),
                                                       first_non_null("lon", "longitude_at").alias("longitude"))
    level = (F.floor(F.col("percent_below_poverty") / 10) * 10).cast("bigint").alias("poverty_from")
    placed = locate_coordinates(complexes, tracts).join(
        indicators.select(*TRACT_KEYS, "percent_below_poverty"), TRACT_KEYS, "left").select("station_complex_id", level)
    by_level = sums.join(placed, "station_complex_id").groupBy("poverty_from", "fare_class_category").agg(
        F.count(F.lit(1)).alias("complexes"), F.sum("ridership").alias("ridership"))
    totals = by_level.groupBy(F.col("poverty_from").alias("level")).agg(F.sum("ridership").alias("total"))
    return by_level.join(totals, F.col("poverty_from").eqNullSafe(F.col("level"))).select(
        "poverty_from", "fare_class_category", "complexes", "ridership",
        F.try_divide("ridership", F.when(F.col("total") != 0, F.col("total"))).alias("share"))
