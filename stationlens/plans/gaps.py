"""Where station rows lose their data, and what can be recovered.

Names that miss the stop list only by spelling are matched by their words, gaps in
the model's features are traced to their causes, and missing tract indicators are
estimated from the tracts around.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import (CENSUS_SENTINEL, COMPLEMENTS, INDICATOR_COLUMNS, SHARES, STATION_INDICATORS,
                                          TRACT_KEYS, census_number)
from stationlens.operators.lineage import freeze
from stationlens.plans.feeds import station_locations

WORD = r"[\p{L}\p{M}\p{N}]+"
DIGIT = r"\p{N}"

# Indicators that feed the model as they are; income and the Gini index have no feature of their own.
GAP_FEATURES = [c for c in STATION_INDICATORS if c not in ("median_income", "gini_index")]
TOTALS = {name: total for name, _, total in SHARES + COMPLEMENTS}


# ------------------------------------------------------------ station names

def name_words(name: str) -> F.Column:
    """The runs of letters, marks and digits of a name, lower-cased."""
    return F.transform(F.regexp_extract_all(name, F.lit(WORD), F.lit(0)), F.lower)


def _initials(words: str) -> F.Column:
    return F.transform(words, lambda w: F.substring(w, 1, 1))


def _abbreviates(a: F.Column, b: F.Column) -> F.Column:
    """Equal words, or one begins the other and neither holds a digit."""
    return (a == b) | ((a.startswith(b) | b.startswith(a)) & ~F.concat(a, b).rlike(DIGIT))


def station_name_matching(feed_names: DataFrame, stops: DataFrame) -> DataFrame:
    """Each (feed, station) of ``feed_names`` with the stop-list station it means.

    Names are compared as text, then by their words, then by words of which one may
    shorten the other ('st', 'street'); the first ``level`` with a match counts. Names
    that fit stations with different words are 'ambiguous', those that fit none 'none'.
    """
    names = feed_names.where("station is not null").distinct().withColumn("words", name_words("station"))
    places = station_locations(stops.where("station is not null")).select(
        "feed", F.col("station").alias("matched_station"), "latitude", "longitude")
    known = places.select("feed", "matched_station", name_words("matched_station").alias("known_words"))

    exact = names.join(known, (names.feed == known.feed) & (names.station == known.matched_station), "left_semi")
    # Words that shorten each other start alike, so their first letters join the candidates.
    near = (names.join(exact.select("feed", "station"), ["feed", "station"], "left_anti").where(F.size("words") > 0)
            .withColumn("initials", _initials("words"))
            .join(known.withColumn("initials", _initials("known_words")), ["feed", "initials"])
            .where(F.forall(F.zip_with("words", "known_words", _abbreviates), lambda fits: fits))
            .groupBy("feed", "station").agg(
                F.min(F.when(F.col("words") == F.col("known_words"), F.col("matched_station"))).alias("same"),
                F.min("matched_station").alias("similar"),
                (F.min("known_words") < F.max("known_words")).alias("differ")))
    level = (F.when(F.col("same").isNotNull(), "words").when(F.col("differ"), "ambiguous").otherwise("abbreviated"))
    found = exact.select("feed", "station", F.lit("exact").alias("level"), F.col("station").alias("matched_station")).unionByName(
        near.select("feed", "station", level.alias("level"),
                    F.coalesce("same", F.when(~F.col("differ"), F.col("similar"))).alias("matched_station")))
    return (names.select("feed", "station").join(found, ["feed", "station"], "left")
            .join(places, ["feed", "matched_station"], "left")
            .select("feed", "station", F.coalesce("level", F.lit("none")).alias("level"), "matched_station",
                    "latitude", "longitude"))


# ------------------------------------------------------------ causes of gaps

def feature_gap_causes(placed: DataFrame, tract_rows: DataFrame) -> DataFrame:
    """Station rows per agency, feature and cause of a missing value, and their share of the agency's rows.

    ``placed`` is the station table with tract keys, ``tract_rows`` the census
    answers as text. Each gap has one cause, the first that applies.
    """
    empty_totals = F.array(*[F.when(census_number(total) <= 0, F.lit(name)) for name, total in TOTALS.items()])
    tracts = tract_rows.select(*TRACT_KEYS, F.array_compact(empty_totals).alias("empty_totals"))
    counties = tract_rows.select("state", "county", F.lit(True).alias("county_known")).distinct()
    rows = placed.join(tracts, TRACT_KEYS, "left").join(counties, ["state", "county"], "left")

    def cause(feature: str) -> F.Column:
        value = F.col(feature)
        why = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates")
               .when(F.col("tract").isNull(), "no_tract")
               .when(F.col("county_known").isNull(), "no_county")
               .when(F.col("empty_totals").isNull(), "not_in_county")
               .when(value == CENSUS_SENTINEL, "suppressed")
               .when(F.array_contains("empty_totals", feature), "zero_total")
               .otherwise("missing_value"))
        return F.struct(F.lit(feature).alias("feature"),
                        F.when(value.isNull() | (value == CENSUS_SENTINEL), why).alias("cause"))

    # One more entry per row, without a feature, counts the agency's rows in the same pass.
    everything = F.struct(F.lit(None).cast("string").alias("feature"), F.lit("all").alias("cause"))
    counted = (rows.select("agency", F.explode(F.array(everything, *map(cause, GAP_FEATURES))).alias("gap"))
               .where("gap.cause is not null").groupBy("agency", "gap.feature", "gap.cause")
               .agg(F.count(F.lit(1)).alias("station_rows")))
    counted = freeze(counted)
    totals = counted.where("feature is null").select("agency", F.col("station_rows").alias("agency_rows"))
    return counted.where("feature is not null").join(totals, "agency").select(
        "agency", "feature", "cause", "station_rows", (F.col("station_rows") / F.col("agency_rows")).alias("share"))


# ------------------------------------------------------------ estimates from adjoining tracts

def adjoining_tracts(tracts: DataFrame) -> DataFrame:
    """(geoid, neighbour) for tracts that share an edge of any of their rings, in both directions."""
    ends = F.flatten(F.transform("rings", lambda ring: F.zip_with(
        ring, F.slice(ring, 2, F.greatest(F.size(ring), F.lit(1))),
        lambda a, b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")))))
    # The last point of a ring has no successor; it is paired with null, which least() skips.
    edges = (tracts.select("geoid", F.explode(ends).alias("edge")).where("edge.a <> edge.b").distinct())
    other = edges.select(F.col("geoid").alias("neighbour"), "edge")
    return edges.join(other, "edge").where("geoid <> neighbour").select("geoid", "neighbour").distinct()


def tract_gap_estimates(tracts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Every missing indicator of a tract, estimated as the mean of the tracts around it.

    Gaps fill from their rims inwards, one ring of tracts per ``round``. A value that
    is filled in one round can only touch values of that round, the one before and
    the next, so each round reads just the values that the last one filled.
    """
    long = (tracts.select("geoid", *TRACT_KEYS).join(indicators, TRACT_KEYS, "left")
            .select("geoid", *[F.col(c).cast("double").alias(c) for c in INDICATOR_COLUMNS])
            .unpivot("geoid", INDICATOR_COLUMNS, "indicator", "value"))
    values = freeze(long.withColumn("value", F.when(F.col("value") != CENSUS_SENTINEL, F.col("value"))))
    missing = values.where("value is null").select("geoid", "indicator")
    around = freeze(missing.join(adjoining_tracts(tracts), "geoid"))

    rounds = []
    latest = values.where("value is not null")
    while True:
        sources = latest.select(F.col("geoid").alias("neighbour"), "indicator", "value")
        open_gaps = around
        for filled in rounds[-2:]:
            open_gaps = open_gaps.join(filled.select("geoid", "indicator"), ["geoid", "indicator"], "left_anti")
        # Rounding may carry a mean of equal values past them; the bounds keep it among them.
        mean = F.greatest(F.min("value"), F.least(F.max("value"), F.avg("value")))
        latest = freeze(open_gaps.join(sources, ["neighbour", "indicator"]).groupBy("geoid", "indicator")
                        .agg(mean.alias("value")).withColumn("round", F.lit(len(rounds) + 1).cast("bigint")))
        if latest.isEmpty():
            break
        rounds.append(latest)
    filled = reduce(DataFrame.unionByName, [*rounds, latest])
    return missing.join(filled, ["geoid", "indicator"], "left").select(
        "geoid", "indicator", F.col("value").alias("estimate"), "round")
