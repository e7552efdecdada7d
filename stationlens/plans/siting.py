"""Where a new station would likely be busy: tracts without one, scored as if they had one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import TRACT_KEYS
from stationlens.operators.lineage import freeze
from stationlens.operators.ranking import long_format, prefix_totals
from stationlens.plans.effects import fit_effects, scaled, scales
from stationlens.plans.features import FEATURES, FRACTIONS, RANKED, fractions, null_sentinels, one_hot


def standing(places: DataFrame, stations: DataFrame, columns: list[str] = RANKED) -> DataFrame:
    """Per geoid and column, the share of the agency's station rows with a lower value; equal ones count half.

    Null where the place has no value or its agency has none. ``places`` has geoid,
    agency and ``columns``, ``stations`` has agency and ``columns``.
    """
    def known(df: DataFrame, *keep: str) -> DataFrame:
        return long_format(df, [*keep, "agency"], columns).where("agency is not null and value is not null")

    asked = known(places, "geoid")
    # Places join the stations' order without adding to it.
    values = (known(stations).withColumn("rows", F.lit(1))
              .unionByName(asked.drop("geoid").withColumn("rows", F.lit(0)))
              .groupBy("agency", "column", "value").agg(F.sum("rows").alias("rows")))
    order = prefix_totals(values, ["agency", "column"], ["value"], "rows")
    share = F.when(F.col("total") > 0, (F.col("below") + F.col("rows") / 2) / F.col("total"))
    return (asked.join(order, ["agency", "column", "value"]).withColumn("share", share)
            .groupBy("geoid").pivot("column", columns).agg(F.first("share")))


def new_station_potential(placed: DataFrame, tracts: DataFrame, indicators: DataFrame, nearest: DataFrame,
                          features: DataFrame, medians: DataFrame) -> DataFrame:
    """Every tract without a station, with the chance that a station there would be busier than its agency's median.

    A new station is taken to belong to the agency of the nearest one. ``placed``
    is the station table with tract keys, ``nearest`` names each geoid's agency, ``features`` is
    the feature table on which the effects are fitted, and ``medians`` its one row of
    fill values. ``known_features`` counts the measures that needed no filling.
    The chance is null without an agency, or if all stations have one label.
    """
    measures = RANKED + FRACTIONS
    stations = null_sentinels(placed.select("agency", *RANKED), RANKED)
    empty = freeze(tracts.select("geoid", *TRACT_KEYS)
                   .join(placed.select(*TRACT_KEYS).distinct(), TRACT_KEYS, "left_anti")
                   .join(nearest.select("geoid", "agency"), "geoid", "left")
                   .join(null_sentinels(indicators.select(*TRACT_KEYS, *measures), measures), TRACT_KEYS, "left")
                   .select("geoid", "agency", *measures))
    rows = one_hot(fractions(empty.drop(*RANKED))).join(standing(empty, stations), "geoid", "left")
    rows = rows.withColumn("known_features", reduce(
        lambda a, b: a + b, [F.col(c).isNotNull().cast("bigint") for c in measures]))

    fitted = fit_effects(features)
    if fitted is None:
        return rows.select("geoid", "agency", "known_features", F.lit(None).cast("double").alias("probability"))
    intercept, effects = fitted
    fill = medians.first().asDict()
    filled = rows.fillna({c: fill[c] for c in measures if fill[c] is not None})
    ready = scaled(filled, FEATURES, scales(features, FEATURES))
    log_odds = reduce(lambda total, c: total + F.col(c) * effects[c], FEATURES, F.lit(intercept))
    return ready.select("geoid", "agency", "known_features",
                        F.when(F.col("agency").isNotNull(), 1 / (1 + F.exp(-log_odds))).alias("probability"))
