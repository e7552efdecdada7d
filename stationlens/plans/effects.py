"""Linear models that explain ridership by neighbourhood, with every feature on one scale."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.lineage import freeze
from stationlens.operators.ranking import percentile_ranks
from stationlens.plans.features import FEATURES, FRACTIONS, RANKED, ROW_ID, with_row_ids

EFFECT_PENALTY = 0.005       # times the sum of squared coefficients
EXPECTATION_PENALTY = 0.01


def scales(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population standard deviation) of each column that varies; one row reaches the driver."""
    row = df.agg(*[f(c).alias(f"{c}{i}") for c in columns
                   for i, f in enumerate((F.avg, F.stddev_pop, F.min, F.max))]).first()
    found = {c: [row[f"{c}{i}"] for i in range(4)] for c in columns}
    # Rounding can give equal values a tiny deviation, so extremes decide.
    return {c: (mean, deviation) for c, (mean, deviation, low, high) in found.items() if low is not None and low < high}


def scaled(df: DataFrame, columns: list[str], by: dict[str, tuple[float, float]]) -> DataFrame:
    """``columns`` shifted and scaled to mean 0 and deviation 1; constant or all-null ones become 0."""
    return df.withColumns({c: (F.col(c) - by[c][0]) / by[c][1] if c in by else F.lit(0.0) for c in columns})


def fit_effects(features: DataFrame, columns: list[str] = FEATURES, penalty: float = EFFECT_PENALTY
                ) -> tuple[float, dict[str, float]] | None:
    """Intercept and coefficient per scaled feature of the penalised logistic model of ``above_median``.

    They minimise the mean cross-entropy plus ``penalty`` times the sum of squared
    coefficients. None if there is only one label.
    """
    if features.select("above_median").distinct().count() < 2:
        return None
    by = scales(features, columns)
    used = [c for c in columns if c in by]
    rows = scaled(features, used, by).select(*used, F.col("above_median").cast("double").alias("label"))
    inputs = VectorAssembler(inputCols=used, outputCol="features").transform(rows)
    # Spark halves the penalty; the tolerance makes the search end at the minimum, not near it.
    model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-13).fit(inputs)
    return model.intercept, dict.fromkeys(columns, 0.0) | dict(zip(used, model.coefficients.toArray().tolist()))


def demographic_effects(features: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """Per feature the change in log-odds and odds of being a busy station, per standard deviation."""
    fitted = fit_effects(features, columns)
    effects = fitted[1] if fitted else dict.fromkeys(columns)
    rows = [(c, b, None if b is None else math.exp(b)) for c, b in effects.items()]
    return features.sparkSession.createDataFrame(rows, "feature string, coefficient double, odds_ratio double")


def ridership_vs_expected(features: DataFrame, penalty: float = EXPECTATION_PENALTY) -> DataFrame:
    """Each station row's ridership rank within its agency, the rank its neighbourhood suggests, and the difference.

    The suggestion is a penalised linear model of all rows but those of the same
    agency and station. Such a model needs only sums of products: those of all rows, less
    the station's own. Each station's small system of equations is solved where its rows are.
    """
    columns = RANKED + FRACTIONS
    rows = with_row_ids(features)
    ranks = percentile_ranks(rows, ROW_ID, ["agency"], ["avg_boardings_per_day"]).withColumnRenamed(
        "avg_boardings_per_day", "actual")
    x = F.array(F.lit(1.0), *[F.coalesce(c, F.lit(0.0)) for c in columns])
    ready = freeze(scaled(rows, columns, scales(rows, columns)).join(ranks, ROW_ID, "left").select(
        "station", "agency", "avg_boardings_per_day", "actual", x.alias("x")))
    size = len(columns) + 1

    # Products of the constant, the features and the rank, each pair once.
    terms = F.concat("x", F.array("actual"))
    products = F.flatten(F.transform(terms, lambda a, i: F.transform(F.slice(terms, i + 1, size + 1), lambda b: a * b)))
    known = ready.where("actual is not null").select("station", "agency", products.alias("products"))
    n = (size + 1) * (size + 2) // 2
    sums = [F.sum(F.col("products")[i]) for i in range(n)]
    own = known.groupBy("agency", "station").agg(F.array(*sums).alias("own"))
    total = own.agg(F.array(*[F.sum(F.col("own")[i]) for i in range(n)]).alias("total")).first()["total"]
    upper = np.triu_indices(size + 1)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ridge = np.diag([0.0] + [penalty] * (size - 1))
        for batch in batches:
            fits = []
            for sums_of_own in batch["own"]:
                rest = np.zeros((size + 1, size + 1))
                rest[upper] = np.array(total) - (0.0 if sums_of_own is None else sums_of_own)
                rest = rest + np.triu(rest, 1).T
                fits.append(np.linalg.solve(rest[:size, :size] / rest[0, 0] + ridge, rest[:size, size] / rest[0, 0])
                            if round(rest[0, 0]) else None)
            yield pd.DataFrame({"agency": batch["agency"], "station": batch["station"], "fit": fits})

    stations = ready.select("agency", "station").distinct()

    def same(a: DataFrame, b: DataFrame) -> F.Column:
        return a["agency"].eqNullSafe(b["agency"]) & a["station"].eqNullSafe(b["station"])

    if total[0] is None:
        return ready.select("station", "agency", "avg_boardings_per_day", "actual", F.lit(None).cast("double").alias("expected"),
                            F.lit(None).cast("double").alias("delta"))
    fits = stations.join(own, same(stations, own), "left").select(stations["agency"], stations["station"], "own").mapInPandas(
        solve, "agency string, station string, fit array<double>")
    expected = F.aggregate(F.zip_with("fit", "x", lambda b, v: b * v), F.lit(0.0), lambda s, v: s + v)
    return ready.join(fits, same(ready, fits), "left").select(
        ready["station"], ready["agency"], "avg_boardings_per_day", "actual", expected.alias("expected"),
        (F.col("actual") - expected).alias("delta"))
