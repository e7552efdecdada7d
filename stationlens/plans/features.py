"""Model features from the station table.

Order of steps (it matters): census sentinel to NULL; label against the
agency's exact median; within-agency percentile ranks of five money and
population measures; percentages to fractions; one indicator per agency;
finally NULLs filled with each feature's exact table-wide median. Ranks,
the label threshold and fill values use all rows before any split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.census import CENSUS_SENTINEL, STATION_INDICATORS
from stationlens.operators.aggregates import distinct_values
from stationlens.operators.lineage import freeze
from stationlens.operators.ranking import exact_column_medians, exact_medians, percentile_ranks

RANKED = ["population", "median_household_income", "per_capita_income",
          "median_home_value", "median_rent"]
FRACTIONS = ["percent_under_5", "pct_over_85", "pct_bachelors_or_higher",
             "pct_labor_force_unemployed", "pct_married", "pct_with_health_insurance",
             "pct_foreign_born", "pct_renter_occupied", "pct_with_computer",
             "pct_with_internet", "pct_no_vehicle_available", "pct_commute_by_transit",
             "pct_work_from_home", "pct_multi_unit_housing"]
# One indicator column per agency label, in sorted label order.
AGENCY_LABELS = [
    ("agency_chicago_cta", "Chicago CTA"),
    ("agency_mbta", "MBTA"),
    ("agency_nyc_subway", "NYC Subway"),
    ("agency_seattle_link", "Seattle Link"),
    ("agency_uta", "UTA"),
    ("agency_wmata", "WMATA"),
]
DUMMIES = [name for name, _ in AGENCY_LABELS]
FEATURES = RANKED + FRACTIONS + DUMMIES
ROW_ID = "row_id"

_NUMERIC = ["avg_boardings_per_day", "latitude", "longitude"] + STATION_INDICATORS


def with_row_ids(stations: DataFrame) -> DataFrame:
    """Give each station row a stable id and cut the lineage.

    Station rows are not unique (a station may appear on several rows), so
    joins back to a row need an explicit id; freezing keeps ids stable if a
    lost executor forces recomputation.
    """
    return freeze(stations.withColumn(ROW_ID, F.monotonically_increasing_id()))


def null_sentinels(df: DataFrame, columns: list[str] = _NUMERIC,
                   sentinel: int = CENSUS_SENTINEL) -> DataFrame:
    """Every listed numeric value equal to the census sentinel becomes NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(F.col(c) != sentinel, F.col(c)) for c in present})


def median_label(df: DataFrame, group: str = "agency", value: str = "avg_boardings_per_day"
                 ) -> DataFrame:
    """Add ``agency_median`` and ``above_median`` (strictly above; NULL -> false)."""
    medians = exact_medians(df, [group], value, alias="agency_median").drop(
        "agency_median_n")
    out = df.join(medians, on=group, how="left")
    return out.withColumn("above_median", F.coalesce(
        F.col(value) > F.col("agency_median"), F.lit(False)))


def ranked(df: DataFrame, group: str = "agency", columns: list[str] = RANKED) -> DataFrame:
    """Replace ``columns`` by their within-group average-tie percentile ranks."""
    ranks = percentile_ranks(df, ROW_ID, [group], columns)
    return df.drop(*columns).join(ranks, on=ROW_ID, how="left")


def one_hot(df: DataFrame, column: str = "agency",
            labels: list[tuple[str, str]] = AGENCY_LABELS) -> DataFrame:
    """One 0.0/1.0 column per label, none dropped; NULL gives all zeros."""
    return df.withColumns({name: F.when(F.col(column) == value, 1.0).otherwise(0.0)
                           for name, value in labels})


def dummy_labels(df: DataFrame, column: str = "agency", prefix: str = "agency_"
                 ) -> list[tuple[str, str]]:
    """(column name, value) pairs for every distinct value, in sorted order.

    The distinct values (a handful of labels) are the only thing brought to
    the driver; names are the prefix plus the value lower-cased with runs of
    non-alphanumerics as '_'.
    """
    import re
    values = [r[0] for r in distinct_values(df, column).collect()]
    return [(prefix + re.sub(r"[^0-9a-z]+", "_", v.lower()).strip("_"), v) for v in values]


def fractions(df: DataFrame, columns: list[str] = FRACTIONS) -> DataFrame:
    return df.withColumns({c: F.col(c) / 100.0 for c in columns})


def unfilled_features(stations: DataFrame) -> DataFrame:
    """Label and the 25 features before the median fill (row ids attached)."""
    rows = null_sentinels(with_row_ids(stations))
    labelled = median_label(rows)
    out = one_hot(fractions(ranked(labelled)))
    return out.select(ROW_ID, "station", "agency", "avg_boardings_per_day",
                      "agency_median", "above_median",
                      *[F.col(c).cast("double").alias(c) for c in FEATURES])


def fill_with_medians(df: DataFrame, columns: list[str] = FEATURES) -> DataFrame:
    """NULLs replaced by the column's exact table-wide median (one-row broadcast)."""
    medians = exact_column_medians(df, columns).select(
        *[F.col(c).alias(f"_m_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(medians))
    return out.select(*[c for c in df.columns if c not in columns],
                      *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) for c in columns])


def feature_table(stations: DataFrame) -> DataFrame:
    """One row per station row: station, agency, boardings, label, 25 features."""
    filled = fill_with_medians(freeze(unfilled_features(stations)))
    return filled.select("station", "agency", "avg_boardings_per_day", "above_median",
                         *FEATURES)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables stating what the feature jobs return.

def _clean(c: str) -> str:
    return f"CAST(CASE WHEN {c} = {CENSUS_SENTINEL} THEN NULL ELSE {c} END AS DOUBLE)"


def _pct_rank(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE (rank() OVER (PARTITION BY agency ORDER BY {c}) "
            f"+ (count(*) OVER (PARTITION BY agency, {c}) - 1) / 2.0) / "
            f"count({c}) OVER (PARTITION BY agency) END")


def _features_sql() -> str:
    from stationlens.plans.stations import STATION_CENSUS_TABLE_SQL
    cleaned = ", ".join(f"{_clean(c)} AS {c}" for c in STATION_INDICATORS)
    ranks = ", ".join(f"{_pct_rank(c)} AS {c}" for c in RANKED)
    fracs = ", ".join(f"{c} / 100.0 AS {c}" for c in FRACTIONS)
    dummies = ", ".join(f"CASE WHEN agency = '{v}' THEN 1.0 ELSE 0.0 END AS {n}"
                        for n, v in AGENCY_LABELS)
    return f"""
WITH t AS ({STATION_CENSUS_TABLE_SQL}),
c AS (SELECT station, agency, CASE WHEN avg_boardings_per_day = {CENSUS_SENTINEL} THEN NULL
             ELSE avg_boardings_per_day END AS avg_boardings_per_day, {cleaned} FROM t),
m AS (SELECT agency, median(avg_boardings_per_day) AS agency_median FROM c
      WHERE agency IS NOT NULL GROUP BY agency),
j AS (SELECT c.*, m.agency_median FROM c LEFT JOIN m ON c.agency = m.agency),
u AS (SELECT station, agency, avg_boardings_per_day, agency_median,
             coalesce(avg_boardings_per_day > agency_median, false) AS above_median,
             {ranks}, {fracs}, {dummies}
      FROM j)"""


_UNFILLED = _features_sql()

AGENCY_MEDIAN_LABEL_SQL = _UNFILLED + """
SELECT station, agency, avg_boardings_per_day, agency_median, above_median FROM u"""

AGENCY_PERCENTILE_RANKS_SQL = _UNFILLED + f"""
SELECT station, agency, {", ".join(RANKED)} FROM u"""

AGENCY_ONE_HOT_SQL = _UNFILLED + f"""
SELECT station, agency, {", ".join(DUMMIES)} FROM u"""

FEATURE_COLUMN_MEDIANS_SQL = _UNFILLED + "\nSELECT " + ", ".join(
    f"CAST(median({c}) AS DOUBLE) AS {c}" for c in FEATURES) + " FROM u"

STATION_FEATURE_TABLE_SQL = (
    _UNFILLED + ", med AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in FEATURES)
    + " FROM u)\nSELECT u.station, u.agency, u.avg_boardings_per_day, u.above_median, "
    + ", ".join(f"coalesce(u.{c}, med.{c}) AS {c}" for c in FEATURES) + " FROM u, med")
