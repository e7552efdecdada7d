"""Census variables and the tract indicators derived from them.

The study requests 48 American Community Survey (2022, five-year) estimates per
tract and turns them into 22 indicators: copied medians and counts, shares of a
total in percent, and two complements (insured, with internet).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlens.functions.parsing import lenient_double

# The 48 requested variables, in request order.
CENSUS_VARIABLES = [
    "B01003_001E", "B01001_001E", "B01001_003E", "B01001_027E", "B01001_025E",
    "B01001_049E", "B19013_001E", "B19301_001E", "B19083_001E", "B25077_001E",
    "B25064_001E", "B25003_001E", "B25003_003E", "B17001_001E", "B17001_002E",
    "B15003_001E", "B15003_022E", "B15003_023E", "B15003_024E", "B15003_025E",
    "B23025_002E", "B23025_005E", "B12001_001E", "B12001_004E", "B12001_013E",
    "B27010_001E", "B27010_017E", "B27010_033E", "B27010_050E", "B27010_066E",
    "B05002_001E", "B05002_013E", "B28001_001E", "B28001_002E", "B28002_001E",
    "B28002_013E", "B08201_001E", "B08201_002E", "B08301_001E", "B08301_010E",
    "B08301_021E", "B25024_001E", "B25024_004E", "B25024_005E", "B25024_006E",
    "B25024_007E", "B25024_008E", "B25024_009E",
]

TRACT_KEYS = ["state", "county", "tract"]

# Value the census API uses for "not available" in medians and the Gini index.
CENSUS_SENTINEL = -666666666

# Copied estimates: output name -> variable (all bigint except the Gini index).
COPIED = [
    ("population", "B01003_001E"),
    ("median_income", "B19013_001E"),
    ("median_household_income", "B19013_001E"),
    ("per_capita_income", "B19301_001E"),
    ("median_home_value", "B25077_001E"),
    ("median_rent", "B25064_001E"),
]
GINI = ("gini_index", "B19083_001E")

# Shares in percent: output name -> (numerator variables, denominator variable).
SHARES = [
    ("percent_under_5", ["B01001_003E", "B01001_027E"], "B01003_001E"),
    ("pct_over_85", ["B01001_025E", "B01001_049E"], "B01003_001E"),
    ("pct_renter_occupied", ["B25003_003E"], "B25003_001E"),
    ("percent_below_poverty", ["B17001_002E"], "B17001_001E"),
    ("pct_bachelors_or_higher",
     ["B15003_022E", "B15003_023E", "B15003_024E", "B15003_025E"], "B15003_001E"),
    ("pct_labor_force_unemployed", ["B23025_005E"], "B23025_002E"),
    ("pct_married", ["B12001_004E", "B12001_013E"], "B12001_001E"),
    ("pct_foreign_born", ["B05002_013E"], "B05002_001E"),
    ("pct_with_computer", ["B28001_002E"], "B28001_001E"),
    ("pct_no_vehicle_available", ["B08201_002E"], "B08201_001E"),
    ("pct_commute_by_transit", ["B08301_010E"], "B08301_001E"),
    ("pct_work_from_home", ["B08301_021E"], "B08301_001E"),
    ("pct_multi_unit_housing",
     ["B25024_004E", "B25024_005E", "B25024_006E", "B25024_007E", "B25024_008E",
      "B25024_009E"], "B25024_001E"),
]

# Complements in percent: 100 * (1 - share).
COMPLEMENTS = [
    ("pct_with_health_insurance",
     ["B27010_017E", "B27010_033E", "B27010_050E", "B27010_066E"], "B27010_001E"),
    ("pct_with_internet", ["B28002_013E"], "B28002_001E"),
]

# Output order of the 22 indicator columns.
INDICATOR_COLUMNS = [
    "population", "median_income", "percent_under_5", "pct_over_85",
    "median_household_income", "per_capita_income", "gini_index",
    "median_home_value", "median_rent", "pct_bachelors_or_higher",
    "pct_labor_force_unemployed", "pct_married", "pct_with_health_insurance",
    "pct_foreign_born", "pct_renter_occupied", "pct_with_computer",
    "pct_with_internet", "pct_no_vehicle_available", "pct_commute_by_transit",
    "pct_work_from_home", "pct_multi_unit_housing", "percent_below_poverty",
]

# The 21 indicators carried on the station table (all but poverty).
STATION_INDICATORS = [c for c in INDICATOR_COLUMNS if c != "percent_below_poverty"]

BIGINT_INDICATORS = [name for name, _ in COPIED]


def census_number(variable: str) -> Column:
    """A census text value as a double; NULL or empty text is NULL."""
    return lenient_double(F.col(variable))


def positive_or_null(value: Column) -> Column:
    """Denominator guard: NULL unless the value is strictly positive."""
    return F.when(value > 0, value)


def share_pct(parts: list[str], total: str) -> Column:
    """100 * sum(parts) / total; NULL if any input is NULL or total <= 0."""
    numerator = sum((census_number(p) for p in parts[1:]), census_number(parts[0]))
    return F.lit(100.0) * numerator / positive_or_null(census_number(total))


def complement_pct(parts: list[str], total: str) -> Column:
    """100 * (1 - sum(parts) / total); NULL under the same rules as share_pct."""
    numerator = sum((census_number(p) for p in parts[1:]), census_number(parts[0]))
    return F.lit(100.0) * (F.lit(1.0) - numerator / positive_or_null(census_number(total)))


def indicator_columns() -> list[Column]:
    """The 22 indicator expressions over a row holding the 48 variables as text."""
    exprs: dict[str, Column] = {}
    for name, variable in COPIED:
        exprs[name] = census_number(variable).try_cast("bigint")
    exprs[GINI[0]] = census_number(GINI[1])
    for name, parts, total in SHARES:
        exprs[name] = share_pct(parts, total)
    for name, parts, total in COMPLEMENTS:
        exprs[name] = complement_pct(parts, total)
    return [exprs[name].alias(name) for name in INDICATOR_COLUMNS]


def sentinel_to_null(value: Column, sentinel: int = CENSUS_SENTINEL) -> Column:
    """NULL where the value equals the census 'not available' sentinel."""
    return F.when(value != F.lit(sentinel), value)
