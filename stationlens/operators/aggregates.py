"""Aggregation building blocks with the study's missing-value rules.

* A group-by drops rows whose key is NULL.
* The sum of a group whose values are all NULL is 0 (and that 0 then counts in
  any mean taken over the sums).
* "First" means first non-NULL in source order, chosen per column, so two
  columns may come from different rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_or_zero(c: Column | str) -> Column:
    """SUM that is 0, not NULL, when every value is NULL."""
    return F.coalesce(F.sum(_c(c)), F.lit(0.0))


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """Value of the earliest row (by ``order``) where the value is not NULL."""
    v = _c(value)
    return F.min_by(v, F.when(v.isNotNull(), _c(order)))


def non_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``keys`` (group-by semantics of the study)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def period_sums(df: DataFrame, keys: list[str], period: list[str], value: str,
                extra: list[Column] | None = None, alias: str = "period_sum") -> DataFrame:
    """Sum of ``value`` per (keys, period), NULL keys dropped, 0 for all-NULL groups.

    The mean of these sums per key is the study's "average per observed
    period": periods without rows are not zero-filled. Extra period-level
    aggregates (first coordinates, counts) ride along in the same pass.
    """
    return non_null_keys(df, keys + period).groupBy(*keys, *period).agg(
        sum_or_zero(value).alias(alias), *(extra or []))


def row_mean(columns: list[Column]) -> Column:
    """Mean across columns skipping NULLs; NULL when all are NULL."""
    values = F.array_compact(F.array(*columns))
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def tag(df: DataFrame, **constants: str) -> DataFrame:
    """Add constant provenance columns such as agency and dataset."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of a column (for example agency labels)."""
    return df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
