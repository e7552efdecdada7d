"""Ranks, running totals and exact medians without one-task-per-group windows.

A window partitioned only by a group key sends the whole group to one task;
with a handful of agencies (or one key holding a third of the rows) that is
one task doing most of the work. Instead, distinct (group, order key) rows are
range-partitioned on (group, order key), so even one huge group spreads over
many tasks in order. Each task computes running totals for its slice, a small
table of per-slice totals gives every slice its offset, and the two add up to
exact group-wide running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlens.operators.lineage import freeze

_PART = "_slice"

def _slices(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def prefix_totals(keyed: DataFrame, groups: list[str], order: list[str], weight: str,
                  below: str = "below", total: str = "total",
                  slices: int | None = None) -> DataFrame:
    """Add group-wise running totals of ``weight`` in ``order`` order.

    ``keyed`` must hold each (groups, order) combination at most once.
    ``below`` = sum of ``weight`` over rows of the same group that come strictly
    earlier; ``total`` = the group's sum. Other columns pass through.
    """
    n = slices or _slices(keyed)
    ranged = keyed.repartitionByRange(n, *[F.col(c) for c in groups + order])
    # Freeze the slice assignment: range bounds come from sampling, and a
    # recomputation must not move rows between slices.
    ranged = freeze(ranged.withColumn(_PART, F.spark_partition_id()))
    earlier = (Window.partitionBy(_PART, *groups).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(earlier), F.lit(0)))
    per_slice = ranged.groupBy(_PART, *groups).agg(F.sum(weight).alias("_slice_total"))
    before = (Window.partitionBy(*groups).orderBy(_PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_slice.select(
        _PART, *groups,
        F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_total").over(Window.partitionBy(*groups)).alias(total))
    offsets = offsets.select(*[F.col(c).alias(f"_o{c}") for c in offsets.columns])
    cond = local[_PART] == offsets[f"_o{_PART}"]
    for g in groups:  # NULL-safe: a NULL group is still a group here
        cond = cond & local[g].eqNullSafe(offsets[f"_o{g}"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(*keyed.columns,
                         (F.col("_o_offset") + F.col("_local")).alias(below),
                         F.col(f"_o{total}").alias(total))


def value_counts(df: DataFrame, groups: list[str], value: str, count: str = "ties"
                 ) -> DataFrame:
    """Distinct non-null (groups, value) with their multiplicity; NULL groups dropped."""
    cond = F.col(value).isNotNull()
    for g in groups:
        cond = cond & F.col(g).isNotNull()
    return df.where(cond).groupBy(*groups, value).agg(F.count(F.lit(1)).alias(count))


def value_ranks(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per distinct (groups, value): below, ties and n (non-null count of the group)."""
    counts = value_counts(df, groups, value)
    return prefix_totals(counts, groups, [value], "ties", below="below", total="n")


def _rank_holds(k: Column) -> Column:
    return (F.col("below") < k) & (k <= F.col("below") + F.col("ties"))


def exact_medians(df: DataFrame, groups: list[str], value: str, alias: str = "median"
                  ) -> DataFrame:
    """Exact median of ``value`` per group (two middle values averaged).

    One row per group with at least one non-null value. Only the two ranks
    around the middle are read from the running totals, so no group is ever
    held in memory.
    """
    ranks = value_ranks(df, groups, value)
    k_low = F.floor((F.col("n") + 1) / 2)
    k_high = F.floor(F.col("n") / 2) + 1
    picked = ranks.where(_rank_holds(k_low) | _rank_holds(k_high)).groupBy(*groups).agg(
        F.max(F.when(_rank_holds(k_low), F.col(value))).alias("_low"),
        F.max(F.when(_rank_holds(k_high), F.col(value))).alias("_high"),
        F.first("n").alias("n"))
    return picked.select(*groups, ((F.col("_low") + F.col("_high")) / 2.0).alias(alias),
                         F.col("n").alias(f"{alias}_n"))


def long_format(df: DataFrame, keep: list[str], columns: list[str],
                name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (cast to double) into (name, value) rows."""
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        keep, columns, name, value)


def exact_column_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row holding the exact median of each column (NULL for an all-null column)."""
    long = long_format(df, [], columns)
    medians = exact_medians(long, ["column"], "value")
    wide = medians.groupBy().pivot("column", columns).agg(F.first("median"))
    return wide.select(*[F.col(c).cast("double").alias(c) for c in columns])


def percentile_ranks(df: DataFrame, row_id: str, groups: list[str], columns: list[str]
                     ) -> DataFrame:
    """Average-tie percentile rank of each column within its group.

    Rank = (values below + (ties + 1) / 2) / non-null count, in (0, 1]; NULL
    values stay NULL. Returns ``row_id`` plus one rank column per input column
    for rows with at least one non-NULL value; callers left-join it back.
    """
    long = long_format(df, [row_id, *groups], columns)
    ranks = value_ranks(long, [*groups, "column"], "value")
    scored = ranks.select(
        *groups, "column", "value",
        ((F.col("below") + (F.col("ties") + 1) / 2.0) / F.col("n")).alias("_pct"))
    # NULL values have no rank; leaving them out of the join keeps a mostly
    # empty column from piling its rows into the single NULL-key partition.
    present = long.where(F.col("value").isNotNull())
    joined = present.join(scored, on=[*groups, "column", "value"], how="inner")
    wide = joined.groupBy(row_id).pivot("column", columns).agg(F.first("_pct"))
    return wide.select(row_id, *[F.col(c).cast("double").alias(c) for c in columns])
