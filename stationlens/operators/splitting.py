"""Exactly sized random train / validation / test splits per group.

Each row's position in its group is a seeded hash of the row's own content,
so the draw is uniform, repeatable for a seed and independent of partitioning.
Fractional numbers stay out of the hash: computed averages differ in their last
digits with the order of summing. Rows that are equal but for those are numbered in
the order of their values instead, and the number is hashed, so they are drawn one
by one, as are copies. All positions come from distributed running totals (no
per-group window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.ranking import prefix_totals

TRAIN_SHARE = 0.75
VALIDATION_SHARE = 0.125


def split_sizes(n: F.Column, train: float = TRAIN_SHARE, validation: float = VALIDATION_SHARE
                ) -> tuple[F.Column, F.Column]:
    """floor(train * n) and floor(validation * n)."""
    return F.floor(n * train), F.floor(n * validation)


def stratified_split(df: DataFrame, group: str, seed: int, split_col: str = "split",
                     train: float = TRAIN_SHARE, validation: float = VALIDATION_SHARE
                     ) -> DataFrame:
    """Every row of ``df`` plus ``split_col`` in {'train', 'validation', 'test'}.

    Within each group of n rows exactly floor(train*n) rows are 'train',
    floor(validation*n) 'validation' and the rest 'test'.
    """
    cols = df.columns
    fractional = [f.name for f in df.schema if f.dataType.typeName() in ("double", "float")]
    stable = [c for c in cols if c not in fractional]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = (prefix_totals(copies, stable, fractional, "_copies", below="_equal", total="_all") if fractional
                else copies.withColumn("_equal", F.lit(0)))
    keyed = numbered.select(*cols, "_equal", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select(
        *cols, (F.col("_equal") + F.col("_copy")).alias("_copy"), F.lit(1).alias("_one"))
    keyed = keyed.withColumn("_draw", F.xxhash64(F.lit(seed), "_copy", *stable))
    # Ordering by the draw and then by content makes every position unique even
    # if two rows' hashes collide.
    placed = prefix_totals(keyed, [group], ["_draw", "_copy", *cols], "_one", below="_before", total="_n")
    n_train, n_val = split_sizes(F.col("_n"), train, validation)
    split = (F.when(F.col("_before") < n_train, "train")
             .when(F.col("_before") < n_train + n_val, "validation").otherwise("test"))
    return placed.select(*cols, split.alias(split_col))
