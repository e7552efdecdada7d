"""Cutting lineage with reliable checkpoints on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlens.session import checkpoint_root


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the frozen copy.

    Used where a plan contains values that must not change if a lost executor
    forces recomputation (partition ids, random draws). The checkpoint lives
    in the shared folder named by ``spark.checkpoint.dir``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
