"""Fetched map-server pages.

A layer is read page by page (result offset, up to 1,000 features each); a page
may be fetched twice, pages may be short and the last one is empty. The layer's
features are identified by their position, result_offset + index in the page,
so flattening keeps every position exactly once whatever the fetch history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.operators.dedup import one_per_key


def flatten_features(pages: DataFrame, attributes: list[tuple[str, str]],
                     point: bool = True) -> DataFrame:
    """One row per layer position with the named attributes and point coordinates.

    ``attributes`` lists (attribute name, output column) pairs; names may contain
    dots. Only these are read and shuffled, so callers name what they use.
    ``longitude`` and ``latitude`` are the geometry's x and y, NULL when the
    geometry is absent; ``point=False`` leaves them out.
    Re-fetched pages repeat the same positions and are counted once.
    """
    exploded = pages.select(
        F.col("result_offset"), F.posexplode("features").alias("_pos", "_feature"))
    attrs = F.col("_feature").getField("attributes")
    geometry = F.col("_feature").getField("geometry")
    flat = exploded.select(
        (F.col("result_offset") + F.col("_pos")).alias("feature_offset"),
        *[attrs.getField(name).alias(alias) for name, alias in attributes],
        *([geometry.getField("x").alias("longitude"),
           geometry.getField("y").alias("latitude")] if point else []),
    )
    # Re-fetched pages carry identical features at the same positions.
    return one_per_key(flat, ["feature_offset"])
