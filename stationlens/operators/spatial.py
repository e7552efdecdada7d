"""Point-in-tract lookup as a grid-bucketed equi-join.

Each tract's bounding box is cut into square grid cells; each point falls in
exactly one cell. Joining on the cell id turns the spatial join into a hash
join whose candidates are only the tracts whose box touches the point's cell;
a cheap bounding-box filter runs before the exact ring test. Points exactly on
a cell edge are assigned to one cell, and boxes are widened by a tolerance so
such points still meet every candidate tract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.functions.geometry import EDGE_TOLERANCE, polygon_contains

DEFAULT_CELL_SIZE = 0.02


def tract_cells(tracts: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """One row per (tract, grid cell touched by its widened bounding box), without its rings."""
    pts = F.flatten("rings")
    boxed = tracts.select(
        "geoid",
        (F.array_min(F.transform(pts, lambda p: p["x"])) - EDGE_TOLERANCE).alias("min_x"),
        (F.array_max(F.transform(pts, lambda p: p["x"])) + EDGE_TOLERANCE).alias("max_x"),
        (F.array_min(F.transform(pts, lambda p: p["y"])) - EDGE_TOLERANCE).alias("min_y"),
        (F.array_max(F.transform(pts, lambda p: p["y"])) + EDGE_TOLERANCE).alias("max_y"),
    ).where(F.col("min_x").isNotNull() & F.col("min_y").isNotNull())
    size = F.lit(cell_size)
    return (boxed
            .withColumn("cx", F.explode(F.sequence(F.floor(F.col("min_x") / size),
                                                   F.floor(F.col("max_x") / size))))
            .withColumn("cy", F.explode(F.sequence(F.floor(F.col("min_y") / size),
                                                   F.floor(F.col("max_y") / size)))))


def locate_points(points: DataFrame, tracts: DataFrame, point_id: str, x: str, y: str,
                  cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """For each point id, the containing tract's geoid, state, county and tract.

    A tract contains a point inside or on its first ring and not strictly
    inside a later ring. When several contain it (shared borders) the smallest
    geoid wins. Points with a NULL coordinate or in no tract are absent from
    the result; callers left-join it back so their row count is preserved.
    """
    size = F.lit(cell_size)
    located = (points.select(point_id, F.col(x).alias("_px"), F.col(y).alias("_py"))
               .where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
               .withColumn("cx", F.floor(F.col("_px") / size))
               .withColumn("cy", F.floor(F.col("_py") / size)))
    cells = tract_cells(tracts, cell_size)
    candidates = located.join(cells, on=["cx", "cy"], how="inner").where(
        F.col("_px").between(F.col("min_x"), F.col("max_x"))
        & F.col("_py").between(F.col("min_y"), F.col("max_y")))
    # Rings join by tract only for points inside its box, never once per cell.
    hits = (candidates.select(point_id, "_px", "_py", "geoid")
            .join(tracts.select("geoid", "state", "county", "tract", "rings"), "geoid")
            .where(polygon_contains("rings", "_px", "_py")))
    best = hits.groupBy(point_id).agg(
        F.min(F.struct("geoid", "state", "county", "tract")).alias("_t"))
    return best.select(point_id, *[F.col("_t").getField(c).alias(c)
                                   for c in ["geoid", "state", "county", "tract"]])
