"""Joins of points by distance on a sphere.

Points are placed by their unit vectors, in cubes of equal size. There a degree of
longitude is as wide as it really is, and neither the poles nor the date line are
special. Points near each other lie in the same or neighbouring cubes, so both joins
meet their candidates by equal cube keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
SPLIT = 8                # cubes per edge of the next larger cube
LEVELS = 5               # the smallest cubes have edges of about 400 m
BOUNDED_LEVELS = 2       # up to here all cubes on the sphere are a few ten thousand at most
_MARGIN = 1e-12          # of the unit vectors, against rounding: some micrometres on the earth


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two points given in degrees."""
    across = F.sin(F.radians(lat2 - lat1) / 2)
    along = F.sin(F.radians(lon2 - lon1) / 2)
    h = across * across + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _with_vectors(points: DataFrame, prefix: str, lat: str, lon: str) -> DataFrame:
    """Add the unit vector (x, y, z) of each point; rows without a usable coordinate go."""
    phi, theta = F.radians(F.col(lat)), F.radians(F.col(lon))
    vector = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return points.where(known).withColumns({f"{prefix}{axis}": v for axis, v in vector.items()})


def within_distance(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """All pairs of ``left`` (lat, lon, ...) and ``right`` (lat2, lon2, ...) at most ``metres`` apart, with ``distance_m``.

    Each left point looks into its cube and the 26 around it, so put the smaller table there.
    """
    edge = 2 * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2)) * (1 + 1e-9) + _MARGIN

    def cube(prefix: str, axis: str) -> Column:
        return F.floor(F.col(f"{prefix}{axis}") / edge)

    near = _with_vectors(left, "_a", "lat", "lon")
    for axis in "xyz":
        at = cube("_a", axis)
        near = near.withColumn(f"_c{axis}", F.explode(F.array(at - 1, at, at + 1)))
    other = _with_vectors(right, "_b", "lat2", "lon2").withColumns({f"_c{axis}": cube("_b", axis) for axis in "xyz"})
    pairs = near.join(other, [f"_c{axis}" for axis in "xyz"]).withColumn(
        "distance_m", great_circle_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
    return pairs.where(F.col("distance_m") <= metres).select(*left.columns, *right.columns, "distance_m")


def nearest(points: DataFrame, key: str, places: DataFrame, labels: list[str]) -> DataFrame:
    """For each of ``points`` (key, lat, lon) the nearest of ``places`` (labels, lat2, lon2), however far, and ``distance_m``.

    At equal distance the smallest labels win, in their order. Points or places
    without a coordinate are left out; ``key`` must be unique.

    The search goes from large cubes to small ones. A point keeps a cube only if
    something in it can be nearer than a place already known from any cube it looked
    at, so a few cubes remain at each size, near or far away.
    """
    sites = _with_vectors(places.groupBy("lat2", "lon2").agg(F.min(F.struct(*labels)).alias("_label")), "_b", "lat2", "lon2")
    sizes = [2.0 / SPLIT ** level for level in range(LEVELS + 1)]

    def cube(level: int) -> Column:
        # Vectors lie between -1 and 1; counting from -1 makes the largest cube hold them all.
        return F.struct(*[F.least(F.floor((F.col(f"_b{axis}") + 1) / sizes[level]), F.lit(SPLIT ** level - 1)).alias(axis)
                          for axis in "xyz"])

    def squared(parts: list[Column]) -> Column:
        return sum((p * p for p in parts[1:]), parts[0] * parts[0])

    found = _with_vectors(points.select(key, "lat", "lon"), "_a", "lat", "lon").withColumn(
        "_cube", F.struct(*[F.lit(0).cast("bigint").alias(axis) for axis in "xyz"]))
    for level in range(1, LEVELS + 1):
        inside = sites.groupBy(cube(level - 1).alias("_cube"), cube(level).alias("_part")).agg(
            F.min(F.struct("_bx", "_by", "_bz")).alias("_one"))
        inside = F.broadcast(inside) if level <= BOUNDED_LEVELS else inside
        to_cube = [F.greatest(F.col(f"_part.{axis}") * sizes[level] - 1 - F.col(f"_a{axis}"),
                              F.col(f"_a{axis}") + 1 - (F.col(f"_part.{axis}") + 1) * sizes[level], F.lit(0.0))
                   for axis in "xyz"]
        to_one = [F.col(f"_one._b{axis}") - F.col(f"_a{axis}") for axis in "xyz"]
        looked = found.join(inside, "_cube").withColumns(
            {"_least": F.sqrt(squared(to_cube)), "_known": F.sqrt(squared(to_one))})
        best = F.min("_known").over(Window.partitionBy(key))
        found = looked.withColumn("_best", best).where(F.col("_least") <= F.col("_best") + _MARGIN).select(
            *[c for c in found.columns if c != "_cube"], F.col("_part").alias("_cube"))
    pairs = found.join(sites.withColumn("_cube", cube(LEVELS)), "_cube").withColumn(
        "distance_m", great_circle_m(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")))
    best = pairs.groupBy(key).agg(F.min(F.struct("distance_m", "_label")).alias("_best"))
    return best.select(key, *[F.col(f"_best._label.{c}").alias(c) for c in labels], "_best.distance_m")
