"""Planar geometry on rings stored as array<struct<x: double, y: double>>.

Polygons are lists of rings: the first ring is the outer boundary, later rings
are holes. All tests are expressions over Spark arrays (higher-order functions),
so they run inside the JVM; callers filter candidates by bounding box first
because higher-order functions are interpreted rather than code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance (in coordinate units) within which a point counts as lying on an
# edge. Shared borders are built from identical vertices, so this only absorbs
# rounding in the point's own coordinates.
EDGE_TOLERANCE = 1e-9


def _edges(ring: str) -> str:
    """SQL for the ring's edges as structs (x1, y1, x2, y2), closing it if needed.

    Pairs each point with the next one (the last with the first) without
    indexing, so empty or one-point rings give no error under ANSI mode.
    """
    return (
        f"zip_with({ring}, concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1)), "
        f"(a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y))"
    )


def ring_on_boundary_sql(ring: str, px: str, py: str, tol: float = EDGE_TOLERANCE) -> str:
    """SQL: true when (px, py) lies on an edge of the ring."""
    return (
        f"exists({_edges(ring)}, e -> "
        f"abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1))"
        f" <= {tol} * greatest(sqrt((e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1)), 1e-300)"
        f" and {px} between least(e.x1, e.x2) - {tol} and greatest(e.x1, e.x2) + {tol}"
        f" and {py} between least(e.y1, e.y2) - {tol} and greatest(e.y1, e.y2) + {tol})"
    )


def ring_crossings_sql(ring: str, px: str, py: str) -> str:
    """SQL: number of ring edges a ray from (px, py) towards +x crosses.

    Half-open in y (an edge counts when exactly one end lies above the point),
    so a vertex is never counted twice; an odd count means strictly inside for
    points not on the boundary.
    """
    return (
        f"aggregate({_edges(ring)}, 0, (acc, e) -> acc + "
        f"if(((e.y1 > {py}) <> (e.y2 > {py})) and "
        f"({px} < (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1) + e.x1), 1, 0))"
    )


def polygon_contains_sql(rings: str, px: str, py: str) -> str:
    """SQL: point inside or on the first ring and not strictly inside a later ring."""
    outer = f"element_at({rings}, 1)"
    in_outer = (f"({ring_on_boundary_sql(outer, px, py)} or "
                f"{ring_crossings_sql(outer, px, py)} % 2 = 1)")
    in_hole = (f"exists(slice({rings}, 2, greatest(size({rings}) - 1, 0)), h -> "
               f"{ring_crossings_sql('h', px, py)} % 2 = 1 and not "
               f"{ring_on_boundary_sql('h', px, py)})")
    return f"(size({rings}) > 0 and {in_outer} and not {in_hole})"


def polygon_contains(rings: str, px: str, py: str) -> Column:
    return F.expr(polygon_contains_sql(rings, px, py))


def ring_area_sql(ring: str) -> str:
    """SQL: absolute shoelace area of one ring (NULL below three points)."""
    return (
        f"if(size({ring}) < 3, cast(null as double), abs(aggregate({_edges(ring)}, "
        f"cast(0.0 as double), (acc, e) -> acc + e.x1 * e.y2 - e.x2 * e.y1)) / 2.0)"
    )


def polygon_area(rings: str) -> Column:
    """Outer ring area minus the areas of the holes; NULL if the outer ring is degenerate."""
    holes = (f"aggregate(slice({rings}, 2, greatest(size({rings}) - 1, 0)), cast(0.0 as double), "
             f"(acc, h) -> acc + coalesce({ring_area_sql('h')}, 0.0))")
    outer = f"if(size({rings}) > 0, element_at({rings}, 1), cast(null as array<struct<x: double, y: double>>))"
    return F.expr(f"{ring_area_sql(outer)} - {holes}")


def ring_closed(rings: str) -> Column:
    """Every ring has at least four points and ends where it starts."""
    return F.expr(
        f"forall({rings}, r -> size(r) >= 4 and element_at(r, 1).x = element_at(r, -1).x "
        f"and element_at(r, 1).y = element_at(r, -1).y)")


def ring_centre(rings: str) -> Column:
    """Area centroid (x, y) of the first ring in the plane; NULL for a ring without area."""
    ring = f"if(size({rings}) > 0, element_at({rings}, 1), cast(array() as array<struct<x: double, y: double>>))"
    # Counting from the first point keeps the digits that differ between the ring's points.
    moved = f"transform({ring}, p -> named_struct('x', p.x - element_at({rings}, 1)[0].x, 'y', p.y - element_at({rings}, 1)[0].y))"
    zero = "named_struct('a', cast(0 as double), 'x', cast(0 as double), 'y', cast(0 as double), 'r', cast(0 as double))"
    cross = "(e.x1 * e.y2 - e.x2 * e.y1)"
    return F.expr(
        f"aggregate({_edges(moved)}, {zero}, (s, e) -> named_struct("
        f"'a', s.a + {cross}, 'x', s.x + (e.x1 + e.x2) * {cross}, 'y', s.y + (e.y1 + e.y2) * {cross}, "
        f"'r', s.r + e.x1 * e.x1 + e.y1 * e.y1), "
        f"s -> if(abs(s.a) > 1e-13 * s.r, named_struct('x', s.x / (3 * s.a) + element_at({rings}, 1)[0].x, "
        f"'y', s.y / (3 * s.a) + element_at({rings}, 1)[0].y), null))")
