"""Column expressions over parsed boundaries (polygons -> rings -> [x, y]).

Containment uses the even-odd (crossing number) rule on a horizontal ray cast
towards +x: a point is inside a part when the ray crosses the part's edges an
odd number of times, counting its outer ring and its holes, whatever their
direction. It is inside a region when it is inside one of its parts. A point on
an edge or vertex of a part is not inside that part. The test needs only
multiplication and comparison, so it is exact for points that lie exactly on
a vertex or on an axis-parallel edge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_rings(geometry: str | Column) -> Column:
    """array<array<array<double>>>: every ring of every part."""
    return F.flatten(_col(geometry))


def all_vertices(geometry: str | Column) -> Column:
    """array<array<double>>: every vertex of every ring, closing vertices included."""
    return F.flatten(all_rings(geometry))


def bounds(geometry: str | Column) -> list[Column]:
    """[xmin, ymin, xmax, ymax] over every vertex."""
    verts = all_vertices(geometry)
    xs = F.transform(verts, lambda v: F.get(v, 0))
    ys = F.transform(verts, lambda v: F.get(v, 1))
    return [
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    ]


def strictly_inside(parts: str, x: str, y: str) -> Column:
    """True when the point ``(x, y)`` lies strictly inside one of the areas in ``parts``, each an array of edges.

    Arguments are column names. A part must hold every edge that the point's
    rightward ray could meet or that could pass through the point; edges that
    can do neither are harmless.
    """
    return F.expr(f"exists(`{parts}`, part -> {strictly_inside_sql('part', f'`{x}`', f'`{y}`')})")


def strictly_inside_sql(edges_sql: str, x_sql: str, y_sql: str) -> str:
    """SQL text of the strict even-odd test for columns given by SQL expressions.

    ``o`` is twice the signed area of (edge start, edge end, point): zero when
    the three are collinear. A point on a segment makes the running state -1
    for good; otherwise each edge whose y-range straddles the point (half-open)
    and which lies to its right adds one crossing. Written as one SQL
    expression, it is parsed in a single step when a query is planned.
    """
    o = f"((e.x2 - e.x1) * ({y_sql} - e.y1) - (e.y2 - e.y1) * ({x_sql} - e.x1))"
    on_edge = (
        f"({o} = 0 AND {x_sql} >= least(e.x1, e.x2) AND {x_sql} <= greatest(e.x1, e.x2) "
        f"AND {y_sql} >= least(e.y1, e.y2) AND {y_sql} <= greatest(e.y1, e.y2))"
    )
    crosses = f"((e.y1 > {y_sql}) <> (e.y2 > {y_sql}) AND (({o} > 0) = (e.y2 > e.y1)))"
    state = (
        f"aggregate({edges_sql}, 0, (acc, e) -> CASE WHEN acc < 0 THEN acc WHEN {on_edge} THEN -1 "
        f"ELSE acc + CAST({crosses} AS INT) END)"
    )
    return f"(({state}) % 2 = 1)"


def canonical_shape(geometry: str | Column) -> Column:
    """Shape identity independent of ring direction, start vertex and part order.

    Each ring becomes its sorted set of distinct vertices; a polygon keeps its
    outer ring first and sorts its holes; the parts are sorted.
    """
    def ring_key(r: Column) -> Column:
        return F.array_sort(F.array_distinct(r))

    return F.array_sort(
        F.transform(
            _col(geometry),
            lambda poly: F.concat(
                F.array(ring_key(F.get(poly, 0))),
                F.array_sort(F.transform(F.slice(poly, 2, F.size(poly)), ring_key)),
            ),
        )
    )
