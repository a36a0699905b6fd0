"""Distances from points to region boundaries, in the plane of degrees.

Boundaries are cut into edges, and edges are listed in every square grid cell
that their bounding box touches. The nearest edge is searched from large
cells to small ones: a cell can be left out when even its closest corner or
side is farther away than some boundary point already known. So every point
looks at a few cells of each size and at the edges of the last ones, however
far it is from any region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.containment import RegionIndex, containment_join
from airshed.operators.regions import cell_range, prepare_regions
from airshed.session import scratch_path

# Cell sizes in degrees, each a whole multiple of the next. The largest cells are few enough to list for every point.
CELL_SIZES = (32.0, 4.0, 0.5)
# Distances are told apart to this many decimals.
DECIMALS = 9


def segment_distance_sql(x: str, y: str, edge: str = "e") -> str:
    """SQL text of the distance from a point to an edge with ``x1, y1, x2, y2``."""
    dx, dy = f"({edge}.x2 - {edge}.x1)", f"({edge}.y2 - {edge}.y1)"
    along = f"(({x} - {edge}.x1) * {dx} + ({y} - {edge}.y1) * {dy}) / nullif({dx} * {dx} + {dy} * {dy}, 0)"
    share = f"greatest(0, least(1, coalesce({along}, 0)))"
    return f"round(hypot({x} - {edge}.x1 - {share} * {dx}, {y} - {edge}.y1 - {share} * {dy}), {DECIMALS})"


def region_edges(regions: DataFrame) -> DataFrame:
    """``NUTS_ID, x1, y1, x2, y2``: every edge of every ring, holes included, of boundaries given as WKT."""
    spread = regions.repartition(regions.sparkSession.sparkContext.defaultParallelism)
    rings = prepare_regions(spread).select("NUTS_ID", F.explode(F.flatten("geometry")).alias("r"))
    pairs = F.expr(
        "transform(sequence(1, size(r) - 1), i -> named_struct("
        "'x1', r[i - 1][0], 'y1', r[i - 1][1], 'x2', r[i][0], 'y2', r[i][1]))"
    )
    return rings.where(F.size("r") >= 2).select("NUTS_ID", F.inline(pairs))


def _spread_over_cells(edges: DataFrame, size: float, margin: float = 0.0) -> DataFrame:
    """Every edge once for each cell that its bounding box, widened by ``margin``, touches."""
    columns = edges.columns
    low_x, high_x = F.least("x1", "x2") - margin, F.greatest("x1", "x2") + margin
    low_y, high_y = F.least("y1", "y2") - margin, F.greatest("y1", "y2") + margin
    wide = edges.select(*columns, F.explode(cell_range(low_x, high_x, size)).alias("cell_x"))
    return wide.select(*columns, "cell_x", F.explode(cell_range(low_y, high_y, size)).alias("cell_y"))


def _closest_first(candidates: DataFrame, size: float) -> DataFrame:
    """Drop cells that can't hold the nearest edge of their point, as another cell's known boundary point is closer."""
    beyond_x = F.greatest(F.lit(0.0), F.col("cell_x") * size - F.col("x"), F.col("x") - (F.col("cell_x") + 1) * size)
    beyond_y = F.greatest(F.lit(0.0), F.col("cell_y") * size - F.col("y"), F.col("y") - (F.col("cell_y") + 1) * size)
    known = F.min(F.hypot(F.col("x") - F.col("vertex.x1"), F.col("y") - F.col("vertex.y1"))).over(Window.partitionBy("x", "y"))
    return candidates.withColumn("_known", known).where(F.hypot(beyond_x, beyond_y) <= F.col("_known") + 10.0**-DECIMALS).drop("_known")


def nearest_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """``x, y, NUTS_ID, distance`` for every distinct point: the region with the closest boundary, holes included.

    Distances are rounded; of several regions at the same distance the first
    code is returned. Without any region there are no rows.
    """
    spark, finest = regions.sparkSession, CELL_SIZES[-1]
    path = scratch_path(spark, "border-cells")
    in_cells = _spread_over_cells(region_edges(regions), finest)
    edge = F.struct("NUTS_ID", "x1", "y1", "x2", "y2")
    in_cells.groupBy("cell_x", "cell_y").agg(
        F.collect_list(edge).alias("edges"), F.min(F.struct("x1", "y1")).alias("vertex")
    ).write.parquet(path)
    cells = spark.read.parquet(path)

    def cells_of(size: float) -> DataFrame:
        factor = size / finest
        parent = [F.floor(F.col(c) / factor).alias(c) for c in ("cell_x", "cell_y")]
        return cells.select(*parent, "vertex").groupBy("cell_x", "cell_y").agg(F.min("vertex").alias("vertex"))

    # One array for all points: its length depends on the extent of the boundaries alone.
    largest = cells_of(CELL_SIZES[0]).agg(F.collect_list(F.struct("cell_x", "cell_y", "vertex"))).first()[0]
    if not largest:
        return spark.createDataFrame([], "x double, y double, NUTS_ID string, distance double")
    start = F.array(*[
        F.struct(F.lit(c.cell_x).alias("cell_x"), F.lit(c.cell_y).alias("cell_y"),
                 F.struct(F.lit(c.vertex.x1).alias("x1"), F.lit(c.vertex.y1).alias("y1")).alias("vertex"))
        for c in largest
    ])
    found = points.select("x", "y").distinct().select("x", "y", F.inline(start))
    found = _closest_first(found, CELL_SIZES[0])
    for size, inner in zip(CELL_SIZES, CELL_SIZES[1:]):
        children = cells_of(inner).select(
            F.col("cell_x").alias("_x"), F.col("cell_y").alias("_y"), F.col("vertex").alias("_vertex"),
            *[F.floor(F.col(c) / (size / inner)).alias(c) for c in ("cell_x", "cell_y")],
        )
        below = found.select("x", "y", "cell_x", "cell_y").join(children, ["cell_x", "cell_y"])
        found = _closest_first(below.select("x", "y", F.col("_x").alias("cell_x"), F.col("_y").alias("cell_y"), F.col("_vertex").alias("vertex")), inner)
    near = F.expr(f"array_min(transform(edges, e -> named_struct('distance', {segment_distance_sql('x', 'y')}, 'NUTS_ID', e.NUTS_ID)))")
    measured = found.select("x", "y", "cell_x", "cell_y").join(cells, ["cell_x", "cell_y"]).select("x", "y", near.alias("near"))
    return measured.groupBy("x", "y").agg(F.min("near").alias("near")).select("x", "y", "near.NUTS_ID", "near.distance")


def near_own_border(points: DataFrame, regions: DataFrame, width: float, code: str = "NUTS_ID") -> DataFrame:
    """The points with ``near_border``: whether the boundary of the region named in ``code`` is at most ``width`` away."""
    if width < 0:
        raise ValueError("the border width can't be negative")
    size = max(CELL_SIZES[-1], float(width))
    edge = F.struct("x1", "y1", "x2", "y2")
    borders = _spread_over_cells(region_edges(regions), size, float(width)).groupBy(
        F.col("NUTS_ID").alias("_code"), F.col("cell_x").alias("_x"), F.col("cell_y").alias("_y")
    ).agg(F.collect_list(edge).alias("_edges"))
    own_cell = (
        (points[code] == F.col("_code")) & (F.floor(points["x"] / size) == F.col("_x")) & (F.floor(points["y"] / size) == F.col("_y"))
    )
    close = F.expr(f"exists(_edges, e -> {segment_distance_sql('x', 'y')} <= {float(width)!r})")
    return points.join(borders, own_cell, "left").select(*points.columns, F.coalesce(close, F.lit(False)).alias("near_border"))


def regions_at(points: DataFrame, index: RegionIndex) -> DataFrame:
    """``x, y, regions`` for every distinct point inside a region: the codes of all that hold it, in order."""
    held = containment_join(points.select("x", "y").distinct(), index)
    return held.groupBy("x", "y").agg(F.array_sort(F.collect_set("NUTS_ID")).alias("regions"))
