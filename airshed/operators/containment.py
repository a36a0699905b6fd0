"""Point-in-region join: every point matched to each region that strictly contains it.

Spark has no spatial predicate, so the join is an equi-join on grid cells
followed by an exact even-odd test (a partition-based spatial join):

* Each region edge is copied into every cell of the rows (height
  ``cell_height``) its y-range touches, from the region's leftmost cell to
  the cell of the edge's right end (width ``cell_width``). A cell thus holds
  every edge of the region that a point of the cell could lie on or that the
  point's rightward ray could cross.
* A cell that no edge crosses lies wholly inside or outside its region; it is
  decided once by its centre, so points there need no edge test, and outside
  cells are dropped from the index.
* Each point gets exactly one cell, so a (point, region) pair appears at most
  once and no de-duplication is needed.
* The edges of each part of a region stay together: a point is inside a region
  when it is inside one of its parts, so parts may overlap.
* The region side, the *region index*, depends only on the boundaries, never
  on the number of readings. It is written once as a table in the shared
  checkpoint folder, and its size is measured before it is broadcast;
  above the limit the join falls back to a shuffle join on the cell keys,
  where adaptive execution splits crowded cells.

The result does not depend on the cell sizes, only the work does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import geometry as geo
from airshed.operators.regions import cell_range, prepare_regions
from airshed.session import scratch_path

DEFAULT_CELL_WIDTH = 0.5
DEFAULT_CELL_HEIGHT = 0.1
# Upper bound on the estimated in-memory size of a region index sent to every executor.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_BYTES_PER_EDGE = 40
_BYTES_PER_CELL = 96
MAX_BROADCAST_CONF = "airshed.join.maxBroadcastBytes"


@dataclass(frozen=True)
class RegionIndex:
    """Region edges grouped by grid cell and part, with the decision whether to broadcast."""

    cells: DataFrame
    cell_width: float
    cell_height: float
    region_columns: tuple[str, ...]
    broadcast: bool
    estimated_bytes: int


def _index_cells(prepared: DataFrame, region_columns: tuple[str, ...], cell_width: float, cell_height: float) -> DataFrame:
    keyed = prepared.withColumn("_region_key", F.monotonically_increasing_id())
    parts = keyed.select("_region_key", *region_columns, F.posexplode("geometry").alias("_part", "_rings"))
    # A region's parts are indexed each on its own, from the part's leftmost cell on.
    rings = parts.withColumn("xmin", geo.bounds(F.array("_rings"))[0]).withColumn("_ring", F.explode("_rings"))
    # One row per edge: vertex i to vertex i + 1 of each closed ring.
    part = ["_region_key", *region_columns, "_part"]
    starts = rings.where(F.size("_ring") >= 2).select(
        *part, "xmin", "_ring",
        F.explode(F.sequence(F.lit(0), F.size("_ring") - 2)).alias("_i"),
    )
    ring = F.col("_ring")
    edge = F.struct(
        ring[F.col("_i")][0].alias("x1"),
        ring[F.col("_i")][1].alias("y1"),
        ring[F.col("_i") + 1][0].alias("x2"),
        ring[F.col("_i") + 1][1].alias("y2"),
    )
    e = starts.select(*part, "xmin", edge.alias("edge"))
    lo_y = F.least(F.col("edge.y1"), F.col("edge.y2"))
    hi_y = F.greatest(F.col("edge.y1"), F.col("edge.y2"))
    hi_x = F.greatest(F.col("edge.x1"), F.col("edge.x2"))
    spread = e.select(
        *part,
        F.explode(cell_range(lo_y, hi_y, cell_height)).alias("_cell_y"),
        cell_range(F.col("xmin"), hi_x, cell_width).alias("_cells_x"),
        "edge",
    ).select(*part, "_cell_y", F.explode("_cells_x").alias("_cell_x"), "edge")
    cells = spread.groupBy(*part, "_cell_x", "_cell_y").agg(F.collect_list("edge").alias("_edges"))
    return _classify_cells(cells, cell_width, cell_height).groupBy("_region_key", *region_columns, "_cell_x", "_cell_y").agg(
        F.collect_list("_edges").alias("_parts"), F.bool_or("_inside").alias("_inside")
    )


def _classify_cells(cells: DataFrame, cell_width: float, cell_height: float) -> DataFrame:
    """Drop the edge lists of cells that no edge crosses.

    Such a cell lies wholly inside or wholly outside its part of a region, so testing
    its centre once decides every point in it: inside cells keep an empty
    edge list and ``_inside`` set, outside cells are dropped. A cell counts as
    crossed when an edge's bounding box meets the cell widened by 1% on each
    side, which errs towards testing points rather than trusting the centre.
    """
    w, h = float(cell_width), float(cell_height)
    x0, x1 = f"((_cell_x - 0.01) * {w!r})", f"((_cell_x + 1.01) * {w!r})"
    y0, y1 = f"((_cell_y - 0.01) * {h!r})", f"((_cell_y + 1.01) * {h!r})"
    crossed = F.expr(
        f"exists(_edges, e -> greatest(e.x1, e.x2) >= {x0} AND least(e.x1, e.x2) <= {x1} "
        f"AND greatest(e.y1, e.y2) >= {y0} AND least(e.y1, e.y2) <= {y1})"
    )
    centre_inside = F.expr(
        geo.strictly_inside_sql("_edges", f"((_cell_x + 0.5) * {w!r})", f"((_cell_y + 0.5) * {h!r})")
    )
    empty = F.array().cast(cells.schema["_edges"].dataType.simpleString())
    judged = cells.select("*", crossed.alias("_crossed"), centre_inside.alias("_centre_inside"))
    return judged.where(F.col("_crossed") | F.col("_centre_inside")).select(
        *[c for c in cells.columns if c != "_edges"],
        F.when(F.col("_crossed"), F.col("_edges")).otherwise(empty).alias("_edges"),
        (~F.col("_crossed")).alias("_inside"),
    )


def build_region_index(
    regions: DataFrame,
    cell_width: float = DEFAULT_CELL_WIDTH,
    cell_height: float = DEFAULT_CELL_HEIGHT,
    region_columns: tuple[str, ...] = ("NUTS_ID",),
    max_broadcast_bytes: int | None = None,
    prepared: bool = False,
) -> RegionIndex:
    """Index raw boundaries (``NUTS_ID, WKT``) or prepared ones (``prepared=True``).

    Runs one small job over the boundaries to measure the index; the readings
    are not touched.
    """
    if cell_width <= 0 or cell_height <= 0:
        raise ValueError("cell sizes must be positive")
    extra = tuple(c for c in region_columns if c != "NUTS_ID")
    spark = regions.sparkSession
    # Boundaries are few but costly to parse: spread them over the cores first.
    spread = regions.repartition(spark.sparkContext.defaultParallelism)
    shapes = spread if prepared else prepare_regions(spread, keep=extra)
    # Written once as a table in the shared checkpoint folder: measured, then read by every join.
    path = scratch_path(spark, "region-index")
    _index_cells(shapes, tuple(region_columns), cell_width, cell_height).write.parquet(path)
    cells = spark.read.parquet(path)
    limit = max_broadcast_bytes
    if limit is None:
        limit = int(spark.conf.get(MAX_BROADCAST_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    size_row = cells.agg(
        F.count(F.lit(1)).alias("cells"), F.coalesce(F.sum(F.size(F.flatten("_parts"))), F.lit(0)).alias("edges")
    ).first()
    estimated = int(size_row["cells"]) * _BYTES_PER_CELL + int(size_row["edges"]) * _BYTES_PER_EDGE
    return RegionIndex(cells, float(cell_width), float(cell_height), tuple(region_columns), estimated <= limit, estimated)


def containment_join(
    points: DataFrame,
    regions: DataFrame | RegionIndex,
    x: str = "x",
    y: str = "y",
    how: str = "inner",
) -> DataFrame:
    """Pair each point row with every region strictly containing it.

    ``points`` may have any columns besides the coordinates; all are kept and
    the region columns (``NUTS_ID`` by default) are added. ``how="left_anti"``
    returns the points inside no region and ``how="left_semi"`` those inside
    at least one. Points with a null coordinate match nothing.
    """
    index = regions if isinstance(regions, RegionIndex) else build_region_index(regions)
    cells = F.broadcast(index.cells) if index.broadcast else index.cells
    keyed = points.withColumn("_px_cell", F.floor(F.col(x) / F.lit(index.cell_width))).withColumn(
        "_py_cell", F.floor(F.col(y) / F.lit(index.cell_height))
    )
    condition = (
        (F.col("_px_cell") == F.col("_cell_x"))
        & (F.col("_py_cell") == F.col("_cell_y"))
        & (F.col("_inside") | geo.strictly_inside("_parts", x, y))
    )
    joined = keyed.join(cells, condition, how)
    if how in ("left_anti", "left_semi"):
        return joined.select(*points.columns)
    return joined.select(*points.columns, *index.region_columns)
