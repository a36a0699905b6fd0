"""Region boundary preparation: parsing, checks, bounding boxes and grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import geometry as geo
from airshed.functions.wkt import GEOMETRY_TYPE, parse_checked


def _failure(id_col: str) -> Column:
    """Stop the job with an error naming the region whose boundary is unusable."""
    return F.raise_error(
        F.concat(
            F.lit("malformed boundary of region "),
            F.coalesce(F.col(id_col).cast("string"), F.lit("<null>")),
            F.lit(": "),
            F.col("wkt_problem"),
        )
    ).cast(GEOMETRY_TYPE)


def parse_regions(
    regions: DataFrame, id_col: str = "NUTS_ID", wkt_col: str = "WKT", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``NUTS_ID, geometry`` (plus ``keep`` columns); a malformed boundary fails naming its region."""
    checked = parse_checked(regions.select(F.col(id_col).alias("NUTS_ID"), *keep, F.col(wkt_col).alias("_wkt")), "_wkt")
    geometry = F.when(F.col("wkt_problem").isNull(), F.col("geometry")).otherwise(_failure("NUTS_ID"))
    return checked.select("NUTS_ID", *keep, geometry.alias("geometry"))


def with_bounds(parsed: DataFrame) -> DataFrame:
    """Add ``xmin, ymin, xmax, ymax`` over every vertex of the boundary."""
    return parsed.select("*", *geo.bounds("geometry"))


def prepare_regions(
    regions: DataFrame, id_col: str = "NUTS_ID", wkt_col: str = "WKT", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Region code, parsed shape and bounding box, ready for the containment join.

    Codes are kept as they are: a repeated code gives repeated rows.
    """
    return with_bounds(parse_regions(regions, id_col, wkt_col, keep))


def region_bounds(regions: DataFrame) -> DataFrame:
    """``NUTS_ID, xmin, ymin, xmax, ymax`` per region."""
    return prepare_regions(regions).select("NUTS_ID", "xmin", "ymin", "xmax", "ymax")


def regions_extent(regions: DataFrame) -> DataFrame:
    """One row: overall bounding box and number of regions (null box when empty)."""
    return region_bounds(regions).agg(
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
        F.count(F.lit(1)).alias("n"),
    )


def cell_range(lo, hi, size: float):
    """Sequence of integer cells from ``floor(lo / size)`` to ``floor(hi / size)``."""
    first = F.floor(lo / F.lit(float(size)))
    last = F.floor(hi / F.lit(float(size)))
    return F.sequence(first, F.greatest(first, last))


def region_cells(regions: DataFrame, cell_size: float = 4.0) -> DataFrame:
    """One row per region and square grid cell its bounding box touches."""
    b = region_bounds(regions)
    return (
        b.select("NUTS_ID", F.explode(cell_range(F.col("xmin"), F.col("xmax"), cell_size)).alias("cell_x"), "ymin", "ymax")
        .select("NUTS_ID", "cell_x", F.explode(cell_range(F.col("ymin"), F.col("ymax"), cell_size)).alias("cell_y"))
    )


def point_cells(points: DataFrame, cell_size: float = 4.0) -> DataFrame:
    """Reading counts per square grid cell."""
    size = F.lit(float(cell_size))
    return (
        points.select(F.floor(F.col("x") / size).alias("cell_x"), F.floor(F.col("y") / size).alias("cell_y"))
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def region_shape_summary(regions: DataFrame) -> DataFrame:
    """Parts, holes, vertices and WKT length per region."""
    g = F.col("geometry")
    return parse_regions(regions, keep=("WKT",)).select(
        "NUTS_ID",
        F.size(g).alias("parts"),
        F.aggregate(F.transform(g, lambda p: F.size(p) - 1), F.lit(0), lambda a, b: a + b).alias("holes"),
        F.size(geo.all_vertices(g)).alias("vertices"),
        F.length("WKT").alias("wkt_length"),
    )


def validate_region_boundaries(regions: DataFrame) -> DataFrame:
    """Boundary rows the jobs cannot use, with the first failing check.

    Checks in order: ``syntax``, ``type``, ``unclosed``, ``short`` and
    ``duplicate_id`` (every row of a code that appears more than once). The
    window counting rows per code runs over the boundary table, which is
    small and does not grow with the readings.
    """
    per_code = Window.partitionBy("NUTS_ID")
    checked = parse_checked(regions.select("NUTS_ID", "WKT")).select(
        "NUTS_ID",
        F.col("wkt_problem").alias("shape_problem"),
        F.count(F.lit(1)).over(per_code).alias("copies"),
    )
    problem = F.coalesce(F.col("shape_problem"), F.when(F.col("copies") > 1, F.lit("duplicate_id")))
    return checked.select("NUTS_ID", problem.alias("problem")).where(F.col("problem").isNotNull())


def shape_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Regions whose shapes differ between two parsed sources (``NUTS_ID, geometry`` each).

    Shapes are equal when they have the same parts with the same rings over the
    same vertex sets, whatever the ring direction, start vertex or part order.
    Status: ``only_wkt`` (only in ``first``), ``only_geojson`` (only in
    ``second``) or ``shape_differs``; equal regions give no row.
    """
    a = first.select("NUTS_ID", geo.canonical_shape("geometry").alias("_a"))
    b = second.select("NUTS_ID", geo.canonical_shape("geometry").alias("_b"))
    status = (
        F.when(F.col("_b").isNull(), F.lit("only_wkt"))
        .when(F.col("_a").isNull(), F.lit("only_geojson"))
        .when(F.col("_a") != F.col("_b"), F.lit("shape_differs"))
    )
    return a.join(b, "NUTS_ID", "full_outer").select("NUTS_ID", status.alias("status")).where(
        F.col("status").isNotNull()
    )
