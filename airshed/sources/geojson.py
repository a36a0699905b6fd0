"""GeoJSON boundaries: feature strings or FeatureCollection files to region shapes.

The coordinates are kept as raw JSON text first and typed by geometry type,
so one schema reads both ``Polygon`` and ``MultiPolygon`` features. A feature
of another type, or one whose coordinates do not read as rings of ``[x, y]``
pairs, stops the job with an error naming the feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.wkt import GEOMETRY_TYPE

FEATURE_SCHEMA = (
    "type string, id string, properties struct<NUTS_ID:string,CNTR_CODE:string,NUTS_NAME:string,"
    "LEVL_CODE:int,FID:string>, geometry struct<type:string,coordinates:string>"
)
RING_LIST_TYPE = "array<array<array<double>>>"


def _typed_geometry(kind, coords):
    polygon = F.from_json(coords, RING_LIST_TYPE)
    multi = F.from_json(coords, GEOMETRY_TYPE)
    return F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", multi)


def _geometry_problem(kind, geometry):
    bad_vertex = lambda v: v.isNull() | (F.size(v) != 2) | F.exists(v, lambda n: n.isNull())
    broken_ring = lambda r: r.isNull() | F.exists(r, bad_vertex)
    rings = F.flatten(geometry)
    broken = F.exists(geometry, lambda p: p.isNull() | (F.size(p) == 0)) | F.exists(rings, broken_ring)
    unclosed = F.exists(rings, lambda r: ~F.get(r, F.lit(0)).eqNullSafe(F.get(r, F.size(r) - 1)))
    short = F.exists(rings, lambda r: F.size(r) < 4)
    return (
        F.when(~F.coalesce(kind.isin("Polygon", "MultiPolygon"), F.lit(False)), F.concat(F.lit("unsupported geometry type "), F.coalesce(kind, F.lit("<none>"))))
        .when(geometry.isNull() | (F.size(geometry) == 0) | broken, F.lit("broken coordinates"))
        .when(unclosed, F.lit("unclosed ring"))
        .when(short, F.lit("ring of fewer than four vertices"))
    )


def features_to_regions(features: DataFrame, feature_col: str = "feature", label_col: str | None = "feature_id") -> DataFrame:
    """``NUTS_ID, CNTR_CODE, NUTS_NAME, geometry`` from a column of GeoJSON Feature strings."""
    parsed = features.select(
        (F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")).alias("_label"),
        F.from_json(F.col(feature_col), FEATURE_SCHEMA).alias("f"),
    )
    kind = F.col("f.geometry.type")
    shaped = parsed.select(
        "_label",
        F.col("f.properties.NUTS_ID").alias("NUTS_ID"),
        F.col("f.properties.CNTR_CODE").alias("CNTR_CODE"),
        F.col("f.properties.NUTS_NAME").alias("NUTS_NAME"),
        kind.alias("_kind"),
        _typed_geometry(kind, F.col("f.geometry.coordinates")).alias("_geometry"),
    )
    problem = _geometry_problem(F.col("_kind"), F.col("_geometry"))
    failure = F.raise_error(
        F.concat(
            F.lit("unusable GeoJSON feature "),
            F.coalesce(F.col("_label"), F.lit("?")),
            F.lit(" (region "),
            F.coalesce(F.col("NUTS_ID"), F.lit("<none>")),
            F.lit("): "),
            problem,
        )
    ).cast(GEOMETRY_TYPE)
    return shaped.select(
        "NUTS_ID", "CNTR_CODE", "NUTS_NAME", F.when(problem.isNull(), F.col("_geometry")).otherwise(failure).alias("geometry")
    )


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Feature strings from GeoJSON FeatureCollection files (one collection per file).

    A collection file is read whole by one task, so large boundary sets are
    best split over several files.
    """
    collections = spark.read.option("multiLine", True).schema("features array<string>").json(path)
    return collections.select(F.posexplode("features").alias("feature_id", "feature"))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """``feature_id, feature`` from a Parquet table of feature strings or from FeatureCollection files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_feature_collection(spark, path)


def read_regions_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Regions from GeoJSON: a Parquet table of feature strings or FeatureCollection files."""
    return features_to_regions(read_feature_table(spark, path))


def with_properties(features: DataFrame, columns: list[str], feature_col: str = "feature") -> DataFrame:
    """Write the columns into the properties of each feature, replacing those of the same names.

    The feature is taken apart only as far as its properties; its other
    members, the geometry among them, keep their values whatever they hold.
    """
    members = F.parse_json(feature_col).cast("map<string,variant>")
    kept = F.map_filter(F.col("_members")["properties"].cast("map<string,variant>"), lambda name, _: ~name.isin(*columns))
    added = F.create_map(*[part for c in columns for part in (F.lit(c), F.col(c).cast("variant"))])
    properties = F.create_map(F.lit("properties"), F.to_variant_object(F.map_concat(kept, added)))
    others = F.map_filter("_members", lambda name, _: name != "properties")
    return features.withColumn("_members", members).withColumn(
        feature_col, F.to_json(F.to_variant_object(F.map_concat(others, properties)))
    ).drop("_members")


def write_feature_collections(features: DataFrame, path: str, by: str) -> None:
    """Write one GeoJSON FeatureCollection file for each value of ``by`` into a new folder, in folders named after it.

    A collection is one text, so its features have to fit in a task's memory.
    """
    listed = F.transform(F.array_sort(F.collect_list(F.struct("feature_id", "feature"))), lambda f: f["feature"])
    collection = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join(listed, ","), F.lit("]}"))
    features.groupBy(by).agg(collection.alias("value")).write.mode("errorifexists").partitionBy(by).text(path)
