"""Jobs on the places of sampling points, run over the tables of a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import places as jobs
from airshed.plans.reference_sql import _EDGES, _X, _Y, SAMPLING_POINT_REGIONS_SQL, UNMATCHED_MEASUREMENTS_SQL
from airshed.session import scratch_path
from airshed.sources.tables import MEASUREMENTS, REGIONS, STATION_REGISTER, table_path


def nearest_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest region of every place whose readings fall in none, such as coastal stations."""
    return jobs.run_nearest_region(
        spark, table_path(data_dir, REGIONS), table_path(data_dir, MEASUREMENTS), scratch_path(spark, "nearest-region")
    )


def official_region_agreement_job(spark: SparkSession, data_dir: str, border_width: float = 0.1) -> DataFrame:
    """How often sampling points lie in the region they are registered in, near its border and away from it."""
    return jobs.run_official_agreement(
        spark, table_path(data_dir, REGIONS), table_path(data_dir, MEASUREMENTS), table_path(data_dir, STATION_REGISTER),
        scratch_path(spark, "official-agreement"), border_width,
    )


def misplaced_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling points reported at more than one place, and the regions that their readings leave or enter."""
    return jobs.run_misplaced(
        spark, table_path(data_dir, REGIONS), table_path(data_dir, MEASUREMENTS), scratch_path(spark, "misplaced")
    )


def _distance(x: str, y: str) -> str:
    """Distance of a point to edge ``e``: to its line if the point lies beside it, else to its closer end."""
    length = "((e.x2 - e.x1) ** 2 + (e.y2 - e.y1) ** 2)"
    along = f"((({x} - e.x1) * (e.x2 - e.x1) + ({y} - e.y1) * (e.y2 - e.y1)) / nullif({length}, 0))"
    across = f"(abs((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)) / sqrt({length}))"
    ends = f"least(sqrt(({x} - e.x1) ** 2 + ({y} - e.y1) ** 2), sqrt(({x} - e.x2) ** 2 + ({y} - e.y2) ** 2))"
    return f"round(CASE WHEN {along} BETWEEN 0 AND 1 THEN {across} ELSE {ends} END, 9)"


NEAREST_REGION_JOB_SQL = f"""WITH {_EDGES},
outside AS (SELECT x, y, count(*) AS readings FROM ({UNMATCHED_MEASUREMENTS_SQL}) GROUP BY ALL),
measured AS (SELECT o.x, o.y, o.readings, e.NUTS_ID, min({_distance('o.x', 'o.y')}) AS distance FROM outside o, edges e GROUP BY ALL)
SELECT * FROM measured QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY distance, NUTS_ID) = 1"""

_LOCATIONS = f"""locations AS (
  SELECT DISTINCT SamplingPointLocalId, {_X} AS x, {_Y} AS y FROM aq_statistics WHERE {_X} IS NOT NULL AND {_Y} IS NOT NULL
),
held AS ({SAMPLING_POINT_REGIONS_SQL})"""
OFFICIAL_REGION_AGREEMENT_JOB_SQL = f"""WITH {_EDGES},
{_LOCATIONS},
assigned AS (
  SELECT l.*, r.NUTS_ID AS official FROM locations l JOIN aq_station_register r USING (SamplingPointLocalId)
  WHERE r.NUTS_ID IN (SELECT NUTS_ID FROM nuts_regions)
),
judged AS (
  SELECT a.*, (SELECT min({_distance('a.x', 'a.y')}) <= 0.1 FROM edges e WHERE e.NUTS_ID = a.official) AS near_border,
         (SELECT list(h.NUTS_ID) FROM held h
          WHERE h.SamplingPointLocalId = a.SamplingPointLocalId AND h.x = a.x AND h.y = a.y) AS regions
  FROM assigned a
)
SELECT official AS NUTS_ID, near_border, count(*) AS locations,
       count(*) FILTER (list_contains(regions, official)) AS agree,
       count(*) FILTER (regions IS NOT NULL AND NOT list_contains(regions, official)) AS elsewhere,
       count(*) FILTER (regions IS NULL) AS nowhere
FROM judged GROUP BY ALL"""

MISPLACED_READINGS_JOB_SQL = f"""WITH {_LOCATIONS},
places AS (
  SELECT SamplingPointLocalId, {_X} AS x, {_Y} AS y, count(*) AS rows FROM aq_statistics
  WHERE {_X} IS NOT NULL AND {_Y} IS NOT NULL GROUP BY ALL
),
homes AS (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY SamplingPointLocalId ORDER BY rows DESC, x, y) = 1),
inside AS (SELECT SamplingPointLocalId, x, y, list_sort(list(NUTS_ID)) AS regions FROM held GROUP BY ALL)
SELECT p.SamplingPointLocalId, p.x, p.y, p.rows, h.x AS home_x, h.y AS home_y, p.x = h.y AND p.y = h.x AS swapped,
       coalesce(a.regions, []) AS regions, coalesce(b.regions, []) AS home_regions
FROM places p JOIN homes h USING (SamplingPointLocalId)
LEFT JOIN inside a ON a.SamplingPointLocalId = p.SamplingPointLocalId AND a.x = p.x AND a.y = p.y
LEFT JOIN inside b ON b.SamplingPointLocalId = h.SamplingPointLocalId AND b.x = h.x AND b.y = h.y
WHERE p.x <> h.x OR p.y <> h.y"""
