"""Reference SQL (DuckDB dialect) for the exact named queries.

Each constant states what a query returns over the tables ``aq_statistics``,
``nuts_regions``, ``nuts_features`` and ``aq_report_lines``, registered as
views. The SQL shares no plan with the Spark code: it has no grid, no index
and no broadcast, and tests containment by joining every point to every
region edge that spans its latitude. Tests compare each Spark query with its
constant; approximate and streaming-only behaviour has no constant here.
"""

from __future__ import annotations

_DECIMAL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _num(col: str) -> str:
    """A finite number read from text, else NULL."""
    value = f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({col}, '{_DECIMAL}') AND isfinite({value}) THEN {value} END)"


def _year(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN CAST({col} AS INTEGER) END)"


_X = _num("SamplingPoint_Longitude")
_Y = _num("SamplingPoint_Latitude")
_V = _num("AQValue")
_COV = _num("DataCoverage")

_REASON = f"""CASE
  WHEN coalesce({_COV} >= 90, false) = false THEN 'coverage'
  WHEN coalesce(Validity = 'Valid' AND Verification = 'Verified', false) = false THEN 'quality'
  WHEN coalesce(Pollutant = 'Carbon monoxide (air)', false) = false THEN 'pollutant'
  WHEN coalesce({_V} > 0, false) = false THEN 'value'
  WHEN {_X} IS NULL OR {_Y} IS NULL THEN 'location'
  WHEN {_year('ReportingYear')} IS NULL THEN 'year'
END"""

_CLEAN_SELECT = f"""SELECT {_X} AS x, {_Y} AS y, CountryOrTerritory, {_year('ReportingYear')} AS ReportingYear,
       Pollutant, {_V} AS AQValue"""


def _clean_from(source: str, pollutant_rule: str = "Pollutant = 'Carbon monoxide (air)'", extra: str = "") -> str:
    return f"""{_CLEAN_SELECT}{extra}
FROM {source}
WHERE {_COV} >= 90 AND Validity = 'Valid' AND Verification = 'Verified' AND {pollutant_rule}
  AND {_V} > 0 AND {_X} IS NOT NULL AND {_Y} IS NOT NULL AND {_year('ReportingYear')} IS NOT NULL"""


# Region edges: every consecutive vertex pair of every ring, from the WKT text.
_EDGES = r"""
rings AS (
  SELECT NUTS_ID, unnest(string_split_regex(regexp_replace(WKT, '^\s*[A-Za-z]+\s*', ''), '\)\s*,\s*\(')) AS ring_txt
  FROM nuts_regions
),
ring_pts AS (
  SELECT NUTS_ID,
         list_transform(string_split_regex(trim(regexp_replace(ring_txt, '[()]', '', 'g')), '\s*,\s*'),
                        lambda v: string_split_regex(trim(v), '\s+')) AS pts
  FROM rings
),
edges AS (
  SELECT NUTS_ID,
         CAST(pts[i][1] AS DOUBLE) AS x1, CAST(pts[i][2] AS DOUBLE) AS y1,
         CAST(pts[i + 1][1] AS DOUBLE) AS x2, CAST(pts[i + 1][2] AS DOUBLE) AS y2
  FROM (SELECT NUTS_ID, pts, unnest(range(1, len(pts))) AS i FROM ring_pts)
)"""


def _contained(points: str) -> str:
    """CTEs ``pts`` (points with a row id) and ``inside`` (row id, NUTS_ID) for a point CTE."""
    orient = "((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1))"
    return f"""{_EDGES},
pts AS (SELECT row_number() OVER () AS rid, * FROM {points}),
hits AS (
  SELECT p.rid, e.NUTS_ID,
         sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y) AND ({orient} > 0) = (e.y2 > e.y1) THEN 1 ELSE 0 END) AS crossings,
         max(CASE WHEN {orient} = 0 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) THEN 1 ELSE 0 END) AS on_edge
  FROM pts p JOIN edges e ON p.y >= least(e.y1, e.y2) AND p.y <= greatest(e.y1, e.y2)
  GROUP BY p.rid, e.NUTS_ID
),
inside AS (SELECT rid, NUTS_ID FROM hits WHERE crossings % 2 = 1 AND on_edge = 0)"""


_JOINED = f"""WITH clean AS ({_clean_from('aq_statistics')}),
{_contained('clean')},
joined AS (
  SELECT p.x, p.y, p.CountryOrTerritory, p.ReportingYear, p.Pollutant, p.AQValue, i.NUTS_ID
  FROM inside i JOIN pts p USING (rid)
)"""

_STATS = "avg(AQValue) AS avg_pollution, min(AQValue) AS min_pollution, max(AQValue) AS max_pollution"

RAW_FILTER_COLUMNS = "CountryOrTerritory, ReportingYear, SamplingPointLocalId, Pollutant, AggregationType"

FILTER_COVERAGE_SQL = f"SELECT {RAW_FILTER_COLUMNS}, DataCoverage, AQValue FROM aq_statistics WHERE {_COV} >= 90"
FILTER_QUALITY_SQL = (
    f"SELECT {RAW_FILTER_COLUMNS}, Validity, Verification, AQValue FROM aq_statistics "
    "WHERE Validity = 'Valid' AND Verification = 'Verified'"
)
FILTER_POLLUTANT_SQL = (
    f"SELECT {RAW_FILTER_COLUMNS}, AQValue FROM aq_statistics WHERE Pollutant = 'Carbon monoxide (air)'"
)
FILTER_POSITIVE_SQL = f"SELECT {RAW_FILTER_COLUMNS}, AQValue FROM aq_statistics WHERE {_V} > 0"
PROJECT_POINTS_SQL = f"{_CLEAN_SELECT} FROM aq_statistics"
CLEAN_MEASUREMENTS_SQL = _clean_from("aq_statistics")
FILTER_YEAR_SQL = f"SELECT * FROM ({CLEAN_MEASUREMENTS_SQL}) WHERE ReportingYear = 2019"
FILTER_YEARS_SQL = f"SELECT * FROM ({CLEAN_MEASUREMENTS_SQL}) WHERE ReportingYear IN (2018, 2019)"
REJECTED_MEASUREMENTS_SQL = f"""SELECT * FROM (
  SELECT {RAW_FILTER_COLUMNS}, DataCoverage, AQValue, {_REASON} AS reason FROM aq_statistics
) WHERE reason IS NOT NULL"""
CLEANING_SUMMARY_SQL = f"""SELECT CountryOrTerritory, ReportingYear, coalesce({_REASON}, 'kept') AS reason, count(*) AS rows
FROM aq_statistics GROUP BY ALL"""
POINT_CELLS_SQL = f"""SELECT CAST(floor(x / 4.0) AS BIGINT) AS cell_x, CAST(floor(y / 4.0) AS BIGINT) AS cell_y,
       count(*) AS readings
FROM ({CLEAN_MEASUREMENTS_SQL}) GROUP BY ALL"""

EXACT_DUPLICATE_ROWS_SQL = """SELECT SamplingPointLocalId, Pollutant, AggregationType, ReportingYear, UpdateTime, copies
FROM (SELECT *, count(*) AS copies FROM aq_statistics GROUP BY ALL) WHERE copies >= 2"""

SNAPSHOT_COLUMNS = (
    "SamplingPointLocalId, Pollutant, AggregationType, ReportingYear, UpdateTime, CountryOrTerritory, "
    "SamplingPoint_Latitude, SamplingPoint_Longitude, Validity, Verification, DataCoverage, AQValue"
)
_SNAPSHOT = f"""(WITH d AS (SELECT DISTINCT {SNAPSHOT_COLUMNS} FROM aq_statistics),
m AS (SELECT SamplingPointLocalId, Pollutant, AggregationType, ReportingYear, max(UpdateTime) AS latest
      FROM d GROUP BY ALL)
SELECT d.* FROM d JOIN m USING (SamplingPointLocalId, Pollutant, AggregationType, ReportingYear)
WHERE d.UpdateTime IS NOT DISTINCT FROM m.latest)"""
LATEST_DELIVERY_SNAPSHOT_SQL = f"SELECT * FROM {_SNAPSHOT}"
LATE_CORRECTIONS_SQL = """SELECT SamplingPointLocalId, Pollutant, AggregationType, ReportingYear,
       count(*) AS deliveries, min(UpdateTime) AS first_update, max(UpdateTime) AS last_update,
       CAST(floor((epoch_us(max(UpdateTime)) - epoch_us(min(UpdateTime))) / 86400000000) AS BIGINT) AS days_late
FROM (SELECT DISTINCT * FROM aq_statistics WHERE UpdateTime IS NOT NULL)
GROUP BY SamplingPointLocalId, Pollutant, AggregationType, ReportingYear
HAVING count(DISTINCT AQValue) >= 2
   AND min(UpdateTime) FILTER (AQValue IS NOT NULL) < max(UpdateTime) FILTER (AQValue IS NOT NULL)"""

CONTAINMENT_JOIN_SQL = f"{_JOINED} SELECT * FROM joined"
REGION_STATS_SQL = f"{_JOINED} SELECT CountryOrTerritory, NUTS_ID, {_STATS} FROM joined WHERE ReportingYear = 2019 GROUP BY ALL"
REGION_COUNTRY_AVERAGE_SQL = (
    f"{_JOINED} SELECT CountryOrTerritory, NUTS_ID, avg(AQValue) AS avg_pollution FROM joined "
    "WHERE ReportingYear = 2019 GROUP BY ALL"
)
_RANKED = f"""{_JOINED},
averages AS (SELECT CountryOrTerritory, NUTS_ID, avg(AQValue) AS avg_pollution FROM joined
             WHERE ReportingYear = 2019 GROUP BY ALL)"""
REGION_RANKS_SQL = f"""{_RANKED}
SELECT *, CAST(dense_rank() OVER (PARTITION BY CountryOrTerritory ORDER BY avg_pollution) AS INTEGER) AS rnk
FROM averages"""
FIFTH_LOWEST_REGION_SQL = f"""{_RANKED}
SELECT CountryOrTerritory, NUTS_ID, avg_pollution FROM (
  SELECT *, dense_rank() OVER (PARTITION BY CountryOrTerritory ORDER BY avg_pollution) AS rnk FROM averages
) WHERE rnk = 5"""
FIFTH_HIGHEST_REGION_SQL = f"""{_RANKED}
SELECT CountryOrTerritory, NUTS_ID, avg_pollution FROM (
  SELECT *, dense_rank() OVER (PARTITION BY CountryOrTerritory ORDER BY avg_pollution DESC) AS rnk FROM averages
) WHERE rnk = 5"""
REGION_STATS_POOLED_SQL = (
    f"{_JOINED} SELECT NUTS_ID, {_STATS}, count(*) AS readings FROM joined WHERE ReportingYear = 2019 GROUP BY ALL"
)
REGION_STATS_ALL_YEARS_SQL = (
    f"{_JOINED} SELECT ReportingYear, CountryOrTerritory, NUTS_ID, {_STATS} FROM joined GROUP BY ALL"
)
REGION_STATS_BY_POLLUTANT_SQL = f"""WITH clean AS ({_clean_from('aq_statistics', 'Pollutant IS NOT NULL')}),
{_contained('clean')}
SELECT p.Pollutant, p.CountryOrTerritory, i.NUTS_ID, avg(p.AQValue) AS avg_pollution,
       min(p.AQValue) AS min_pollution, max(p.AQValue) AS max_pollution
FROM inside i JOIN pts p USING (rid) WHERE p.ReportingYear = 2019 GROUP BY ALL"""

_YEAR_AVG = f"""{_JOINED},
year_avg AS (SELECT NUTS_ID, ReportingYear, avg(AQValue) AS avg_pollution FROM joined GROUP BY ALL)"""
REGION_YEAR_AVERAGE_SQL = f"{_YEAR_AVG} SELECT * FROM year_avg WHERE ReportingYear IN (2018, 2019)"
_CHANGE = f"""{_YEAR_AVG},
change AS (
  SELECT b.NUTS_ID, b.ReportingYear, b.avg_pollution, b.avg_pollution - a.avg_pollution AS diff
  FROM year_avg b JOIN year_avg a ON a.NUTS_ID = b.NUTS_ID AND a.ReportingYear = 2018
  WHERE b.ReportingYear = 2019
)"""
YEARLY_CHANGE_SQL = f"{_CHANGE} SELECT * FROM change"
TOP_REDUCTION_SQL = f"{_CHANGE} SELECT NUTS_ID, diff FROM change ORDER BY diff, NUTS_ID LIMIT 1"
TOP_REDUCTION_JOB_SQL = f"{_CHANGE} SELECT NUTS_ID FROM change ORDER BY diff, NUTS_ID LIMIT 1"
REDUCTION_RANKING_SQL = f"""{_CHANGE}
SELECT CAST(row_number() OVER (ORDER BY diff, NUTS_ID) AS INTEGER) AS position, NUTS_ID, diff FROM change"""
YEARLY_CHANGE_ALL_YEARS_SQL = f"""{_YEAR_AVG}
SELECT b.NUTS_ID, b.ReportingYear, b.avg_pollution, b.avg_pollution - a.avg_pollution AS diff
FROM year_avg b JOIN year_avg a ON a.NUTS_ID = b.NUTS_ID AND a.ReportingYear = b.ReportingYear - 1"""
REGION_STATS_HISTORY_CHANGES_SQL = f"""{_YEAR_AVG}
SELECT b.ReportingYear, b.NUTS_ID, b.avg_pollution, a.avg_pollution AS previous_avg, b.avg_pollution - a.avg_pollution AS diff
FROM year_avg b LEFT JOIN year_avg a ON a.NUTS_ID = b.NUTS_ID AND a.ReportingYear = b.ReportingYear - 1"""

REGIONS_WITHOUT_DATA_SQL = f"""{_JOINED}
SELECT DISTINCT NUTS_ID, CNTR_CODE FROM nuts_regions
WHERE NUTS_ID NOT IN (SELECT NUTS_ID FROM joined WHERE ReportingYear = 2019)"""
REGION_STATION_COUNTS_SQL = f"""{_JOINED}
SELECT ReportingYear, NUTS_ID, count(*) AS readings, count(DISTINCT [x, y]) AS locations,
       count(DISTINCT CountryOrTerritory) AS countries
FROM joined GROUP BY ALL"""
CROSS_BORDER_MEASUREMENTS_SQL = f"""{_JOINED},
pairs AS (SELECT CountryOrTerritory, NUTS_ID, count(*) AS readings FROM joined GROUP BY ALL)
SELECT p.CountryOrTerritory, p.NUTS_ID, r.CNTR_CODE, p.readings,
       p.readings / sum(p.readings) OVER (PARTITION BY p.NUTS_ID) AS share
FROM pairs p JOIN nuts_regions r USING (NUTS_ID)"""
UNMATCHED_MEASUREMENTS_SQL = f"""WITH clean AS ({CLEAN_MEASUREMENTS_SQL}),
{_contained('clean')}
SELECT x, y, CountryOrTerritory, ReportingYear, Pollutant, AQValue FROM pts
WHERE rid NOT IN (SELECT rid FROM inside)"""
MULTI_REGION_MEASUREMENTS_SQL = f"""WITH clean AS ({CLEAN_MEASUREMENTS_SQL}),
{_contained('clean')},
multi AS (SELECT rid, list_sort(list_distinct(list(NUTS_ID))) AS regions FROM inside GROUP BY rid
          HAVING count(DISTINCT NUTS_ID) >= 2)
SELECT p.x, p.y, p.CountryOrTerritory, p.ReportingYear, p.AQValue, m.regions FROM multi m JOIN pts p USING (rid)"""
SAMPLING_POINT_REGIONS_SQL = f"""WITH located AS (
  SELECT DISTINCT SamplingPointLocalId, {_X} AS x, {_Y} AS y FROM aq_statistics
  WHERE {_X} IS NOT NULL AND {_Y} IS NOT NULL
),
{_contained('located')}
SELECT DISTINCT p.SamplingPointLocalId, p.x, p.y, i.NUTS_ID FROM inside i JOIN pts p USING (rid)"""
JOIN_ANY_METRICS_SQL = f"""WITH metrics AS (
  SELECT SamplingPointLocalId, Pollutant, AggregationType, {_X} AS x, {_Y} AS y FROM aq_statistics
  WHERE {_X} IS NOT NULL AND {_Y} IS NOT NULL
),
{_contained('metrics')}
SELECT p.SamplingPointLocalId, p.Pollutant, p.AggregationType, p.x, p.y, i.NUTS_ID FROM inside i JOIN pts p USING (rid)"""
REGION_STATS_CURRENT_SQL = f"""WITH snapshot AS {_SNAPSHOT},
clean AS ({_clean_from('snapshot')}),
{_contained('clean')}
SELECT p.CountryOrTerritory, i.NUTS_ID, avg(p.AQValue) AS avg_pollution, min(p.AQValue) AS min_pollution,
       max(p.AQValue) AS max_pollution
FROM inside i JOIN pts p USING (rid) WHERE p.ReportingYear = 2019 GROUP BY ALL"""
CO_REPORT_JOB_SQL = f"""{_CHANGE},
averages AS (SELECT CountryOrTerritory, NUTS_ID, avg(AQValue) AS avg_pollution FROM joined
             WHERE ReportingYear = 2019 GROUP BY ALL)
SELECT 'region_stats' AS report, CountryOrTerritory, NUTS_ID, {_STATS}, CAST(NULL AS DOUBLE) AS diff
FROM joined WHERE ReportingYear = 2019 GROUP BY ALL
UNION ALL
SELECT 'fifth_region', CountryOrTerritory, NUTS_ID, avg_pollution, NULL, NULL, NULL FROM (
  SELECT *, dense_rank() OVER (PARTITION BY CountryOrTerritory ORDER BY avg_pollution) AS rnk FROM averages
) WHERE rnk = 5
UNION ALL
SELECT * FROM (SELECT 'top_reduction', CAST(NULL AS VARCHAR), NUTS_ID, NULL, NULL, NULL, diff FROM change
               ORDER BY diff, NUTS_ID LIMIT 1)"""

# Boundary geometry from WKT: vertices per region.
_VERTICES = f"""WITH {_EDGES.strip()},
vertices AS (SELECT NUTS_ID, CAST(v[1] AS DOUBLE) AS x, CAST(v[2] AS DOUBLE) AS y
             FROM (SELECT NUTS_ID, unnest(pts) AS v FROM ring_pts))"""
REGION_BOUNDS_SQL = f"""{_VERTICES}
SELECT NUTS_ID, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM vertices GROUP BY NUTS_ID"""
REGIONS_EXTENT_SQL = f"""{_VERTICES}
SELECT min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
       (SELECT count(*) FROM nuts_regions) AS n FROM vertices"""
REGION_CELLS_SQL = f"""{_VERTICES},
b AS (SELECT NUTS_ID, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM vertices GROUP BY NUTS_ID),
bx AS (SELECT NUTS_ID, ymin, ymax,
              unnest(range(CAST(floor(xmin / 4.0) AS BIGINT), CAST(floor(xmax / 4.0) AS BIGINT) + 1)) AS cell_x FROM b)
SELECT NUTS_ID, cell_x,
       unnest(range(CAST(floor(ymin / 4.0) AS BIGINT), CAST(floor(ymax / 4.0) AS BIGINT) + 1)) AS cell_y
FROM bx"""
REGION_SHAPE_SUMMARY_SQL = r"""WITH s AS (
  SELECT NUTS_ID, WKT,
         CASE WHEN upper(regexp_extract(WKT, '^\s*([A-Za-z]+)', 1)) = 'MULTIPOLYGON'
              THEN len(regexp_extract_all(WKT, '\)\s*\)\s*,\s*\(\s*\(')) + 1 ELSE 1 END AS parts,
         len(regexp_extract_all(WKT, '\)\s*,\s*\(')) + 1 AS rings,
         len(regexp_extract_all(WKT, '[-+0-9.eE]+\s+[-+0-9.eE]+')) AS vertices
  FROM nuts_regions
)
SELECT NUTS_ID, CAST(parts AS INTEGER) AS parts, CAST(rings - parts AS INTEGER) AS holes,
       CAST(vertices AS INTEGER) AS vertices, CAST(length(WKT) AS INTEGER) AS wkt_length FROM s"""

# Delivered CSV lines parsed by header.
_FIELD = '(?:[^,"]|"[^"]*")*'
_LINES = rf"""WITH lines AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{{FEFF}}', ''), '\r$', '') AS t
  FROM aq_report_lines
),
hdr AS (
  SELECT file_name,
         list_transform(regexp_extract_all(',' || t, ',({_FIELD})', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(regexp_extract(f, '^"(.*)"$', 1), '""', '"') ELSE f END)
           AS header
  FROM lines WHERE line_no = 1
),
data AS (
  SELECT l.file_name, l.line_no, l.line, l.t, h.header,
         list_transform(regexp_extract_all(',' || l.t, ',({_FIELD})', 1),
                        lambda f: nullif(CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(regexp_extract(f, '^"(.*)"$', 1), '""', '"')
                                         ELSE f END, '')) AS fields
  FROM lines l LEFT JOIN hdr h USING (file_name)
  WHERE l.line_no > 1 AND l.t <> ''
),
judged AS (
  SELECT *, CASE WHEN header IS NULL THEN 'no_header'
                 WHEN NOT regexp_full_match(t, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN 'open_quote'
                 WHEN len(fields) <> len(header) THEN 'field_count' END AS problem
  FROM data
)"""


def _field(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END AS {name}"


_PARSED_COLUMNS = ", ".join(
    _field(c)
    for c in [
        "CountryOrTerritory", "ReportingYear", "SamplingPoint_Latitude", "SamplingPoint_Longitude",
        "Pollutant", "Validity", "Verification", "DataCoverage", "AQValue",
    ]
)
SCAN_MEASUREMENTS_CSV_SQL = f"""{_LINES}
SELECT file_name, line_no, {_PARSED_COLUMNS} FROM judged WHERE problem IS NULL"""
_PARSED = f"""{_LINES},
parsed AS (SELECT file_name, line_no, {_PARSED_COLUMNS} FROM judged WHERE problem IS NULL)"""
INGEST_DELIVERIES_JOB_SQL = f"""{_PARSED}
SELECT file_name, line_no, CountryOrTerritory, {_year('ReportingYear')} AS ReportingYear, {_X} AS x, {_Y} AS y,
       Pollutant, Validity, Verification, {_COV} AS DataCoverage, {_V} AS AQValue
FROM parsed"""
REPORT_FILE_VALIDATION_SQL = f"""{_LINES},
counts AS (SELECT file_name, count(*) AS data_lines, count(problem) AS bad_lines FROM judged GROUP BY file_name)
SELECT f.file_name,
       list_filter(['CountryOrTerritory', 'ReportingYear', 'SamplingPoint_Latitude', 'SamplingPoint_Longitude',
                    'Pollutant', 'Validity', 'Verification', 'DataCoverage', 'AQValue'],
                   lambda c: NOT coalesce(list_contains(h.header, c), false)) AS missing_columns,
       coalesce(c.data_lines, 0) AS data_lines, coalesce(c.bad_lines, 0) AS bad_lines
FROM (SELECT DISTINCT file_name FROM aq_report_lines) f
LEFT JOIN hdr h USING (file_name) LEFT JOIN counts c USING (file_name)"""
DELIVERED_FILES_REGION_STATS_JOB_SQL = f"""{_PARSED},
clean AS ({_clean_from('parsed')}),
{_contained('clean')}
SELECT p.CountryOrTerritory, i.NUTS_ID, avg(p.AQValue) AS avg_pollution, min(p.AQValue) AS min_pollution,
       max(p.AQValue) AS max_pollution
FROM inside i JOIN pts p USING (rid) WHERE p.ReportingYear = 2019 GROUP BY ALL"""
MALFORMED_REPORT_LINES_SQL = f"""{_LINES}
SELECT file_name, line_no, line, problem AS reason FROM judged WHERE problem IS NOT NULL"""
STATION_TYPE_REGION_STATS_SQL = f"""WITH clean AS (
  SELECT {_X} AS x, {_Y} AS y, CountryOrTerritory, {_year('ReportingYear')} AS ReportingYear, {_V} AS AQValue,
         AirQualityStationType
  FROM aq_statistics
  WHERE {_COV} >= 90 AND Validity = 'Valid' AND Verification = 'Verified' AND Pollutant = 'Carbon monoxide (air)'
    AND {_V} > 0 AND {_X} IS NOT NULL AND {_Y} IS NOT NULL AND {_year('ReportingYear')} IS NOT NULL
),
{_contained('clean')}
SELECT p.AirQualityStationType, p.CountryOrTerritory, i.NUTS_ID, avg(p.AQValue) AS avg_pollution,
       min(p.AQValue) AS min_pollution, max(p.AQValue) AS max_pollution
FROM inside i JOIN pts p USING (rid) WHERE p.ReportingYear = 2019 GROUP BY ALL"""

LIKE_FOR_LIKE_CHANGE_JOB_SQL = f"""WITH clean AS ({_clean_from('aq_statistics', extra=', SamplingPointLocalId, AggregationType')}),
{_contained('clean')},
yearly AS (SELECT SamplingPointLocalId, AggregationType, NUTS_ID, ReportingYear, avg(AQValue) AS v FROM inside JOIN pts USING (rid) GROUP BY ALL)
SELECT NUTS_ID, count(*) AS series, avg(a.v) AS base_avg, avg(b.v) AS next_avg, avg(b.v) - avg(a.v) AS diff
FROM yearly a JOIN yearly b USING (SamplingPointLocalId, AggregationType, NUTS_ID)
WHERE a.ReportingYear = 2018 AND b.ReportingYear = 2019 GROUP BY ALL"""
LIMIT_EXCEEDANCE_JOB_SQL = f"""WITH limits (Pollutant, AggregationType, Unit, most) AS (VALUES
  ('Carbon monoxide (air)', 'Maximum daily 8-hour mean / 1 calendar year', 'mg.m-3', 10),
  ('Nitrogen dioxide (air)', 'Annual mean / 1 calendar year', 'µg.m-3', 40),
  ('Particulate matter < 10 µm (aerosol)', 'Annual mean / 1 calendar year', 'µg.m-3', 40),
  ('Particulate matter < 2.5 µm (aerosol)', 'Annual mean / 1 calendar year', 'µg.m-3', 25),
  ('Benzene (air)', 'Annual mean / 1 calendar year', 'µg.m-3', 5)),
latest AS (
  SELECT * FROM aq_statistics
  QUALIFY UpdateTime IS NOT DISTINCT FROM
    max(UpdateTime) OVER (PARTITION BY SamplingPointLocalId, Pollutant, AggregationType, ReportingYear)
),
clean AS ({_clean_from('latest', 'true', ', SamplingPointLocalId, AggregationType, Unit')}),
{_contained('clean')}
SELECT p.Pollutant, p.ReportingYear, i.NUTS_ID, count(DISTINCT p.SamplingPointLocalId) AS sampling_points,
       count(DISTINCT p.SamplingPointLocalId) FILTER (p.AQValue > l.most) AS above
FROM inside i JOIN pts p USING (rid) JOIN limits l USING (Pollutant, AggregationType, Unit) GROUP BY ALL"""

# Boundaries as nested lists: polygons -> rings -> vertices -> [x, y].
_GEOMETRY = r"""list_transform(
    CASE WHEN upper(regexp_extract(WKT, '^\s*([A-Za-z]+)', 1)) = 'MULTIPOLYGON'
         THEN string_split_regex(regexp_extract(regexp_extract(WKT, '^\s*[A-Za-z]+\s*(\(.*\))\s*$', 1),
                                                '^\(\s*\(\s*\((.*)\)\s*\)\s*\)$', 1), '\)\s*\)\s*,\s*\(\s*\(')
         ELSE [regexp_extract(regexp_extract(WKT, '^\s*[A-Za-z]+\s*(\(.*\))\s*$', 1), '^\(\s*\((.*)\)\s*\)$', 1)]
    END,
    lambda p: list_transform(string_split_regex(p, '\)\s*,\s*\('),
        lambda r: list_transform(string_split_regex(trim(r), '\s*,\s*'),
            lambda v: list_transform(string_split_regex(trim(v), '\s+'), lambda n: CAST(n AS DOUBLE)))))"""
PARSE_REGION_WKT_SQL = f"SELECT NUTS_ID, {_GEOMETRY} AS geometry FROM nuts_regions"
PREPARE_REGIONS_SQL = f"""WITH g AS ({PARSE_REGION_WKT_SQL}),
v AS (SELECT NUTS_ID, unnest(flatten(flatten(geometry))) AS xy FROM g)
SELECT g.NUTS_ID, g.geometry, b.xmin, b.ymin, b.xmax, b.ymax
FROM g JOIN (SELECT NUTS_ID, min(xy[1]) AS xmin, min(xy[2]) AS ymin, max(xy[1]) AS xmax, max(xy[2]) AS ymax
             FROM v GROUP BY NUTS_ID) b USING (NUTS_ID)"""
SCAN_REGIONS_CSV_SQL = "SELECT NUTS_ID, WKT FROM nuts_regions"
PARSE_POINT_WKT_SQL = f"""SELECT SamplingPointLocalId, {_X} AS x, {_Y} AS y FROM aq_statistics
WHERE {_X} IS NOT NULL AND {_Y} IS NOT NULL"""
SCAN_REGIONS_GEOJSON_SQL = """SELECT json_extract_string(feature, '$.properties.NUTS_ID') AS NUTS_ID,
       CASE json_extract_string(feature, '$.geometry.type')
            WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
            ELSE CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][]) END AS geometry
FROM nuts_features"""

# A shape as sorted vertex sets: each ring's distinct vertices sorted, holes sorted after the outer ring,
# parts sorted; equal for the same shape whatever the ring direction, start vertex or part order.
_CANONICAL = """list_sort(list_transform({g}, lambda p: list_concat(
    [list_sort(list_distinct(p[1]))],
    list_sort(list_transform(p[2:], lambda r: list_sort(list_distinct(r)))))))"""
REGION_SOURCES_DIFF_SQL = f"""WITH a AS (SELECT NUTS_ID, {_CANONICAL.format(g='geometry')} AS a FROM ({PARSE_REGION_WKT_SQL})),
b AS (SELECT NUTS_ID, {_CANONICAL.format(g='geometry')} AS b FROM ({SCAN_REGIONS_GEOJSON_SQL}))
SELECT NUTS_ID, CASE WHEN b.NUTS_ID IS NULL THEN 'only_wkt' WHEN a.NUTS_ID IS NULL THEN 'only_geojson'
                     ELSE 'shape_differs' END AS status
FROM a FULL OUTER JOIN b USING (NUTS_ID)
WHERE a.NUTS_ID IS NULL OR b.NUTS_ID IS NULL OR a.a <> b.b"""

# Boundary checks, first failing one per row: syntax, type, unclosed, short, duplicate_id.
_RING_TEXTS = r"""flatten(list_transform(
    CASE WHEN upper(regexp_extract(WKT, '^\s*([A-Za-z]+)', 1)) = 'MULTIPOLYGON'
         THEN string_split_regex(regexp_extract(regexp_extract(WKT, '^\s*[A-Za-z]+\s*(\(.*\))\s*$', 1),
                                                '^\(\s*\(\s*\((.*)\)\s*\)\s*\)$', 1), '\)\s*\)\s*,\s*\(\s*\(')
         ELSE [regexp_extract(regexp_extract(WKT, '^\s*[A-Za-z]+\s*(\(.*\))\s*$', 1), '^\(\s*\((.*)\)\s*\)$', 1)]
    END,
    lambda p: string_split_regex(p, '\)\s*,\s*\(')))"""
_PAIR = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s+[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
VALIDATE_REGION_BOUNDARIES_SQL = f"""WITH s AS (
  SELECT NUTS_ID, WKT,
         upper(regexp_extract(WKT, '^\\s*([A-Za-z]+)', 1)) AS kind,
         regexp_replace(regexp_extract(WKT, '^\\s*[A-Za-z]+\\s*(\\(.*\\))\\s*$', 1), '[^()]', '', 'g') AS skel,
         {_RING_TEXTS} AS rings,
         count(*) OVER (PARTITION BY NUTS_ID) AS copies
  FROM nuts_regions
),
c AS (
  SELECT NUTS_ID, CASE
    WHEN WKT IS NULL OR NOT regexp_full_match(WKT, '(?s)\\s*[A-Za-z]+\\s*\\(.*\\)\\s*') THEN 'syntax'
    WHEN kind NOT IN ('POLYGON', 'MULTIPOLYGON') THEN 'type'
    WHEN NOT (CASE WHEN kind = 'POLYGON' THEN regexp_full_match(skel, '\\((\\(\\))+\\)')
                   ELSE regexp_full_match(skel, '\\((\\((\\(\\))+\\))+\\)') END)
      OR NOT list_bool_and(list_transform(rings, lambda r: list_bool_and(list_transform(
             string_split(r, ','), lambda v: regexp_full_match(v, {_PAIR}))))) THEN 'syntax'
    WHEN list_bool_or(list_transform(rings, lambda r:
             string_split_regex(trim(string_split(r, ',')[1]), '\\s+')::DOUBLE[]
             IS DISTINCT FROM string_split_regex(trim(string_split(r, ',')[-1]), '\\s+')::DOUBLE[])) THEN 'unclosed'
    WHEN list_bool_or(list_transform(rings, lambda r: len(string_split(r, ',')) < 4)) THEN 'short'
    WHEN copies > 1 THEN 'duplicate_id'
  END AS problem
  FROM s
)
SELECT NUTS_ID, problem FROM c WHERE problem IS NOT NULL"""
