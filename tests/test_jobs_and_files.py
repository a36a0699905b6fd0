"""Batch jobs over CSV files, delivered CSV lines, GeoJSON boundaries and rerunnable tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException

from airshed.jobs import reports as report_jobs
from airshed.jobs import tables as table_jobs
from airshed.operators import delivered
from airshed.operators.regions import prepare_regions
from airshed.sources.geojson import features_to_regions
from airshed.sources.sinks import read_report_csv, write_report_csv
from tests.helpers import OUTSIDE, RAW_COLUMNS, raw_row, reading, shaped, square

FIVE = shaped("KA", "KB", "KC", "KD", "KE")


def _csv_field(value) -> str:
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"') else text


def write_csv(path: str, header: list[str], rows: list[list]) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for row in rows:
            fh.write(",".join(_csv_field(v) for v in row) + "\n")
    return path


def write_inputs(workdir: str, rows: list[dict], regions=FIVE, reorder: bool = False) -> tuple[str, str]:
    """Made-up CSV exports: boundaries (WKT quoted, commas inside) and raw statistics."""
    header = list(reversed(RAW_COLUMNS)) + ["Comment"] if reorder else RAW_COLUMNS
    stats = write_csv(f"{workdir}/stats", header, [[r.get(c) for c in header] for r in rows])
    regions_path = write_csv(f"{workdir}/regions", ["CNTR_CODE", "WKT", "NUTS_ID"], [["XX", w, n] for n, w in regions])
    return regions_path, stats


FIFTH_ROWS = [reading(v, code, i) for code, values in {"KE": [3], "KA": [7, 9], "KD": [4, 5], "KC": [1], "KB": [6]}.items()
              for i, v in enumerate(values)] + [raw_row(80, OUTSIDE)]


def test_region_stats_job_writes_statistics_and_refuses_existing_output(spark, workdir):
    regions, stats = write_inputs(workdir, FIFTH_ROWS + [reading("9.5", "KC", 1), reading("10.2", "KC", 2)], reorder=True)
    out = report_jobs.run_region_stats(spark, regions, stats, f"{workdir}/out")
    assert out.columns == ["CountryOrTerritory", "NUTS_ID", "avg_pollution", "min_pollution", "max_pollution"]
    row = out.where("NUTS_ID = 'KC'").first()
    assert (row["min_pollution"], row["max_pollution"]) == (1.0, 10.2)
    before = sorted(os.listdir(f"{workdir}/out"))
    with pytest.raises(PySparkException):
        report_jobs.run_region_stats(spark, regions, stats, f"{workdir}/out")
    assert sorted(os.listdir(f"{workdir}/out")) == before


def test_fifth_region_job_reads_back_ascending_rank(spark, workdir):
    regions, stats = write_inputs(workdir, FIFTH_ROWS)
    out = report_jobs.run_fifth_region(spark, regions, stats, f"{workdir}/fifth")
    assert [(r["NUTS_ID"], r["avg_pollution"]) for r in out.collect()] == [("KA", 8.0)]


def test_top_reduction_job_exit_status(spark, workdir, capsys):
    rows = [reading(v, code, year=y) for code, y, v in [("KD", 2018, 3), ("KD", 2019, 1), ("KE", 2018, 2), ("KE", 2019, 5)]]
    regions, stats = write_inputs(f"{workdir}/a", rows)
    assert report_jobs.main_top_reduction([regions, stats]) == 0
    assert "Highest CO reduction in: KD" in capsys.readouterr().out
    regions, stats = write_inputs(f"{workdir}/b", [reading(3, "KD", year=2018)])
    assert report_jobs.main_top_reduction([regions, stats]) == 1
    assert capsys.readouterr().err.strip()
    with pytest.raises(SystemExit):
        report_jobs.main_top_reduction([regions])


def test_co_report_lines(spark, workdir, capsys):
    rows = FIFTH_ROWS + [reading(5, "KC", year=2018), reading(14, "KB", year=2018)]
    regions, stats = write_inputs(workdir, rows)
    lines = report_jobs.run_co_report(spark, regions, stats).collect()
    kinds = sorted({r["report"] for r in lines})
    assert kinds == ["fifth_region", "region_stats", "top_reduction"]
    top = [r for r in lines if r["report"] == "top_reduction"][0]
    assert (top["NUTS_ID"], top["diff"]) == ("KB", -8.0)
    report_jobs.main_co_report([regions, stats])
    printed = capsys.readouterr().out
    assert "Highest CO reduction in: KB" in printed and "|KA" in printed
    with pytest.raises(SystemExit):
        report_jobs.main_co_report([regions])


def test_malformed_boundary_stops_job_naming_region(spark, workdir):
    regions, stats = write_inputs(workdir, FIFTH_ROWS, regions=FIVE + [("BROKEN", "POLYGON ((0 0, 1 0, 1 1))")])
    with pytest.raises(PySparkException, match="BROKEN"):
        report_jobs.run_region_stats(spark, regions, stats, f"{workdir}/out")


# Made-up delivered CSV lines: a header with a byte-order mark, reordered and extra columns,
# quoted fields with commas and quotes, a carriage return, an empty line and a cut-short line.
DELIVERED = [
    ("a.csv", 1, "\ufeffCountryOrTerritory,ReportingYear,SamplingPoint_Latitude,SamplingPoint_Longitude,Pollutant,"
                 "AggregationType,Validity,Verification,DataCoverage,AQValue"),
    ("a.csv", 2, 'C1,2019,12,12,Carbon monoxide (air),"P98, hourly values",Valid,Verified,95,0.5'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "C1,2019,12,12,Carbon monoxide (air),x,Valid,Verified,95"),
    ("a.csv", 5, 'C1,2019,13,13,"Carbon monoxide (air)",x,Valid,Verified,95,"1,5"\r'),
    ("b.csv", 1, '"AQValue","Comment","Pollutant","ReportingYear","CountryOrTerritory","SamplingPoint_Longitude",'
                 '"SamplingPoint_Latitude","Validity","Verification","DataCoverage"\r'),
    ("b.csv", 2, '"0.7","said ""hi""","Carbon monoxide (air)","2019","C2","16","16","Valid","Verified","90"\r'),
    ("b.csv", 3, '"0.9","open quote,"Carbon monoxide (air)","2019","C2","16","16","Valid","Verified","90"'),
    ("c.csv", 1, "CountryOrTerritory,ReportingYear,SamplingPoint_Latitude,SamplingPoint_Longitude,Pollutant,"
                 "Validity,Verification,AQValue"),
    ("c.csv", 2, "C3,2019,12,12,Carbon monoxide (air),Valid,Verified,0.4"),
]


def lines_frame(spark, rows=DELIVERED):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_delivered_lines_parse_by_header(spark):
    parsed = {(r["file_name"], r["line_no"]): r for r in delivered.parse_report_lines(lines_frame(spark)).collect()}
    assert sorted(parsed) == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2), ("c.csv", 2)]
    assert parsed[("a.csv", 5)]["AQValue"] == "1,5" and parsed[("a.csv", 5)]["Pollutant"] == "Carbon monoxide (air)"
    assert parsed[("b.csv", 2)]["CountryOrTerritory"] == "C2" and parsed[("b.csv", 2)]["SamplingPoint_Longitude"] == "16"
    assert parsed[("c.csv", 2)]["DataCoverage"] is None
    bad = sorted((r["file_name"], r["line_no"], r["reason"]) for r in delivered.malformed_lines(lines_frame(spark)).collect())
    assert bad == [("a.csv", 4, "field_count"), ("b.csv", 3, "open_quote")]
    files = {r["file_name"]: r for r in delivered.report_file_validation(lines_frame(spark)).collect()}
    assert files["c.csv"]["missing_columns"] == ["DataCoverage"]
    assert (files["a.csv"]["data_lines"], files["a.csv"]["bad_lines"]) == (3, 1)


def test_long_lines_are_judged_like_short_ones(spark):
    header = DELIVERED[0][2]
    rows = [("long.csv", 1, header), ("long.csv", 2, "," * 200_000), ("long.csv", 3, '"' + '""' * 50_000 + '"'), ("long.csv", 4, DELIVERED[1][2])]
    bad = {r["line_no"]: r["reason"] for r in delivered.malformed_lines(lines_frame(spark, rows)).collect()}
    assert bad == {2: "field_count", 3: "field_count"}
    assert [r["line_no"] for r in delivered.parse_report_lines(lines_frame(spark, rows)).collect()] == [4]


def test_report_text_with_quotes_and_line_breaks_comes_back(spark, workdir):
    names = ['plain', 'with, comma', 'with "quotes"', "two\nlines"]
    write_report_csv(spark.createDataFrame([(n,) for n in names], "name string"), f"{workdir}/report")
    assert sorted(r["name"] for r in read_report_csv(spark, f"{workdir}/report", "name string").collect()) == sorted(names)


@pytest.mark.parametrize("ring", [[[0, 0], [4, 0], [4, 4], [0, 4]], [[0, 0], [4, 4], [0, 0]], None])
def test_broken_geojson_rings_are_named(spark, ring):
    good = [[0, 0], [4, 0], [4, 4], [0, 0]]
    feature = _feature("B", {"type": "Polygon", "coordinates": [good, ring]})
    with pytest.raises(PySparkException, match="feature 3"):
        features_to_regions(spark.createDataFrame([(3, feature)], "feature_id bigint, feature string")).collect()


@pytest.mark.parametrize("wkt", ["POLYGON ((0 0 4, 0, 4 4, 0 0))", "POLYGON ((0 0, 4 0 4, 4, 0 0))"])
def test_misplaced_commas_in_boundaries_are_named(spark, wkt):
    with pytest.raises(PySparkException, match="COMMA"):
        prepare_regions(spark.createDataFrame([("COMMA", wkt)], "NUTS_ID string, WKT string")).collect()


def test_ingest_is_idempotent_and_typed(spark, workdir):
    lines_path = f"{workdir}/lines.parquet"
    lines_frame(spark).write.parquet(lines_path)
    table, quarantine = f"{workdir}/table", f"{workdir}/quarantine"
    first = sorted(tuple(r) for r in table_jobs.run_ingest_deliveries(spark, lines_path, table, quarantine).collect())
    second = sorted(tuple(r) for r in table_jobs.run_ingest_deliveries(spark, lines_path, table, quarantine).collect())
    assert first == second and len(first) == 4
    typed = {(r["file_name"], r["line_no"]): r for r in table_jobs.read_ingested(spark, table).collect()}
    assert typed[("a.csv", 5)]["AQValue"] is None and typed[("b.csv", 2)]["AQValue"] == 0.7
    assert spark.read.parquet(quarantine).count() == 2


def test_delivered_files_region_stats(spark):
    regions = spark.createDataFrame([("R1", square(10, 14)), ("R2", square(15, 19))], "NUTS_ID string, WKT string")
    got = sorted(tuple(r) for r in table_jobs.delivered_files_region_stats(lines_frame(spark), regions).collect())
    assert got == [("C1", "R1", 0.5, 0.5, 0.5), ("C2", "R2", 0.7, 0.7, 0.7)]


def test_history_job_rerun_leaves_the_same_table(spark, workdir):
    rows = [reading(1, "KC", 0, year=2018), reading(3, "KC", 2, year=2018), reading(5, "KF", year=2019)]
    regions, stats = write_inputs(workdir, rows, shaped("KC", "KF"))
    first = sorted(tuple(r) for r in table_jobs.run_region_stats_history(spark, regions, stats, f"{workdir}/h").collect())
    again = sorted(tuple(r) for r in table_jobs.run_region_stats_history(spark, regions, stats, f"{workdir}/h").collect())
    assert first == again == [(2018, "Norland", "KC", 2.0, 1.0, 3.0), (2019, "Norland", "KF", 5.0, 5.0, 5.0)]


def _feature(nuts_id, geometry, name="Zenartø"):
    return json.dumps({"type": "Feature", "properties": {"NUTS_ID": nuts_id, "NUTS_NAME": name}, "geometry": geometry},
                      ensure_ascii=nuts_id == "P")


def test_geojson_features(spark):
    ring = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    feats = spark.createDataFrame(
        [(1, _feature("P", {"type": "Polygon", "coordinates": [ring]})),
         (2, _feature("M", {"type": "MultiPolygon", "coordinates": [[ring], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}))],
        "feature_id bigint, feature string",
    )
    got = {r["NUTS_ID"]: r for r in features_to_regions(feats).collect()}
    assert len(got["P"]["geometry"]) == 1 and len(got["M"]["geometry"]) == 2
    assert got["P"]["NUTS_NAME"] == got["M"]["NUTS_NAME"] == "Zenartø"
    bad = spark.createDataFrame([(7, _feature("L", {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}))],
                                "feature_id bigint, feature string")
    with pytest.raises(PySparkException, match="feature 7"):
        features_to_regions(bad).collect()
