"""Every exact query against its DuckDB reference SQL, on the small and the odd data."""

from __future__ import annotations

import pytest

from airshed.plans import delivered, measurements, reference_sql as ref, regions, reports
from tests.compare import assert_same_rows, duckdb_frame

CASES = {
    "filter_coverage": (measurements.filter_coverage, ref.FILTER_COVERAGE_SQL),
    "filter_quality": (measurements.filter_quality, ref.FILTER_QUALITY_SQL),
    "filter_pollutant": (measurements.filter_pollutant, ref.FILTER_POLLUTANT_SQL),
    "filter_positive": (measurements.filter_positive, ref.FILTER_POSITIVE_SQL),
    "project_points": (measurements.project_points, ref.PROJECT_POINTS_SQL),
    "clean_measurements": (measurements.clean_measurements, ref.CLEAN_MEASUREMENTS_SQL),
    "filter_year": (measurements.filter_year, ref.FILTER_YEAR_SQL),
    "filter_years": (measurements.filter_years, ref.FILTER_YEARS_SQL),
    "rejected_measurements": (measurements.rejected_measurements, ref.REJECTED_MEASUREMENTS_SQL),
    "cleaning_summary": (measurements.cleaning_summary, ref.CLEANING_SUMMARY_SQL),
    "point_cells": (measurements.point_cells, ref.POINT_CELLS_SQL),
    "exact_duplicate_rows": (measurements.exact_duplicate_rows, ref.EXACT_DUPLICATE_ROWS_SQL),
    "latest_delivery_snapshot": (measurements.latest_delivery_snapshot, ref.LATEST_DELIVERY_SNAPSHOT_SQL),
    "late_corrections": (measurements.late_corrections, ref.LATE_CORRECTIONS_SQL),
    "region_stats_current": (measurements.region_stats_current, ref.REGION_STATS_CURRENT_SQL),
    "containment_join": (reports.containment, ref.CONTAINMENT_JOIN_SQL),
    "region_stats": (reports.region_stats, ref.REGION_STATS_SQL),
    "region_country_average": (reports.region_country_average, ref.REGION_COUNTRY_AVERAGE_SQL),
    "region_ranks": (reports.region_ranks, ref.REGION_RANKS_SQL),
    "fifth_lowest_region": (reports.fifth_lowest_region, ref.FIFTH_LOWEST_REGION_SQL),
    "fifth_highest_region": (reports.fifth_highest_region, ref.FIFTH_HIGHEST_REGION_SQL),
    "region_stats_pooled": (reports.region_stats_pooled, ref.REGION_STATS_POOLED_SQL),
    "region_stats_all_years": (reports.region_stats_all_years, ref.REGION_STATS_ALL_YEARS_SQL),
    "region_stats_by_pollutant": (reports.region_stats_by_pollutant, ref.REGION_STATS_BY_POLLUTANT_SQL),
    "region_year_average": (reports.region_year_average, ref.REGION_YEAR_AVERAGE_SQL),
    "yearly_change": (reports.yearly_change, ref.YEARLY_CHANGE_SQL),
    "top_reduction": (reports.top_reduction, ref.TOP_REDUCTION_SQL),
    "reduction_ranking": (reports.reduction_ranking, ref.REDUCTION_RANKING_SQL),
    "yearly_change_all_years": (reports.yearly_change_all_years, ref.YEARLY_CHANGE_ALL_YEARS_SQL),
    "regions_without_data": (reports.regions_without_data, ref.REGIONS_WITHOUT_DATA_SQL),
    "region_station_counts": (reports.region_station_counts, ref.REGION_STATION_COUNTS_SQL),
    "station_type_region_stats": (reports.station_type_region_stats, ref.STATION_TYPE_REGION_STATS_SQL),
    "like_for_like_change_job": (reports.like_for_like_change_job, ref.LIKE_FOR_LIKE_CHANGE_JOB_SQL),
    "limit_exceedance_job": (reports.limit_exceedance_job, ref.LIMIT_EXCEEDANCE_JOB_SQL),
    "cross_border_measurements": (reports.cross_border_measurements, ref.CROSS_BORDER_MEASUREMENTS_SQL),
    "unmatched_measurements": (reports.unmatched_measurements, ref.UNMATCHED_MEASUREMENTS_SQL),
    "multi_region_measurements": (reports.multi_region_measurements, ref.MULTI_REGION_MEASUREMENTS_SQL),
    "sampling_point_regions": (reports.sampling_point_regions, ref.SAMPLING_POINT_REGIONS_SQL),
    "region_bounds": (regions.region_bounds, ref.REGION_BOUNDS_SQL),
    "regions_extent": (regions.regions_extent, ref.REGIONS_EXTENT_SQL),
    "region_cells": (regions.region_cells, ref.REGION_CELLS_SQL),
    "region_shape_summary": (regions.region_shape_summary, ref.REGION_SHAPE_SUMMARY_SQL),
    "parse_region_wkt": (regions.parse_region_wkt, ref.PARSE_REGION_WKT_SQL),
    "prepare_regions": (regions.prepare_regions, ref.PREPARE_REGIONS_SQL),
    "scan_regions_geojson": (regions.scan_regions_geojson, ref.SCAN_REGIONS_GEOJSON_SQL),
    "region_sources_diff": (regions.region_sources_diff, ref.REGION_SOURCES_DIFF_SQL),
    "validate_region_boundaries": (regions.validate_region_boundaries, ref.VALIDATE_REGION_BOUNDARIES_SQL),
    "scan_measurements_csv": (delivered.scan_measurements_csv, ref.SCAN_MEASUREMENTS_CSV_SQL),
    "report_file_validation": (delivered.report_file_validation, ref.REPORT_FILE_VALIDATION_SQL),
    "malformed_report_lines": (delivered.malformed_report_lines, ref.MALFORMED_REPORT_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    plan, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(plan(spark, data_dir), duckdb_frame(data_dir, sql))
