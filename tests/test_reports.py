"""Cleaning, statistics, ranking and change reports on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed.operators import reports as rep
from airshed.operators.cleaning import clean_measurements, for_year, for_years, rejected_measurements
from airshed.operators.containment import build_region_index, containment_join
from airshed.operators.regions import parse_regions
from tests.helpers import OUTSIDE, raw_frame, raw_row, reading, regions_frame, shaped, square

FIVE_REGIONS = shaped("KA", "KB", "KC", "KD", "KE")


def joined(spark, regions, rows):
    return containment_join(clean_measurements(raw_frame(spark, rows)), build_region_index(regions_frame(spark, regions)))


def test_cleaning_asks_for_every_quality_mark_at_once(spark):
    marks = {"Validity": "Not valid", "Verification": "Preliminary verified", "DataCoverage": "12.5"}
    rows = [reading(0.7, "KB", 1, "all good")]
    rows += [reading(0.7, "KB", 1, f"bad {name}", **{name: value}) for name, value in marks.items()]
    rows += [reading(0.7, "KB", 1, "all bad", **marks)]
    assert [(r["CountryOrTerritory"], r["x"], r["y"]) for r in clean_measurements(raw_frame(spark, rows)).collect()] == [
        ("all good", 17.0, 1.0)]


def test_cleaning_edge_values(spark):
    rows = [
        raw_row(1, 11, "keep90", DataCoverage="90"),
        raw_row(1, 11, "drop8999", DataCoverage="89.99"),
        raw_row(1, 11, "keepexp", AQValue="3.520E-01"),
        raw_row(1, 11, "keepspace", AQValue=" 0.5 "),
        raw_row(1, 11, "lowervalid", Validity="valid"),
        raw_row(1, 11, "spacevalid", Validity="Valid "),
        raw_row(1, 11, "ozone", Pollutant="Ozone (air)"),
        raw_row(1, 11, "padded", Pollutant="Carbon monoxide (air) "),
        raw_row(1, (None, 11), "nolon"),
        raw_row(1, 11, "commalat", SamplingPoint_Latitude="11,5"),
        raw_row(1, 11, "shortyear", year="19"),
    ] + [raw_row(v, 11, f"value{i}") for i, v in enumerate(["0", "-1", None, "abc", "NaN", "Infinity", "0,35", "1e999"])]
    kept = {r["CountryOrTerritory"] for r in clean_measurements(raw_frame(spark, rows)).collect()}
    assert kept == {"keep90", "keepexp", "keepspace"}
    reasons = {r["CountryOrTerritory"]: r["reason"] for r in rejected_measurements(raw_frame(spark, rows)).collect()}
    assert reasons["drop8999"] == "coverage"
    assert reasons["lowervalid"] == reasons["spacevalid"] == "quality"
    assert reasons["ozone"] == reasons["padded"] == "pollutant"
    assert all(reasons[f"value{i}"] == "value" for i in range(8))
    assert reasons["nolon"] == reasons["commalat"] == "location"
    assert reasons["shortyear"] == "year"
    assert len(reasons) + len(kept) == len(rows)


def test_region_parsing_keeps_parts_holes_and_closing_vertices(spark):
    shapes = {r["NUTS_ID"]: r["geometry"] for r in parse_regions(regions_frame(spark, shaped("KB", "KC", "KD"))).collect()}
    vertices = {code: [[len(ring) for ring in part] for part in parts] for code, parts in shapes.items()}
    assert vertices == {"KB": [[7]], "KC": [[5, 5]], "KD": [[4], [5]]}


def test_statistics_per_country_and_region(spark):
    rows = [reading(v, "KD", i) for i, v in enumerate([0.25, 1.5, 4.25])]
    rows += [reading(8, "KD", 1, "Sudmark"), reading(2, "KC", 2, "Sudmark"), raw_row(99, OUTSIDE, "Sudmark")]
    got = {(r[0], r[1]): tuple(r[2:]) for r in rep.region_stats(joined(spark, FIVE_REGIONS, rows)).collect()}
    assert got == {("Norland", "KD"): (2.0, 0.25, 4.25), ("Sudmark", "KD"): (8.0, 8.0, 8.0), ("Sudmark", "KC"): (2.0, 2.0, 2.0)}


def test_statistics_compare_numbers_not_text(spark):
    got = rep.region_stats(joined(spark, [("R1", square(0, 20))], [raw_row("9.5", 5), raw_row("10.2", 6)])).first()
    assert (got["min_pollution"], got["max_pollution"]) == (9.5, 10.2)


def test_empty_input_gives_no_rows(spark):
    empty = raw_frame(spark, [])
    index = build_region_index(regions_frame(spark, [("R1", square(0, 1))]))
    assert rep.region_stats(containment_join(clean_measurements(empty), index)).count() == 0


def test_fifth_region_ascending_and_descending(spark):
    averages = {"KE": [1, 2], "KC": [3], "KA": [2, 8], "KF": [6], "KB": [7, 9], "KD": [11]}
    rows = [reading(v, code, i) for code, values in averages.items() for i, v in enumerate(values)]
    means = rep.region_country_average(joined(spark, shaped(*averages), rows))
    assert [r["NUTS_ID"] for r in rep.nth_region(means, 5, descending=False).collect()] == ["KB"]
    assert [r["NUTS_ID"] for r in rep.nth_region(means, 5, descending=True).collect()] == ["KC"]


def test_fifth_region_ties_and_short_countries(spark):
    rows = [reading(v, code) for code, v in {"KF": 4, "KE": 3, "KD": 2, "KC": 1, "KB": 5, "KA": 5}.items()]
    rows += [reading(v, code, 0, "Fourland") for code, v in {"KA": 4, "KB": 3, "KC": 2, "KD": 1}.items()]
    means = rep.region_country_average(joined(spark, [*FIVE_REGIONS, *shaped("KF")], rows))
    assert sorted((r[0], r[1]) for r in rep.nth_region(means, 5).collect()) == [("Norland", "KA"), ("Norland", "KB")]


def test_largest_reduction(spark):
    levels = {"KB": (6.0, 2.5), "KC": (9.0, 8.0), "KE": (1.0, 4.0), "KA": (5.0, None)}
    rows = [reading(v, code, i, year=2018 + i) for code, pair in levels.items() for i, v in enumerate(pair) if v]
    change = rep.yearly_change(rep.region_year_average(joined(spark, FIVE_REGIONS, rows)), 2018, 2019)
    assert rep.top_reduction(change).first()["NUTS_ID"] == "KB"
    ranking = [(r["position"], r["NUTS_ID"]) for r in rep.reduction_ranking(change).orderBy("position").collect()]
    assert ranking == [(1, "KB"), (2, "KC"), (3, "KE")]


def test_smallest_rise_is_reported_when_every_region_rose(spark):
    rows = [reading(v, code, i, year=2018 + i) for code, pair in {"KC": (1, 7), "KA": (2, 2.5)}.items() for i, v in enumerate(pair)]
    change = rep.yearly_change(rep.region_year_average(joined(spark, FIVE_REGIONS, rows)), 2018, 2019)
    top = rep.top_reduction(change).first()
    assert (change.count(), top["NUTS_ID"], top["diff"]) == (2, "KA", 0.5)


def test_no_region_in_both_years_gives_no_row(spark):
    rows = [reading(3, "KD", year=2018), reading(2, "KE", year=2019)]
    change = rep.yearly_change(rep.region_year_average(joined(spark, FIVE_REGIONS, rows)), 2018, 2019)
    assert rep.top_reduction(change).count() == 0



@pytest.mark.parametrize("years", [(19, 2019), (2019, 2018), (2019, 2019), ("20a9", 2020)])
def test_bad_years_are_rejected_before_reading(spark, years):
    clean = clean_measurements(raw_frame(spark, []))
    with pytest.raises(ValueError):
        for_years(clean, *years)


def test_single_year_must_have_four_digits(spark):
    with pytest.raises(ValueError):
        for_year(clean_measurements(raw_frame(spark, [])), 19)


def test_yearly_change_all_years_breaks_on_gaps(spark):
    rows = [reading(v, "KB", year=y) for y, v in {2013: 1, 2014: 2, 2016: 4}.items()]
    out = rep.yearly_change_all_years(rep.region_year_average(joined(spark, FIVE_REGIONS, rows))).collect()
    assert [(r["ReportingYear"], r["diff"]) for r in out] == [(2014, 1.0)]


def test_repeated_rows_count_each_time(spark):
    rows = [raw_row(1, 11), raw_row(1, 11), raw_row(4, 12)]
    got = rep.region_stats(joined(spark, [("R1", square(10, 14))], rows)).first()
    assert got["avg_pollution"] == 2.0
    assert joined(spark, [("R1", square(10, 14))], rows).where(F.col("AQValue") == 1).count() == 2
