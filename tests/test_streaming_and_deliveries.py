"""Re-deliveries and the streaming jobs: arrival in pieces, in any order, and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from airshed.operators import deliveries as dl
from airshed.operators.cleaning import clean_measurements, rejected_measurements
from airshed.operators.containment import build_region_index
from airshed.streaming import pipelines as sp
from tests.helpers import RAW_COLUMNS, raw_row, square

T0 = dt.datetime(2020, 3, 1, 12, 0, 0)


def stats_frame(spark, rows):
    """Made-up statistics rows with a delivery time."""
    cols = RAW_COLUMNS + ["UpdateTime"]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", UpdateTime timestamp"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def deliveries(spark):
    a = raw_row(1, 11, SamplingPointLocalId="A")
    rows = [
        dict(a, UpdateTime=T0), dict(a, UpdateTime=T0),                                    # repeated row
        dict(a, AQValue="2", UpdateTime=T0 + dt.timedelta(days=400, hours=5)),            # correction
        dict(raw_row(5, 12, SamplingPointLocalId="B"), UpdateTime=None),
        dict(raw_row(6, 12, SamplingPointLocalId="B"), UpdateTime=None),                  # all times null
        dict(raw_row(7, 13, SamplingPointLocalId="C"), UpdateTime=T0),
        dict(raw_row(8, 13, SamplingPointLocalId="C"), UpdateTime=T0),                    # tie at latest
        dict(raw_row(9, 13, SamplingPointLocalId="C"), UpdateTime=None),
    ]
    return stats_frame(spark, rows)


def _values(df):
    return sorted((r["SamplingPointLocalId"], r["AQValue"]) for r in df.collect())


def test_latest_snapshot_rules_and_idempotence(spark):
    snap = dl.latest_delivery_snapshot(deliveries(spark))
    assert _values(snap) == [("A", "2"), ("B", "5"), ("B", "6"), ("C", "7"), ("C", "8")]
    assert _values(dl.latest_delivery_snapshot(snap)) == _values(snap)


def test_snapshot_in_one_pass_equals_the_snapshot_by_join(spark):
    keyless = [dict(raw_row(1, 11, SamplingPointLocalId=None), UpdateTime=T0), dict(raw_row(1, 11, Pollutant=None), UpdateTime=None)]
    odd = [dict(raw_row(v, 14, SamplingPointLocalId="D", Validity=None), UpdateTime=t) for v, t in ((None, T0), (None, T0), ("", T0), (3, None))]
    raw = deliveries(spark).unionByName(stats_frame(spark, keyless + odd))
    found = dl.latest_delivery_snapshot(raw, one_pass=True)
    assert sorted(map(str, found.collect())) == sorted(map(str, dl.latest_delivery_snapshot(raw).collect()))
    assert found.count() == 7
    assert dl.latest_delivery_snapshot(raw.limit(0), one_pass=True).isEmpty()
    # Rows of older deliveries must not pile up in the window.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Join" not in plan


def test_duplicates_and_late_corrections(spark):
    dup = dl.exact_duplicate_rows(deliveries(spark)).collect()
    assert [(r["SamplingPointLocalId"], r["copies"]) for r in dup] == [("A", 2)]
    late = {r["SamplingPointLocalId"]: r for r in dl.late_corrections(deliveries(spark)).collect()}
    # C has two values, but both came at the same time.
    assert set(late) == {"A"}
    assert (late["A"]["deliveries"], late["A"]["days_late"]) == (2, 400)


def _split_into_files(df, path, pieces, seed, rows=None):
    """Write the rows as several Parquet files in a shuffled order (arrival order)."""
    rows = list(df.collect() if rows is None else rows)
    random.Random(seed).shuffle(rows)
    size = max(1, len(rows) // pieces + 1)
    for i in range(0, len(rows), size):
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(
            f"{path}/s{seed}-part{i:06d}")


def _stream(spark, path, schema):
    return sp.stream_files(spark, f"{path}/*", schema, base_path=path, max_files_per_trigger=1)


def counted_frame(spark, rows, schema):
    """The rows in eight partitions, and a count of the rows read from them so far."""
    read = spark.sparkContext.accumulator(0)

    def counted(part):
        for row in part:
            read.add(1)
            yield row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 8).mapPartitions(counted), schema), read


def test_cleaned_batch_is_read_once_and_only_its_used_columns_are_cached(spark, workdir, monkeypatch):
    odd = [dict(raw_row(v, 12, **o), UpdateTime=None) for v, o in ((None, {}), (2, {"Validity": None}), (3, {"Pollutant": None}), (4, {"CountryOrTerritory": None}))]
    raw = deliveries(spark).unionByName(stats_frame(spark, odd))
    rows, cached = raw.collect(), []
    batch, read = counted_frame(spark, rows, raw.schema)

    def watched(df):
        cached.append((df.storageLevel.useMemory, "UpdateTime" in df.columns))
        return rejected_measurements(df)

    monkeypatch.setattr(sp, "rejected_measurements", watched)
    for _ in range(2):
        sp.write_cleaned_batch(batch, 0, f"{workdir}/clean", f"{workdir}/rejected")
    assert read.value == 2 * len(rows)
    assert cached == [(True, False)] * 2
    for name, want in (("clean", clean_measurements(raw)), ("rejected", rejected_measurements(raw))):
        got = spark.read.parquet(f"{workdir}/{name}").select(*want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_clean_stream_survives_restart(spark, workdir):
    raw = stats_frame(spark, [dict(raw_row(v, 11 + (i % 3)), UpdateTime=T0) for i, v in enumerate(
        [1, 2, 2, "x", -1, 3, 4, 5, 6, 7, 8, 9])])
    all_rows = raw.collect()
    _split_into_files(raw, f"{workdir}/in", 3, seed=1, rows=all_rows[:7])
    target, quarantine, ckpt = f"{workdir}/clean", f"{workdir}/rejected", f"{workdir}/ckpt"
    first = sp.start_clean_stream(_stream(spark, f"{workdir}/in", raw.schema), target, quarantine, ckpt,
                                  interval="0 seconds")
    first.processAllAvailable()
    first.stop()
    # More files arrive while the job is stopped; it restarts from its saved progress.
    _split_into_files(raw, f"{workdir}/in", 2, seed=2, rows=all_rows[7:])
    sp.start_clean_stream(_stream(spark, f"{workdir}/in", raw.schema), target, quarantine, ckpt,
                          available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(target).select("x", "y", "AQValue").collect())
    want = sorted(tuple(r) for r in clean_measurements(raw).select("x", "y", "AQValue").collect())
    assert got == want
    assert spark.read.parquet(quarantine).count() == 2


def test_merge_stream_equals_snapshot_in_any_order(spark, workdir):
    raw = deliveries(spark)
    for seed in (3, 4):
        base = f"{workdir}/m{seed}"
        _split_into_files(raw, f"{base}/in", 5, seed=seed)
        sp.start_merge_stream(_stream(spark, f"{base}/in", raw.schema), f"{base}/cur", f"{base}/ck", buckets=4,
                              available_now=True).awaitTermination()
        assert _values(sp.read_current(spark, f"{base}/cur")) == _values(dl.latest_delivery_snapshot(raw))


def test_merge_after_a_stop_between_removing_and_replacing_a_bucket(spark, workdir):
    raw = deliveries(spark)
    target = f"{workdir}/cur"
    sp.merge_into_current(spark, raw, target, 0, buckets=1)
    # The stop is staged by a table without the bucket, while the batch's staging is complete.
    os.rename(f"{target}/_bucket=0-of-1", f"{workdir}/removed")
    sp.merge_into_current(spark, raw.limit(1), target, 0, buckets=1)
    assert _values(sp.read_current(spark, target)) == _values(dl.latest_delivery_snapshot(raw))
    with pytest.raises(ValueError, match="buckets"):
        sp.merge_into_current(spark, raw, target, 1, buckets=2)


def test_merge_reads_a_batch_once_for_a_new_table_and_twice_for_a_stored_one(spark, workdir):
    raw = deliveries(spark)
    rows = raw.collect() * 8
    batch, read = counted_frame(spark, rows, raw.schema)
    for epoch, times in enumerate([1, 2]):
        before = read.value
        sp.merge_into_current(spark, batch, f"{workdir}/cur", epoch, buckets=4)
        # Asking whether a batch has rows reads its first partition.
        assert read.value - before <= times * len(rows) + len(rows) // 8
        assert _values(sp.read_current(spark, f"{workdir}/cur")) == _values(dl.latest_delivery_snapshot(raw))
    sp.merge_into_current(spark, batch.limit(0), f"{workdir}/none", 0)
    assert not os.path.exists(f"{workdir}/none")


def test_merge_with_a_new_checkpoint_on_an_existing_table(spark, workdir):
    raw = deliveries(spark)
    later = stats_frame(spark, [dict(raw_row(3, 11, SamplingPointLocalId="A"), UpdateTime=T0 + dt.timedelta(days=500)),
                                dict(raw_row(4, 14, SamplingPointLocalId="D"), UpdateTime=T0)])
    for run, rows in enumerate([raw, later]):
        rows.write.parquet(f"{workdir}/in{run}")
        sp.start_merge_stream(_stream(spark, f"{workdir}/in{run}", raw.schema), f"{workdir}/cur", f"{workdir}/ck{run}",
                              buckets=4, available_now=True).awaitTermination()
    assert _values(sp.read_current(spark, f"{workdir}/cur")) == _values(dl.latest_delivery_snapshot(raw.unionByName(later)))


def test_region_stats_stream_counts_every_row_once(spark, workdir):
    rows = [dict(raw_row(v, 11), UpdateTime=T0) for v in (1, 1, 4)] + [dict(raw_row(8, 16), UpdateTime=T0)]
    raw = stats_frame(spark, rows)
    _split_into_files(raw, f"{workdir}/in", 3, seed=5)
    index = build_region_index(spark.createDataFrame([("R1", square(10, 14)), ("R2", square(15, 19))],
                                                     "NUTS_ID string, WKT string"))
    sp.start_region_stats_stream(_stream(spark, f"{workdir}/in", raw.schema), index, f"{workdir}/s", f"{workdir}/ck",
                                 available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in sp.read_latest_stats(spark, f"{workdir}/s").collect())
    assert got == [("Country_1", "R1", 2.0, 1.0, 4.0), ("Country_1", "R2", 8.0, 8.0, 8.0)]


def test_ingest_stream_waits_for_headers(spark, workdir):
    from tests.test_jobs_and_files import DELIVERED

    lines = spark.createDataFrame(DELIVERED, "file_name string, line_no bigint, line string")
    _split_into_files(lines, f"{workdir}/in", 6, seed=9)
    base = f"{workdir}/ing"
    sp.start_ingest_stream(_stream(spark, f"{workdir}/in", lines.schema), f"{base}/staging", f"{base}/table",
                           f"{base}/quarantine", f"{base}/ck", available_now=True).awaitTermination()
    keys = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{base}/table").collect())
    assert keys == [("a.csv", 2), ("a.csv", 5), ("b.csv", 2), ("c.csv", 2)]
    bad = sorted((r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{base}/quarantine").collect())
    assert bad == [("a.csv", 4), ("b.csv", 3)]


def test_lines_without_a_header_end_in_quarantine(spark, workdir):
    lines = spark.createDataFrame([("a.csv", 1, "AQValue"), ("a.csv", 2, "1"), ("b.csv", 2, "1"), ("b.csv", 3, "")],
                                  "file_name string, line_no bigint, line string")
    sp.ingest_arrived_lines(spark, lines, 0, *(f"{workdir}/{name}" for name in ("staging", "table", "quarantine")))
    for _ in range(2):
        sp.quarantine_headless_files(spark, f"{workdir}/staging", f"{workdir}/quarantine")
    rows = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in rows] == [("b.csv", 2, "no_header")]


def grouping_columns(df):
    """The columns by which the first aggregation of a query groups whole rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"Aggregate \[(.*?)\]", plan)[-1]


def test_duplicate_rows_are_told_apart_by_a_digest_of_their_other_texts(spark):
    columns = "SamplingPointLocalId string, Pollutant string, AggregationType string, ReportingYear string, UpdateTime timestamp, Unit string, Validity string, AQValue string"
    key, time = ("p", "CO", "mean", "2019"), T0
    others = [("ab", "c", "1"), ("a", "bc", "1"), (None, "", "1"), ("", None, "1"), (None, None, "1"), (None, None, "1"), ("1:a", None, "1"), ("a", "-", "1")]
    df = spark.createDataFrame([(*key, time, *o) for o in others], columns)
    found = dl.exact_duplicate_rows(df)
    assert [r["copies"] for r in found.collect()] == [2]
    assert "Validity" not in grouping_columns(found)


def test_late_corrections_count_distinct_rows_without_holding_them_whole(spark):
    columns = "SamplingPointLocalId string, Pollutant string, AggregationType string, ReportingYear string, UpdateTime timestamp, Unit string, Validity string, AQValue string"
    key, later = ("p", "CO", "mean", "2019"), T0 + dt.timedelta(days=3)
    rows = [(*key, T0, "ab", "c", "1"), (*key, T0, "a", "bc", "1"), (*key, T0, "a", "bc", "1"), (*key, later, None, "", "2"), (*key, later, "", None, "2")]
    found = dl.late_corrections(spark.createDataFrame(rows, columns))
    assert [(r["deliveries"], r["days_late"]) for r in found.collect()] == [(4, 3)]
    assert "Validity" not in grouping_columns(found)


def test_late_corrections_shuffle_twice_and_take_missing_values_for_no_correction(spark):
    later = T0 + dt.timedelta(hours=30)
    given = {
        "same": [("1", T0), ("1", later)],
        "missing": [(None, T0), ("1", later)],
        "none": [(None, T0), (None, later)],
        "empty": [("", T0), ("1", later)],
        "zeros": [("1.0", later), ("1", T0), (None, None)],
        "timeless": [("1", None), ("2", T0)],
        "at once": [(None, T0), ("1", later), ("2", later)],
        None: [("1", T0), ("2", later)],
    }
    rows = [dict(raw_row(v, 11, SamplingPointLocalId=p, AQValue=v), UpdateTime=t) for p, vs in given.items() for v, t in vs]
    found = dl.late_corrections(stats_frame(spark, rows))
    got = {r["SamplingPointLocalId"]: (r["deliveries"], r["days_late"]) for r in found.collect()}
    assert got == {"empty": (2, 1), "zeros": (2, 1), None: (2, 1)}
    assert dl.late_corrections(stats_frame(spark, [])).isEmpty()
    plan = dl.late_corrections(stats_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
