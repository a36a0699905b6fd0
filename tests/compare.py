"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["aq_statistics", "nuts_regions", "nuts_features", "aq_report_lines", "aq_station_register"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same columns in order and the same multiset of rows (floats to 1e-9)."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    got = _rows([tuple(r) for r in spark_df.collect()])
    want = _rows(expected.astype(object).where(expected.notna(), None).itertuples(index=False, name=None))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
