"""Builders of small made-up inputs for tests (every row is invented for the test)."""

from __future__ import annotations

RAW_COLUMNS = [
    "CountryOrTerritory",
    "ReportingYear",
    "SamplingPointLocalId",
    "SamplingPoint_Latitude",
    "SamplingPoint_Longitude",
    "Pollutant",
    "AggregationType",
    "Validity",
    "Verification",
    "DataCoverage",
    "AQValue",
]

CO = "Carbon monoxide (air)"


def square(a: float, b: float) -> str:
    return f"POLYGON (({a} {a}, {a} {b}, {b} {b}, {b} {a}, {a} {a}))"


#: Regions of different shapes, each with three points strictly inside; ``OUTSIDE`` lies in none.
SHAPES = {
    "KA": ("POLYGON ((0 0, 6 0, 3 5, 0 0))", [(3, 1), (2, 2), (3, 3)]),
    "KB": ("POLYGON ((10 0, 18 0, 18 3, 13 3, 13 8, 10 8, 10 0))", [(11, 7), (17, 1), (12, 4)]),
    "KC": ("POLYGON ((20 0, 29 0, 29 9, 20 9, 20 0), (23 3, 23 6, 26 6, 26 3, 23 3))", [(21, 1), (28, 8), (24.5, 7)]),
    "KD": ("MULTIPOLYGON (((30 0, 33 0, 33 3, 30 0)), ((36 5, 39 5, 39 8, 36 8, 36 5)))", [(32, 1), (38, 6), (37, 7)]),
    "KE": ("POLYGON ((40 2, 44 0, 48 2, 46 7, 42 7, 40 2))", [(44, 3), (43, 5), (45, 1)]),
    "KF": ("POLYGON((50 0, 50 4, 58 4, 58 0, 50 0))", [(51, 1), (57, 3), (54, 2)]),
}
OUTSIDE = (24.5, 4.5)


def shaped(*codes: str) -> list[tuple[str, str]]:
    return [(code, SHAPES[code][0]) for code in codes]


def reading(value, code: str, point: int = 0, country="Norland", year="2019", **overrides) -> dict:
    """A clean raw row at one of the points inside a region of ``SHAPES``."""
    return raw_row(value, SHAPES[code][1][point], country, year, **overrides)


def raw_row(value, at, country="Country_1", year="2019", **overrides) -> dict:
    """One raw statistics row, all text, a clean carbon monoxide reading unless overridden.

    ``at`` is either one number (the point ``(at, at)``) or an ``(x, y)`` pair.
    """
    x, y = (at, at) if not isinstance(at, tuple) else at
    row = {
        "CountryOrTerritory": country,
        "ReportingYear": str(year),
        "SamplingPointLocalId": f"SPO.{country}.{x}.{y}",
        "SamplingPoint_Latitude": None if y is None else str(y),
        "SamplingPoint_Longitude": None if x is None else str(x),
        "Pollutant": CO,
        "AggregationType": "Annual mean / 1 calendar year",
        "Validity": "Valid",
        "Verification": "Verified",
        "DataCoverage": "95",
        "AQValue": None if value is None else str(value),
    }
    row.update(overrides)
    return row


def raw_frame(spark, rows: list[dict]):
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], schema)


def regions_frame(spark, regions: list[tuple[str, str]]):
    return spark.createDataFrame(regions, "NUTS_ID string, WKT string")
