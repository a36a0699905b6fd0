"""WKT parsing round trip: random shapes written with random spacing parse back to the same numbers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.operators.regions import parse_regions
from tests.helpers import regions_frame

coord = st.floats(min_value=-180, max_value=180, allow_nan=False, allow_infinity=False)
ring = st.lists(st.tuples(coord, coord), min_size=3, max_size=8).map(lambda pts: pts + [pts[0]])
polygon = st.lists(ring, min_size=1, max_size=3)
shape = st.lists(polygon, min_size=1, max_size=3)
space = st.sampled_from(["", " ", "  ", "\t"])


def _number(v: float, style: int) -> str:
    return [repr(v), f"{v:.17e}", f"{v:.17g}"][style]


@st.composite
def wkt_text(draw):
    parts = draw(shape)
    multi = len(parts) > 1 or draw(st.booleans())
    style = draw(st.integers(0, 2))
    sp = draw(space)

    def ring_text(r):
        return "(" + f"{sp},{sp}".join(f"{_number(x, style)} {_number(y, style)}" for x, y in r) + ")"

    def poly_text(p):
        return "(" + f"{sp},{sp}".join(ring_text(r) for r in p) + ")"

    word = draw(st.sampled_from(["POLYGON", "polygon", "Polygon"])) if not multi else draw(
        st.sampled_from(["MULTIPOLYGON", "MultiPolygon"]))
    body = poly_text(parts[0]) if not multi else "(" + f"{sp},{sp}".join(poly_text(p) for p in parts) + ")"
    expected = [[[[x, y] for x, y in r] for r in p] for p in (parts if multi else parts[:1])]
    return f"{word}{sp}{body}", expected


@settings(max_examples=25, deadline=None)
@given(st.lists(wkt_text(), min_size=1, max_size=5))
def test_parse_round_trip(spark, cases):
    regions = regions_frame(spark, [(f"R{i}", text) for i, (text, _) in enumerate(cases)])
    got = {r["NUTS_ID"]: r["geometry"] for r in parse_regions(regions).collect()}
    for i, (_, expected) in enumerate(cases):
        assert got[f"R{i}"] == expected
