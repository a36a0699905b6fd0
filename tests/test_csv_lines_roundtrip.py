"""Delivered CSV lines: random rows written by Python's csv module parse back by header."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.operators.delivered import REQUIRED_COLUMNS, malformed_lines, parse_report_lines

text = st.text(alphabet=st.sampled_from(list('ab 1.,"é-')), max_size=6)


@st.composite
def files(draw):
    header = draw(st.permutations(REQUIRED_COLUMNS + ["Comment"]))
    quote_all = draw(st.booleans())
    rows = draw(st.lists(st.lists(text, min_size=len(header), max_size=len(header)), min_size=1, max_size=4))
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="\n")
    writer.writerow(header)
    writer.writerows(rows)
    return list(header), rows, out.getvalue().split("\n")[:-1]


@settings(max_examples=20, deadline=None)
@given(st.lists(files(), min_size=1, max_size=3))
def test_lines_parse_back(spark, made):
    lines, expected = [], {}
    for i, (header, rows, text_lines) in enumerate(made):
        name = f"f{i}.csv"
        lines += [(name, n + 1, t) for n, t in enumerate(text_lines)]
        for n, row in enumerate(rows):
            values = dict(zip(header, row))
            expected[(name, n + 2)] = tuple(values[c] or None for c in REQUIRED_COLUMNS)
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c in REQUIRED_COLUMNS)
           for r in parse_report_lines(df).collect()}
    assert got == expected


def test_fields_with_quotes_around_a_part(spark):
    # Made-up lines; only the last one leaves a quote open.
    made = ["Pollutant,AQValue", '"x"y,b', '5" by 6" pipe,b', 'a "1,2" b,"c""d"', '"",""""', 'x,"b']
    lines = spark.createDataFrame([("f.csv", n + 1, t) for n, t in enumerate(made)], "file_name string, line_no bigint, line string")
    parsed = {r["line_no"]: (r["Pollutant"], r["AQValue"]) for r in parse_report_lines(lines).collect()}
    assert parsed == {2: ('"x"y', "b"), 3: ('5" by 6" pipe', "b"), 4: ('a "1,2" b', 'c"d'), 5: (None, '"')}
    assert [(r["line_no"], r["reason"]) for r in malformed_lines(lines).collect()] == [(6, "open_quote")]
