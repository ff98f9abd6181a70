"""Line judgements of the delivered files checked against Python's csv module (sf0.01 and the
odd copy)."""

import csv
import os

import pytest

from landing_judge import expected
from velotrace.sources import landing, tables

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_reasons(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = tables.read_landing_lines(spark, d)
    want = expected(lines.toPandas())
    got = {
        (r["file_path"], r["line_no"]): r["reason"]
        for df in (landing.parse_ping_lines(lines), landing.parse_weather_lines(lines))
        for r in df.select("file_path", "line_no", "reason").collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_inventory(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = tables.read_landing_lines(spark, d)
    pdf = lines.toPandas()
    judged = expected(pdf)
    want = {}
    for path, g in pdf.groupby("file_path"):
        first = g[g.line_no == 1]["line"]
        data = [k for k in judged if k[0] == path]
        days = set()
        for r in g.itertuples():
            key = (path, r.line_no)
            if key in judged and judged[key] is None:
                text = r.line[:-1] if r.line.endswith("\r") else r.line
                if path.startswith("landing/pings/"):
                    days.add(next(csv.reader([text]))[15])
                else:
                    days.add(text.split(";")[0])
        want[path] = (
            len(g),
            len(data),
            sum(1 for k in data if judged[k] is not None),
            bool(len(first)) and first.iloc[0].startswith("\ufeff"),
            bool(g["line"].str.endswith("\r").any()),
            sorted(days),
        )
    got = {
        r["file_path"]: (r["lines"], r["data_lines"], r["failed_lines"], r["has_bom"], r["crlf"],
                         list(r["days"]))
        for r in landing.file_inventory(lines).collect()
    }
    assert got == want
