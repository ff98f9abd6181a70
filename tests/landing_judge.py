"""A plain-Python judge of delivered lines, written independently of the Spark parser."""

import csv
import re

from velotrace import schemas

WIDTHS = {c.name: c.width for c in schemas.PING_STAGING if c.width}
REQUIRED = [c.name for c in schemas.PING_STAGING if c.required]


def is_int(v):
    try:
        x = int(v)
    except ValueError:
        return False
    return -(2**31) <= x < 2**31 and v.strip() == v and "_" not in v


def is_float(v):
    try:
        float(v)
    except ValueError:
        return False
    return v.strip() == v and v.lower() not in ("nan", "inf", "-inf", "+inf", "infinity") and "_" not in v


def judge_ping(text, folder_day):
    fields = next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))
    if len(fields) != 17:
        return "fields"
    row = dict(zip(schemas.PING_COLUMNS, [f if f != "" else None for f in fields]))
    for name, check in (("lat", is_float), ("lng", is_float), ("energyLevel", is_int), ("time", is_int)):
        if row[name] is not None and not check(row[name]):
            return "type"
    if any(row[n] is None for n in REQUIRED):
        return "null"
    if any(row[n] is not None and len(row[n].encode()) > w for n, w in WIDTHS.items()):
        return "width"
    if row["dd"] != folder_day:
        return "day"
    return None


def judge_weather(text):
    f = text.split(";")
    if len(f) != 7:
        return "fields"
    if any(v == "" for v in f):
        return "null"
    if not (is_int(f[3]) and is_int(f[4]) and is_int(f[6])):
        return "type"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", f[5]):
        return "type"
    if len(f[0].encode()) > 10 or len(f[1].encode()) > 50 or len(f[2].encode()) > 50:
        return "width"
    return None


def expected(pdf):
    out = {}
    for r in pdf.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or text == "":
            continue
        if r.file_path.startswith("landing/pings/"):
            out[(r.file_path, r.line_no)] = judge_ping(text, r.file_path.split("/")[2])
        elif r.file_path.startswith("landing/weather/"):
            out[(r.file_path, r.line_no)] = judge_weather(text)
    return out
