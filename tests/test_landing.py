"""Landing-file jobs against plain-Python parsing of every line."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from diamondwx.plans import load_jobs

WEATHER = ["weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
           "apparent_temperature_max", "apparent_temperature_min", "precipitation_sum", "rain_sum",
           "snowfall_sum", "precipitation_hours", "windspeed_10m_max", "windgusts_10m_max",
           "wind_direction_10m_dominant"]


@pytest.fixture(params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def raw(base):
    return pq.read_table(f"{base}/raw_lines.parquet").to_pylist()


def strip_cr(s):
    return s[:-1] if s.endswith("\r") else s


def test_gamelog_ingest_matches_csv_module(spark, base):
    games_fields = [f for f in spark.read.parquet(f"{base}/games.parquet").schema.fields
                    if f.name not in ("game_id", "site_id")]
    exp = {}
    for r in raw(base):
        if not r["source_file"].endswith(".txt"):
            continue
        line = strip_cr(r["line"])
        if line == "" or len(re.sub(r'"[^"]*"', "", line).split(",")) > 161:
            continue
        cells = next(csv.reader([line]))
        cells += [""] * (161 - len(cells))
        vals = []
        for f, c in zip(games_fields, cells):
            if c == "":
                vals.append(None)
            elif f.dataType.simpleString() == "bigint":
                vals.append(int(c) if re.fullmatch(r"-?[0-9]+", c.strip()) else None)
            else:
                vals.append(c)
        exp[r["line_id"]] = tuple(vals)
    got = {row[0]: tuple(row[3:]) for row in load_jobs.gamelog_ingest(spark, base).collect()}
    assert got.keys() == exp.keys()
    bad = [k for k in exp if got[k] != exp[k]]
    assert not bad, (exp[bad[0]], got[bad[0]])


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}", text):
        return None
    y, m, d = (int(x) for x in re.split(r"[/-]", text))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def number(text, integral):
    if text is None:
        return None
    try:
        return int(text.strip()) if integral else float(text)
    except ValueError:
        return None
