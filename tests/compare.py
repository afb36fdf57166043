"""Helpers comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from diamondwx.sources.tables import TABLES


def duck_connect(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duck(base_dir: str, sql: str) -> list[dict]:
    con = duck_connect(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    return v


def _sorted(rows, digits):
    normed = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, expected, digits: int = 6) -> None:
    names, exp_rows = expected
    got_names, got_rows = spark_rows(spark_df)
    assert got_names == list(names), (got_names, names)
    a, b = _sorted(got_rows, digits), _sorted(exp_rows, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
