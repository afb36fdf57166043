"""Baseline lookups and comparisons against a plain-Python reading."""

import datetime as dt
import json
import math
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from diamondwx.plans import game_jobs, live_jobs, weather_jobs


def tofixed1(x):
    """Exact-binary rounding to one decimal, exact ties away from zero."""
    if (x * 4) == math.floor(x * 4) and math.floor(x * 4) % 2 == 1:
        return math.copysign(math.floor(abs(x) * 10 + 0.5) / 10, x)
    return float(f"{x:.1f}")


def test_month_baseline_lookup(spark, odd):
    wm = {(r.site_id, r.month_number): r.temperature
          for r in weather_jobs.weather_averages_monthly(spark, odd).collect()}
    gm = {(r.site_id, r.month_number): (r.avg_runs, r.avg_home_runs, r.avg_game_time_minutes)
          for r in game_jobs.game_averages_monthly(spark, odd).collect()}
    zones = {s["site_id"]: s["timezone"] for s in pq.read_table(f"{odd}/sites.parquet").to_pylist()}
    exp = set()
    for o in pq.read_table(f"{odd}/observation_docs.parquet").to_pylist():
        text = json.loads(o["body"])["properties"].get("timestamp")
        try:
            ts = dt.datetime.fromisoformat(text)
        except (TypeError, ValueError):
            ts = o["fetched_at"]
        zone = ZoneInfo(zones.get(o["site_id"]) or "UTC")
        month = ts.astimezone(zone).month
        key = (o["site_id"], month)
        exp.add((o["obs_id"], o["site_id"], month, wm.get(key)) + (gm.get(key) or (None, None, None)))
    assert {tuple(r) for r in live_jobs.month_baseline_lookup(spark, odd).collect()} == exp
