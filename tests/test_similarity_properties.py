"""The grid band join against a plain nested-loop reading, on made-up rows."""

import itertools

from pyspark.sql import functions as F

from diamondwx.functions.angles import circular_delta


def naive(targets, history, tol, same_site=True):
    out = set()
    for t, h in itertools.product(targets, history):
        if same_site and t[1] != h[0]:
            continue
        if None in h[1:4]:
            continue
        a = abs(h[3] - t[4])
        dd = min(a, 360 - a)
        if abs(h[1] - t[2]) <= tol.temperature_f and abs(h[2] - t[3]) <= tol.wind_speed_mph \
                and dd <= tol.wind_direction_degrees:
            out.add((t[0], h[0], h[1], h[2], h[3]))
    return out


# Made-up targets and history values around the tolerance edges, wrap at north,
# out-of-range bearings and nulls.
TARGETS = [(1, 7, 47, 8, 202), (2, 7, 0, 0, 0), (3, 8, 90, 30, 350), (4, 7, 60, 10, 180)]
HISTORY = [
    (7, 47.0, 8.0, 202), (7, 52.0, 13.0, 224), (7, 52.1, 8.0, 202), (7, 42.0, 3.0, 180),
    (7, 0.0, 0.0, 338), (7, 0.0, 0.0, 337), (7, 0.0, 0.0, 360), (7, -5.0, 5.0, 22),
    (7, 60.0, 10.0, -200), (7, 60.0, 10.0, 720), (7, 60.0, None, 180), (7, None, 10.0, 180),
    (8, 90.0, 30.0, 10), (8, 95.0, 25.0, 328), (8, 90.0, 30.0, 327), (7, 90.0, 30.0, 350),
    (7, 42.1, 8.0, 202), (7, 41.9, 8.0, 202), (7, 51.9, 3.0, 190), (7, -5.1, 4.9, 0), (7, -0.1, 0.1, 21),
    (7, 60.0, 15.0, 180), (7, 60.0, 15.1, 180), (7, 55.0, 5.0, 158),
]


def frames(spark):
    t = spark.createDataFrame(TARGETS, "forecast_id long, site_id long, target_temperature_f long, "
                                       "target_wind_speed_mph long, target_wind_direction_degrees long")
    h = spark.createDataFrame(HISTORY, "site_id long, temperature_f double, wind_speed_mph double, "
                                       "wind_direction_degrees long")
    return t, h


def test_circular_delta_symmetric(spark):
    pairs = [(a, b) for a in range(0, 361, 7) for b in range(0, 361, 11)]
    df = spark.createDataFrame(pairs, "a long, b long")
    bad = df.where(circular_delta(F.col("a"), F.col("b")) != circular_delta(F.col("b"), F.col("a"))).count()
    assert bad == 0


def busy_day(spark):
    """Made-up games of one park: 30 on a day that has 30 weather rows, and 2 on the day before."""
    games = [(i, 7, f"2024/05/{10 if i < 30 else 9:02}", i % 7) for i in range(32)]
    games = spark.createDataFrame(games, "game_id long, site_id long, date string, home_score long").selectExpr(
        "*", "'A' as home_team", "'B' as visiting_team", "1L as visiting_score",
        "0L as home_home_runs", "1L as visiting_home_runs", "180L as game_time_minutes")
    days = [(7, f"2024/05/{10 if i < 30 else 9:02}") for i in range(32)]
    weather = spark.createDataFrame(days, "site_id long, date string").selectExpr(
        "*", "10.0D as temperature_2m_mean", "10.0D as windspeed_10m_max",
        "180L as wind_direction_10m_dominant")
    targets = spark.createDataFrame([(1, 7, 50, 6, 180), (2, 7, 50, 6, 180), (3, 7, 90, 6, 180)], frames(spark)[0].schema)
    return targets, games, weather
