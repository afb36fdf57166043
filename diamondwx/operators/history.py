"""Games joined with their game-day weather ("history rows").

The weather table holds one row per game, so a doubleheader day has two equal
weather rows and the date join multiplies: two games and two weather rows give four
history rows.  That multiplication is the defined result and is kept.

To keep the join itself cheap at scale, weather is first reduced to one row per
distinct (site, date, weather values) with a multiplicity ``weather_rows``; games
join that on (site_id, date) and the multiplication is restored afterwards with a
local ``explode``, so the shuffle moves each weather value once instead of once per
game.  Aggregating jobs never expand the multiplicity; they weight by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd
from diamondwx.operators.enrich import fahrenheit, kmh_to_mph

GAME_COLUMNS = [
    "game_id",
    "site_id",
    "date",
    "home_team",
    "visiting_team",
    "total_runs",
    "total_home_runs",
    "game_time_minutes",
]

HISTORY_COLUMNS = GAME_COLUMNS + ["temperature_f", "wind_speed_mph", "wind_direction_degrees"]


def game_rows(games: DataFrame) -> DataFrame:
    """Games with a parsed date, totals of runs and home runs; undated games dropped."""
    return games.select(
        "game_id",
        "site_id",
        parse_ymd(F.col("date")).alias("date"),
        "home_team",
        "visiting_team",
        (F.col("home_score") + F.col("visiting_score")).alias("total_runs"),
        (F.col("home_home_runs") + F.col("visiting_home_runs")).alias("total_home_runs"),
        "game_time_minutes",
    ).where(F.col("date").isNotNull())


def weather_points(weather: DataFrame, dedupe: bool = False) -> DataFrame:
    """One row per site, parsed date and derived weather, with its row count.

    ``temperature_f`` is the daily mean in Fahrenheit and ``wind_speed_mph`` the
    daily maximum in mph, each rounded to 1 decimal as stored.  ``weather_rows`` is
    how many weather rows carry those values (1 everywhere when ``dedupe``).
    """
    pts = weather.select(
        "site_id",
        parse_ymd(F.col("date")).alias("date"),
        fahrenheit(F.col("temperature_2m_mean")).alias("temperature_f"),
        kmh_to_mph(F.col("windspeed_10m_max")).alias("wind_speed_mph"),
        F.col("wind_direction_10m_dominant").cast("long").alias("wind_direction_degrees"),
    ).where(F.col("date").isNotNull())
    keys = ["site_id", "date", "temperature_f", "wind_speed_mph", "wind_direction_degrees"]
    grouped = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("weather_rows"))
    if dedupe:
        # Rows of one site and date are copies; keep one value set per site-day.
        grouped = grouped.groupBy("site_id", "date").agg(
            F.max_by(F.struct(*keys[2:]), F.struct(*keys[2:])).alias("w")
        ).select("site_id", "date", "w.*", F.lit(1).cast("long").alias("weather_rows"))
    return grouped


def expand(df: DataFrame, count_col: str = "weather_rows") -> DataFrame:
    """Repeat each row ``count_col`` times (a narrow, local operation)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int")))
                         ).drop("_copy", count_col)


def games_weather_join(games: DataFrame, weather: DataFrame, dedupe: bool = False) -> DataFrame:
    """History rows: every dated game paired with every weather row of its site-day."""
    joined = game_rows(games).join(weather_points(weather, dedupe), ["site_id", "date"], "inner")
    return expand(joined).select(*HISTORY_COLUMNS)


def history_profile(games: DataFrame, weather: DataFrame, by_site: bool = True) -> DataFrame:
    """History pre-aggregated by weather values, for summaries over matches.

    One row per (site_id,) temperature_f, wind_speed_mph and direction: the number of
    history rows and, for runs, home runs and minutes, the sum and count of non-null
    values.  Games are first reduced per site-day (map-side partial aggregation), so
    a park with many games per day never ships those games individually.
    """
    per_day = game_rows(games).groupBy("site_id", "date").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("total_runs").alias("runs_sum"),
        F.count("total_runs").alias("runs_n"),
        F.sum("total_home_runs").alias("hr_sum"),
        F.count("total_home_runs").alias("hr_n"),
        F.sum("game_time_minutes").alias("min_sum"),
        F.count("game_time_minutes").alias("min_n"),
    )
    pts = weather_points(weather)
    m = F.col("weather_rows")
    joined = per_day.join(pts, ["site_id", "date"], "inner")
    keys = (["site_id"] if by_site else []) + [
        "temperature_f", "wind_speed_mph", "wind_direction_degrees"]
    return joined.groupBy(*keys).agg(
        F.sum(F.col("games") * m).alias("rows"),
        F.sum(F.col("runs_sum") * m).alias("runs_sum"),
        F.sum(F.col("runs_n") * m).alias("runs_n"),
        F.sum(F.col("hr_sum") * m).alias("hr_sum"),
        F.sum(F.col("hr_n") * m).alias("hr_n"),
        F.sum(F.col("min_sum") * m).alias("min_sum"),
        F.sum(F.col("min_n") * m).alias("min_n"),
    )
