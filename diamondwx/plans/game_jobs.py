"""Jobs over the game table: date coercion, archive spans and game baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd
from diamondwx.operators import baselines as base
from diamondwx.plans.sql_fragments import parse_date
from diamondwx.sources.tables import Tables


def dates_coerce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game's date text and the calendar date it parses to (or null)."""
    g = Tables(spark, base_dir).games
    return g.select("game_id", F.col("date").alias("date_text"), parse_ymd(F.col("date")).alias("date"))


def archive_request_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: first and last parsed game date, which size the archive request."""
    g = Tables(spark, base_dir).games
    d = parse_ymd(F.col("date"))
    return g.select("site_id", d.alias("d")).where(F.col("d").isNotNull()).groupBy("site_id").agg(
        F.min("d").alias("start_date"), F.max("d").alias("end_date"),
        F.count(F.lit(1)).alias("game_rows"))


def game_averages_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: game count and mean runs, home runs by side and game length."""
    return base.game_averages(Tables(spark, base_dir).games, by_month=False)


def game_averages_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and calendar month: the game baseline, years pooled."""
    return base.game_averages(Tables(spark, base_dir).games, by_month=True)


LOAD_VALIDATION_COLUMNS = ["site_id", "rank", "date", "game_id", "home_team", "visiting_team",
                           "home_score", "visiting_score", "temperature_2m_max", "precipitation_sum",
                           "windspeed_10m_max"]


def earliest_joined_rows(games: DataFrame, weather: DataFrame, limit: int = 5) -> DataFrame:
    """Per site, the ``limit`` earliest game-weather join rows (date, then game_id).

    Every game with weather on its day yields at least one join row, so the answer
    lies within each site's ``limit`` earliest such games; those are chosen first
    and only they are joined and multiplied out.
    """
    day = parse_ymd(F.col("date").cast("string")).alias("date")
    g = games.select("site_id", day, "game_id", "home_team",
                     "visiting_team", "home_score", "visiting_score").where(F.col("date").isNotNull())
    w = weather.select("site_id", day, "temperature_2m_max",
                       "precipitation_sum", "windspeed_10m_max").where(F.col("date").isNotNull())
    w_rows = w.groupBy(*w.columns).agg(F.count(F.lit(1)).alias("weather_rows"))
    dated = g.join(w_rows.select("site_id", "date").distinct(), ["site_id", "date"], "left_semi")
    order = Window.partitionBy("site_id").orderBy("date", "game_id")
    first = dated.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit).drop("_n")
    joined = first.join(w_rows, ["site_id", "date"], "inner")
    joined = joined.withColumn("_c", F.explode(F.sequence(F.lit(1), F.col("weather_rows").cast("int"))))
    ranked = joined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select(*LOAD_VALIDATION_COLUMNS)


def earliest_joined_days(games: DataFrame, weather: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` earliest games joined to weather of their date, whose site the exports don't name."""
    days = weather.where(F.col("date").isNotNull())
    first = games.join(days, "date", "left_semi").orderBy("date", "game_id").limit(limit)
    return first.join(days, "date").orderBy("date", "game_id", "source_file", "line_no").select(
        *LOAD_VALIDATION_COLUMNS[2:], "source_file").limit(limit)


def print_loaded(tables: dict[str, DataFrame]) -> None:
    """Print each loaded table's row count and five sample rows."""
    for name, df in tables.items():
        print(f"{name}: {df.count()} rows")
        df.show(5, truncate=False, vertical=True)


def load_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site, the five earliest game-weather join rows, as a load check.

    Row counts and sample rows of both tables are printed.
    """
    t = Tables(spark, base_dir)
    print_loaded({"games": t.games, "gameday_weather": t.gameday_weather})
    return earliest_joined_rows(t.games, t.gameday_weather)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_G = f"(SELECT *, {parse_date('date')} AS d FROM games)"


def _r2(expr: str) -> str:
    return f"(round({expr} * 100) / 100)"


_GAME_MEANS = (
    f"{_r2('avg(home_score + visiting_score)')} AS avg_runs, "
    f"{_r2('avg(home_home_runs + visiting_home_runs)')} AS avg_home_runs, "
    f"{_r2('avg(home_home_runs)')} AS avg_home_team_home_runs, "
    f"{_r2('avg(visiting_home_runs)')} AS avg_visiting_team_home_runs, "
    f"{_r2('avg(game_time_minutes)')} AS avg_game_time_minutes")

DATES_COERCE_SQL = f"SELECT game_id, date AS date_text, {parse_date('date')} AS date FROM games"
ARCHIVE_REQUEST_SPAN_SQL = (f"SELECT site_id, min(d) AS start_date, max(d) AS end_date, count(*) AS game_rows "
                            f"FROM {_G} WHERE d IS NOT NULL GROUP BY site_id")
GAME_AVERAGES_OVERALL_SQL = f"SELECT site_id, count(*) AS game_count, {_GAME_MEANS} FROM games GROUP BY site_id"
GAME_AVERAGES_MONTHLY_SQL = (
    f"SELECT site_id, month(d)::INTEGER AS month_number, monthname(d) AS month, count(*) AS game_count, "
    f"{_GAME_MEANS} FROM {_G} WHERE d IS NOT NULL GROUP BY ALL")
LOAD_VALIDATION_SQL = f"""
WITH j AS (
  SELECT g.site_id, g.d AS date, g.game_id, g.home_team, g.visiting_team, g.home_score, g.visiting_score,
         w.temperature_2m_max, w.precipitation_sum, w.windspeed_10m_max
  FROM {_G} g JOIN (SELECT *, {parse_date('date')} AS d FROM gameday_weather) w
    ON g.site_id = w.site_id AND g.d = w.d)
SELECT site_id, rank::INTEGER AS rank, date, game_id, home_team, visiting_team, home_score, visiting_score,
       temperature_2m_max, precipitation_sum, windspeed_10m_max
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date, game_id) AS rank FROM j)
WHERE rank <= 5
"""
