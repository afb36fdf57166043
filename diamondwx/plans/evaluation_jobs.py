"""Jobs that hold predictions and forecasts against what happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.angles import circular_delta, field_sector
from diamondwx.functions.rounding import half_away
from diamondwx.operators.backtest import METRICS, day_outcomes, prediction_errors, unique_history
from diamondwx.operators import effects
from diamondwx.operators.enrich import fahrenheit, kmh_to_mph
from diamondwx.operators.similarity import DEFAULT_TOLERANCE
from diamondwx.plans.archive_jobs import DAILY_WEATHER_LATEST_SQL
from diamondwx.plans.sql_fragments import fahrenheit as fahrenheit_sql
from diamondwx.plans.sql_fragments import history_sql
from diamondwx.plans.sql_fragments import mph as mph_sql
from diamondwx.plans.weather_jobs import WIND_FIELD_LABEL_SQL
from diamondwx.session import shared_dir
from diamondwx.sources import archive
from diamondwx.sources.tables import Tables


def similarity_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park and metric: errors of similar-weather averages and of plain ones on past games."""
    t = Tables(spark, base_dir)
    shared_dir(spark)
    return prediction_errors(day_outcomes(t.games, t.gameday_weather).checkpoint())


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park: published forecasts of a day against the weather that the archive has for it."""
    t = Tables(spark, base_dir)
    forecasts = t.today_forecasts.select(
        "site_id",
        F.try_to_date(F.substring("today.forecastDate", 1, 10), "yyyy-MM-dd").alias("date"),
        F.col("today.highTemperatureF").alias("high"),
        F.col("today.windSpeedMph").alias("wind"),
        F.col("today.windDirectionDegrees").alias("direction"),
    )
    compared = ["temperature_2m_max", "windspeed_10m_max", "wind_direction_10m_dominant"]
    days = archive.daily_archive_unnest(t.archive_payloads).select("site_id", "date", "fetched_at", "payload_id", *compared)
    recorded = archive.daily_weather_latest(days).select(
        "site_id",
        "date",
        F.lit(True).alias("recorded"),
        fahrenheit(F.col("temperature_2m_max")).alias("recorded_high"),
        kmh_to_mph(F.col("windspeed_10m_max")).alias("recorded_wind"),
        F.col("wind_direction_10m_dominant").alias("recorded_direction"),
    )

    def both(value: Column) -> Column:
        return F.when(F.col("high").isNotNull() & F.col("recorded_high").isNotNull(), value)

    off = circular_delta(F.col("direction"), F.col("recorded_direction"))
    return forecasts.join(recorded, ["site_id", "date"], "left").groupBy("site_id").agg(
        F.count("*").alias("forecast_count"),
        F.count("recorded").alias("checked_count"),
        F.avg(both(F.col("high"))).alias("avg_forecast_high_f"),
        F.avg(both(F.col("recorded_high"))).alias("avg_recorded_high_f"),
        F.avg(F.abs(F.col("high") - F.col("recorded_high"))).alias("high_error_f"),
        F.avg(F.abs(F.col("wind") - F.col("recorded_wind"))).alias("wind_error_mph"),
        F.avg((off <= DEFAULT_TOLERANCE.wind_direction_degrees).cast("int")).alias("direction_hit_share"),
    )


def scoring_by_wind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park and wind direction relative to the field: games, runs, home runs and minutes."""
    t = Tables(spark, base_dir)
    names = {"avg_runs": "runs", "avg_home_runs": "home_runs", "avg_game_time_minutes": "minutes"}
    games = unique_history(t.games, t.gameday_weather).where("wind_direction_degrees is not null")
    games = games.withColumn("field_wind", field_sector(F.col("wind_direction_degrees")))
    averages = [half_away(F.avg(METRICS[metric]), 2).alias(name) for name, metric in names.items()]
    # One pass gives both the sectors and, with field_wind null, the whole park.
    rows = games.groupingSets([["site_id", "field_wind"], ["site_id"]], "site_id", "field_wind").agg(
        F.count("*").alias("game_count"), *averages
    )
    parks = rows.where("field_wind is null").select("site_id", *(F.col(name).alias(f"site_{name}") for name in names))
    return rows.where("field_wind is not null").join(parks, "site_id")


def weather_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park and metric: what a warmer day or wind blowing out adds, and how sure that is."""
    t = Tables(spark, base_dir)
    return effects.weather_effects(unique_history(t.games, t.gameday_weather))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_UNIQUE_HISTORY_SQL = history_sql().replace("FROM games g", "FROM (SELECT DISTINCT ON (game_id) * FROM games) g").replace(
    "JOIN gameday_weather w", "JOIN (SELECT DISTINCT * FROM gameday_weather) w"
)

SIMILARITY_BACKTEST_SQL = f"""
WITH h AS (SELECT *, round(temperature_f * 10)::BIGINT AS t, round(wind_speed_mph * 10)::BIGINT AS w,
                  wind_direction_degrees AS d FROM ({_UNIQUE_HISTORY_SQL}) WHERE date IS NOT NULL),
p AS (
  SELECT a.game_id, avg(b.total_runs) AS runs, avg(b.total_home_runs) AS home_runs, avg(b.game_time_minutes) AS minutes
  FROM h a JOIN h b ON a.site_id = b.site_id AND b.date < a.date AND abs(a.t - b.t) <= 50 AND abs(a.w - b.w) <= 50
   AND least(abs(a.d - b.d), 360 - abs(a.d - b.d)) <= 22
  GROUP BY a.game_id),
q AS (
  SELECT a.game_id, avg(b.total_runs) AS runs, avg(b.total_home_runs) AS home_runs, avg(b.game_time_minutes) AS minutes
  FROM h a JOIN h b ON a.site_id = b.site_id AND b.date < a.date GROUP BY a.game_id),
e AS (
  SELECT h.site_id, unnest(['runs', 'home_runs', 'minutes']) AS metric,
         unnest([h.total_runs, h.total_home_runs, h.game_time_minutes]) AS own,
         unnest([p.runs, p.home_runs, p.minutes]) AS near, unnest([q.runs, q.home_runs, q.minutes]) AS plain
  FROM h LEFT JOIN p USING (game_id) LEFT JOIN q USING (game_id))
SELECT site_id, metric, count(near - own) AS tested_games, avg(abs(near - own)) AS similar_error,
       avg(abs(plain - own)) FILTER (WHERE near IS NOT NULL) AS plain_error
FROM e GROUP BY site_id, metric
"""

FORECAST_ACCURACY_SQL = f"""
WITH r AS (
  SELECT site_id, date, {fahrenheit_sql('temperature_2m_max')} AS t, {mph_sql('windspeed_10m_max')} AS w,
         wind_direction_10m_dominant AS d
  FROM ({DAILY_WEATHER_LATEST_SQL})),
f AS (
  SELECT site_id, try_cast(left(today.forecastDate, 10) AS DATE) AS date, today.highTemperatureF AS ft,
         today.windSpeedMph AS fw, today.windDirectionDegrees AS fd FROM today_forecasts)
SELECT f.site_id, count(*) AS forecast_count, count(r.site_id) AS checked_count,
       avg(ft) FILTER (WHERE t IS NOT NULL) AS avg_forecast_high_f, avg(t) FILTER (WHERE ft IS NOT NULL) AS avg_recorded_high_f,
       avg(abs(ft - t)) AS high_error_f, avg(abs(fw - w)) AS wind_error_mph,
       avg((least(abs(fd - d), 360 - abs(fd - d)) <= 22)::INTEGER) AS direction_hit_share
FROM f LEFT JOIN r ON f.site_id = r.site_id AND f.date = r.date GROUP BY f.site_id
"""

SCORING_BY_WIND_SQL = f"""
WITH h AS (
  SELECT h.*, l.wind_direction_10m_dominant_baseball AS field_wind
  FROM ({_UNIQUE_HISTORY_SQL}) h
  JOIN (SELECT DISTINCT wind_direction_10m_dominant, wind_direction_10m_dominant_baseball FROM ({WIND_FIELD_LABEL_SQL})) l
    ON h.wind_direction_degrees = l.wind_direction_10m_dominant),
s AS (
  SELECT site_id, round(avg(total_runs) * 100) / 100 AS site_avg_runs,
         round(avg(total_home_runs) * 100) / 100 AS site_avg_home_runs,
         round(avg(game_time_minutes) * 100) / 100 AS site_avg_game_time_minutes
  FROM h GROUP BY site_id)
SELECT site_id, field_wind, count(*) AS game_count, round(avg(total_runs) * 100) / 100 AS avg_runs,
       round(avg(total_home_runs) * 100) / 100 AS avg_home_runs,
       round(avg(game_time_minutes) * 100) / 100 AS avg_game_time_minutes,
       any_value(site_avg_runs) AS site_avg_runs, any_value(site_avg_home_runs) AS site_avg_home_runs,
       any_value(site_avg_game_time_minutes) AS site_avg_game_time_minutes
FROM h JOIN s USING (site_id) GROUP BY site_id, field_wind
"""
