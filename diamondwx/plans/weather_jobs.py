"""Jobs over the game-day weather table: enrichment, labels and weather baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd
from diamondwx.operators import baselines as base
from diamondwx.operators import enrich
from diamondwx.operators.roles import detect_roles, project_roles
from diamondwx.plans.sql_fragments import fahrenheit as f_sql
from diamondwx.plans.sql_fragments import mph as mph_sql
from diamondwx.plans.sql_fragments import parse_date, round_even
from diamondwx.sources.tables import Tables


def enriched_weather(weather: DataFrame) -> DataFrame:
    """Weather rows as the summaries see them: enriched, with the date parsed."""
    return enrich.weather_enrich(weather).withColumn("date", parse_ymd(F.col("date")))


def weather_units_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game-day weather with ten imperial-unit columns appended."""
    return enrich.weather_units_convert(Tables(spark, base_dir).gameday_weather)


def weather_code_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weather row with the text meaning of its WMO code."""
    return enrich.weather_code_describe(Tables(spark, base_dir).gameday_weather)


def wind_compass_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weather row with the eight-point sector of its dominant wind."""
    return enrich.wind_compass_label(Tables(spark, base_dir).gameday_weather)


def wind_field_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each weather row with its wind named relative to the field."""
    return enrich.wind_field_label(Tables(spark, base_dir).gameday_weather)


def weather_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-column enriched game-day weather table (plus site_id)."""
    return enrich.weather_enrich(Tables(spark, base_dir).gameday_weather)


def column_roles_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched weather mapped onto date, temperature, wind, precipitation, humidity."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    return project_roles(rows, keys=["site_id"])


def _roles_of(rows: DataFrame) -> dict:
    return detect_roles([c for c in rows.columns if c != "site_id"])


def table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: weather row count and first and last date."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    return base.weather_summary(rows, _roles_of(rows)["date"])


def metric_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: mean temperature (F) and wind speed (mph) over all weather rows."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    r = _roles_of(rows)
    return base.metric_average(rows, r["temperature"], r["wind_speed"])


def precipitation_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: weather rows with any precipitation."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    return base.precipitation_days(rows, _roles_of(rows)["precipitation"])


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: temperature and wind series over the 120 earliest dates."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    r = _roles_of(rows)
    return base.daily_series(rows, {"temperature_over_time": r["temperature"],
                                    "wind_speed_over_time": r["wind_speed"]}, date_col=r["date"])


def weather_averages_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site: overall temperature, wind speed and humidity baseline."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    r = _roles_of(rows)
    return base.weather_means(rows, r["temperature"], r["wind_speed"], r["humidity"], by_month=False)


def weather_averages_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and calendar month: the weather baseline, years pooled."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    r = _roles_of(rows)
    return base.weather_means(rows, r["temperature"], r["wind_speed"], r["humidity"],
                              by_month=True, date_col=r["date"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_MEASURES = ["weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
             "apparent_temperature_max", "apparent_temperature_min", "precipitation_sum", "rain_sum",
             "snowfall_sum", "precipitation_hours", "windspeed_10m_max", "windgusts_10m_max",
             "wind_direction_10m_dominant"]
_UNITS = {
    "temperature_2m_max": ("_fahrenheit", f_sql),
    "temperature_2m_min": ("_fahrenheit", f_sql),
    "temperature_2m_mean": ("_fahrenheit", f_sql),
    "apparent_temperature_max": ("_fahrenheit", f_sql),
    "apparent_temperature_min": ("_fahrenheit", f_sql),
    "precipitation_sum": ("_inches", lambda c: round_even(f"({c} / 25.4)", 3)),
    "rain_sum": ("_inches", lambda c: round_even(f"({c} / 25.4)", 3)),
    "snowfall_sum": ("_inches", lambda c: round_even(f"({c} / 2.54)", 3)),
    "windspeed_10m_max": ("_mph", mph_sql),
    "windgusts_10m_max": ("_mph", mph_sql),
}
_WMO_SQL = ("(SELECT * FROM (VALUES (0,'Clear sky'),(1,'Mainly clear'),(2,'Partly cloudy'),"
            "(3,'Overcast'),(45,'Fog'),(48,'Depositing rime fog'),(51,'Light drizzle'),"
            "(53,'Moderate drizzle'),(55,'Dense drizzle'),(56,'Light freezing drizzle'),"
            "(57,'Dense freezing drizzle'),(61,'Slight rain'),(63,'Moderate rain'),(65,'Heavy rain'),"
            "(66,'Light freezing rain'),(67,'Heavy freezing rain'),(71,'Slight snow fall'),"
            "(73,'Moderate snow fall'),(75,'Heavy snow fall'),(77,'Snow grains'),"
            "(80,'Slight rain showers'),(81,'Moderate rain showers'),(82,'Violent rain showers'),"
            "(85,'Slight snow showers'),(86,'Heavy snow showers'),(95,'Thunderstorm'),"
            "(96,'Thunderstorm with slight hail'),(99,'Thunderstorm with heavy hail')) v(code, label))")
_COMPASS_SQL = ("(['N','NE','E','SE','S','SW','W','NW'])"
                "[(floor(((wind_direction_10m_dominant % 360 + 360) % 360 + 22.5) / 45)::BIGINT % 8) + 1]")
_FIELD_SQL = ("(['In from Left Center Field','In from Center','In from Right-Center Field',"
              "'In from Right Field','In from Right Field','Cross from Right Field Corner',"
              "'Out to Left Field','Out to Left Field','Out to Left Center Field',"
              "'Out to Dead Center Field','Out to Right Center Field','Out to Right Field',"
              "'Out to Right Field','Cross from Left Field Corner','In from Left Field',"
              "'In from Left Field'])"
              "[(floor(((wind_direction_10m_dominant % 360 + 360) % 360 + 11.25) / 22.5)::BIGINT % 16) + 1]")
_DESC_SQL = (f"coalesce((SELECT label FROM {_WMO_SQL} WHERE code = weather_code), 'Unknown')")

WEATHER_CODE_DESCRIBE_SQL = (
    f"SELECT site_id, date, weather_code, {_DESC_SQL} AS weather_code_description FROM gameday_weather")
WIND_COMPASS_LABEL_SQL = (
    f"SELECT site_id, date, wind_direction_10m_dominant, {_COMPASS_SQL} "
    "AS wind_direction_10m_dominant_cardinal FROM gameday_weather")
WIND_FIELD_LABEL_SQL = (
    f"SELECT site_id, date, wind_direction_10m_dominant, {_FIELD_SQL} "
    "AS wind_direction_10m_dominant_baseball FROM gameday_weather")
WEATHER_UNITS_CONVERT_SQL = (
    "SELECT *, " + ", ".join(f"{fn(c)} AS {c}{suf}" for c, (suf, fn) in _UNITS.items())
    + " FROM gameday_weather")


def enriched_select_sql(date_expr: str = "date", source: str = "gameday_weather", code_is_text: bool = False) -> str:
    """Enriched weather columns over ``source``; a text weather code matches as text."""
    parts = ["site_id", f"{date_expr} AS date"]
    desc = _DESC_SQL.replace("WHERE code = weather_code", "WHERE code::VARCHAR = weather_code") \
        if code_is_text else _DESC_SQL
    for c in _MEASURES:
        parts.append(c)
        if c == "weather_code":
            parts.append(f"{desc} AS weather_code_description")
        elif c in _UNITS:
            suf, fn = _UNITS[c]
            parts.append(f"{fn(c)} AS {c}{suf}")
        elif c == "wind_direction_10m_dominant":
            parts.append(f"{_COMPASS_SQL} AS {c}_cardinal")
            parts.append(f"{_FIELD_SQL} AS {c}_baseball")
    return "SELECT " + ", ".join(parts) + f" FROM {source}"


WEATHER_ENRICH_SQL = enriched_select_sql()
_ROWS = f"({enriched_select_sql(parse_date('date'))})"


def _mean_sql(c: str) -> str:
    return round_even(f"avg({c}::DECIMAL(20,1))::DOUBLE", 2)


COLUMN_ROLES_PROJECT_SQL = (
    "SELECT site_id, date, temperature_2m_mean_fahrenheit AS temperature, "
    "windspeed_10m_max_mph AS wind_speed, precipitation_sum_inches AS precipitation, "
    f"NULL::DOUBLE AS humidity FROM {_ROWS}")
TABLE_SUMMARY_SQL = (f"SELECT site_id, count(*) AS record_count, min(date) AS date_min, "
                     f"max(date) AS date_max FROM {_ROWS} GROUP BY site_id")
METRIC_AVERAGE_SQL = (f"SELECT site_id, {_mean_sql('temperature_2m_mean_fahrenheit')} AS avg_temperature, "
                      f"{_mean_sql('windspeed_10m_max_mph')} AS avg_wind_speed FROM {_ROWS} GROUP BY site_id")
PRECIPITATION_DAYS_SQL = (f"SELECT site_id, count(*) FILTER (WHERE coalesce(precipitation_sum_inches, 0) > 0) "
                          f"AS precipitation_days FROM {_ROWS} GROUP BY site_id")
WEATHER_AVERAGES_OVERALL_SQL = (
    f"SELECT site_id, {_mean_sql('temperature_2m_mean_fahrenheit')} AS temperature, "
    f"{_mean_sql('windspeed_10m_max_mph')} AS wind_speed, NULL::DOUBLE AS humidity "
    f"FROM {_ROWS} GROUP BY site_id")
WEATHER_AVERAGES_MONTHLY_SQL = (
    f"SELECT site_id, month(date)::INTEGER AS month_number, monthname(date) AS month, "
    f"{_mean_sql('temperature_2m_mean_fahrenheit')} AS temperature, "
    f"{_mean_sql('windspeed_10m_max_mph')} AS wind_speed, NULL::DOUBLE AS humidity, "
    f"count(*) AS record_count FROM {_ROWS} WHERE date IS NOT NULL GROUP BY ALL")
DAILY_SERIES_SQL = f"""
WITH s AS (
  SELECT site_id, 'temperature_over_time' AS series, date, temperature_2m_mean_fahrenheit AS v FROM {_ROWS}
  UNION ALL
  SELECT site_id, 'wind_speed_over_time', date, windspeed_10m_max_mph FROM {_ROWS}),
d AS (SELECT site_id, series, date, {_mean_sql('v')} AS value FROM s
      WHERE date IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT site_id, series, date, value FROM d
QUALIFY row_number() OVER (PARTITION BY site_id, series ORDER BY date) <= 120
"""
