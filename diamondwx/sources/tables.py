"""Parquet tables of the ballpark data set.

Each table is one parquet dataset ``<base>/<name>.parquet``.  Readers return lazy
DataFrames; column pruning and filters reach the scan through Catalyst, so callers
select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sites",
    "games",
    "gameday_weather",
    "raw_lines",
    "archive_payloads",
    "forecast_docs",
    "observation_docs",
    "today_forecasts",
)

# The fourteen weather measures of a game-day weather row, in table order.
WEATHER_MEASURES = [
    "weather_code",
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "windspeed_10m_max",
    "windgusts_10m_max",
    "wind_direction_10m_dominant",
]

LONG_MEASURES = ("weather_code", "wind_direction_10m_dominant")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the data set from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, d).games``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
