"""The joined game and weather history, built from landed files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd, ymd_text
from diamondwx.operators.enrich import weather_enrich
from diamondwx.operators.history import HISTORY_COLUMNS, games_weather_join
from diamondwx.session import shared_dir
from diamondwx.sources import archive, landing
from diamondwx.sources.gamelog import GAMELOG_SCHEMA
from diamondwx.sources.sinks import publish_table, write_quarantine
from diamondwx.sources.tables import WEATHER_MEASURES, Tables


def match_sites(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Log records with the site of their park_id (the smallest, if several share it), or null."""
    parks = sites.groupBy("park_id").agg(F.min("site_id").alias("site_id"))
    return records.join(parks, "park_id", "left")


def unmatched_records(records: DataFrame, days: DataFrame) -> DataFrame:
    """Records that give no history row, with the first thing they lack: date, site or weather."""
    found = records.join(days.select("site_id", "date", F.lit(True).alias("has_weather")), ["site_id", "date"], "left")
    lacks = (
        F.when(F.col("date").isNull(), "date").when(F.col("site_id").isNull(), "site").when(F.col("has_weather").isNull(), "weather")
    )
    return found.select("line_id", "source_file", "line_no", "park_id", "site_id", "date", lacks.alias("lacks")).where("lacks is not null")


def history_from_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed game record paired with the weather rows of its site-day.

    Reads the landed game logs, the weather archive's responses and the sites; no loaded table.
    Publishes ``raw.landed_games`` and ``raw.landed_gameday_weather``, one row for each record
    with weather, so a day of n records pairs into n x n rows. Over-long records and unusable
    responses go to quarantines, and records without a date, site or weather to
    ``raw.landed_games_unmatched``. Logs and responses are parsed once; all else reads the results.
    """
    t = Tables(spark, base_dir)
    shared_dir(spark)
    records = match_sites(landing.gamelog_ingest(t.raw_lines, GAMELOG_SCHEMA), t.sites)
    records = records.withColumn("date", parse_ymd(F.col("date")))
    records = spark.read.schema(records.schema).parquet(publish_table(spark, records, "raw.landed_games"))
    write_quarantine(spark, landing.gamelog_rejects(t.raw_lines), "gamelog_records")

    responses = archive.parse_archive(t.archive_payloads).checkpoint()
    write_quarantine(spark, archive.rejected(responses), "archive_payloads")
    days = archive.daily_weather_latest(archive.accepted_days(responses)).drop("payload_id").checkpoint()
    publish_table(spark, unmatched_records(records, days), "raw.landed_games_unmatched")

    weather = records.select("site_id", "date").join(days, ["site_id", "date"])
    weather = weather_enrich(weather.select("site_id", ymd_text(F.col("date")).alias("date"), *WEATHER_MEASURES))
    weather = spark.read.schema(weather.schema).parquet(publish_table(spark, weather, "raw.landed_gameday_weather"))
    games = records.withColumns({"game_id": F.col("line_id"), "date": ymd_text(F.col("date"))})
    return games_weather_join(games, weather).select(F.col("game_id").alias("line_id"), *HISTORY_COLUMNS[1:])
