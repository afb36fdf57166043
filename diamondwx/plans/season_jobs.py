"""Bringing the loaded history up to date from newly landed game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd, ymd_text
from diamondwx.operators import baselines
from diamondwx.operators.enrich import weather_enrich
from diamondwx.operators.history import weather_points
from diamondwx.plans.history_jobs import match_sites
from diamondwx.session import shared_dir
from diamondwx.sources import archive, landing
from diamondwx.sources.forecasts import json_long
from diamondwx.sources.gamelog import GAMELOG_SCHEMA
from diamondwx.sources.sinks import publish_table, version_path, write_quarantine
from diamondwx.sources.tables import WEATHER_MEASURES, Tables

#: What tells games apart, in the landed logs as in the loaded table.
GAME_KEY = ["site_id", "day", "home_team", "game_number"]


def remaining_games(games: DataFrame, landed: DataFrame) -> DataFrame:
    """The loaded games that no landed record replaces, each game_id once.

    Games have many columns, so only their keys are shuffled. The ids of replaced and of repeated
    rows are stored first: the planner then knows that they are few, and leaves all other rows
    where they are.
    """
    replaced = games.select("game_id", *GAME_KEY).join(landed.select(*GAME_KEY), GAME_KEY, "left_semi")
    marks = games.select("game_id", F.lit(False).alias("replaced")).unionByName(
        replaced.select("game_id", F.lit(True).alias("replaced")))
    marks = marks.groupBy("game_id").agg(F.max("replaced").alias("replaced"), F.count("*").alias("rows"))
    marks = marks.where("replaced or rows > 1").select("game_id", "replaced")
    path = version_path(games.sparkSession, "intermediate", "season_marks")
    marks.write.parquet(path)
    marked = games.sparkSession.read.schema(marks.schema).parquet(path)
    repeated = games.join(marked.where("not replaced").select("game_id"), "game_id", "left_semi")
    return games.join(marked.select("game_id"), "game_id", "left_anti").unionByName(repeated.dropDuplicates(["game_id"]))


def updated_games(games: DataFrame, landed: DataFrame) -> DataFrame:
    """The loaded games with landed records added or put in place of earlier rows.

    Both have a parsed ``day`` beside the log's fields; landed records have a site and a day. Of
    several records of a game the last landed counts, and it replaces all loaded rows of that game.
    A game without a home team or number equals no other. ``change`` is added, replaced or kept;
    a replaced game keeps its smallest game_id, an added one has none.
    """
    # Records that equal no other are told apart by their line.
    alone = F.when(F.col("home_team").isNull() | F.col("game_number").isNull(), F.col("line_id"))
    newest = Window.partitionBy(*GAME_KEY, alone).orderBy(F.desc("line_id"))
    last = landed.withColumn("_place", F.row_number().over(newest)).where("_place = 1").drop("_place")
    known = games.dropna(subset=GAME_KEY).groupBy(*GAME_KEY).agg(F.min("game_id").alias("game_id"))
    standing = last.join(known, GAME_KEY, "left").withColumn(
        "change", F.when(F.col("game_id").isNull(), "added").otherwise("replaced")
    )
    kept = remaining_games(games, last).withColumns(
        {"change": F.lit("kept"), "line_id": F.lit(None).cast("long")}
    )
    return kept.unionByName(standing.select(*(F.col(c).cast(kept.schema[c].dataType) for c in kept.columns)))


def missing_weather(games: DataFrame, weather: DataFrame, archived: DataFrame) -> DataFrame:
    """Archived weather of games whose site-day has no row in the weather table, a row for each game."""
    covered = weather.select("site_id", parse_ymd(F.col("date")).alias("day"))
    lacking = games.select("site_id", "day").join(covered, ["site_id", "day"], "left_anti")
    found = lacking.join(archived.withColumnRenamed("date", "day"), ["site_id", "day"])
    found = found.withColumn("weather_code", json_long(F.col("weather_code")))  # the archive keeps codes as written
    return found.select("site_id", ymd_text(F.col("day")).alias("date"), *WEATHER_MEASURES)


def season_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every game after the update, with what changed, its results and its weather.

    Publishes the games with all log fields as ``raw.season_games``, the weather of game days as
    ``raw.season_gameday_weather`` (loaded rows, and archived weather for site-days without any),
    and the overall and monthly game averages over them. Over-long log records and unusable
    archive responses go to quarantines, landed records without a date or site to
    ``raw.season_unmatched``. The loaded tables are only read, so a rerun gives the same tables.
    """
    t = Tables(spark, base_dir)
    shared_dir(spark)
    records = match_sites(landing.gamelog_ingest(t.raw_lines, GAMELOG_SCHEMA), t.sites)
    records = records.withColumn("day", parse_ymd(F.col("date"))).checkpoint()
    write_quarantine(spark, landing.gamelog_rejects(t.raw_lines), "gamelog_records")
    lacks = F.when(F.col("day").isNull(), "date").when(F.col("site_id").isNull(), "site")
    unmatched = records.select("line_id", "source_file", "line_no", "park_id", F.col("date").alias("date_text"), lacks.alias("lacks"))
    publish_table(spark, unmatched.where("lacks is not null"), "raw.season_unmatched")

    loaded = t.games.withColumn("day", parse_ymd(F.col("date")))
    games = updated_games(loaded, records.dropna(subset=["site_id", "day"]))
    games = spark.read.schema(games.schema).parquet(publish_table(spark, games, "raw.season_games"))
    baseline_games = games.drop("change", "line_id", "day")
    publish_table(spark, baselines.game_averages(baseline_games, by_month=False), "main.ball_averages")
    publish_table(spark, baselines.game_averages(baseline_games, by_month=True).drop("month"), "main.ball_averages_monthly")

    responses = archive.parse_archive(t.archive_payloads).checkpoint()
    write_quarantine(spark, archive.rejected(responses), "archive_payloads")
    archived = archive.daily_weather_latest(archive.accepted_days(responses))
    columns = ["site_id", "date", *WEATHER_MEASURES]
    weather = t.gameday_weather.select(*columns).unionByName(missing_weather(games, t.gameday_weather, archived))
    weather = weather_enrich(weather)
    weather = spark.read.schema(weather.schema).parquet(publish_table(spark, weather, "raw.season_gameday_weather"))

    points = weather_points(weather, dedupe=True).drop("weather_rows").withColumnRenamed("date", "day")
    return games.join(points, ["site_id", "day"], "left").select(
        "change",
        "game_id",
        "line_id",
        "site_id",
        F.col("day").alias("date"),
        "game_number",
        "home_team",
        "visiting_team",
        (F.col("home_score") + F.col("visiting_score")).alias("total_runs"),
        (F.col("home_home_runs") + F.col("visiting_home_runs")).alias("total_home_runs"),
        "game_time_minutes",
        "temperature_f",
        "wind_speed_mph",
        "wind_direction_degrees",
    )
