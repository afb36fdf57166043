"""The figures and sentences of each park's dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.dates import month_name
from diamondwx.functions.rounding import fixed_away
from diamondwx.operators import comparisons, conditions, outlook
from diamondwx.operators.history import history_profile
from diamondwx.operators.similarity import summarise_matches
from diamondwx.plans.live_jobs import monthly_baselines
from diamondwx.plans.report_jobs import document_targets, latest_daily_docs, latest_observations
from diamondwx.sources.tables import Tables


def temperature_sentence() -> Column:
    """How the current temperature compares with the month, like "3° above May average"."""
    return F.concat(F.col("magnitude_degrees").cast("string"), F.lit("° "), "direction", F.lit(" "), "month", F.lit(" average"))


def games_sentence(similar: str, monthly: str, unit: str = "") -> Column:
    """How similar games compare with the month's, like "0.5 above May average from 12 similar games"."""
    count, gap = F.col("matched_game_count"), F.col(similar) - F.col(monthly)
    number = F.regexp_replace(fixed_away(F.abs(gap), 1).cast("string"), r"\.0$", "")
    side = F.when(gap >= 0, " above ").otherwise(" below ")
    compared = F.concat(number, F.lit(unit), side, F.col("month"), F.lit(" average"))
    return F.when(F.coalesce(count, F.lit(0)) == 0, "No similar games found").otherwise(
        F.concat(F.coalesce(compared, F.lit("Compared with this month's average")), F.lit(" from "), count.cast("string"), F.lit(" similar games"))
    )


def dashboard_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park with observations: current temperature and similar games against the month's average."""
    t = Tables(spark, base_dir)
    weather_monthly, game_monthly = monthly_baselines(t)
    current = conditions.observation_normalize(latest_observations(t))
    looked = comparisons.month_baseline_lookup(current, t.sites, weather_monthly, game_monthly)
    looked = looked.withColumnRenamed("weather_temperature", "monthly_temperature")
    temperatures = comparisons.temperature_vs_baseline(looked).select("site_id", "direction", "magnitude_degrees")
    parks = looked.select(
        "site_id",
        "obs_id",
        "temperature_f",
        month_name(F.col("month_number")).alias("month"),
        F.col("game_runs").alias("month_runs"),
        F.col("game_home_runs").alias("month_home_runs"),
        F.col("game_time_minutes").alias("month_minutes"),
    )
    documents = latest_daily_docs(t)
    targets = document_targets(outlook.today_forecast_pick(documents, t.sites))
    similar = summarise_matches(targets, history_profile(t.games, t.gameday_weather), target_key="doc_id").select(
        "doc_id",
        "matched_game_count",
        F.col("avg_runs").alias("similar_runs"),
        F.col("avg_home_runs").alias("similar_home_runs"),
        F.col("avg_game_time_minutes").alias("similar_minutes"),
    )
    joined = parks.join(temperatures, "site_id").join(documents.select("site_id", "doc_id"), "site_id", "left").join(similar, "doc_id", "left")
    return joined.select(
        "site_id",
        "obs_id",
        "doc_id",
        "month",
        "temperature_f",
        temperature_sentence().alias("temperature_comparison"),
        "matched_game_count",
        *("similar_runs", "similar_home_runs", "similar_minutes"),
        *("month_runs", "month_home_runs", "month_minutes"),
        games_sentence("similar_runs", "month_runs").alias("runs_comparison"),
        games_sentence("similar_home_runs", "month_home_runs").alias("home_runs_comparison"),
        games_sentence("similar_minutes", "month_minutes", " min").alias("minutes_comparison"),
    )
