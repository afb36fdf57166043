"""Comparisons of current readings and similar-game results with monthly baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondwx.functions.dates import local_date, parse_ymd
from diamondwx.functions.rounding import fixed_away


def local_month(ts: Column, zone: Column) -> Column:
    """Calendar month of an instant in a zone (UTC when the zone is null)."""
    return F.month(local_date(ts, F.coalesce(zone, F.lit("UTC")))).cast("int")


def month_baseline_lookup(obs: DataFrame, sites: DataFrame, weather_monthly: DataFrame,
                          game_monthly: DataFrame) -> DataFrame:
    """Each observation with its park's weather and game baselines for its local month."""
    zones = sites.select("site_id", F.col("timezone").alias("_tz"))
    o = obs.join(zones, "site_id", "left").withColumn(
        "month_number", local_month(F.coalesce(F.col("observed_at"), F.col("fetched_at")), F.col("_tz")))
    w = weather_monthly.select("site_id", "month_number", F.col("temperature").alias("weather_temperature"))
    g = game_monthly.select("site_id", "month_number", F.col("avg_runs").alias("game_runs"),
                            F.col("avg_home_runs").alias("game_home_runs"),
                            F.col("avg_game_time_minutes").alias("game_time_minutes"))
    return o.join(w, ["site_id", "month_number"], "left").join(g, ["site_id", "month_number"], "left")


def temperature_vs_baseline(df: DataFrame) -> DataFrame:
    """Current temperature minus the monthly mean, with direction and whole degrees."""
    t, m = F.col("temperature_f"), F.col("monthly_temperature")
    diff = fixed_away(t.cast("double") - m, 1)
    ok = t.isNotNull() & m.isNotNull()
    return df.select(
        "obs_id", "site_id", "temperature_f", "monthly_temperature",
        F.when(ok, diff).alias("difference"),
        F.when(ok, F.when(diff >= 0, "above").otherwise("below")).alias("direction"),
        F.when(ok, F.abs(F.floor(diff + F.lit(0.5)))).cast("long").alias("magnitude_degrees"),
    )


def forecast_month(forecast_date: Column) -> Column:
    return F.month(parse_ymd(F.substring(forecast_date, 1, 10))).cast("int")


def similar_vs_baseline(summary: DataFrame, game_monthly: DataFrame) -> DataFrame:
    """Similar-game means against the park's monthly means: 1-decimal gaps and sides."""
    g = game_monthly.select("site_id", "month_number",
                            F.col("avg_runs").alias("_m_runs"),
                            F.col("avg_home_runs").alias("_m_hr"),
                            F.col("avg_game_time_minutes").alias("_m_min"))
    j = summary.join(g, ["site_id", "month_number"], "left")
    cols = [F.col("forecast_id"), F.col("site_id"), F.col("month_number")]
    for name, sim, mon in (("runs", "avg_runs", "_m_runs"), ("home_runs", "avg_home_runs", "_m_hr"),
                           ("minutes", "avg_game_time_minutes", "_m_min")):
        ok = (F.col("matched_game_count") > 0) & F.col(sim).isNotNull() & F.col(mon).isNotNull()
        delta = F.col(sim) - F.col(mon)
        cols.append(F.when(ok, fixed_away(F.abs(delta), 1)).alias(f"{name}_difference"))
        cols.append(F.when(ok, F.when(delta >= 0, "above").otherwise("below")).alias(f"{name}_direction"))
    return j.select(*cols)
