"""Report jobs: assemble, publish and read back the per-site and per-target documents.

Each report takes an ``as_of`` instant for its generation time.  When none is given,
``spark.diamondwx.asOf`` is used if set, otherwise the latest time found in the
report's own inputs, so a rerun on the same data gives the same documents; the
clock is never read inside an operator.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.operators import baselines as base
from diamondwx.operators import conditions as cond
from diamondwx.operators import history as hist
from diamondwx.operators import outlook
from diamondwx.operators import reports as rep
from diamondwx.operators import similarity as sim
from diamondwx.operators.roles import detect_roles
from diamondwx.plans import live_jobs
from diamondwx.plans.live_jobs import daily_docs
from diamondwx.plans.sql_fragments import MATCH_PREDICATE, history_sql, round_even
from diamondwx.functions.dates import date_start_instant, parse_ymd
from diamondwx.plans.load_jobs import rank_tables, ranking_candidates, table_materialize
from diamondwx.plans.weather_jobs import enriched_weather
from diamondwx.session import shared_dir
from diamondwx.sources import observations
from diamondwx.sources.sinks import publish_table, write_document_sets, write_json_documents, write_quarantine
from diamondwx.sources.tables import Tables

AS_OF_CONF = "spark.diamondwx.asOf"


def as_of_column(spark: SparkSession, as_of, fallback: DataFrame, col: str | None) -> Column:
    """The generation instant as a literal, a setting, or the latest input time."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if col is None:
        return F.lit(None).cast("timestamp")
    latest = F.max(F.col(col))
    if dict(fallback.dtypes)[col] == "date":
        latest = date_start_instant(latest)
    return fallback.agg(latest.cast("timestamp")).scalar()


def _publish(spark: SparkSession, df: DataFrame, name: str, write: bool) -> DataFrame:
    if not write:
        return df
    return spark.read.schema(df.schema).json(write_json_documents(spark, df, name))


def analytics_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """Per site: the weather summary document from the best-ranked source table."""
    candidates = ranking_candidates(spark, base_dir)
    best = rank_tables(candidates).where(F.col("rank") == 1).select("table_name").first()[0]
    rows = candidates[best]
    roles = detect_roles([c for c in rows.columns if c != "site_id"])
    doc = rep.analytics_report(rows, roles, best, as_of_column(spark, as_of, rows, roles["date"]))
    return _publish(spark, doc, "analytics.analytics_report", write)


def weather_averages_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """Per site: overall and monthly weather baselines with the columns used."""
    rows = enriched_weather(Tables(spark, base_dir).gameday_weather)
    r = detect_roles([c for c in rows.columns if c != "site_id"])
    overall = base.weather_means(rows, r["temperature"], r["wind_speed"], r["humidity"], by_month=False)
    monthly = base.weather_means(rows, r["temperature"], r["wind_speed"], r["humidity"], by_month=True,
                                 date_col=r["date"])
    cols = {"date": r["date"], "temperature": r["temperature"], "wind_speed": r["wind_speed"],
            "humidity": r["humidity"]}
    doc = rep.weather_averages_report(overall, monthly, cols, as_of_column(spark, as_of, rows, r["date"]),
                                      "raw.gamedayweather")
    return _publish(spark, doc, "analytics.weather_averages_report", write)


def game_averages_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """Per site: game summary and overall/monthly game baselines, read back from
    the materialised baseline tables."""
    table_materialize(spark, base_dir).collect()
    games = Tables(spark, base_dir).games
    g = games.select("site_id", parse_ymd(F.col("date")).alias("d"))
    summary = g.groupBy("site_id").agg(F.count(F.lit(1)).alias("game_count"), F.min("d").alias("date_min"),
                                       F.max("d").alias("date_max"))
    overall = spark.table("main.ball_averages")
    monthly = spark.table("main.ball_averages_monthly").withColumn(
        "month", F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM"))
    doc = rep.game_averages_report(summary, overall, monthly, as_of_column(spark, as_of, g, "d"),
                                   "raw.gamestats")
    return _publish(spark, doc, "analytics.game_averages_report", write)


def _targets_with_input(today_forecasts: DataFrame) -> DataFrame:
    return sim.forecast_targets(today_forecasts).join(
        today_forecasts.select("forecast_id", "generated_at", "today"), "forecast_id", "inner")


def similarity_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """Per forecast target: criteria, match summary and the ten most recent matches."""
    t = Tables(spark, base_dir)
    targets = _targets_with_input(t.today_forecasts)
    bare = sim.forecast_targets(t.today_forecasts)
    summary = sim.summarise_matches(bare, hist.history_profile(t.games, t.gameday_weather))
    recent = sim.similar_games_recent(bare, t.games, t.gameday_weather)
    forecast_input = F.struct(F.col("generated_at").alias("generatedAt"), F.col("today.*"))
    doc = rep.similarity_report(targets, summary, recent, "forecast_id", forecast_input,
                                as_of_column(spark, as_of, t.today_forecasts, "generated_at"),
                                sim.DEFAULT_TOLERANCE)
    return _publish(spark, doc, "analytics.similarity_report", write)


def latest_observations(t: Tables) -> DataFrame:
    flat = observations.observation_flatten(t.observation_docs)
    return rep.latest_per_site(flat, "obs_id", "observed_at")


def latest_daily_docs(t: Tables) -> DataFrame:
    return rep.latest_per_site(daily_docs(t), "doc_id", "fetched_at")


def _live_as_of(spark, as_of, t: Tables) -> Column:
    times = t.observation_docs.select("fetched_at").unionByName(t.forecast_docs.select("fetched_at"))
    return as_of_column(spark, as_of, times, "fetched_at")


def current_weather_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """Per site: current conditions of its latest observation and its outlook."""
    t = Tables(spark, base_dir)
    doc = _current_doc(spark, t, as_of)
    return _publish(spark, doc, "analytics.current_weather_report", write)


def _current_doc(spark, t: Tables, as_of, obs: DataFrame | None = None,
                 docs: DataFrame | None = None) -> DataFrame:
    if obs is None:
        shared_dir(spark)
        obs = latest_observations(t).checkpoint()
    docs = latest_daily_docs(t) if docs is None else docs
    current = cond.current_conditions(obs, t.forecast_docs, keep=["station_id"])
    look = outlook.forecast_outlook(docs)
    site_ids = obs.select("site_id").unionByName(docs.select("site_id")).distinct()
    return rep.current_weather_report(site_ids, current, look, t.sites, _live_as_of(spark, as_of, t))


def _today_doc(spark, t: Tables, as_of, docs: DataFrame | None = None, **provider: str) -> DataFrame:
    docs = latest_daily_docs(t) if docs is None else docs
    picks = outlook.today_forecast_pick(docs, t.sites)
    return rep.today_forecast_report(picks, t.sites, _live_as_of(spark, as_of, t), **provider)


def today_forecast_report(spark: SparkSession, base_dir: str, as_of=None, write: bool = True,
                          provider_name: str = rep.PROVIDER_NAME,
                          provider_url: str = rep.PROVIDER_URL) -> DataFrame:
    """Per site with daily forecasts: today's-forecast document (the similarity target)."""
    t = Tables(spark, base_dir)
    return _publish(spark, _today_doc(spark, t, as_of, name=provider_name, url=provider_url),
                    "analytics.today_forecast_report", write)


def analytics_refresh(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Refresh all reports on history with one ``as_of``, and count the documents of each park.

    The four sets of documents are published together: after a failed run the earlier ones are
    all still there. Forecasts that can't be similarity targets go to a quarantine.
    """
    forecasts = Tables(spark, base_dir).today_forecasts
    stamp = as_of_column(spark, as_of, forecasts, "generated_at")
    fixed = spark.range(1).select(stamp.alias("as_of")).first()["as_of"]
    reports = {
        "analytics": ("analytics.analytics_report", analytics_report),
        "weather_averages": ("analytics.weather_averages_report", weather_averages_report),
        "ball_averages": ("analytics.game_averages_report", game_averages_report),
        "forecast_similarity": ("analytics.similarity_report", similarity_report),
    }
    write_quarantine(spark, live_jobs.target_rejections(forecasts), "forecast_targets")
    write_document_sets(spark, {table: job(spark, base_dir, as_of=fixed, write=False) for table, job in reports.values()})
    counts = [
        spark.table(table).groupBy(F.lit(report).alias("report"), "site_id").agg(F.count("*").alias("document_count"))
        for report, (table, _) in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def weather_refresh(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Rewrite every park's current-weather and today's-forecast documents.

    Both documents are published with one ``as_of``; each publish switches its
    table to a complete new folder, so readers never see a half-written snapshot.
    Returns the chosen observation and daily document per site.
    """
    t = Tables(spark, base_dir)
    stamp = _live_as_of(spark, as_of, t)
    fixed = spark.range(1).select(stamp.alias("a")).first()[0]
    shared_dir(spark)
    obs = latest_observations(t).checkpoint()
    docs = latest_daily_docs(t).checkpoint()
    write_json_documents(spark, _current_doc(spark, t, fixed, obs, docs), "analytics.current_weather_report")
    write_json_documents(spark, _today_doc(spark, t, fixed, docs), "analytics.today_forecast_report")
    return obs.select("site_id", "obs_id").join(docs.select("site_id", "doc_id"), "site_id", "full")


def _is_target() -> Column:
    return (F.col("high_temperature_f").isNotNull() & F.col("wind_speed_mph").isNotNull()
            & F.col("wind_direction_degrees").isNotNull())


def document_targets(picks: DataFrame) -> DataFrame:
    """Similarity targets of the forecast documents whose pick has all three values."""
    return picks.where(_is_target()).select(
        "doc_id", "site_id", F.col("high_temperature_f").alias("target_temperature_f"),
        F.col("wind_speed_mph").alias("target_wind_speed_mph"),
        F.col("wind_direction_degrees").alias("target_wind_direction_degrees"))


def forecast_to_similar_games(spark: SparkSession, base_dir: str, as_of=None, write: bool = True) -> DataFrame:
    """From raw daily forecasts: pick today's period, validate the target and summarise
    similar-weather games at that park, one row per accepted document."""
    t = Tables(spark, base_dir)
    picks = outlook.today_forecast_pick(daily_docs(t), t.sites)
    if write:
        shared_dir(spark)
        picks = picks.checkpoint()
    ok = _is_target()
    targets = document_targets(picks)
    summary = sim.summarise_matches(targets, hist.history_profile(t.games, t.gameday_weather),
                                    target_key="doc_id")
    if write:
        summary = summary.checkpoint()
    out = targets.join(summary.drop("site_id"), "doc_id", "inner").select(
        "doc_id", "site_id", F.col("target_temperature_f").alias("high_temperature_f"),
        F.col("target_wind_speed_mph").alias("wind_speed_mph"),
        F.col("target_wind_direction_degrees").alias("wind_direction_degrees"),
        "matched_game_count", "avg_runs", "avg_home_runs", "avg_game_time_minutes")
    if not write:
        return out
    stamp = _live_as_of(spark, as_of, t)
    write_quarantine(spark, picks.where(~ok), "forecast_documents")
    write_json_documents(spark, rep.today_forecast_report(picks, t.sites, stamp, keep=("doc_id",)),
                         "analytics.today_forecast_by_document")
    recent = sim.similar_games_recent(targets, t.games, t.gameday_weather, target_key="doc_id")
    forecast_input = F.struct(*[F.col(c) for c in outlook.TODAY_COLUMNS[2:]])
    doc = rep.similarity_report(targets.join(picks.drop("site_id"), "doc_id"), summary, recent, "doc_id",
                                forecast_input, stamp, sim.DEFAULT_TOLERANCE)
    doc = doc.select("doc_id", "site_id", "generated_at", "source", "forecast_input", "criteria",
                     "results", "matches")
    write_json_documents(spark, doc, "analytics.similarity_by_document")
    path = publish_table(spark, out, "analytics.forecast_similar_games")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the flat results.

_LATEST_DAILY_SQL = """
  SELECT site_id, doc_id FROM forecast_docs WHERE kind = 'daily'
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

_LATEST_OBS_SQL = f"""
  SELECT site_id, obs_id FROM ({live_jobs.OBSERVATION_FLATTEN_SQL})
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY observed_at DESC NULLS LAST, obs_id DESC) = 1
"""

WEATHER_REFRESH_SQL = f"""
SELECT coalesce(o.site_id, d.site_id) AS site_id, o.obs_id, d.doc_id
FROM ({_LATEST_OBS_SQL}) o FULL JOIN ({_LATEST_DAILY_SQL}) d ON o.site_id = d.site_id
"""

FORECAST_TO_SIMILAR_GAMES_SQL = f"""
WITH t AS (
  SELECT doc_id, site_id, high_temperature_f AS T, wind_speed_mph AS W, wind_direction_degrees AS D
  FROM ({live_jobs.TODAY_FORECAST_PICK_SQL})
  WHERE high_temperature_f IS NOT NULL AND wind_speed_mph IS NOT NULL AND wind_direction_degrees IS NOT NULL),
h AS ({history_sql()})
SELECT t.doc_id, t.site_id, t.T AS high_temperature_f, t.W AS wind_speed_mph, t.D AS wind_direction_degrees,
       count(h.game_id) AS matched_game_count,
       {round_even('avg(h.total_runs)', 2)} AS avg_runs,
       {round_even('avg(h.total_home_runs)', 2)} AS avg_home_runs,
       {round_even('avg(h.game_time_minutes)', 2)} AS avg_game_time_minutes
FROM t LEFT JOIN h ON h.site_id = t.site_id AND {MATCH_PREDICATE}
GROUP BY ALL
"""
