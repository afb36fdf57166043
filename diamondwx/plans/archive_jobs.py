"""Jobs turning daily archive responses into the game-day weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.dates import parse_ymd, ymd_text
from diamondwx.operators.enrich import weather_enrich
from diamondwx.plans.sql_fragments import parse_date
from diamondwx.plans.weather_jobs import enriched_select_sql
from diamondwx.session import shared_dir
from diamondwx.sources import archive
from diamondwx.sources.sinks import publish_table, write_quarantine
from diamondwx.sources.tables import WEATHER_MEASURES, Tables


def daily_archive_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted archive response and distinct date, with 13 measures."""
    return archive.daily_archive_unnest(Tables(spark, base_dir).archive_payloads)


def archive_payload_checks(spark: SparkSession, base_dir: str, quarantine: bool = True) -> DataFrame:
    """Rejected archive responses with their reason, also written to a quarantine."""
    rejected = archive.archive_payload_checks(Tables(spark, base_dir).archive_payloads)
    if quarantine:
        path = write_quarantine(spark, rejected, "archive_payloads")
        return spark.read.parquet(path)
    return rejected


def daily_weather_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One archived record per site and date, from the latest fetch."""
    rows = archive.daily_archive_unnest(Tables(spark, base_dir).archive_payloads)
    return archive.daily_weather_latest(rows)


def _game_days(games: DataFrame) -> DataFrame:
    return games.select("game_id", "site_id", parse_ymd(F.col("date")).alias("date")).where(
        F.col("date").isNotNull())


def lookup(games: DataFrame, latest: DataFrame) -> DataFrame:
    """Each dated game with the weather of its site and date (games without none)."""
    return _game_days(games).join(latest.drop("payload_id"), ["site_id", "date"], "inner").select(
        "game_id", "site_id", "date", *WEATHER_MEASURES)


def gaps(games: DataFrame, latest: DataFrame) -> DataFrame:
    """Game site-days without archived weather, with the number of game rows."""
    days = _game_days(games).groupBy("site_id", "date").agg(F.count(F.lit(1)).alias("game_rows"))
    return days.join(latest.select("site_id", "date"), ["site_id", "date"], "left_anti")


def game_day_weather_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived weather attached to every dated game, one row per game row.

    Site-days of games without archived weather are published as ``raw.weather_gaps``.
    """
    t = Tables(spark, base_dir)
    shared_dir(spark)
    latest = archive.daily_weather_latest(archive.daily_archive_unnest(t.archive_payloads)).checkpoint()
    publish_table(spark, gaps(t.games, latest), "raw.weather_gaps")
    return lookup(t.games, latest)


def weather_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game site-days the archive has no weather for."""
    t = Tables(spark, base_dir)
    latest = archive.daily_weather_latest(archive.daily_archive_unnest(t.archive_payloads))
    return gaps(t.games, latest)


def require_no_gaps(gap_rows: DataFrame, sample: int = 5) -> None:
    """Raise when any game site-day lacks archived weather, naming a few of them."""
    found = gap_rows.orderBy("site_id", "date").limit(sample).collect()
    if found:
        listed = ", ".join(f"{r.site_id}/{r.date}" for r in found)
        raise ValueError(f"game dates without archived weather, for example {listed}")


def gameday_weather_build(spark: SparkSession, base_dir: str, write: bool = True,
                          fail_on_gaps: bool = False) -> DataFrame:
    """Build the enriched one-row-per-game weather table from archive responses.

    Rejected responses go to a quarantine and site-days without weather to a gap
    table; the enriched rows are published as ``raw.gamedayweather_archive``.
    With ``fail_on_gaps`` a missing site-day is an error instead, raised before
    anything is written.  The returned frame reads the published table back.
    """
    t = Tables(spark, base_dir)
    payloads = t.archive_payloads
    latest = archive.daily_weather_latest(archive.daily_archive_unnest(payloads))
    if write:
        shared_dir(spark)
        latest = latest.checkpoint()
    if fail_on_gaps:
        require_no_gaps(gaps(t.games, latest))
    rows = lookup(t.games, latest).select("site_id", ymd_text(F.col("date")).alias("date"),
                                          *WEATHER_MEASURES)
    enriched = weather_enrich(rows)
    if not write:
        return enriched
    write_quarantine(spark, archive.archive_payload_checks(payloads), "archive_payloads")
    publish_table(spark, gaps(t.games, latest), "raw.weather_gaps")
    path = publish_table(spark, enriched, "raw.gamedayweather_archive")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), reading the response bodies with DuckDB's JSON functions.

_MEASURE_TYPES = {m: ("BIGINT" if m == "wind_direction_10m_dominant" else "DOUBLE")
                  for m in WEATHER_MEASURES if m != "weather_code"}


def _reason_sql() -> str:
    short = " OR ".join(
        f"json_type(b, '$.daily.{m}') IS DISTINCT FROM 'ARRAY' OR "
        f"json_array_length(b, '$.daily.{m}') < json_array_length(b, '$.daily.time')"
        for m in WEATHER_MEASURES)
    return f"""
    CASE WHEN NOT is_object THEN 'unparsable'
         WHEN json_type(b, '$.daily') IS DISTINCT FROM 'OBJECT'
           OR json_type(b, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'no_daily'
         WHEN {short} THEN 'short_array' END"""


_PAYLOADS_SQL = f"""
  SELECT payload_id, site_id, fetched_at, is_object, b, {_reason_sql()} AS reason
  FROM (SELECT payload_id, site_id, fetched_at,
               coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS is_object,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body ELSE '{{}}' END AS b
        FROM archive_payloads)
"""

ARCHIVE_PAYLOAD_CHECKS_SQL = f"""
SELECT payload_id, site_id, reason FROM ({_PAYLOADS_SQL}) WHERE reason IS NOT NULL
"""


def _element(m: str) -> str:
    path = f"'$.daily.{m}[' || i || ']'"
    if m == "weather_code":
        return f"nullif(json_extract(b, {path})::VARCHAR, 'null') AS weather_code"
    return f"json_extract(b, {path})::{_MEASURE_TYPES[m]} AS {m}"


DAILY_ARCHIVE_UNNEST_SQL = f"""
WITH e AS (
  SELECT payload_id, site_id, fetched_at, b, unnest(range(json_array_length(b, '$.daily.time')::BIGINT)) AS i
  FROM ({_PAYLOADS_SQL}) WHERE reason IS NULL),
v AS (
  SELECT payload_id, site_id, fetched_at, i,
         try_strptime(json_extract_string(b, '$.daily.time[' || i || ']'), '%Y-%m-%d')::DATE AS date,
         {", ".join(_element(m) for m in WEATHER_MEASURES)}
  FROM e)
SELECT payload_id, site_id, fetched_at, date, {", ".join(WEATHER_MEASURES)}
FROM v WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payload_id, date ORDER BY i DESC) = 1
"""

DAILY_WEATHER_LATEST_SQL = f"""
SELECT site_id, date, payload_id, {", ".join(WEATHER_MEASURES)}
FROM ({DAILY_ARCHIVE_UNNEST_SQL})
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""

_GAME_DAYS_SQL = f"""
  SELECT game_id, site_id, {parse_date('date')} AS date FROM games WHERE {parse_date('date')} IS NOT NULL
"""

GAME_DAY_WEATHER_LOOKUP_SQL = f"""
SELECT g.game_id, g.site_id, g.date, {", ".join("w." + m for m in WEATHER_MEASURES)}
FROM ({_GAME_DAYS_SQL}) g JOIN ({DAILY_WEATHER_LATEST_SQL}) w ON g.site_id = w.site_id AND g.date = w.date
"""

WEATHER_GAP_REPORT_SQL = f"""
SELECT g.site_id, g.date, count(*) AS game_rows
FROM ({_GAME_DAYS_SQL}) g ANTI JOIN ({DAILY_WEATHER_LATEST_SQL}) w ON g.site_id = w.site_id AND g.date = w.date
GROUP BY g.site_id, g.date
"""

GAMEDAY_WEATHER_BUILD_SQL = enriched_select_sql(
    "strftime(date, '%Y/%m/%d')", f"({GAME_DAY_WEATHER_LOOKUP_SQL})", code_is_text=True)
