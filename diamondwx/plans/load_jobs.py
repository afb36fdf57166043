"""Loading jobs: landing files and tables into the raw namespace, plus checks.

Loaded tables are published under the shared output folder and registered in the
catalog (``raw.gamestats``, ``raw.gamedayweather``, ``main.ball_averages`` ...);
reruns switch each table to a new folder with the same content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diamondwx.operators import baselines as base
from diamondwx.operators.audit import contradictions
from diamondwx.operators.enrich import weather_enrich
from diamondwx.operators.loading import coerce_loaded
from diamondwx.operators.profiles import table_profile
from diamondwx.operators.roles import SCORED_ROLES, detect_roles
from diamondwx.plans.game_jobs import earliest_joined_days, print_loaded
from diamondwx.plans.sql_fragments import parse_date
from diamondwx.plans.weather_jobs import WEATHER_ENRICH_SQL, enriched_weather
from diamondwx.sources import landing
from diamondwx.sources.gamelog import GAMELOG_SCHEMA
from diamondwx.sources.sinks import ensure_namespaces, publish_table, read_csv, write_csv, write_quarantine
from diamondwx.sources.tables import Tables


def gamelog_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game-log file: records kept, records rejected and empty lines skipped."""
    return landing.gamelog_file_counts(Tables(spark, base_dir).raw_lines)


def gamelog_rejects(spark: SparkSession, base_dir: str, quarantine: bool = True) -> DataFrame:
    """Game-log records with more than 161 fields, written to a quarantine."""
    rejects = landing.gamelog_rejects(Tables(spark, base_dir).raw_lines)
    if quarantine:
        return spark.read.parquet(write_quarantine(spark, rejects, "gamelog_records"))
    return rejects


def gamelog_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid game-log records parsed into the 161 named, typed fields."""
    return landing.gamelog_ingest(Tables(spark, base_dir).raw_lines, GAMELOG_SCHEMA)


def gamelog_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed game records whose own figures contradict each other, a row for each broken rule."""
    return contradictions(gamelog_ingest(spark, base_dir))


def gamelog_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the game-log records as header CSV, missing cells as NULL; return the files read back."""
    records = gamelog_ingest(spark, base_dir).drop("line_id", "source_file", "line_no")
    path = write_csv(spark, records, "analytics.gamelog_export", null_text="NULL")
    return read_csv(spark, path, records.schema, null_text="NULL")


def columns_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, unique names for every weather CSV header column."""
    return landing.columns_normalize(Tables(spark, base_dir).raw_lines)


def weather_csv_load(spark: SparkSession, base_dir: str, write: bool = True) -> DataFrame:
    """Weather CSV exports as one typed table, published as ``raw.gamedayweather``."""
    rows = landing.weather_csv_rows(Tables(spark, base_dir).raw_lines)
    if not write:
        return rows
    return spark.read.parquet(publish_table(spark, rows, "raw.gamedayweather"))


def gamestats_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The games table with clean names and parsed dates, as ``raw.gamestats``."""
    loaded = coerce_loaded(Tables(spark, base_dir).games)
    return spark.read.parquet(publish_table(spark, loaded, "raw.gamestats"))


def init_load(spark: SparkSession, base_dir: str, report: bool = True) -> DataFrame:
    """Create the namespaces and load raw.gamestats and raw.gamedayweather.

    With ``report``, row counts, sample rows and the earliest joined rows are printed.
    """
    ensure_namespaces(spark)
    games = gamestats_load(spark, base_dir)
    weather = weather_csv_load(spark, base_dir)
    if report:
        print_loaded({"raw.gamestats": games, "raw.gamedayweather": weather})
        earliest_joined_days(games, weather).show(truncate=False)
    counts = [
        games.agg(F.lit("raw.gamestats").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
        weather.agg(F.lit("raw.gamedayweather").alias("table_name"), F.count(F.lit(1)).alias("row_count")),
    ]
    return counts[0].unionByName(counts[1])


def table_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the game baselines as main.ball_averages(_monthly) and count them back."""
    ensure_namespaces(spark)
    games = Tables(spark, base_dir).games
    overall = base.game_averages(games, by_month=False)
    monthly = base.game_averages(games, by_month=True).drop("month")
    out = []
    for name, df in (("main.ball_averages", overall), ("main.ball_averages_monthly", monthly)):
        publish_table(spark, df, name)
        out.append(spark.table(name).agg(F.lit(name).alias("table_name"),
                                         F.count(F.lit(1)).alias("row_count")))
    return out[0].unionByName(out[1])


NAMESPACE_ORDER = {"raw": 0, "analytics": 1, "main": 2}


def rank_tables(candidates: dict[str, DataFrame]) -> DataFrame:
    """Profile candidate tables and rank them as a weather-summary source.

    Roles come from the schema; the row count is one aggregate per table.  Score is
    10 per detected role (humidity not counted) plus ``least(rows, 9)``; ties go to
    the namespace order raw, analytics, main, other, then the table name.
    """
    parts = []
    for name, df in candidates.items():
        roles = detect_roles([c for c in df.columns if c != "site_id"])
        detected = sum(1 for r in SCORED_ROLES if roles[r])
        ns = name.split(".")[0] if "." in name else ""
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            *[F.lit(roles[r]).cast("string").alias(f"{r}_column") for r in SCORED_ROLES],
            F.lit(detected).cast("long").alias("_roles"),
            F.lit(NAMESPACE_ORDER.get(ns, 3)).alias("_ns"),
        ))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    scored = allp.withColumn("score", F.col("_roles") * 10 + F.least(F.col("row_count"), F.lit(9)))
    order = Window.orderBy(F.col("score").desc(), F.col("_ns"), F.col("table_name"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).drop("_roles", "_ns")


def ranking_candidates(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {
        "raw.gamestats": coerce_loaded(t.games),
        "raw.gamedayweather": enriched_weather(t.gameday_weather),
        "main.ball_averages": base.game_averages(t.games, by_month=False),
        "main.ball_averages_monthly": base.game_averages(t.games, by_month=True).drop("month"),
    }


def source_table_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate tables ranked as the weather summary source, best first."""
    return rank_tables(ranking_candidates(spark, base_dir))


def table_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary of every loaded table, whatever columns it has."""
    profiles = []
    for name, rows in ranking_candidates(spark, base_dir).items():
        roles = detect_roles([c for c in rows.columns if c != "site_id"])
        profiles.append(table_profile(rows, roles).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write enriched weather as header CSV and return the files read back."""
    enriched = weather_enrich(Tables(spark, base_dir).gameday_weather)
    path = write_csv(spark, enriched, "analytics.gameday_weather_export")
    return read_csv(spark, path, enriched.schema)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_GAMELOG_LINES = """
  SELECT line_id, source_file, line_no, regexp_replace(line, '\\r$', '') AS line,
         len(string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '"[^"]*"', '', 'g'), ','))
           AS field_count
  FROM raw_lines WHERE source_file LIKE '%.txt'
"""

GAMELOG_FILE_COUNTS_SQL = f"""
WITH l AS ({_GAMELOG_LINES})
SELECT source_file,
       count(*) FILTER (WHERE line <> '' AND field_count <= 161) AS row_count,
       count(*) FILTER (WHERE line <> '' AND field_count > 161) AS rejected_count,
       count(*) FILTER (WHERE line = '') AS blank_line_count
FROM l GROUP BY source_file
"""

GAMELOG_REJECTS_SQL = f"""
WITH l AS ({_GAMELOG_LINES})
SELECT line_id, source_file, line_no, field_count::INTEGER AS field_count, line
FROM l WHERE line <> '' AND field_count > 161
"""

CSV_EXPORT_SQL = WEATHER_ENRICH_SQL

INIT_LOAD_SQL = """
SELECT 'raw.gamestats' AS table_name, count(*) AS row_count FROM games
UNION ALL
SELECT 'raw.gamedayweather', count(*) FROM raw_lines
WHERE source_file LIKE '%.csv' AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
  AND source_file IN (SELECT source_file FROM raw_lines WHERE source_file LIKE '%.csv' AND line_no = 1)
"""

TABLE_MATERIALIZE_SQL = f"""
SELECT 'main.ball_averages' AS table_name, count(DISTINCT site_id) AS row_count FROM games
UNION ALL
SELECT 'main.ball_averages_monthly', count(*) FROM (
  SELECT DISTINCT site_id, month({parse_date('date')}) FROM games WHERE {parse_date('date')} IS NOT NULL)
"""

# Detected roles follow from the schemas: the enriched weather table has all four,
# the game table only a date, the baseline tables none.
SOURCE_TABLE_RANKING_SQL = f"""
WITH c AS (
  SELECT 'raw.gamestats' AS table_name, (SELECT count(*) FROM games) AS row_count, 'date' AS date_column,
         NULL::VARCHAR AS temperature_column, NULL::VARCHAR AS wind_speed_column,
         NULL::VARCHAR AS precipitation_column, 1 AS roles, 0 AS ns
  UNION ALL
  SELECT 'raw.gamedayweather', (SELECT count(*) FROM gameday_weather), 'date', 'temperature_2m_mean_fahrenheit',
         'windspeed_10m_max_mph', 'precipitation_sum_inches', 4, 0
  UNION ALL
  SELECT 'main.ball_averages', (SELECT count(DISTINCT site_id) FROM games), NULL, NULL, NULL, NULL, 0, 2
  UNION ALL
  SELECT 'main.ball_averages_monthly',
         (SELECT count(*) FROM (SELECT DISTINCT site_id, month({parse_date('date')}) FROM games
                                WHERE {parse_date('date')} IS NOT NULL)), NULL, NULL, NULL, NULL, 0, 2)
SELECT table_name, row_count, date_column, temperature_column, wind_speed_column, precipitation_column,
       (10 * roles + least(row_count, 9))::BIGINT AS score,
       (row_number() OVER (ORDER BY 10 * roles + least(row_count, 9) DESC, ns, table_name))::INTEGER AS rank
FROM c
"""
