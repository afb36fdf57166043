"""Jobs over forecast and observation documents and the baseline comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.functions.codes import cardinal_to_degrees
from diamondwx.operators import baselines as base
from diamondwx.operators import comparisons as cmp
from diamondwx.operators import conditions as cond
from diamondwx.operators import history as hist
from diamondwx.operators import outlook
from diamondwx.operators import similarity as sim
from diamondwx.plans.game_jobs import GAME_AVERAGES_MONTHLY_SQL
from diamondwx.plans.similarity_jobs import SIMILAR_GAMES_SUMMARY_SQL
from diamondwx.plans.sql_fragments import parse_date
from diamondwx.plans.weather_jobs import WEATHER_AVERAGES_MONTHLY_SQL, enriched_weather
from diamondwx.sources import forecasts, observations
from diamondwx.sources.sinks import write_quarantine
from diamondwx.sources.tables import Tables


def forecast_periods_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per forecast period, in array order."""
    return forecasts.forecast_periods_unnest(Tables(spark, base_dir).forecast_docs)


def forecast_wind_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast wind text as whole mph and compass degrees, per period."""
    p = forecasts.forecast_periods_unnest(Tables(spark, base_dir).forecast_docs)
    return p.select("doc_id", "position", "wind_speed", "wind_direction",
                    outlook.wind_speed_mph(F.col("wind_speed")).alias("wind_speed_mph"),
                    cardinal_to_degrees(F.col("wind_direction")).alias("wind_direction_degrees"))


def observation_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations flattened to station, time, description and six measures."""
    return observations.observation_flatten(Tables(spark, base_dir).observation_docs)


def observation_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations in whole F, mph and percent, with direction and wind label."""
    flat = observations.observation_flatten(Tables(spark, base_dir).observation_docs)
    return cond.observation_normalize(flat).select(
        "obs_id", "site_id", "temperature_f", "heat_index_f", "wind_chill_f", "humidity_percent",
        "wind_speed_mph", "wind_direction_cardinal", "wind_label")


def feels_like_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feels-like temperature and back-filled heat index and wind chill."""
    flat = observations.observation_flatten(Tables(spark, base_dir).observation_docs)
    n = cond.feels_like_fill(cond.observation_normalize(flat))
    return n.select("obs_id", "temperature_f", "feels_like_f", "heat_index_f", "wind_chill_f")


def current_conditions_frame(spark: SparkSession, base_dir: str, keep=None) -> DataFrame:
    t = Tables(spark, base_dir)
    flat = observations.observation_flatten(t.observation_docs)
    return cond.current_conditions(flat, t.forecast_docs, keep=keep, fetched=t.observation_docs)


def current_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation combined with its next-hour forecast, as shown to users."""
    return current_conditions_frame(spark, base_dir)


def comfort_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comfort rating of each observation from temperature, humidity and rain chance."""
    c = current_conditions_frame(spark, base_dir)
    return c.select("obs_id", "temperature_f", "humidity_percent", "rain_chance_percent", "comfort")


def comfort_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per park, month and local hour: how warm and how comfortable it was in all observations."""
    current = current_conditions_frame(spark, base_dir, keep=["observed_at", "fetched_at"])
    return cond.comfort_calendar(current, Tables(spark, base_dir).sites)


def daily_docs(t: Tables) -> DataFrame:
    return t.forecast_docs.where(F.col("kind") == "daily")


def forecast_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-day outlook of each daily forecast document."""
    return outlook.forecast_outlook(daily_docs(Tables(spark, base_dir)))


def today_forecast_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """Today's daytime period of each daily forecast, with normalised wind."""
    t = Tables(spark, base_dir)
    return outlook.today_forecast_pick(daily_docs(t), t.sites)


def monthly_baselines(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Monthly weather and game averages of every park."""
    w = enriched_weather(t.gameday_weather)
    wm = base.weather_means(w, "temperature_2m_mean_fahrenheit", "windspeed_10m_max_mph", None,
                            by_month=True)
    gm = base.game_averages(t.games, by_month=True)
    return wm, gm


def month_baseline_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with its park's baselines for its local calendar month."""
    t = Tables(spark, base_dir)
    flat = observations.observation_flatten(t.observation_docs)
    wm, gm = monthly_baselines(t)
    out = cmp.month_baseline_lookup(flat, t.sites, wm, gm)
    return out.select("obs_id", "site_id", "month_number", "weather_temperature", "game_runs",
                      "game_home_runs", "game_time_minutes")


def temperature_vs_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current temperature against its park's monthly mean."""
    t = Tables(spark, base_dir)
    flat = cond.observation_normalize(observations.observation_flatten(t.observation_docs))
    wm, gm = monthly_baselines(t)
    looked = cmp.month_baseline_lookup(flat, t.sites, wm, gm).withColumnRenamed(
        "weather_temperature", "monthly_temperature")
    return cmp.temperature_vs_baseline(looked)


def similar_vs_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similar-game averages of each target against the park's monthly baseline."""
    t = Tables(spark, base_dir)
    targets = sim.forecast_targets(t.today_forecasts)
    summary = sim.summarise_matches(targets, hist.history_profile(t.games, t.gameday_weather))
    months = t.today_forecasts.select(
        "forecast_id", cmp.forecast_month(F.col("today.forecastDate")).alias("month_number"))
    gm = base.game_averages(t.games, by_month=True)
    return cmp.similar_vs_baseline(summary.join(months, "forecast_id", "inner"), gm)


REQUIRED_TARGET_FIELDS = ("highTemperatureF", "windSpeedMph", "windDirectionDegrees")


def target_rejections(today_forecasts: DataFrame) -> DataFrame:
    """Forecast records missing a required target value, with the missing names."""
    t = F.col("today")
    missing = F.array_compact(F.array(*[
        F.when(t.isNull() | t[f].isNull(), F.lit(f)) for f in REQUIRED_TARGET_FIELDS]))
    return today_forecasts.select("forecast_id", "site_id", "generated_at",
                                  missing.alias("missing_fields")).where(F.size("missing_fields") > 0)


def forecast_targets_load(spark: SparkSession, base_dir: str, quarantine: bool = True) -> DataFrame:
    """Valid similarity targets; records missing a required value go to a quarantine."""
    tf = Tables(spark, base_dir).today_forecasts
    if quarantine:
        write_quarantine(spark, target_rejections(tf), "forecast_targets")
    t = F.col("today")
    return tf.select(
        "forecast_id", "site_id", "generated_at", t["forecastDate"].alias("forecast_date"),
        t["highTemperatureF"].cast("long").alias("high_temperature_f"),
        t["windSpeedMph"].cast("long").alias("wind_speed_mph"),
        t["windDirectionDegrees"].cast("long").alias("wind_direction_degrees"),
    ).where(F.col("high_temperature_f").isNotNull() & F.col("wind_speed_mph").isNotNull()
            & F.col("wind_direction_degrees").isNotNull())




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FORECAST_TARGETS_LOAD_SQL = """
SELECT forecast_id, site_id, generated_at, today.forecastDate AS forecast_date,
       today.highTemperatureF AS high_temperature_f, today.windSpeedMph AS wind_speed_mph,
       today.windDirectionDegrees AS wind_direction_degrees
FROM today_forecasts
WHERE today.highTemperatureF IS NOT NULL AND today.windSpeedMph IS NOT NULL
  AND today.windDirectionDegrees IS NOT NULL
"""

_PERIODS_SQL = """
WITH p AS (
  SELECT doc_id, site_id, kind, body,
         unnest(range(coalesce(json_array_length(body, '$.properties.periods'), 0)::BIGINT)) AS i
  FROM forecast_docs WHERE json_valid(body)),
e AS (SELECT doc_id, site_id, kind, i, json_extract(body, '$.properties.periods[' || i || ']') AS p FROM p)
SELECT doc_id, site_id, kind, i::INTEGER AS position,
       json_extract_string(p, '$.name') AS name,
       json_extract_string(p, '$.startTime') AS start_time,
       json_extract(p, '$.isDaytime')::BOOLEAN AS is_daytime,
       json_extract(p, '$.isDaytime') IS NOT NULL AS is_daytime_given,
       json_extract(p, '$.temperature')::BIGINT AS temperature,
       json_extract(p, '$.probabilityOfPrecipitation.value')::DOUBLE AS rain_chance,
       json_extract_string(p, '$.windSpeed') AS wind_speed,
       json_extract_string(p, '$.windDirection') AS wind_direction,
       json_extract_string(p, '$.shortForecast') AS short_forecast
FROM e
"""

FORECAST_PERIODS_UNNEST_SQL = _PERIODS_SQL

_DEGREES_SQL = ("CASE upper(trim(wind_direction)) WHEN 'N' THEN 0 WHEN 'NNE' THEN 22 WHEN 'NE' THEN 45 "
                "WHEN 'ENE' THEN 68 WHEN 'E' THEN 90 WHEN 'ESE' THEN 112 WHEN 'SE' THEN 135 "
                "WHEN 'SSE' THEN 158 WHEN 'S' THEN 180 WHEN 'SSW' THEN 202 WHEN 'SW' THEN 225 "
                "WHEN 'WSW' THEN 248 WHEN 'W' THEN 270 WHEN 'WNW' THEN 292 WHEN 'NW' THEN 315 "
                "WHEN 'NNW' THEN 338 END")

FORECAST_WIND_NORMALIZE_SQL = f"""
SELECT doc_id, position, wind_speed, wind_direction,
       CASE WHEN len(regexp_extract_all(wind_speed, '[0-9]+')) > 0
            THEN round_even(list_sum(list_transform(regexp_extract_all(wind_speed, '[0-9]+'), lambda x: x::BIGINT))
                            / len(regexp_extract_all(wind_speed, '[0-9]+')), 0)::BIGINT END AS wind_speed_mph,
       ({_DEGREES_SQL})::BIGINT AS wind_direction_degrees
FROM ({_PERIODS_SQL})
"""

_FLAT_SQL = """
SELECT obs_id, site_id, fetched_at,
       regexp_replace(regexp_replace(json_extract_string(stations, '$.observationStations[0]'), '/+$', ''),
                      '^.*/', '') AS station_id,
       try_cast(json_extract_string(body, '$.properties.timestamp') AS TIMESTAMPTZ) AS observed_at,
       json_extract_string(body, '$.properties.timestamp') AS observed_at_text,
       json_extract_string(body, '$.properties.textDescription') AS text_description,
       json_extract(body, '$.properties.temperature.value')::DOUBLE AS temperature_c,
       json_extract(body, '$.properties.heatIndex.value')::DOUBLE AS heat_index_c,
       json_extract(body, '$.properties.windChill.value')::DOUBLE AS wind_chill_c,
       json_extract(body, '$.properties.relativeHumidity.value')::DOUBLE AS relative_humidity,
       json_extract(body, '$.properties.windSpeed.value')::DOUBLE AS wind_speed_kmh,
       json_extract(body, '$.properties.windDirection.value')::DOUBLE AS wind_direction_deg
FROM observation_docs
"""

OBSERVATION_FLATTEN_SQL = _FLAT_SQL


def _whole_f(c: str) -> str:
    return f"round_even({c} * 9.0 / 5.0 + 32.0, 0)::BIGINT"


_NORMALIZED_SQL = f"""
SELECT obs_id, site_id, {_whole_f('temperature_c')} AS temperature_f, {_whole_f('heat_index_c')} AS heat_index_f,
       {_whole_f('wind_chill_c')} AS wind_chill_f, round_even(relative_humidity, 0)::BIGINT AS humidity_percent,
       round_even(wind_speed_kmh * 0.621371, 0)::BIGINT AS wind_speed_mph,
       coalesce((['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'])[
         ((round_even(wind_direction_deg / 45.0, 0)::BIGINT % 8 + 8) % 8) + 1], 'Variable')
         AS wind_direction_cardinal
FROM ({_FLAT_SQL})
"""

OBSERVATION_NORMALIZE_SQL = f"""
SELECT obs_id, site_id, temperature_f, heat_index_f, wind_chill_f, humidity_percent, wind_speed_mph,
       wind_direction_cardinal,
       CASE WHEN wind_speed_mph IS NULL THEN 'Calm ' || wind_direction_cardinal
            ELSE wind_speed_mph::VARCHAR || ' mph ' || wind_direction_cardinal END AS wind_label
FROM ({_NORMALIZED_SQL})
"""

FEELS_LIKE_FILL_SQL = f"""
WITH n AS ({_NORMALIZED_SQL}),
f AS (SELECT obs_id, temperature_f, heat_index_f, wind_chill_f,
             CASE WHEN heat_index_f IS NOT NULL AND heat_index_f <> 0 THEN heat_index_f
                  WHEN wind_chill_f IS NOT NULL AND wind_chill_f <> 0 THEN wind_chill_f
                  ELSE temperature_f END AS feels_like_f FROM n)
SELECT obs_id, temperature_f, feels_like_f, coalesce(heat_index_f, feels_like_f) AS heat_index_f,
       coalesce(wind_chill_f, feels_like_f) AS wind_chill_f
FROM f
"""


def _periods_of_docs(kind: str) -> str:
    return f"""
  SELECT doc_id, site_id, fetched_at, i, json_extract(body, '$.properties.periods[' || i || ']') AS p,
         json_extract(body, '$.properties.periods[' || (i + 1) || ']') AS nxt
  FROM (SELECT doc_id, site_id, fetched_at, body,
               unnest(range(coalesce(json_array_length(body, '$.properties.periods'), 0)::BIGINT)) AS i
        FROM forecast_docs WHERE kind = '{kind}' AND json_valid(body))
"""


def _daytime(p: str) -> str:
    return f"coalesce(json_extract({p}, '$.isDaytime')::BOOLEAN, false)"


_START = "json_extract_string(p, '$.startTime')"

FORECAST_OUTLOOK_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY i) AS day_rank
  FROM ({_periods_of_docs('daily')}) WHERE {_daytime('p')})
SELECT doc_id, site_id, day_rank::INTEGER AS day_rank, i::INTEGER AS position,
       CASE WHEN json_extract(p, '$.startTime') IS NULL THEN '' ELSE {_START} END AS date,
       CASE WHEN try_cast({_START} AS TIMESTAMPTZ) IS NOT NULL
                 AND try_strptime(left({_START}, 10), '%Y-%m-%d') IS NOT NULL
            THEN strftime(try_strptime(left({_START}, 10), '%Y-%m-%d')::DATE, '%a')
            WHEN json_extract(p, '$.name') IS NOT NULL THEN json_extract_string(p, '$.name')
            ELSE 'Day' END AS label,
       CASE WHEN json_extract(p, '$.shortForecast') IS NOT NULL THEN json_extract_string(p, '$.shortForecast')
            ELSE 'Forecast unavailable' END AS summary,
       json_extract(p, '$.temperature')::BIGINT AS high_f,
       CASE WHEN nxt IS NOT NULL AND NOT {_daytime('nxt')} AND json_extract(nxt, '$.temperature') IS NOT NULL
            THEN json_extract(nxt, '$.temperature')::BIGINT
            ELSE json_extract(p, '$.temperature')::BIGINT END AS low_f
FROM r WHERE day_rank <= 3
"""

TODAY_FORECAST_PICK_SQL = f"""
WITH c AS (
  SELECT e.doc_id, e.i, e.p,
         ((try_cast({_START} AS TIMESTAMPTZ)) AT TIME ZONE s.timezone)::DATE
           = (e.fetched_at AT TIME ZONE s.timezone)::DATE AS is_today
  FROM ({_periods_of_docs('daily')}) e LEFT JOIN sites s USING (site_id)
  WHERE {_daytime('e.p')}),
pick AS (
  SELECT doc_id, p FROM c
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY coalesce(is_today, false) DESC, i) = 1),
w AS (
  SELECT d.doc_id, d.site_id, json_extract_string(pick.p, '$.startTime') AS forecast_date,
         json_extract_string(pick.p, '$.name') AS period_name,
         json_extract_string(pick.p, '$.shortForecast') AS summary,
         json_extract(pick.p, '$.temperature')::BIGINT AS high_temperature_f,
         json_extract_string(pick.p, '$.windSpeed') AS wind_speed,
         json_extract_string(pick.p, '$.windDirection') AS wind_direction
  FROM (SELECT doc_id, site_id FROM forecast_docs WHERE kind = 'daily') d LEFT JOIN pick USING (doc_id))
SELECT doc_id, site_id, forecast_date, period_name, summary, high_temperature_f,
       CASE WHEN len(regexp_extract_all(wind_speed, '[0-9]+')) > 0
            THEN round_even(list_sum(list_transform(regexp_extract_all(wind_speed, '[0-9]+'), lambda x: x::BIGINT))
                            / len(regexp_extract_all(wind_speed, '[0-9]+')), 0)::BIGINT END AS wind_speed_mph,
       wind_direction AS wind_direction_cardinal,
       ({_DEGREES_SQL})::BIGINT AS wind_direction_degrees
FROM w
"""

_CURRENT_SQL = f"""
WITH o AS (
  SELECT f.*, n.temperature_f, n.heat_index_f, n.wind_chill_f, n.humidity_percent, n.wind_speed_mph,
         n.wind_direction_cardinal, n.wind_label
  FROM ({_FLAT_SQL}) f JOIN ({OBSERVATION_NORMALIZE_SQL}) n USING (obs_id)),
h AS (
  SELECT site_id, fetched_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.properties.periods[0]') END AS p0
  FROM forecast_docs WHERE kind = 'hourly'
  QUALIFY row_number() OVER (PARTITION BY site_id, fetched_at ORDER BY doc_id DESC) = 1),
j AS (
  SELECT o.*, coalesce(round_even(json_extract(h.p0, '$.probabilityOfPrecipitation.value')::DOUBLE, 0)::BIGINT, 0)
           AS rain_chance_percent,
         json_extract_string(h.p0, '$.shortForecast') AS next_short
  FROM o ASOF LEFT JOIN h ON o.site_id = h.site_id AND o.fetched_at >= h.fetched_at),
f AS (
  SELECT *, CASE WHEN heat_index_f IS NOT NULL AND heat_index_f <> 0 THEN heat_index_f
                 WHEN wind_chill_f IS NOT NULL AND wind_chill_f <> 0 THEN wind_chill_f
                 ELSE temperature_f END AS feels_like_f,
            100 - CASE WHEN temperature_f < 45 OR temperature_f > 90 THEN 30
                       WHEN temperature_f < 55 OR temperature_f > 84 THEN 15 ELSE 0 END
                - CASE WHEN humidity_percent > 80 THEN 20 WHEN humidity_percent > 65 THEN 10 ELSE 0 END
                - CASE WHEN rain_chance_percent > 60 THEN 25 WHEN rain_chance_percent > 30 THEN 10 ELSE 0 END
              AS score
  FROM j)
SELECT obs_id, site_id, observed_at_text AS updated_at,
       CASE WHEN text_description IS NOT NULL AND text_description <> '' THEN text_description
            ELSE next_short END AS summary,
       temperature_f, feels_like_f, coalesce(heat_index_f, feels_like_f) AS heat_index_f,
       coalesce(wind_chill_f, feels_like_f) AS wind_chill_f, humidity_percent, rain_chance_percent,
       CASE WHEN temperature_f IS NULL OR humidity_percent IS NULL OR rain_chance_percent IS NULL THEN 'Fair'
            WHEN score >= 85 THEN 'Excellent' WHEN score >= 65 THEN 'Good' WHEN score >= 45 THEN 'Fair'
            ELSE 'Rough' END AS comfort,
       wind_speed_mph, wind_direction_cardinal, wind_label
FROM f
"""

CURRENT_CONDITIONS_SQL = _CURRENT_SQL

COMFORT_RATING_SQL = f"""
SELECT obs_id, temperature_f, humidity_percent, rain_chance_percent, comfort FROM ({_CURRENT_SQL})
"""


def _fixed1(x: str) -> str:
    """One decimal from the exact binary value, exact ties away from zero."""
    return (f"(CASE WHEN ({x}) * 4 = floor(({x}) * 4) AND floor(({x}) * 4)::BIGINT % 2 <> 0 "
            f"THEN round({x}, 1) ELSE printf('%.1f', ({x})::DOUBLE)::DOUBLE END)")


MONTH_BASELINE_LOOKUP_SQL = f"""
WITH o AS (
  SELECT f.obs_id, f.site_id,
         month(coalesce(f.observed_at, f.fetched_at) AT TIME ZONE coalesce(s.timezone, 'UTC'))::INTEGER
           AS month_number
  FROM ({_FLAT_SQL}) f LEFT JOIN sites s USING (site_id)),
w AS ({WEATHER_AVERAGES_MONTHLY_SQL}),
g AS ({GAME_AVERAGES_MONTHLY_SQL})
SELECT o.obs_id, o.site_id, o.month_number, w.temperature AS weather_temperature, g.avg_runs AS game_runs,
       g.avg_home_runs AS game_home_runs, g.avg_game_time_minutes AS game_time_minutes
FROM o LEFT JOIN w ON o.site_id = w.site_id AND o.month_number = w.month_number
       LEFT JOIN g ON o.site_id = g.site_id AND o.month_number = g.month_number
"""

TEMPERATURE_VS_BASELINE_SQL = f"""
WITH x AS (
  SELECT n.obs_id, n.site_id, n.temperature_f, b.weather_temperature AS monthly_temperature,
         {_fixed1('n.temperature_f - b.weather_temperature')} AS d
  FROM ({OBSERVATION_NORMALIZE_SQL}) n JOIN ({MONTH_BASELINE_LOOKUP_SQL}) b ON n.obs_id = b.obs_id)
SELECT obs_id, site_id, temperature_f, monthly_temperature, d AS difference,
       CASE WHEN d IS NULL THEN NULL WHEN d >= 0 THEN 'above' ELSE 'below' END AS direction,
       abs(floor(d + 0.5))::BIGINT AS magnitude_degrees
FROM x
"""


def _versus(name: str, sim: str, mon: str) -> str:
    ok = f"s.matched_game_count > 0 AND s.{sim} IS NOT NULL AND g.{mon} IS NOT NULL"
    return (f"CASE WHEN {ok} THEN {_fixed1(f'abs(s.{sim} - g.{mon})')} END AS {name}_difference, "
            f"CASE WHEN {ok} THEN CASE WHEN s.{sim} - g.{mon} >= 0 THEN 'above' ELSE 'below' END END "
            f"AS {name}_direction")


SIMILAR_VS_BASELINE_SQL = f"""
WITH s AS ({SIMILAR_GAMES_SUMMARY_SQL}),
m AS (SELECT forecast_id, month({parse_date("left(today.forecastDate, 10)")})::INTEGER AS month_number
      FROM today_forecasts),
g AS ({GAME_AVERAGES_MONTHLY_SQL})
SELECT s.forecast_id, s.site_id, m.month_number,
       {_versus("runs", "avg_runs", "avg_runs")},
       {_versus("home_runs", "avg_home_runs", "avg_home_runs")},
       {_versus("minutes", "avg_game_time_minutes", "avg_game_time_minutes")}
FROM s JOIN m ON s.forecast_id = m.forecast_id
       LEFT JOIN g ON s.site_id = g.site_id AND m.month_number = g.month_number
"""
