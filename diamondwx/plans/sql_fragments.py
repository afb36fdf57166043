"""SQL text shared by the reference queries that document and test the jobs.

Each job that has one keeps a ``*_SQL`` constant next to it: plain SQL over the
tables registered as views under their own names, written for DuckDB.  The
fragments below spell the same rules as the Spark expressions.
"""


def parse_date(col: str) -> str:
    """Year/month/day text with '/' or '-', real days only, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
        f"THEN try_strptime({col}, '%Y/%m/%d')::DATE "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)"
    )


def round_even(expr: str, n: int) -> str:
    """Exact binary value rounded to n decimals, ties to even."""
    return f"(printf('%.{n}f', ({expr})::DOUBLE)::DOUBLE)"


def fahrenheit(col: str) -> str:
    return round_even(f"({col} * 9.0 / 5.0 + 32.0)", 1)


def mph(col: str) -> str:
    return round_even(f"({col} * 0.621371)", 1)


def history_sql() -> str:
    """History rows: games paired with weather rows of the same site and date."""
    return f"""
    SELECT g.game_id, g.site_id, {parse_date('g.date')} AS date, g.home_team, g.visiting_team,
           g.home_score + g.visiting_score AS total_runs,
           g.home_home_runs + g.visiting_home_runs AS total_home_runs,
           g.game_time_minutes,
           {fahrenheit('w.temperature_2m_mean')} AS temperature_f,
           {mph('w.windspeed_10m_max')} AS wind_speed_mph,
           w.wind_direction_10m_dominant AS wind_direction_degrees
    FROM games g JOIN gameday_weather w
      ON g.site_id = w.site_id AND {parse_date('g.date')} = {parse_date('w.date')}
    """


def targets_sql() -> str:
    return """
    SELECT forecast_id, site_id, today.highTemperatureF AS T, today.windSpeedMph AS W,
           today.windDirectionDegrees AS D
    FROM today_forecasts
    WHERE today.highTemperatureF IS NOT NULL AND today.windSpeedMph IS NOT NULL
      AND today.windDirectionDegrees IS NOT NULL
    """


MATCH_PREDICATE = """
    abs(h.temperature_f - t.T) <= 5 AND abs(h.wind_speed_mph - t.W) <= 5
    AND least(abs(h.wind_direction_degrees - t.D), 360 - abs(h.wind_direction_degrees - t.D)) <= 22
"""
