"""Weather and game baselines: overall and per calendar month, per site.

Every aggregate groups by site (and month), so Spark computes partial aggregates
map-side and shuffles one small row per group and task; a hot park costs no more
than any other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diamondwx.functions.dates import month_name, parse_ymd
from diamondwx.functions.rounding import half_away, half_even


def exact_mean(c: Column) -> Column:
    """Mean of doubles of up to twelve decimals, summed as decimals so the result does not
    depend on partitioning or summation order, and divided once."""
    return F.sum(c.cast("decimal(28,12)")).cast("double") / F.nullif(F.count(c), F.lit(0))


def optional(name: str | None, kind: str) -> Column:
    """A column, or a null of its type where the table lacks it."""
    return F.col(name) if name else F.lit(None).cast(kind)


def rounded_mean(name: str | None) -> Column:
    """Mean of a column at 2 decimals (ties to even); null where the table lacks it."""
    return half_even(exact_mean(optional(name, "double")), 2)


# --- weather ---------------------------------------------------------------


def weather_summary(weather: DataFrame, date_col: str | None = "date",
                    keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Row count and first/last non-null date per key; null dates if the table has none."""
    d = optional(date_col, "date")
    return weather.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min(d).alias("date_min"),
        F.max(d).alias("date_max"),
    )


def weather_means(weather: DataFrame, temperature: str | None, wind: str | None,
                  humidity: str | None, by_month: bool, date_col: str | None = "date",
                  keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Means of temperature, wind speed and humidity at 2 decimals (ties to even)."""
    df = weather
    group = list(keys)
    if by_month:
        month = F.month(optional(date_col, "date")).cast("int")
        df = df.withColumn("month_number", month).where(F.col("month_number").isNotNull())
        group.append("month_number")
    aggs = [rounded_mean(temperature).alias("temperature"), rounded_mean(wind).alias("wind_speed"),
            rounded_mean(humidity).alias("humidity")]
    if by_month:
        aggs.append(F.count(F.lit(1)).alias("record_count"))
    out = df.groupBy(*group).agg(*aggs)
    if by_month:
        out = out.select(*keys, "month_number", month_name(F.col("month_number")).alias("month"),
                         "temperature", "wind_speed", "humidity", "record_count")
    return out


def metric_average(weather: DataFrame, temperature: str | None, wind: str | None,
                   keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Mean temperature and wind speed per key; null for a column that the table lacks."""
    return weather.groupBy(*keys).agg(
        rounded_mean(temperature).alias("avg_temperature"),
        rounded_mean(wind).alias("avg_wind_speed"),
    )


def precipitation_days(weather: DataFrame, precipitation: str | None,
                       keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Rows with precipitation above zero (null counts as zero); null if no column."""
    if precipitation is None:
        return weather.groupBy(*keys).agg(F.lit(None).cast("long").alias("precipitation_days"))
    wet = F.coalesce(F.col(precipitation), F.lit(0.0)) > 0
    return weather.groupBy(*keys).agg(F.count_if(wet).alias("precipitation_days"))


def daily_series(weather: DataFrame, series: dict[str, str | None], date_col: str | None = "date",
                 limit: int = 120, keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Per key and series: the mean value of each date for the ``limit`` earliest
    dates having a value.  One pass reduces the rows to one per date, and the per-key
    top-k is limited before its shuffle.  A series without a column, or a table without
    dates, gives no rows."""
    day = optional(date_col, "date")
    per_date = weather.withColumn("date", day).where(F.col("date").isNotNull()).groupBy(*keys, "date").agg(
        *[rounded_mean(column).alias(name) for name, column in series.items()])
    stacked = per_date.unpivot([*keys, "date"], list(series), "series", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy(*keys, "series").orderBy("date")
    first = stacked.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
    return first.select(*keys, "series", "date", "value")


# --- games -----------------------------------------------------------------

GAME_METRIC_NAMES = ["avg_runs", "avg_home_runs", "avg_home_team_home_runs",
                     "avg_visiting_team_home_runs", "avg_game_time_minutes"]


def game_metrics() -> dict[str, Column]:
    """The five per-game expressions averaged by the game baselines."""
    return {
        "avg_runs": F.col("home_score") + F.col("visiting_score"),
        "avg_home_runs": F.col("home_home_runs") + F.col("visiting_home_runs"),
        "avg_home_team_home_runs": F.col("home_home_runs"),
        "avg_visiting_team_home_runs": F.col("visiting_home_runs"),
        "avg_game_time_minutes": F.col("game_time_minutes"),
    }


def game_averages(games: DataFrame, by_month: bool,
                  keys: tuple[str, ...] = ("site_id",)) -> DataFrame:
    """Game count and the five means, rounded as ``round(x * 100) / 100``."""
    df = games
    group = list(keys)
    if by_month:
        df = df.withColumn("_d", parse_ymd(F.col("date"))).where(F.col("_d").isNotNull())
        df = df.withColumn("month_number", F.month("_d").cast("int"))
        group.append("month_number")
    aggs = [F.count(F.lit(1)).alias("game_count")] + [
        half_away(F.avg(expr), 2).alias(name) for name, expr in game_metrics().items()]
    out = df.groupBy(*group).agg(*aggs)
    if by_month:
        out = out.select(*keys, "month_number", month_name(F.col("month_number")).alias("month"),
                         "game_count", *GAME_METRIC_NAMES)
    return out
