"""Forecast windows computed inside each document's ordered period array.

Both the three-day outlook and today's pick look at a period and its neighbour in
array order.  Working on the array inside the row keeps every document whole
without a shuffle; only the per-site time zone arrives through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondwx.functions.codes import cardinal_to_degrees
from diamondwx.functions.dates import local_date, parse_instant
from diamondwx.functions.rounding import whole_even
from diamondwx.sources.forecasts import is_daytime, json_long, with_periods


def indexed_periods(periods: Column) -> Column:
    """Array of struct(position, p, next) with ``next`` the following period or null.

    Built by zipping the array with itself shifted by one, so no per-element lambda
    refers back to the whole array.
    """
    n = F.greatest(F.coalesce(F.size(periods), F.lit(0)), F.lit(0))
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    following = F.slice(periods, 2, F.greatest(n - 1, F.lit(0)))
    zipped = F.arrays_zip(positions.alias("position"), periods.alias("p"), following.alias("next"))
    return F.when(n > 0, zipped)


def weekday_label(p: Column) -> Column:
    start = p["startTime"]
    label = F.date_format(F.try_to_date(F.substring(start, 1, 10), "yyyy-MM-dd"), "EEE")
    fallback = F.when(F.map_contains_key(p, "name"), p["name"]).otherwise(F.lit("Day"))
    return F.when(parse_instant(start).isNotNull() & label.isNotNull(), label).otherwise(fallback)


def forecast_outlook(daily_docs: DataFrame, days: int = 3) -> DataFrame:
    """First ``days`` daytime periods of each daily document, with the night's low.

    The body is parsed once into its own column, then the neighbour look-up and the
    daytime filter run on that column, so the JSON parse is not repeated per period.
    """
    d = with_periods(daily_docs.select("doc_id", "site_id", "body"), "_periods")
    d = d.select("doc_id", "site_id", F.slice(F.filter(indexed_periods(F.col("_periods")),
                                                       lambda x: is_daytime(x["p"])), 1, days).alias("_days"))
    e = d.select("doc_id", "site_id", F.posexplode("_days").alias("_r", "x"))
    p, nxt = F.col("x.p"), F.col("x.next")
    high = json_long(p["temperature"])
    night_low = F.when(F.map_contains_key(nxt, "temperature"),
                       json_long(nxt["temperature"])).otherwise(high)
    low = F.when(nxt.isNotNull() & ~is_daytime(nxt), night_low).otherwise(high)
    return e.select(
        "doc_id", "site_id", (F.col("_r") + 1).cast("int").alias("day_rank"),
        F.col("x.position").cast("int").alias("position"),
        F.when(F.map_contains_key(p, "startTime"), p["startTime"]).otherwise(F.lit("")).alias("date"),
        weekday_label(p).alias("label"),
        F.when(F.map_contains_key(p, "shortForecast"), p["shortForecast"])
        .otherwise(F.lit("Forecast unavailable")).alias("summary"),
        high.alias("high_f"), low.alias("low_f"),
    )


def wind_speed_mph(text: Column) -> Column:
    """Mean of the digit runs in wind text, to a whole number (ties to even)."""
    nums = F.regexp_extract_all(text, F.lit(r"\d+"), 0)
    total = F.aggregate(nums, F.lit(0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(nums) > 0, whole_even(total / F.size(nums)))


TODAY_COLUMNS = ["doc_id", "site_id", "forecast_date", "period_name", "summary",
                 "high_temperature_f", "wind_speed_mph", "wind_direction_cardinal",
                 "wind_direction_degrees"]


def today_forecast_pick(daily_docs: DataFrame, sites: DataFrame,
                        keep: list[str] | None = None) -> DataFrame:
    """Today's daytime period of each daily document (``now`` = fetched_at).

    First daytime period whose start falls on now's local date in the park's zone;
    else the first daytime period; else all nulls.
    """
    zones = sites.select("site_id", F.col("timezone").alias("_tz"))
    d = daily_docs.join(zones, "site_id", "left")
    d = with_periods(d, "_all").withColumn("_day", F.filter(F.col("_all"), lambda p: is_daytime(p)))
    today = local_date(F.col("fetched_at"), F.col("_tz"))
    on_today = F.filter(F.col("_day"), lambda p: F.coalesce(
        local_date(parse_instant(p["startTime"]), F.col("_tz")) == today, F.lit(False)))
    d = d.withColumn("_p", F.coalesce(F.get(on_today, 0), F.get(F.col("_day"), 0)))
    p = F.col("_p")
    return d.select(
        "doc_id", "site_id",
        p["startTime"].alias("forecast_date"), p["name"].alias("period_name"),
        p["shortForecast"].alias("summary"),
        json_long(p["temperature"]).alias("high_temperature_f"),
        wind_speed_mph(p["windSpeed"]).alias("wind_speed_mph"),
        p["windDirection"].alias("wind_direction_cardinal"),
        cardinal_to_degrees(p["windDirection"]).alias("wind_direction_degrees"),
        *(keep or []),
    )
