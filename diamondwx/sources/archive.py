"""Daily weather archive responses: checks and unnesting.

A response body holds ``daily``: parallel arrays ``time`` and one per measure, all
indexed like ``time``.  Unnesting is a narrow operation on each row - positions are
exploded and each measure is read at its position - so no shuffle is needed.  When
a date repeats inside one response, the later position is the correction and wins;
that is decided inside the row too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondwx.sources.tables import WEATHER_MEASURES

# Values are parsed as text and cast one by one, so an odd one costs no other.
ARCHIVE_SCHEMA = "struct<daily:struct<time:array<string>," + ",".join(f"{m}:array<string>" for m in WEATHER_MEASURES) + ">>"

#: The list of weather codes inside ``daily``, as written.
WEATHER_CODES = r'(?s)"daily"\s*:\s*\{.*?"weather_code"\s*:\s*\[([^\]]*)\]'


def _measure(name: str, value: Column) -> Column:
    """One value in its column's type; weather codes stay text."""
    if name == "weather_code":
        return value
    number = value.try_cast("double")
    return number.try_cast("bigint") if name == "wind_direction_10m_dominant" else number


def _codes_as_written() -> Column:
    """The response's weather codes with the digits of the document; JSON nulls are null."""
    written = F.regexp_extract("body", WEATHER_CODES, 1)
    values = F.transform(F.split(written, ","), lambda code: F.nullif(F.regexp_replace(code, r'[\s"]', ""), F.lit("null")))
    return F.when(F.trim(written) != "", values)


def parse_archive(payloads: DataFrame) -> DataFrame:
    """Payload ids with the parsed ``daily`` struct and whether the body is an object.

    The parsed document is produced by a one-element ``explode``: later filters and
    projections then read it as a column instead of having the parse inlined into
    every reference (the checks refer to each measure array).
    """
    parsed = F.struct(F.json_object_keys("body").isNotNull().alias("is_object"),
                      F.from_json("body", ARCHIVE_SCHEMA)["daily"].alias("daily"),
                      _codes_as_written().alias("codes"))
    return payloads.select("payload_id", "site_id", "fetched_at",
                           F.explode(F.array(parsed)).alias("_j")).select(
        "payload_id", "site_id", "fetched_at", F.col("_j.is_object").alias("_is_object"),
        F.col("_j.daily").alias("daily"), F.col("_j.codes").alias("_codes"))


def rejection_reason(daily: Column, is_object: Column) -> Column:
    """First reason a response cannot yield rows, or null when it can."""
    n = F.size(daily["time"])
    short = F.lit(False)
    for m in WEATHER_MEASURES:
        arr = daily[m]
        short = short | arr.isNull() | (F.size(arr) < n)
    return (
        F.when(~is_object, F.lit("unparsable"))
        .when(daily.isNull() | daily["time"].isNull(), F.lit("no_daily"))
        .when(short, F.lit("short_array"))
    )


def archive_payload_checks(payloads: DataFrame) -> DataFrame:
    """One row per rejected payload with its reason."""
    return rejected(parse_archive(payloads))


def rejected(parsed: DataFrame) -> DataFrame:
    """The parsed payloads that cannot yield rows, with the reason."""
    return parsed.select("payload_id", "site_id",
                    rejection_reason(F.col("daily"), F.col("_is_object")).alias("reason")
                    ).where(F.col("reason").isNotNull())


def daily_archive_unnest(payloads: DataFrame) -> DataFrame:
    """One row per accepted payload and distinct date, the last repeat winning."""
    return accepted_days(parse_archive(payloads))


def accepted_days(parsed: DataFrame) -> DataFrame:
    """The distinct dates of the parsed payloads that can yield rows.

    Each response's days are sorted by date and position inside the row; a day is kept when
    the one after it has another date.
    """
    p = parsed.where(rejection_reason(F.col("daily"), F.col("_is_object")).isNull())
    daily = F.col("daily").withField("weather_code", F.coalesce("_codes", "daily.weather_code"))
    p = p.select("payload_id", "site_id", "fetched_at", daily.alias("daily"))

    def day(time: Column, place: Column) -> Column:
        measures = (_measure(m, F.get(F.col("daily")[m], place)).alias(m) for m in WEATHER_MEASURES)
        return F.struct(F.try_to_date(time, "yyyy-M-d").alias("date"), place.alias("place"), *measures)

    days = F.array_sort(F.filter(F.transform("daily.time", day), lambda d: d["date"].isNotNull()))
    p = p.select("payload_id", "site_id", "fetched_at", days.alias("days"))
    later = F.slice("days", 2, F.greatest(F.size("days"), F.lit(1)))
    paired = F.zip_with("days", later, lambda d, after: F.struct(d.alias("day"), after["date"].alias("next")))
    last = F.filter(paired, lambda x: x["next"].isNull() | (x["next"] != x["day"]["date"]))
    return p.select("payload_id", "site_id", "fetched_at", F.explode(last).alias("d")).select(
        "payload_id", "site_id", "fetched_at", "d.day.date", *[f"d.day.{m}" for m in WEATHER_MEASURES])


def daily_weather_latest(rows: DataFrame) -> DataFrame:
    """One row per site and date from the most recent fetch (ties: larger payload_id).

    Other columns than ``fetched_at`` are kept, so callers drop measures they don't need. Days
    are shuffled before they are sorted and compared: few come twice, and a file of responses
    unfolds to far more days than one task should sort.
    """
    value = F.struct(*[c for c in rows.columns if c not in ("site_id", "date", "fetched_at")])
    order = F.struct("fetched_at", "payload_id")
    return rows.repartition("site_id", "date").groupBy("site_id", "date").agg(
        F.max_by(value, order).alias("v")).select("site_id", "date", "v.*")
