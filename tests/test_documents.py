"""Document jobs on a few documents made up for the test, with rows worked out by hand."""

import datetime as dt
import json

import pytest

from diamondwx.plans import live_jobs
from diamondwx.sources.archive import archive_payload_checks, daily_archive_unnest
from diamondwx.sources.tables import WEATHER_MEASURES

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def period(start, day, temperature, **more):
    return {"startTime": start, "isDaytime": day, "temperature": temperature, "name": "P", "shortForecast": "Sunny"} | more


DAYS = [
    period("2024-04-30T18:00:00-05:00", False, 41),
    period("2024-05-01T06:00:00-05:00", True, 70, name="Today", windSpeed="5 to 10 mph", windDirection="NW"),
    period("2024-05-01T18:00:00-05:00", False, 50),
    period("12:30", True, 66, name="Later"),
    period("2024-05-03T06:00:00-05:00", True, 64),
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("documents"))
    forecast = json.dumps({"properties": {"periods": DAYS}})
    spark.createDataFrame(
        [(1, 7, "daily", NOON, forecast)], "doc_id long, site_id long, kind string, fetched_at timestamp, body string"
    ).write.parquet(f"{base}/forecast_docs.parquet")
    spark.createDataFrame([(7, "America/Chicago")], "site_id long, timezone string").write.parquet(f"{base}/sites.parquet")
    return base


def test_outlook_takes_three_days_with_the_following_night(spark, made_up):
    rows = live_jobs.forecast_outlook(spark, made_up).collect()
    assert [tuple(row)[4:] for row in sorted(rows, key=lambda row: row[2])] == [
        ("2024-05-01T06:00:00-05:00", "Wed", "Sunny", 70, 50),
        ("12:30", "Later", "Sunny", 66, 66),
        ("2024-05-03T06:00:00-05:00", "Fri", "Sunny", 64, 64),
    ]


def test_today_is_the_daytime_period_of_the_parks_own_date(spark, made_up):
    (row,) = live_jobs.today_forecast_pick(spark, made_up).collect()
    assert tuple(row)[2:] == ("2024-05-01T06:00:00-05:00", "Today", "Sunny", 70, 8, "NW", 315)


def archive(spark, time, **measures):
    lists = {name: "[" + ",".join(["1"] * len(time)) + "]" for name in WEATHER_MEASURES} | measures
    daily = ",".join(f'"{name}": {values}' for name, values in lists.items())
    body = f'{{"daily_units": {{"weather_code": "wmo code"}}, "daily": {{"time": {json.dumps(time)}, {daily}}}}}'
    return spark.createDataFrame(
        [(1, 7, NOON, body)], "payload_id long, site_id long, fetched_at timestamp, body string"
    )


def test_archive_keeps_codes_as_written_and_the_last_repeat(spark):
    payloads = archive(
        spark,
        ["2024-05-01", "2024-05-02", "2024-05-01"],
        weather_code="[3.50, null, 1E0]",
        wind_direction_10m_dominant='[180.0, 90, "odd"]',
        rain_sum="[0.5, 0.25, 1]",
    )
    assert archive_payload_checks(payloads).count() == 0
    rows = daily_archive_unnest(payloads).orderBy("date").collect()
    found = [(r.date.day, r.weather_code, r.wind_direction_10m_dominant, r.rain_sum) for r in rows]
    assert found == [(1, "1E0", None, 1.0), (2, None, 90, 0.25)]


def test_archive_rejects_short_lists_only(spark):
    payloads = archive(spark, ["2024-05-01", "2024-05-02"], rain_sum="[1]")
    assert [row.reason for row in archive_payload_checks(payloads).collect()] == ["short_array"]
    assert daily_archive_unnest(payloads).count() == 0
