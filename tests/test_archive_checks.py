"""Archive response checks on small made-up responses."""

import datetime as dt
import json

from diamondwx.sources import archive

MEASURES = ["weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
            "apparent_temperature_max", "apparent_temperature_min", "precipitation_sum", "rain_sum",
            "snowfall_sum", "precipitation_hours", "windspeed_10m_max", "windgusts_10m_max",
            "wind_direction_10m_dominant"]


def body(times, short=None):
    daily = {"time": times}
    for m in MEASURES:
        value = 200 if m == "wind_direction_10m_dominant" else 3.0 if m == "weather_code" else 1.5
        daily[m] = [value] * (len(times) - (1 if m == short else 0))
    return json.dumps({"daily": daily})


def payloads(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up responses covering each rejection reason and a repeated date.
    items = [
        (1, 10, "s", "e", at, body(["2020-07-01", "2020-07-02", "2020-07-01"])),
        (2, 10, "s", "e", at, "not json"),
        (3, 10, "s", "e", at, '{"error": true, "reason": "bad request"}'),
        (4, 10, "s", "e", at, body(["2020-07-01", "2020-07-02"], short="rain_sum")),
        (5, 10, "s", "e", at, "[1, 2]"),
    ]
    return spark.createDataFrame(items, "payload_id long, site_id long, start_date string, "
                                        "end_date string, fetched_at timestamp, body string")


def test_reasons(spark):
    got = {r.payload_id: r.reason for r in archive.archive_payload_checks(payloads(spark)).collect()}
    assert got == {2: "unparsable", 3: "no_daily", 4: "short_array", 5: "unparsable"}


def test_unnest_keeps_text_code_and_distinct_dates(spark):
    got = archive.daily_archive_unnest(payloads(spark)).collect()
    assert sorted((r.payload_id, r.date.isoformat(), r.weather_code) for r in got) == [
        (1, "2020-07-01", "3.0"), (1, "2020-07-02", "3.0")]


def test_strict_build_names_missing_days(spark, odd):
    import pytest

    from diamondwx.plans import archive_jobs

    with pytest.raises(ValueError, match="without archived weather"):
        archive_jobs.gameday_weather_build(spark, odd, write=False, fail_on_gaps=True)


def test_days_are_shuffled_before_they_are_sorted(spark):
    # Made-up days, one of them fetched again.
    rows = [(1, 7, 10, "2024-05-01", 20.0), (2, 7, 11, "2024-05-01", 21.0), (3, 7, 11, "2024-05-02", 5.0)]
    rows = spark.createDataFrame(rows, "payload_id long, site_id long, fetched_at long, date string, temperature_2m_max double")
    latest = archive.daily_weather_latest(rows)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]
    found = {tuple(row) for row in latest.collect()}
    assert found == {(7, "2024-05-01", 2, 21.0), (7, "2024-05-02", 3, 5.0)}
