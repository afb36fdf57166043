"""Weather baselines on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from diamondwx.operators import baselines

ABSENT = dict.fromkeys(("date", "temperature", "wind_speed", "precipitation", "humidity"))


def test_mean_is_rounded_once(spark):
    # 1,001 rows whose mean is 72.104995...: rounding it in between would give 72.11.
    rows = spark.range(1001).select(F.lit(1).alias("site_id"), F.when(F.col("id") < 1000, 72.1).otherwise(77.1).alias("temp"))
    assert baselines.metric_average(rows, "temp", None).first().avg_temperature == 72.10


def test_daily_series_keeps_each_series_first_dates(spark):
    day = [dt.date(2020, 7, n) for n in range(1, 5)]
    rows = spark.createDataFrame(
        [(1, day[0], None, 4.0), (1, day[1], 70.0, None), (1, day[1], 71.0, 6.0), (1, day[2], 72.0, 7.0),
         (1, day[3], 73.0, 8.0), (1, None, 74.0, 9.0)], "site_id long, date date, temp double, wind double")
    found = baselines.daily_series(rows, {"t": "temp", "w": "wind"}, limit=2).collect()
    assert {tuple(r) for r in found} == {(1, "t", day[1], 70.5), (1, "t", day[2], 72.0),
                                         (1, "w", day[0], 4.0), (1, "w", day[1], 6.0)}
