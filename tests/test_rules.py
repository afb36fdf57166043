"""Small hand-made cases for the rules that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from diamondwx.functions.angles import circular_delta, compass_sector, field_sector, live_compass
from diamondwx.functions.codes import cardinal_to_degrees, describe_weather_code
from diamondwx.functions.dates import parse_ymd
from diamondwx.functions.rounding import fixed_away, half_away, half_even, whole_up
from diamondwx.operators import comparisons as cmp
from diamondwx.operators.outlook import wind_speed_mph


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_rounding_forms(spark):
    x = F.col("x")
    rows = [(2.675,), (0.125,), (1234567.125,), (-0.04,)]
    assert one(spark, half_even(x, 2), "x double", rows) == [2.67, 0.12, 1234567.12, -0.04]
    assert one(spark, half_away(x, 2), "x double", rows) == [2.68, 0.13, 1234567.13, -0.04]
    assert one(spark, fixed_away(x, 1), "x double", [(0.25,), (-2.25,), (0.15,), (-0.04,)]) == [0.3, -2.3, 0.1, -0.0]
    assert one(spark, whole_up(x), "x double", [(-2.5,), (2.5,), (-0.04,)]) == [-2, 3, 0]


def test_dates(spark):
    got = one(spark, parse_ymd(F.col("s")).cast("string"), "s string",
              [("2020/7/4",), ("2020-07-04",), ("2020/02/30",), ("2011/06/31",), ("",), (None,),
               ("20201/07/04",), ("2020/07-04",), (" 2020/07/04",)])
    assert got == ["2020-07-04", "2020-07-04", None, None, None, None, None, None, None]


def test_compass_and_field(spark):
    d = F.col("d")
    rows = [(22.5,), (360.0,), (None,), (-10.0,), (337.4,)]
    assert one(spark, compass_sector(d), "d double", rows) == ["NE", "N", None, "N", "NW"]
    assert one(spark, live_compass(d), "d double", rows) == ["N", "N", "Variable", "N", "NW"]
    assert one(spark, field_sector(d), "d double", [(0.0,), (11.25,), (180.0,), (None,)]) == [
        "In from Left Center Field", "In from Center", "Out to Left Center Field", None]


def test_circular_delta_has_no_modulo(spark):
    got = one(spark, circular_delta(F.col("d"), F.lit(0)), "d long", [(338,), (337,), (360,), (-400,)])
    assert got == [22, 23, 0, -40]


def test_codes(spark):
    got = one(spark, describe_weather_code(F.col("c")), "c string", [("3",), ("3.0",), (None,), ("99",), ("4",)])
    assert got == ["Overcast", "Unknown", "Unknown", "Thunderstorm with heavy hail", "Unknown"]
    got = one(spark, cardinal_to_degrees(F.col("c")), "c string", [(" sSw ",), ("VRB",), ("",), (None,), ("NNW",)])
    assert got == [202, None, None, None, 338]


def test_wind_text(spark):
    got = one(spark, wind_speed_mph(F.col("w")), "w string",
              [("5 to 10 mph",), ("10 to 15 mph",), ("calm",), ("",), (None,), ("7 mph",)])
    assert got == [8, 12, None, None, None, 7]


@pytest.mark.parametrize("temp,mean,diff,direction,mag", [
    (60, 62.5, -2.5, "below", 2), (62, 62.04, -0.0, "above", 0), (70, 64.75, 5.3, "above", 5)])
def test_temperature_vs_baseline(spark, temp, mean, diff, direction, mag):
    df = spark.createDataFrame([(1, 1, temp, mean)], "obs_id long, site_id long, temperature_f long, "
                                                    "monthly_temperature double")
    r = cmp.temperature_vs_baseline(df).first()
    assert (r.difference, r.direction, r.magnitude_degrees) == (diff, direction, mag)
