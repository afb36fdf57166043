"""Game-day weather enrichment: code descriptions, imperial units and wind labels.

Every derived column sits right after its source column; columns the input lacks
are skipped, and other columns pass through untouched.  All work is one projection,
so it fuses into the scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondwx.functions.angles import compass_sector, field_sector
from diamondwx.functions.codes import describe_weather_code
from diamondwx.functions.rounding import half_even


def fahrenheit(c: Column) -> Column:
    """Celsius to Fahrenheit, ``(c * 9 / 5) + 32``, 1 decimal, exact ties to even."""
    return half_even(c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0), 1)


def mm_to_inches(c: Column) -> Column:
    return half_even(c / F.lit(25.4), 3)


def cm_to_inches(c: Column) -> Column:
    return half_even(c / F.lit(2.54), 3)


def kmh_to_mph(c: Column) -> Column:
    return half_even(c * F.lit(0.621371), 1)


def code_description(c: Column) -> Column:
    return describe_weather_code(c.cast("string"))


UNIT_COLUMNS: dict[str, list[tuple[str, Callable[[Column], Column]]]] = {
    "temperature_2m_max": [("_fahrenheit", fahrenheit)],
    "temperature_2m_min": [("_fahrenheit", fahrenheit)],
    "temperature_2m_mean": [("_fahrenheit", fahrenheit)],
    "apparent_temperature_max": [("_fahrenheit", fahrenheit)],
    "apparent_temperature_min": [("_fahrenheit", fahrenheit)],
    "precipitation_sum": [("_inches", mm_to_inches)],
    "rain_sum": [("_inches", mm_to_inches)],
    "snowfall_sum": [("_inches", cm_to_inches)],
    "windspeed_10m_max": [("_mph", kmh_to_mph)],
    "windgusts_10m_max": [("_mph", kmh_to_mph)],
}

CODE_COLUMNS = {"weather_code": [("_description", code_description)]}

WIND_COLUMNS = {
    "wind_direction_10m_dominant": [
        ("_cardinal", compass_sector),
        ("_baseball", field_sector),
    ]
}

ALL_DERIVED = {**CODE_COLUMNS, **UNIT_COLUMNS, **WIND_COLUMNS}


def _derive(df: DataFrame, rules: dict, keep_inputs: list[str] | None = None,
            interleave: bool = True) -> DataFrame:
    inputs = keep_inputs if keep_inputs is not None else df.columns
    present = set(df.columns)
    placed: list[Column] = []
    trailing: list[Column] = []
    for name in inputs:
        placed.append(F.col(name))
        if name in rules and name in present:
            derived = [fn(F.col(name)).alias(name + suffix) for suffix, fn in rules[name]]
            (placed if interleave else trailing).extend(derived)
    return df.select(*placed, *trailing)


def weather_enrich(df: DataFrame) -> DataFrame:
    """All derived columns, each right after its source column."""
    return _derive(df, ALL_DERIVED)


def weather_units_convert(df: DataFrame) -> DataFrame:
    """Input columns unchanged, then the ten imperial-unit columns at the end."""
    return _derive(df, UNIT_COLUMNS, interleave=False)


def weather_code_describe(df: DataFrame) -> DataFrame:
    return df.select("site_id", "date", "weather_code",
                     code_description(F.col("weather_code")).alias("weather_code_description"))


def wind_compass_label(df: DataFrame) -> DataFrame:
    d = F.col("wind_direction_10m_dominant")
    return df.select("site_id", "date", d,
                     compass_sector(d).alias("wind_direction_10m_dominant_cardinal"))


def wind_field_label(df: DataFrame) -> DataFrame:
    d = F.col("wind_direction_10m_dominant")
    return df.select("site_id", "date", d,
                     field_sector(d).alias("wind_direction_10m_dominant_baseball"))
