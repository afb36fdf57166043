"""Fixed lookup tables used to label weather data, stated as plain values."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather interpretation codes and their descriptions.
WMO_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Light freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Light freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snow fall",
    73: "Moderate snow fall",
    75: "Heavy snow fall",
    77: "Snow grains",
    80: "Slight rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

UNKNOWN_CODE = "Unknown"

# Eight compass points, clockwise from north.
COMPASS_8 = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

# Wind directions relative to the ballpark field, for sixteen 22.5-degree sectors
# clockwise from north.
FIELD_16 = [
    "In from Left Center Field",
    "In from Center",
    "In from Right-Center Field",
    "In from Right Field",
    "In from Right Field",
    "Cross from Right Field Corner",
    "Out to Left Field",
    "Out to Left Field",
    "Out to Left Center Field",
    "Out to Dead Center Field",
    "Out to Right Center Field",
    "Out to Right Field",
    "Out to Right Field",
    "Cross from Left Field Corner",
    "In from Left Field",
    "In from Left Field",
]

# Sixteen-point compass names and their bearings in whole degrees.
CARDINAL_DEGREES = {
    "N": 0,
    "NNE": 22,
    "NE": 45,
    "ENE": 68,
    "E": 90,
    "ESE": 112,
    "SE": 135,
    "SSE": 158,
    "S": 180,
    "SSW": 202,
    "SW": 225,
    "WSW": 248,
    "W": 270,
    "WNW": 292,
    "NW": 315,
    "NNW": 338,
}

# English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def _literal_map(entries: dict) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(entries.items())])


def describe_weather_code(code_text: Column) -> Column:
    """Description of a weather code given as text; anything else gives ``Unknown``.

    Codes match as text, so ``3`` is Overcast while ``3.0`` is Unknown.
    """
    table = _literal_map({str(k): v for k, v in WMO_CODES.items()})
    return F.coalesce(F.try_element_at(table, code_text), F.lit(UNKNOWN_CODE))


def cardinal_to_degrees(text: Column) -> Column:
    """Bearing of a 16-point compass name, ignoring case and surrounding blanks."""
    table = _literal_map(CARDINAL_DEGREES)
    return F.try_element_at(table, F.upper(F.trim(text))).cast("long")


def label_array(labels: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in labels])
