"""Wind-direction arithmetic: circular distance and sector labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from diamondwx.functions.codes import COMPASS_8, FIELD_16, label_array


def circular_delta(d: Column, target: Column) -> Column:
    """``least(|d - t|, 360 - |d - t|)`` with no modulo, as bearings are compared.

    Bearings are expected in 0-360; values outside can give a negative distance,
    which is kept as is.
    """
    a = F.abs(d - target)
    return F.least(a, F.lit(360) - a)


def compass_sector(d: Column) -> Column:
    """Eight-point sector of a historical bearing, sectors centred on north.

    Element ``floor((d mod 360 + 22.5) / 45) mod 8`` of N..NW; 22.5 gives NE and 360
    gives N.  Null stays null.
    """
    idx = F.pmod(F.floor((F.pmod(d, F.lit(360)) + F.lit(22.5)) / F.lit(45.0)), F.lit(8))
    return F.get(label_array(COMPASS_8), idx.cast("int"))


def field_sector(d: Column, labels: list[str] = FIELD_16) -> Column:
    """Sixteen-sector label of a bearing relative to the field; null stays null."""
    n = len(labels)
    width = 360.0 / n
    idx = F.pmod(
        F.floor((F.pmod(d, F.lit(360)) + F.lit(width / 2)) / F.lit(width)), F.lit(n)
    )
    return F.get(label_array(labels), idx.cast("int"))


def live_compass(degrees: Column) -> Column:
    """Eight-point name of a live reading: ``rint(d / 45) mod 8``; ``Variable`` if null.

    Unlike ``compass_sector`` this rounds ties to even, so 22.5 gives N.
    """
    idx = F.pmod(F.rint(degrees / F.lit(45.0)).cast("long"), F.lit(8))
    return F.coalesce(F.get(label_array(COMPASS_8), idx.cast("int")), F.lit("Variable"))
