"""Rounding expressions.

The source data is produced by tools that round in several different ways, and a
last-digit difference changes which games count as "similar", so each form is kept
distinct:

* ``half_even`` - round the exact binary value of a double to ``n`` decimals with
  ties to even (what Python's ``round(x, n)`` and ``'%.nf'`` do).
* ``half_away`` - ``round(x * 10^n) / 10^n`` in double arithmetic, halves away from
  zero (SQL ``ROUND``).
* ``fixed_away`` - exact binary value, ties away from zero (JavaScript ``toFixed``).
* ``whole_even`` - to a whole number, ties to even.
* ``whole_up`` - to a whole number, ties upward (JavaScript ``Math.round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(c: Column, n: int) -> Column:
    """Round the exact binary value of ``c`` to ``n`` decimals, ties to even.

    ``format_number`` formats the exact double with HALF_EVEN, so 2.675 (stored as
    2.67499999...) gives 2.67 and 0.125 gives 0.12.  The grouping commas it adds are
    removed before casting back.
    """
    return F.regexp_replace(F.format_number(c, n), ",", "").cast("double")


def half_away(c: Column, n: int) -> Column:
    """``round(x * 10^n) / 10^n`` in double arithmetic with halves away from zero."""
    scale = float(10**n)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def fixed_away(c: Column, n: int = 1) -> Column:
    """Round the exact binary value to ``n`` decimals, exact ties away from zero.

    An exact tie at ``n`` decimals is only possible when ``x * 2 * 10^n`` is an odd
    integer and the value is dyadic; for one decimal that means ``4x`` is odd.  Spark's
    ``round`` handles that case (it rounds half up on the shortest decimal form, which
    for an exact tie is the tie itself); every other value goes through ``half_even``,
    which never sees a tie.
    """
    if n != 1:
        raise ValueError("fixed_away supports one decimal")
    x4 = c * F.lit(4.0)
    exact_tie = (x4 == F.floor(x4)) & (F.pmod(F.floor(x4), F.lit(2)) == 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        exact_tie, F.round(c, 1)
    ).otherwise(half_even(c, 1))


def whole_even(c: Column) -> Column:
    """Whole number, ties to even, as a long; null stays null."""
    return F.rint(c).cast("long")


def whole_up(c: Column) -> Column:
    """Whole number, ties upward, as a long (``floor(x + 0.5)``)."""
    return F.floor(c + F.lit(0.5)).cast("long")
