"""Date and instant parsing.

Game dates arrive as text in several shapes.  A date is accepted when it is a
four-digit year, a one- or two-digit month and a one- or two-digit day separated
consistently by ``/`` or by ``-`` and the three form a real calendar day; anything
else (``2011/06/31``, blanks, other layouts) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH_DATE = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"
DASH_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_ymd(c: Column) -> Column:
    """Parse year/month/day text (``/`` or ``-``) into a date, null when invalid."""
    return (
        F.when(c.rlike(SLASH_DATE), F.try_to_date(c, "yyyy/M/d"))
        .when(c.rlike(DASH_DATE), F.try_to_date(c, "yyyy-M-d"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_instant(c: Column) -> Column:
    """Parse ISO-8601 text with an offset (or ``Z``) into an instant; null when invalid.

    Text without a date is invalid: a time alone would take the day on which the job runs.
    """
    return F.when(c.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ]"), F.try_to_timestamp(c))


def ymd_text(d: Column) -> Column:
    """Format a date as ``yyyy/MM/dd`` text, the layout of the weather tables."""
    return F.date_format(d, "yyyy/MM/dd")


_MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of an instant in an IANA zone; null when the zone is null.

    The instant is shifted to the zone's wall clock and the day is taken from its
    epoch micros, so the result does not depend on the session time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_start_instant(d: Column) -> Column:
    """The instant at 00:00 UTC of a date, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def month_name(month_number: Column) -> Column:
    """English month name (January to December) for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(1)), "MMMM")


# Year/month/day with '/' or '-', a space, then hours:minutes with optional seconds.
ZONELESS_TIMESTAMP = r"^([0-9]{4})([/-])([0-9]{1,2})\2([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"


def parse_zoneless_timestamp(c: Column) -> Column:
    """Parse text in one of four fixed layouts into a zoneless timestamp.

    Layouts: ``y/m/d h:m:s``, ``y-m-d h:m:s``, ``y/m/d h:m`` and ``y-m-d h:m``.  The
    fields are taken apart and assembled as a wall-clock value, so neither the
    session time zone nor its daylight-saving gaps affect the result; impossible
    values give null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, ZONELESS_TIMESTAMP, i).cast("int")

    seconds = F.when(F.regexp_extract(c, ZONELESS_TIMESTAMP, 8) == "", F.lit(0)).otherwise(part(8))
    return F.when(
        c.rlike(ZONELESS_TIMESTAMP),
        F.try_make_timestamp_ntz(part(1), part(3), part(4), part(5), part(6), seconds.cast("decimal(16,6)")),
    )
