"""Calendar expressions for the date dimension and the fact's date key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import _col

MICROS_PER_DAY = 86_400_000_000


def floor_day_diff(later: Column | str, earlier: Column | str) -> Column:
    """Whole 24-hour days from ``earlier`` to ``later``, floored.

    One hour early is -1 and thirteen hours late is 0; null if either side is
    null.  ``datediff`` (counts midnights) and ``timestampdiff(DAY)`` (truncates
    toward zero) both differ from this.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def date_key(c: Column | str) -> Column:
    """A day as the integer yyyymmdd, e.g. 20180102."""
    return F.date_format(F.to_date(_col(c)), "yyyyMMdd").cast("int")


def month_name(c: Column | str) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(_col(c), "MMMM")


def day_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. Saturday."""
    return F.date_format(_col(c), "EEEE")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (2000-01-01 is in week 52)."""
    return F.weekofyear(_col(c))


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` numbers Monday as 0)."""
    return F.weekday(_col(c)) >= 5


def month_start(c: Column | str) -> Column:
    """First day of the month holding the time or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A zone-less timestamp literal equal to ``value`` whatever the session time zone.

    ``F.lit(datetime)`` makes a zoned timestamp whose conversion to zone-less
    depends on the session zone; going through the ISO text does not.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
