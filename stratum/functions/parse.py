"""Strict parsing of untrusted text into typed values.

Junk never raises here: a value that is not in the accepted shape becomes null
(times) or zero (money, by the cleaning rules).  Overflow of a stored money column
is the one failure that must stop a load, and it is raised explicitly so that the
behaviour does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratum.functions.text import _col, strip_space

# Accepted time text: YYYY-MM-DD, optionally followed by a space and HH:MM:SS
# (hours 00-23, no leap second),
# optionally followed by a fraction of a second.
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?$"
)

# Accepted money/number text: optional sign, digits, optional dot and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Exact decimal used while summing and comparing parsed numbers, before they are
# rounded to the stored precision.
WIDE_DECIMAL = "decimal(38,18)"
MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"


def coerce_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.fraction]]`` after stripping white space.

    Any other shape, and any date or time that does not exist (30 February,
    hour 24, month 00), gives null.  The result has no time zone.
    """
    s = strip_space(c)
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))


def is_number_text(c: Column | str) -> Column:
    """True when the stripped text has the accepted number shape (null for null)."""
    return strip_space(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Exact value of a number text as a wide decimal; null when not a number.

    Fraction digits beyond 18 are cut before the cast, so the following rounding
    to two places is exact (rounding depends only on the third fraction digit).
    More than 20 whole digits raise an error (whatever the ANSI setting) rather
    than silently becoming null.
    """
    s = strip_space(c)
    kept = F.regexp_extract(s, r"^([+-]?[0-9]+(\.[0-9]{1,18})?)", 1)
    whole_digits = F.length(F.regexp_extract(s, r"^[+-]?0*([0-9]*)", 1))
    too_wide = F.raise_error(F.concat(F.lit("number too large for decimal(38,18): "), s))
    return F.when(s.rlike(NUMBER_PATTERN),
                  F.when(whole_digits > 20, too_wide.cast(WIDE_DECIMAL)).otherwise(kept.cast(WIDE_DECIMAL)))


def number_or_limit(c: Column | str) -> Column:
    """The number or 0, but never an error: beyond 12 whole digits it counts as 10**12 with its sign.

    For counting values that a money column can't hold; sums of such numbers stay exact
    enough to be seen as too large.
    """
    s = strip_space(c)
    limit = F.when(s.startswith("-"), -(10**12)).otherwise(10**12).cast(WIDE_DECIMAL)
    whole_digits = F.length(F.regexp_extract(s, r"^[+-]?0*([0-9]*)", 1))
    return F.when(s.rlike(NUMBER_PATTERN) & (whole_digits > 12), limit).otherwise(number_or_zero(c))


def is_negative_number(c: Column | str) -> Column:
    """True when the text is a number strictly below zero (judged before rounding).

    False (never null) for null and junk, so it can be negated in a filter.
    """
    s = strip_space(c)
    return F.coalesce(s.rlike(NUMBER_PATTERN) & s.startswith("-") & s.rlike("[1-9]"), F.lit(False))


def number_or_zero(c: Column | str) -> Column:
    """The exact number, or 0 for junk and null (the cleaning default)."""
    return F.coalesce(parse_number(c), F.lit(0).cast(WIDE_DECIMAL))


def to_money(value: Column, name: str = "value") -> Column:
    """Round half away from zero to two places and store as ``decimal(10,2)``.

    A value that does not fit raises an error naming the column, whatever the
    session's ANSI mode.
    """
    rounded = F.round(value, 2)
    fits = F.abs(rounded) < F.lit(100000000)
    return F.when(rounded.isNull() | fits, rounded.cast(MONEY)).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit {MONEY}: "), rounded.cast("string")))
    ).cast(MONEY)


def money_or_zero(c: Column | str, name: str = "value") -> Column:
    """Number text to ``decimal(10,2)``: junk and null become 0.00."""
    return to_money(number_or_zero(c), name)


def cast_int(c: Column | str) -> Column:
    return _col(c).cast("int")


def cast_long(c: Column | str) -> Column:
    return _col(c).cast("long")
