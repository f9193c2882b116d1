"""Column expressions used across the queries.

Everything here is a built-in Catalyst expression, so it stays inside
whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The log stores each visit as an age: minutes before the export instant,
# 2025-07-01 00:00:00 UTC, given here as seconds since the Unix epoch.
EXPORT_INSTANT = "2025-07-01 00:00:00 UTC"
EXPORT_EPOCH_SECONDS = 1751328000

# Days reported for someone who never made a visit with a known age
# (the largest 32-bit signed integer).
NEVER_ACTIVE_DAYS = 2147483647

MINUTES_PER_DAY = 24 * 60

# Ids in landing lines: plain decimal digits, no sign, blank or leading zero.
# \z anchors at the very end; $ would also accept a trailing line terminator.
PLAIN_ID_PATTERN = r"^(0|[1-9][0-9]*)\z"
# Ages in landing lines: an optional sign, then decimal digits.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
INT32_MIN, INT32_MAX = -2147483648, 2147483647


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of an array of split fields, null when missing."""
    return F.get(fields, F.lit(i))


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends.

    ``\\z`` is the very end of the text; ``$`` would also match before a final
    carriage return and so remove two of them.
    """
    return F.regexp_replace(line, r"\r\z", "")


def parse_plain_id(text: Column) -> Column:
    """A bigint id from plain digits, or null when the text is not a valid id.

    A header word, a leading blank, a sign, a leading zero or a value beyond
    the bigint range all give null.
    """
    return F.when(text.rlike(PLAIN_ID_PATTERN), text.try_cast("bigint"))


def parse_age(text: Column) -> Column:
    """A 32-bit signed integer with an optional sign, or null when invalid."""
    value = F.when(text.rlike(SIGNED_INT_PATTERN), text.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def days_from_minutes(minutes: Column) -> Column:
    """Whole days in a number of minutes, truncated toward zero (-1441 -> -1).

    ``%`` keeps the sign of the dividend, so subtracting the remainder and
    dividing exactly truncates toward zero, unlike ``floor``.
    """
    return ((minutes - minutes % MINUTES_PER_DAY) / MINUTES_PER_DAY).cast("bigint")


def visit_epoch_seconds(age_minutes: Column) -> Column:
    """Seconds since the epoch at which a visit happened."""
    return F.lit(EXPORT_EPOCH_SECONDS) - age_minutes * 60


def visit_time(age_minutes: Column) -> Column:
    """When a visit happened: the export instant minus its age in minutes.

    Plain epoch arithmetic, so the result does not depend on the session's
    time zone.
    """
    return F.timestamp_seconds(visit_epoch_seconds(age_minutes))


def visit_date(age_minutes: Column) -> Column:
    """The UTC calendar date of a visit."""
    days = F.floor(visit_epoch_seconds(age_minutes) / 86400).cast("int")
    return F.date_from_unix_date(days)


def week_start(day: Column) -> Column:
    """The Monday of the week holding a date (dayofweek: Sunday=1 .. Saturday=7)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hour_start(age_minutes: Column) -> Column:
    """The start of the UTC clock hour holding a visit."""
    secs = visit_epoch_seconds(age_minutes)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def space_joined(*values: Column) -> Column:
    """Values as text joined by single spaces; callers default nulls first."""
    return F.concat_ws(" ", *[v.cast("string") for v in values])


def report_line(key: Column, *values: Column) -> Column:
    """A report line: the key, a tab, then the values joined by spaces."""
    return F.concat(key.cast("string"), F.lit("\t"), space_joined(*values))


def format_mean(mean: Column) -> Column:
    """A mean with exactly six decimals and no grouping; NaN when null."""
    # format_string renders null as the text 'null', so test for it first.
    return F.when(mean.isNull(), F.lit("NaN")).otherwise(F.format_string("%.6f", mean))
