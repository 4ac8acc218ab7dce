"""Date and time column functions: parsing landed text and calendar parts.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report day: four-digit year, one- or two-digit month and day, joined by '-'.
REPORT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# An ISO-8601 instant in the extended or basic layout: date, 'T' or space, hours and
# minutes, optional seconds and fraction of any length, then an optional zone: 'Z' or
# an offset +HH:MM, +HHMM or +HH.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"|[0-9]{8}[T ][0-9]{4}([0-9]{2}([.,][0-9]+)?)?)"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

# The layout nearly all feeds use, in UTC: Spark's own cast reads it, at a fraction of the cost.
PLAIN_UTC_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-]00:00)?$"
)


def as_date(value) -> Column:
    """A date literal from a `datetime.date`, an ISO string or a Column; None means
    today (`current_date`, fixed once per query)."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def run_timestamp(value=None) -> _dt.datetime:
    """One run timestamp (UTC wall time) for every default column a job fills.

    Taken once on the Spark driver when not given, so all rows of a run agree.
    """
    if value is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return value


def as_timestamp_ntz(value) -> Column:
    """A wall-time literal from a `datetime`, an ISO string or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def parse_report_date(text: Column) -> Column:
    """The date a report_date text names, or null when it is not a real `Y-M-D` date.

    Surrounding spaces, time parts and other layouts are invalid; unpadded month and
    day (`2024-3-5`) are valid.
    """
    return F.when(text.rlike(REPORT_DATE_PATTERN), text.try_cast("date"))


def report_date_spellings(day: _dt.date) -> list[str]:
    """Every text `parse_report_date` reads as `day`: month and day with or without a
    leading zero. A filter on these strings can run on the raw column, before
    parsing, and be pushed to the file scan."""
    months = {f"{day.month:02d}", str(day.month)}
    days = {f"{day.day:02d}", str(day.day)}
    return sorted(f"{day.year:04d}-{m}-{d}" for m in months for d in days)


def parse_instant_utc(text: Column) -> Column:
    """UTC wall time (timestamp_ntz) of an ISO-8601 instant; null if unreadable.

    An offset such as +07:00 is subtracted, `Z` or a missing zone means UTC.
    Fractions are cut to microseconds. The common layout is cast as it is. For the
    others, after one layout check, the local part's digits are taken by position,
    which is the same for both layouts. Nothing depends on the session time zone.
    """
    clock = F.substring(text, 10, 1000)  # behind the date, whose own '-' is no offset
    zone = F.regexp_extract(clock, r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$", 1)
    local = F.translate(F.left(text, F.char_length(text) - F.char_length(zone)), ",-:T ", ".")
    whole = F.rpad(F.split_part(local, F.lit("."), F.lit(1)), 14, "0")
    fraction = F.rpad(F.left(F.split_part(local, F.lit("."), F.lit(2)), F.lit(6)), 6, "0")
    stamp = F.regexp_replace(whole, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    shift = F.rpad(F.translate(F.substring(zone, 2, 5), ":", ""), 4, "0")
    minutes = F.coalesce(F.left(shift, F.lit(2)).try_cast("int") * 60 + F.right(shift, F.lit(2)).try_cast("int"), F.lit(0))
    offset = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    instant = F.timestamp_add("MINUTE", -offset, F.concat_ws(".", stamp, fraction).try_cast("timestamp_ntz"))
    plain = F.when(text.rlike(PLAIN_UTC_PATTERN), text.try_cast("timestamp_ntz"))
    return plain.when(text.rlike(ISO_INSTANT_PATTERN), instant)


def day_of_week_sunday0(date: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(date) - 1


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(date).isin(1, 7)


def calendar_parts(date: Column) -> list[Column]:
    """The calendar columns of a date: year, month, day, quarter, ISO week, weekday, weekend.

    The ISO week stands beside the calendar year, so 2021-01-03 is year 2021, week 53.
    """
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        F.quarter(date).alias("quarter"),
        F.weekofyear(date).alias("week_of_year"),
        day_of_week_sunday0(date).alias("day_of_week"),
        is_weekend(date).alias("is_weekend"),
    ]
