"""Time parsing and UTC calendar fields.

Every parser checks the text's shape with one regular expression, then
reads it with Spark's strict date-time parser. The text gets a literal
``Z`` (zero offset) appended and the pattern an offset field, so the
instant is read as UTC whatever the session time zone is; impossible
dates and times (Feb 30, hour 25) give NULL. The calendar helpers work on
epoch seconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrite.functions.text import strip_ws

# English month abbreviations, January to December, as written in access logs.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_YMD_HMS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_CLF = r"^[0-9]{1,2}/(" + "|".join(MONTH_ABBREVIATIONS) + r")/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]+)?Z?\z"


def _utc_timestamp(year, month, day, hour, minute, second) -> Column:
    return F.try_make_timestamp(
        year.try_cast("int"),
        month.try_cast("int"),
        day.try_cast("int"),
        hour.try_cast("int"),
        minute.try_cast("int"),
        second.try_cast("decimal(8,6)"),
        F.lit("UTC"),
    )


def _read_as_utc(text: Column, pattern: str) -> Column:
    """``text`` read with the date-time ``pattern`` as a UTC instant; NULL if it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(pattern + " X"))


def parse_ymd_hms(col: Column) -> Column:
    """``yyyy-M-d H:m:s`` (one- or two-digit fields, surrounding white space ignored) as a UTC timestamp."""
    text = strip_ws(col)
    return F.when(text.rlike(_YMD_HMS), _read_as_utc(text, "yyyy-M-d H:m:s"))


def parse_clf_time(col: Column) -> Column:
    """``d/MMM/yyyy:H:m:s`` with an English month abbreviation, as a UTC timestamp.

    Day and time fields may be padded or not (``6/Mar/2024:8:4:1``); the
    month must be written exactly as in :data:`MONTH_ABBREVIATIONS`.
    """
    return F.when(col.rlike(_CLF), _read_as_utc(col, "d/MMM/yyyy:H:m:s"))


def parse_iso_time(col: Column) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss`` with optional fraction and trailing ``Z``, as a UTC timestamp.

    Fractions beyond microseconds are cut off.
    """
    part = [F.regexp_extract(col, _ISO, i) for i in range(1, 8)]
    fraction = F.substring(F.rpad(part[6], 7, "0"), 1, 7)
    second = F.concat(part[5], F.when(part[6] == "", F.lit(".0")).otherwise(fraction))
    return F.when(col.rlike(_ISO), _utc_timestamp(part[0], part[1], part[2], part[3], part[4], second))


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of a timestamp, in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")


def utc_minute(ts: Column) -> Column:
    """Minute of the hour (0-59) of a timestamp, in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(3600)) / 60).cast("int")


def utc_day(ts: Column) -> Column:
    """The date of a timestamp, in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp cut down to its whole UTC hour, date kept."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def wall_clock_as_utc(ts: Column) -> Column:
    """A zone-less timestamp (``timestamp_ntz``) read as UTC wall-clock time, as a ``timestamp``.

    A plain cast would read the wall-clock time in the session time zone;
    rebuilding the instant from its calendar fields pins it to UTC.
    Microseconds are kept.
    """
    return F.try_make_timestamp(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.minute(ts),
        F.extract(F.lit("SECOND"), ts),
        F.lit("UTC"),
    )
