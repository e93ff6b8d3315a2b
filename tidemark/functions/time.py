"""Report-time parsing: day-first export text to UTC epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The export's time layout: dd/MM/yyyy HH:mm:ss, two-digit fields, hour 00-23,
# minute and second 00-59, nothing before or after.
REPORT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def report_epoch_seconds(text: Column) -> Column:
    """UTC epoch seconds of a ``dd/MM/yyyy HH:mm:ss`` text, NULL when malformed.

    The shape is checked with a regular expression and the calendar date by a cast of
    its ISO form, which is much faster than a parse by pattern, so day 32, 31 April or a trailing blank give NULL instead of
    failing the job.  Seconds are added to the day number arithmetically, so the
    session time zone plays no part.  All of it is built-in expressions inside
    whole-stage code generation.
    """
    day = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)).try_cast("date")
    seconds = (F.unix_date(day).cast("long") * 86400
               + F.substring(text, 12, 2).cast("long") * 3600
               + F.substring(text, 15, 2).cast("long") * 60
               + F.substring(text, 18, 2).cast("long"))
    return F.when(text.rlike(REPORT_TIME_PATTERN), seconds)


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding epoch seconds, as a timestamp."""
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(3600)))
