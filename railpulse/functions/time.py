"""Time parsing and arithmetic as built-in Column expressions.

Every parser returns an instant (``TimestampType``) that does not depend on
the session time zone: texts with an offset carry it, and zoneless texts are
given their source offset explicitly before parsing.  Unreadable or null text
gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with an offset; 'Z' stands for +00:00 and the fraction is optional.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Trip feed times and days after their leading weekday word is removed.
WEEKDAY_TIME_PATTERN = "MMM dd HH:mm:ss yyyy"
WEEKDAY_DATE_PATTERN = "MMM dd yyyy"
# Ticket feed departure times, written with a zone name such as UTC.
ZONED_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _drop_first_word(text: Column) -> Column:
    # The leading weekday word may be wrong in the feeds, so it is ignored.
    return F.regexp_replace(text, r"^\S+\s+", "")


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text with an offset (``...+03:00``, ``...+03`` or ``...Z``) as an instant.

    Digits beyond microseconds are cut off.
    """
    fine = F.regexp_replace(_col(text), r"(\.[0-9]{6})[0-9]+", "$1")
    full = F.regexp_replace(fine, r"(T.*[+-][0-9]{2})$", "$1:00")
    return F.try_to_timestamp(full, F.lit(ISO_OFFSET_PATTERN))


def parse_weekday_time(text: Column | str, source_offset: str = "+03:00") -> Column:
    """``EEE MMM dd HH:mm:ss yyyy`` wall-clock text at ``source_offset`` as an instant.

    The weekday word is dropped before parsing, so a wrong weekday does not
    lose the row.
    """
    body = _drop_first_word(_col(text))
    return F.try_to_timestamp(
        F.concat(body, F.lit(" " + source_offset)),
        F.lit(WEEKDAY_TIME_PATTERN + " XXX"),
    )


def parse_weekday_date(text: Column | str) -> Column:
    """``EEE MMM dd yyyy`` text as a date, ignoring the weekday word."""
    return F.try_to_date(_drop_first_word(_col(text)), WEEKDAY_DATE_PATTERN)


def parse_zoned_time(text: Column | str, fmt: str = ZONED_TIME_PATTERN) -> Column:
    """Text carrying a zone name or offset, such as ``2024-04-16 06:41:27 UTC``."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def minutes_between(actual: Column | str, scheduled: Column | str) -> Column:
    """Signed fractional minutes between two instants, from whole epoch seconds."""
    return (F.unix_seconds(_col(actual)) - F.unix_seconds(_col(scheduled))) / F.lit(60.0)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    )


def to_day(c: Column | str) -> Column:
    """Date of a timestamp in the session zone, or of an ISO date string."""
    return F.to_date(_col(c))


def utc_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC, independent of the session zone."""
    c = _col(ts)
    secs = F.unix_seconds(c)
    day = F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))
    second_of_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        (F.pmod(second_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(second_of_day, F.lit(60)).cast("int"),
    )
    return F.when(c.isNotNull(), F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), clock))


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name of a date."""
    return F.date_format(_col(day), "EEEE")


def shift_days(day: Column | str, n: Column | str | int) -> Column:
    """Adds a per-row number of days; ``n`` is cast to INT as ``date_add`` needs."""
    n_col = F.lit(n) if isinstance(n, int) else _col(n)
    return F.date_add(_col(day), n_col.cast("int"))
