"""Column expressions: time parsing, durations, money and text helpers."""

from railpulse.functions.time import (
    minutes_between,
    parse_iso_instant,
    parse_weekday_date,
    parse_weekday_time,
    parse_zoned_time,
    shift_days,
    to_day,
    utc_day,
    utc_text,
    weekday_name,
)
from railpulse.functions.text import (
    contains_text,
    count_substring,
    fill_spaces_with_rarest,
    title_case,
)
from railpulse.functions.money import pack_struct, prorate

__all__ = [
    "contains_text",
    "count_substring",
    "fill_spaces_with_rarest",
    "minutes_between",
    "pack_struct",
    "parse_iso_instant",
    "parse_weekday_date",
    "parse_weekday_time",
    "parse_zoned_time",
    "prorate",
    "shift_days",
    "title_case",
    "to_day",
    "utc_day",
    "utc_text",
    "weekday_name",
]
