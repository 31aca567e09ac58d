"""TIMESTAMP_NTZ parsing, bucketing and arithmetic, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    next_day,
    regexp_replace,
    substring,
    substring_index,
    try_to_timestamp,
    when,
)

from ticketmill.functions.columns import lookup

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# Reporting weeks end on Monday night.
FIRST_WEEKDAY = "TUE"

EPOCH = "1970-01-01"
_EPOCH_SECONDS_PATTERN = r"^\d{10}\z"

# Supported date formats in order of precedence, and the time formats that may follow them.
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERNS = (
    rf"(?<y1>{_YEAR_PATTERN})-(?<m1>\d\d)-(?<d1>\d\d)",
    rf"(?<m2>0?\d|1[0-2])/(?<d2>\d\d?)/(?<y2>{_YEAR_PATTERN})",
    rf"(?<d3>\d\d)/(?<m3>\d\d?)/(?<y3>{_YEAR_PATTERN})",
    rf"(?<d4>\d\d?)-(?:{'|'.join(MONTHS)})-(?<y4>{_YEAR_PATTERN})",
)
_TIME_PATTERNS = (
    r" (?<t1>\d\d?:\d\d(?::\d\d)?)",
    r" (?<t2>(?:0?[1-9]|1[0-2]):\d\d(?::\d\d)?) [ap]m",
    r"(?<=-\d\d)t(?<t3>\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:z|[+-]\d\d:\d\d)?",
)
_DATETIME_PATTERN = rf"^(?:{'|'.join(_DATE_PATTERNS)})(?:{'|'.join(_TIME_PATTERNS)})?\z"


def parse_timestamp(folded: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a trimmed, lowercase string as TIMESTAMP_NTZ, returning null if it is invalid.

    Supports ten-digit epoch seconds, ISO 8601 (the offset is dropped, not applied), and
    ``yyyy-MM-dd``, ``M/d/yyyy`` or ``d-MMM-yyyy`` with an optional 12-hour or 24-hour time. A date
    with slashes is parsed day-first only when its first number cannot be a month.

    One regex normalizes these formats for a single cast. Trying Spark's datetime formats in turn
    incurs an exception for every mismatch, so only ``extra_formats`` are parsed that way.
    """
    is_epoch = folded.rlike(_EPOCH_SECONDS_PATTERN)
    base_time = when(is_epoch, EPOCH).when(
        folded.rlike(_DATETIME_PATTERN), _normalize_datetime_string(folded)
    )
    am_pm_shift = folded.endswith("pm").cast("int") - folded.contains(" 12:").cast(
        "int"
    )
    offset_seconds = (
        when(is_epoch, folded.try_cast("bigint"))
        .when(folded.endswith("m"), am_pm_shift * (12 * 3600))
        .otherwise(0)
    )
    fallbacks = (try_to_timestamp(folded, lit(pattern)) for pattern in extra_formats)
    return coalesce(
        add_seconds(base_time.try_cast("timestamp_ntz"), offset_seconds),
        *(fallback.cast("timestamp_ntz") for fallback in fallbacks),
    )


def _normalize_datetime_string(text: Column) -> Column:
    """Rewrite the text as ``yyyy-M-d H:mm:ss``. Capture groups of unmatched formats are empty."""
    month_name = substring(substring_index(text, "-", 2), -3, 3)
    month_no = lookup(
        month_name, {name: str(number) for number, name in enumerate(MONTHS, 1)}
    )
    year, month, day, time = map(_build_group_replacement, "ymdt")
    template = concat_ws("", lit(f"{year}-"), month_no, lit(f"{month}-{day} {time}"))
    return regexp_replace(text, _DATETIME_PATTERN, template)


def _build_group_replacement(initial: str) -> str:
    """Build a regex replacement from all capture groups whose names start with ``initial``.

    Uses numbered group references, which are faster than named ones.
    """
    group_names = re.findall(r"\(\?<(\w+)>", _DATETIME_PATTERN)
    return "".join(
        f"${index}" for index, name in enumerate(group_names, 1) if name[0] == initial
    )


def add_seconds(moment: Column, seconds: Column) -> Column:
    """Add whole wall-clock seconds to a TIMESTAMP_NTZ value."""
    return moment + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two TIMESTAMP_NTZ values as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def week_start(moment: Column, first_weekday: str = FIRST_WEEKDAY) -> Column:
    """Return the first day of the reporting week that contains the timestamp."""
    return date_sub(next_day(moment.cast("date"), first_weekday), 7)


def get_week_start_date(day: date, first_weekday: str = FIRST_WEEKDAY) -> date:
    """Compute :func:`week_start` for a Python date, such as a job parameter."""
    return day - timedelta(days=(day.weekday() - WEEKDAYS.index(first_weekday)) % 7)


def weeks_since(start_date: date, moment: Column) -> Column:
    """Return the timestamp's week index, where week 0 starts on ``start_date``."""
    return floor(datediff(moment.cast("date"), lit(start_date)) / 7).cast("int")


def format_year_month(moment: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(moment.cast("date").cast("string"), 1, 7)
