"""Strict parsing and formatting of dates, months and timestamps, plus month arithmetic for job parameters."""

import calendar
from datetime import date

from rulescreen.functions.text import matches_fully

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null if invalid."""
    return (
        f"if({matches_fully(text, _ISO_DATE_PATTERN)}, try_cast({text} AS date), NULL)"
    )


def parse_bar_date(text: str) -> str:
    """Parse a date in strict ``yyyyMMdd 00:00`` format, or return null if invalid."""
    iso_date = f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"
    return f"if({matches_fully(text, _YEAR_PATTERN + '[0-9]{4} 00:00')}, try_cast({iso_date} AS date), NULL)"


def format_bar_date(date_expr: str) -> str:
    """Format a date in the bar file format, ``yyyyMMdd 00:00``."""
    return f"concat(replace(string({date_expr}), '-', ''), ' 00:00')"


def is_valid_timestamp(text: str) -> str:
    """Check that the text is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    matches_format = matches_fully(
        text, _ISO_DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )
    return f"({matches_format} AND try_cast(left({text}, 10) AS date) IS NOT NULL)"


def is_month_label(text: str) -> str:
    """Check that the text is a valid month in strict ``yyyy-MM`` format."""
    return matches_fully(text, _YEAR_PATTERN + "-(0[1-9]|1[0-2])")


def month_label(date_expr: str) -> str:
    """Format a date as a ``yyyy-MM`` label, which sorts chronologically."""
    return f"left(string({date_expr}), 7)"


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def to_month_index(label: str) -> str:
    """Convert a ``yyyy-MM`` label to an integer index in which consecutive months differ by one."""
    return (
        f"(try_cast(left({label}, 4) AS int) * 12 + try_cast(right({label}, 2) AS int))"
    )


def is_in_date_range(date_expr: str, start_date: date, end_date: date) -> str:
    """Check that the date is within the inclusive range."""
    return f"{date_expr} BETWEEN DATE'{start_date.isoformat()}' AND DATE'{end_date.isoformat()}'"


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month that overlaps the inclusive range."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
