"""Date parsing and formatting. All functions are independent of the session time zone."""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_STAMP_FORMAT = "yyyyMMdd"
_DISPLAY_FORMAT = "MM-dd-yyyy"

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400

# Excel's 1900 date system assigns serial number 60 to the nonexistent date 1900-02-29.
_PHANTOM_LEAP_DAY = 60


def date_literals(dates: Iterable[date]) -> list[Column]:
    """Convert dates to literals. ``lit`` alone fails on placeholder dates such as 0001-01-01."""
    return [F.lit(day.isoformat()).cast("date") for day in dates]


def format_display_date(date_col: Column | str) -> Column:
    """Format a date as ``MM-dd-yyyy`` for display in reports."""
    return F.date_format(date_col, _DISPLAY_FORMAT)


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_text_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date, returning null if invalid."""
    is_us_format = text.rlike(rf"\A[0-9]{{2}}/[0-9]{{2}}/{_YEAR}\z")
    return F.when(is_us_format, F.try_to_date(text, "MM/dd/yyyy")).otherwise(
        parse_iso_date(text)
    )


def parse_issue_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, returning null if invalid.

    A trailing ``.0`` is allowed: spreadsheets add it when they treat the date as a number.
    """
    is_date_like = text.rlike(rf"\A{_YEAR}[0-9]{{4}}(\.0)?\z")
    return F.when(
        is_date_like, F.try_to_date(F.substring_index(text, ".", 1), "yyyyMMdd")
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2026-01-29T14:09:02Z``, returning null if invalid."""
    pattern = rf"\A{_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?Z\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def parse_serial_date(serial: Column, uses_1904: Column) -> Column:
    """Convert an Excel serial number to a date, dropping the time. Return null if invalid."""
    epoch = (
        F.when(uses_1904 & (serial >= 0), F.lit(date(1904, 1, 1)))
        .when(serial >= _PHANTOM_LEAP_DAY + 1, F.lit(date(1899, 12, 30)))
        .when((serial >= 1) & (serial < _PHANTOM_LEAP_DAY), F.lit(date(1899, 12, 31)))
    )
    days = serial.try_cast("int")
    return F.when(days <= F.datediff(F.lit(date.max), epoch), F.date_add(epoch, days))


def lookback_start(report_date: Column) -> Column:
    """Return the start of the lookback period: the month end two months before ``report_date``."""
    return F.last_day(F.add_months(report_date, -2))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def parse_report_date(text: str | None) -> date:
    """Parse a ``yyyy/MM/dd`` report date, defaulting to today if ``text`` is ``None``."""
    if text is None:
        return date.today()
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", text):
        raise ValueError(f"The report date must be written as yyyy/MM/dd, not {text!r}")
    return datetime.strptime(text, "%Y/%m/%d").date()


def date_stamp(report_date: date) -> str:
    """Format a report date as ``yyyyMMdd`` for use in output paths."""
    return report_date.isoformat().replace("-", "")
