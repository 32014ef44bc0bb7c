"""Helpers for calendar months and for weeks relative to an anchor date."""

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_month(date_col: str = "event_date") -> Column:
    """Format a date column as ``yyyy-MM``, regardless of the session time zone."""
    return F.substring(F.col(date_col).cast("string"), 1, 7)


def is_in_month(
    month: int, year: int | None = None, date_col: str = "event_date"
) -> Column:
    """Check whether a date column falls in ``month``, and in ``year`` if given."""
    in_month = F.month(date_col) == month
    return in_month if year is None else in_month & (F.year(date_col) == year)


def week_number(anchor: date | Column, date_col: str = "event_date") -> Column:
    """Return the week offset from ``anchor``, rounded down so the day before it is in week -1."""
    return F.floor(F.datediff(date_col, F.lit(anchor)) / 7).cast("int")


def month_start(month: str, shift: int = 0) -> date:
    """Return the first day of the month ``shift`` months after ``month`` (``yyyy-MM``)."""
    start = datetime.strptime(month, "%Y-%m")
    year, month_index = divmod(start.year * 12 + start.month - 1 + shift, 12)
    return date(year, month_index + 1, 1)


def shift_month(month: str, shift: int) -> str:
    """Add ``shift`` months to ``month``. Both input and output use ``yyyy-MM``."""
    return month_start(month, shift).isoformat()[:7]


def month_number(month: str, shift: int = 0) -> int:
    """Return the month number (1-12) after adding ``shift`` months to ``month``."""
    return month_start(month, shift).month


def months_spanned(start_date: date, end_date: date) -> list[int]:
    """Return the sorted, distinct month numbers from ``start_date`` to ``end_date`` inclusive."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return sorted({day.month for day in days})


def month_name(month: str) -> str:
    """Return the lowercase English name of ``month`` (``yyyy-MM``), regardless of locale."""
    return calendar.Month(month_start(month).month).name.lower()
