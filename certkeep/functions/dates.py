"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from certkeep.domain import PASS_SCORE, WARNING_DAYS


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def effective_date(date_col: Column, today: date | Column) -> Column:
    """Return ``date_col``, falling back to ``today`` when it is null."""
    return F.coalesce(date_col, F.lit(today))


def warning_horizon(today: date, days: int = WARNING_DAYS) -> Column:
    """Return the latest expiry date that counts as expiring soon."""
    return F.date_add(F.lit(today), days)


def days_overdue(expiry: Column, cutoff: Column) -> Column:
    """Return the number of days from ``expiry`` to ``cutoff``."""
    return F.datediff(cutoff, expiry)


def iso_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("date").cast("string")


def month_number(date_col: Column) -> Column:
    """Return the number of months since January of year 0, for use in month arithmetic."""
    return F.year(date_col).cast("bigint") * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        (month_index % 12 + 1).cast("int"),
        F.lit(1),
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour without ``date_trunc``, which uses the session time zone."""
    hours = F.make_dt_interval(F.lit(0), F.hour(timestamp))
    return timestamp.cast("date").cast("timestamp_ntz") + hours


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two wall-clock timestamps."""
    return (end - start).cast("bigint")


def derive_expiry(exam_date: Column, score: Column, validity_months: Column) -> Column:
    """Compute the expiry date (last valid day) of the certificate earned by an exam.

    Returns null if the exam was not passed, ``validity_months`` is not positive, or the result
    would exceed ``date.max``.
    """
    is_in_date_range = month_number(exam_date) + validity_months <= month_number(
        F.lit(date.max)
    )
    has_expiry = (score >= PASS_SCORE) & (validity_months > 0) & is_in_date_range
    return F.when(has_expiry, F.add_months(exam_date, validity_months))
