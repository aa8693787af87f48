"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    dayofmonth,
    expr,
    lit,
    month,
    trunc,
)

SECONDS_PER_DAY = 86_400

# A Column, a column name or a date literal.
DateLike = Column | str | date


def _to_column(value: DateLike) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def to_day(value: DateLike) -> Column:
    return _to_column(value).cast("date")


def month_start(value: DateLike) -> Column:
    """Return the first day of the month."""
    return trunc(to_day(value), "month")


def year_month_key(value: DateLike) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202506."""
    return F.year(to_day(value)) * 100 + month(to_day(value))


def midnight(value: DateLike, *, days: int = 0, months: int = 0) -> Column:
    """Return 00:00 on the given date, offset by ``months`` (clamped to month end) and then by ``days``."""
    date_col = to_day(value)
    if months:
        date_col = add_months(date_col, months)
    if days:
        date_col = date_add(date_col, days)
    return date_col.cast("timestamp_ntz")


def one_microsecond() -> Column:
    """Return the smallest timestamp increment, used to convert an exclusive bound to an inclusive one."""
    return expr("INTERVAL 1 MICROSECOND")


def year_bounds(year: int) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) timestamps of a year."""
    return midnight(date(year, 1, 1)), midnight(date(year + 1, 1, 1))


def ceil_to_day(value: DateLike) -> Column:
    """Round a timestamp up to the first date whose midnight is at or after it."""
    return date_add(to_day(_to_column(value) - one_microsecond()), 1)


def calendar_days(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_day(end), to_day(start))


def elapsed_seconds(start: DateLike, end: DateLike) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def elapsed_whole_units(
    unit: Literal["minute", "hour"], start: DateLike, end: DateLike
) -> Column:
    """Return the number of whole minutes or hours between two timestamps."""
    return (_to_column(end) - _to_column(start)).cast(f"interval {unit}").cast("bigint")


def elapsed_days(start: DateLike, end: DateLike) -> Column:
    """Return the time between two timestamps in fractional 24-hour days."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def completed_years(start: DateLike, end: DateLike) -> Column:
    """Return the number of whole years from ``start`` to ``end``, negative if ``start`` is later.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """

    def to_date_key(value: DateLike) -> Column:
        date_col = to_day(value)
        return (
            F.year(date_col).cast("bigint") * 10_000
            + month(date_col) * 100
            + dayofmonth(date_col)
        )

    return ((to_date_key(end) - to_date_key(start)) / 10_000).cast("int")
