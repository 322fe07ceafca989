"""Date and time expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    lit,
    make_interval,
    sequence,
    struct,
    trunc,
    when,
)

from adledger.schemas import DATE, TIMESTAMP_NTZ


def month_start(day: str | Column) -> Column:
    return trunc(day, "month")


def week_start(day: str | Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def period_starts(day: str, grains: Collection[str]) -> Column:
    """Return an array of ``(grain, period_start)`` structs, truncating ``day`` to each grain.

    Supported grains are ``day``, ``week``, ``month`` and ``all``, which has a null start.
    """
    starts = {
        "day": col(day),
        "week": week_start(day),
        "month": month_start(day),
        "all": lit(None).cast(DATE),
    }
    return array(
        *(
            struct(lit(g).alias("grain"), starts[g].alias("period_start"))
            for g in grains
        )
    )


def date_sequence(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return an array of dates from ``start`` through ``end``, or null if ``start`` is later."""
    return when(start <= end, sequence(start, end, make_interval(days=lit(step_days))))


def is_in_dates(day: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in ``dates``, where ``None`` matches null dates."""
    is_match = col(day).isin([value for value in dates if value is not None])
    return is_match | col(day).isNull() if None in dates else is_match


def is_in_date_range(day: str, start: date, end: date) -> Column:
    """Check whether a date column is between ``start`` and ``end``, inclusive.

    ``date.min`` and ``date.max`` are valid bounds.
    """
    return col(day).between(
        *(lit(bound.isoformat()).cast(DATE) for bound in (start, end))
    )


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it stays constant if the plan is re-executed."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(TIMESTAMP_NTZ)


def arrived_before(timestamp_col: str, day: date) -> Column:
    """Check whether a UTC timestamp column is before the start of ``day``."""
    return col(timestamp_col) < lit(day).cast(TIMESTAMP_NTZ)


def arrival_delay(timestamp_col: str, day: str) -> Column:
    """Return the number of calendar days from a row's event date to its arrival date."""
    return datediff(col(timestamp_col).cast(DATE), day)
