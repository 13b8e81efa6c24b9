"""Helpers for manually entered spreadsheet dates and the farm's local time."""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    isnull,
    lit,
    month,
    trunc,
    when,
)

# Sentinel end dates for open-ended periods. Staff periods use a different sentinel from batches
# and their stages.
OPEN_END = date(2099, 12, 31)
CURRENT_PERIOD_END = date(2099, 12, 30)

MAX_DATE = date(9999, 12, 31)

FARM_TIME_ZONE = timezone(timedelta(hours=7))

WET_MONTHS = (11, 12, 1, 2)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(column: str) -> Column:
    """Parse a string column as a strict ``yyyy-MM-dd`` date, returning null if it is invalid.

    A plain cast would also accept ``2024``, ``2024-1-5`` and trailing text.
    """
    text = col(column)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_end_date(column: str) -> Column:
    """Parse like :func:`parse_date`, defaulting to ``OPEN_END`` for missing or invalid dates."""
    return coalesce(parse_date(column), lit(OPEN_END))


def is_in_dates(
    column: str, dates: Collection[date | None], dtype: str = "date"
) -> Column:
    """Return whether a column's value is in ``dates``. ``dtype`` is its type: date or string.

    The dates are inlined as literals, so predicate pushdown lets the scan skip row groups.
    """
    literals = ", ".join(f"{dtype}('{day}')" for day in sorted(filter(None, dates)))
    is_listed = expr(f"{column} IN ({literals})") if literals else lit(False)
    return is_listed | isnull(column) if None in dates else is_listed


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(column, "month").alias("month_start")


def days_spanned(start_column: str, end_column: str) -> Column:
    """Return the number of days from ``start_column`` to ``end_column``, inclusive."""
    return datediff(end_column, start_column) + 1


def in_wet_season(column: str) -> Column:
    """Return whether a date is in the wet season, when crop failure and spoilage are higher."""
    return month(column).isin(*WET_MONTHS)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return lit(to_farm_time(timestamp).isoformat(" ")).cast("timestamp_ntz")


def to_farm_time(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive farm local time. Naive input is assumed to be local already."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(FARM_TIME_ZONE).replace(tzinfo=None)


def farm_now() -> datetime:
    """Return the current farm local time, truncated to seconds."""
    return to_farm_time(datetime.now(FARM_TIME_ZONE)).replace(microsecond=0)
