"""Column expressions for SAS dates, months and UTC dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    lit,
    substring,
    trunc,
    unix_seconds,
)

from landfall.functions.numbers import nan_to_null

SAS_EPOCH = date(1960, 1, 1)
SECONDS_PER_DAY = 86_400


def from_sas_date(sas_date: Column | str) -> Column:
    """Convert days since the SAS epoch to a date. Fractions are a time of day, so they are floored, even pre-1960."""
    return date_add(lit(SAS_EPOCH), floor(nan_to_null(sas_date)).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, a cheaper grouping key than the formatted month."""
    return trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a date or from a string with that prefix."""
    return substring(date_col, 1, 7)


def format_iso_midnight(date_col: Column | str) -> Column:
    """Format a date as ``2016-04-03T00:00:00``, even if a daylight saving transition skips that midnight."""
    return concat(date_col, lit("T00:00:00"))


def utc_date(timestamp_col: Column | str, shift_hours: int = 0) -> Column:
    """Return the UTC date of a timestamp after adding ``shift_hours``."""
    epoch_seconds = unix_seconds(timestamp_col) + shift_hours * 3600
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
