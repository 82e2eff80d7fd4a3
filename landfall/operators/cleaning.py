"""Validation rules for raw arrival records and their conversion to the fact table schema.

Rules are evaluated on raw values, before truncation. All transformations are row-level, so they
support both batch and streaming and need no shuffle. Nearly every job starts with these
expressions, so the larger ones are cached.
"""

from functools import cache, partial, reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, isnotnull, isnull, when

from landfall.functions.dates import from_sas_date
from landfall.functions.numbers import is_present, nan_to_null, truncate
from landfall.schemas import RAW_COLUMNS

# Travel mode codes. The non-air modes are sea, land and not stated.
AIR = 1
OTHER_MODES = (2, 3, 9)

# Fields required in every record. The record id and airline are nullable.
REQUIRED_COLUMNS = (
    "arrdate",
    "depdate",
    "i94res",
    "i94bir",
    "gender",
    "i94visa",
    "i94mode",
)


def has_value(name: str) -> Column:
    """Check that a raw field is neither null nor NaN. Empty strings count as values."""
    return is_present(name) if RAW_COLUMNS[name] == "double" else isnotnull(name)


def raw_value(name: str) -> Column:
    """Return a raw column with NaN replaced by null, preserving its name."""
    return nan_to_null(name).alias(name) if RAW_COLUMNS[name] == "double" else col(name)


def is_complete() -> Column:
    """Check that all required fields are present. NaN propagates through a sum, and one check is faster than six."""
    numeric_cols = [
        col(name) for name in REQUIRED_COLUMNS if RAW_COLUMNS[name] == "double"
    ]
    return reduce(and_, map(isnotnull, REQUIRED_COLUMNS)) & ~isnan(
        reduce(add, numeric_cols)
    )


def is_mode_consistent_with_airline(mode_col: str = "i94mode") -> Column:
    """Check that the airline is set for air arrivals and null for all other known modes."""
    mode = col(mode_col)
    return ((mode == AIR) & isnotnull("airline")) | (
        mode.isin(*OTHER_MODES) & isnull("airline")
    )


def has_valid_date_order() -> Column:
    """Check that departure is not before arrival. Only meaningful when both dates are present."""
    return col("depdate") >= col("arrdate")


@cache
def is_clean() -> Column:
    """Check that a record passes all validation rules. Never evaluates to null."""
    return is_complete() & is_mode_consistent_with_airline() & has_valid_date_order()


def fact_columns(raw: DataFrame) -> dict[str, Column]:
    """Map the ten fact table column names to expressions over raw records."""
    return _fact_columns(
        ansi=raw.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"
    )


@cache
def _fact_columns(ansi: bool) -> dict[str, Column]:
    to_integer = partial(truncate, to="int", ansi=ansi)
    columns = {
        "id": to_integer("cicid", to="bigint"),
        "arrival_date": from_sas_date("arrdate"),
        "departure_date": from_sas_date("depdate"),
        "arrival_country": to_integer("i94res"),
        "age": to_integer("i94bir"),
        "gender": col("gender"),
        "visa_type": to_integer("i94visa"),
        "mode": to_integer("i94mode"),
        "airline": col("airline"),
        # Full days elapsed, which can be one less than the difference between the calendar dates.
        "duration": to_integer("depdate - arrdate"),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def clean(raw: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Convert valid records to fact rows and append any raw ``passthrough_cols``. Duplicates are preserved."""
    return raw.filter(is_clean()).select(*fact_columns(raw).values(), *passthrough_cols)


def filter_air_arrivals(fact: DataFrame) -> DataFrame:
    """Return air arrivals, which always have an airline."""
    return fact.filter(col("mode") == AIR)


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the records that :func:`clean` drops, with all rejection ``reasons`` as a comma-separated string."""
    mode = nan_to_null("i94mode")
    rejection_rules = {
        f"null_{name}": ~has_value(name) for name in REQUIRED_COLUMNS
    } | {
        "unknown_mode": ~mode.isin(AIR, *OTHER_MODES),
        "missing_airline": (mode == AIR) & isnull("airline"),
        "unexpected_airline": mode.isin(*OTHER_MODES) & isnotnull("airline"),
        "negative_stay": nan_to_null("depdate") < nan_to_null("arrdate"),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return raw.filter(~is_clean()).select(
        *map(raw_value, RAW_COLUMNS), reasons.alias("reasons")
    )
