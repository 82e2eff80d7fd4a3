"""Column expressions for raw numeric fields, which arrive as doubles with null or NaN for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl

# The nearest doubles that underflow and overflow each integer type.
_EXCLUSIVE_BOUNDS = {"int": (-(2**31) - 1, 2**31), "bigint": (-(2**63) - 2048, 2**63)}


def is_present(col_name: str) -> Column:
    """Check that a column is neither null nor NaN. The explicit null check allows predicate pushdown."""
    return expr(f"`{col_name}` IS NOT NULL AND NOT isnan(`{col_name}`)")


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))


def truncate(number: str, to: str, ansi: bool) -> Column:
    """Cast a column or SQL expression to the integer type ``to``, truncating toward zero. Overflow fails the job.

    In ANSI mode, a cast to int already raises on overflow. Other casts can clamp the value, so they get a range check.
    """
    cast_expr = f"CAST(nanvl({number}, NULL) AS {to})"
    if ansi and to == "int":
        return expr(cast_expr)
    lower_bound, upper_bound = _EXCLUSIVE_BOUNDS[to]
    is_out_of_range = (
        f"{number} <= {lower_bound}D OR nanvl({number}, NULL) >= {upper_bound}D"
    )
    return expr(
        f"if({is_out_of_range}, raise_error('{number} does not fit the type {to}'), {cast_expr})"
    )
