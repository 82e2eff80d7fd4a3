"""Column expressions for normalizing names and enforcing string column widths."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    raise_error,
    rtrim,
    substring,
    translate,
    trim,
    when,
)


def name_join_key(name: Column | str) -> Column:
    """Return the join key for a country name. Only trailing spaces are stripped, as they are padding."""
    return rtrim(name)


def normalize_name(name: Column | str) -> Column:
    """Trim a name and lowercase its ASCII letters so that spellings can be compared."""
    return translate(trim(name), ascii_uppercase, ascii_lowercase)


def require_width(col_name: str, width: int) -> Column:
    """Truncate trailing spaces beyond ``width``. Any other character beyond that limit fails the job."""
    length_error = raise_error(f"{col_name} holds text of more than {width} characters")
    return when(length(rtrim(col_name)) > width, length_error).otherwise(
        substring(col_name, 1, width)
    )
