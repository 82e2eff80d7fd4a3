"""Star schema operators: build the country dimension and join the fact table to its three dimensions."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from landfall.functions.text import name_join_key
from landfall.runtime import broadcast_if_small
from landfall.schemas import HAPPINESS_DIM, RESULT
from landfall.sources.inputs import Lookups


class Dimensions(NamedTuple):
    """The three dimension tables, each keyed by the code in its ``id`` column."""

    countries: DataFrame
    modes: DataFrame
    visas: DataFrame

    @classmethod
    def from_lookups(cls, lookups: Lookups) -> "Dimensions":
        """Build the dimensions from the lookup tables and the well-being report."""
        countries = build_country_dimension(lookups.countries, lookups.happiness)
        return cls(
            countries.select(*HAPPINESS_DIM.columns, "report_name"),
            lookups.modes,
            lookups.visas,
        )


def build_country_dimension(
    countries: DataFrame, report: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join country codes to the report by name. Names must match exactly, apart from trailing spaces.

    ``country`` holds the name from the lookup table and ``report_name`` the name from the report.
    All other report columns are preserved.
    """
    scores = report.withColumnRenamed("country", "report_name")
    return countries.join(
        scores, name_join_key("country") == name_join_key("report_name"), how
    )


def join_dimensions(
    fact: DataFrame, dimensions: Dimensions, how: str = "inner"
) -> DataFrame:
    """Join the fact table to all three dimensions, producing one row per match. Unknown codes do not match.

    ``mode`` becomes the dimension's label, and its code is renamed to ``mode_id``. Dimensions are normally
    small enough to broadcast, which avoids shuffling the fact table.
    """
    joined_df = fact.withColumnRenamed("mode", "mode_id")
    for dimension, join_key in zip(
        dimensions, ("arrival_country", "mode_id", "visa_type"), strict=True
    ):
        joined_df = joined_df.join(
            broadcast_if_small(dimension).withColumnRenamed("id", join_key),
            join_key,
            how,
        )
    return joined_df


def build_result(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the denormalized result: arrivals with their dimension labels and region. Nulls are preserved."""
    return join_dimensions(fact, dimensions).select(*RESULT.columns)


def build_observed_result(
    fact: DataFrame, dimensions: Dimensions, observation: Observation
) -> DataFrame:
    """Like :func:`build_result`, but the same join also reports the ``unmatched`` fact row count to ``observation``.

    Dimension rows are numbered per key, so an unmatched arrival counts once even if another of its keys is duplicated.
    """
    row_number_columns = [f"place_in_{name}" for name in Dimensions._fields]
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    numbered_dimensions = Dimensions(
        *(
            dimension.withColumn(name, row_number)
            for dimension, name in zip(dimensions, row_number_columns, strict=True)
        )
    )
    is_matched = sum(map(col, row_number_columns)).isNotNull()
    is_first = greatest(lit(1), *row_number_columns) == 1
    unmatched_count = count_if(is_first & ~is_matched).alias("unmatched")
    return (
        join_dimensions(fact, numbered_dimensions, "left")
        .observe(observation, unmatched_count)
        .filter(is_matched)
        .select(*RESULT.columns)
    )
