"""Build dashboard documents, with one denormalized record per arrival.

Country-level fields, such as the home country comparison, are computed on the dimension table
before the join, so they are evaluated once per country rather than once per arrival.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, lit, when

from landfall.functions.dates import format_iso_midnight
from landfall.operators.star import Dimensions, join_dimensions
from landfall.schemas import DOCUMENTS, SCORE

# The baseline country for comparisons and the placeholder for null strings.
DEFAULT_HOME = "United States"
MISSING_TEXT = "NA"

# Maps each comparison flag to its score column.
FLAG_SCORES = {"is_more_happy": "happiness_score", "is_better_economy": "economy"}


class HomeCountryError(ValueError):
    """Raised when the report has no row or conflicting rows for the home country."""


class HomeScores(NamedTuple):
    """Home country scores, used as the baseline for comparing other countries."""

    happiness_score: Decimal | None
    economy: Decimal | None


def home_scores(
    report: DataFrame, home_country: str = DEFAULT_HOME, order_by: Sequence[str] = ()
) -> HomeScores:
    """Look up the scores for ``home_country`` by exact name, raising ``HomeCountryError`` if there is no match.

    If several rows match, use the first when sorted by ``order_by``. Without ``order_by``, their scores must agree.
    """
    home_df = report.filter(col("country") == home_country)
    scores = (home_df.orderBy(*order_by).limit(1) if order_by else home_df).select(
        *HomeScores._fields
    )
    rows = scores.take(2)
    if len(rows) > 1:
        rows = scores.distinct().take(2)
    if len(rows) != 1:
        raise HomeCountryError(
            f"the report has {'conflicting rows' if rows else 'no row'} for {home_country!r}"
        )
    return HomeScores(*rows[0])


def exceeds(score: Column, home_score: Column) -> Column:
    """Return the string 'False' if ``score <= home_score``, otherwise 'True', including when either is null."""
    return when(score <= home_score, "False").otherwise("True")


def enrich(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join arrivals to their dimensions, fill null strings with 'NA' and add the weekday as ``day`` (Sunday is 1)."""
    return (
        join_dimensions(fact, dimensions)
        .fillna(MISSING_TEXT)
        .withColumn("day", dayofweek("arrival_date"))
    )


def with_home_flags(dimensions: Dimensions, baseline: HomeScores) -> Dimensions:
    """Flag whether each country's happiness and economy scores exceed the home country's."""
    flags = {
        flag: exceeds(col(score), lit(getattr(baseline, score)).cast(SCORE))
        for flag, score in FLAG_SCORES.items()
    }
    return dimensions._replace(countries=dimensions.countries.withColumns(flags))


def make_documents(
    fact: DataFrame, dimensions: Dimensions, baseline: HomeScores
) -> DataFrame:
    """Build the 16 published fields from batch or streaming fact rows, with ISO date strings and scores as doubles."""
    flagged = with_home_flags(dimensions, baseline)
    countries = flagged.countries.withColumns(
        {name: col(name).cast("double") for name in HomeScores._fields}
    )
    date_cols = {
        name: format_iso_midnight(name) for name in ("arrival_date", "departure_date")
    }
    return (
        enrich(fact, flagged._replace(countries=countries))
        .withColumns(date_cols)
        .select(*DOCUMENTS.columns)
    )
