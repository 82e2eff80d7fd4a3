"""Data access helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.cleaning import clean
from landfall.operators.documents import (
    HomeScores,
    enrich,
    home_scores,
    with_home_flags,
)
from landfall.operators.star import Dimensions
from landfall.runtime import new_scratch_path
from landfall.sources.inputs import read_input, read_lookups
from landfall.sources.tables import Warehouse


def read_raw_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw arrivals from ``data_dir``."""
    return read_input(spark, data_dir, "arrivals")


def get_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned fact table from the raw arrivals."""
    return clean(read_raw_arrivals(spark, data_dir))


def get_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Build the three dimensions from the lookup tables."""
    return Dimensions.from_lookups(read_lookups(spark, data_dir))


def get_home_scores(spark: SparkSession, data_dir: str, home: str) -> HomeScores:
    """Return the home country's scores from the well-being report."""
    return home_scores(read_input(spark, data_dir, "happiness"), home)


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned arrivals enriched with dimension attributes."""
    return enrich(get_fact(spark, data_dir), get_dimensions(spark, data_dir))


def get_flagged_documents(spark: SparkSession, data_dir: str, home: str) -> DataFrame:
    """Return enriched arrivals with flags comparing their country to the home country."""
    dimensions = with_home_flags(
        get_dimensions(spark, data_dir), get_home_scores(spark, data_dir, home)
    )
    return enrich(get_fact(spark, data_dir), dimensions)


def get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return a warehouse rooted at ``output_dir``, defaulting to a new scratch directory."""
    return Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
