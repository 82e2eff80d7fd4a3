"""Readers for an input directory, which has one Parquet file or directory per table, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import INPUT_TABLES, to_ddl
from landfall.sources.files import Folder

DEFAULT_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class Lookups:
    """The country, mode and visa lookup tables, plus the happiness report."""

    countries: DataFrame
    modes: DataFrame
    visas: DataFrame
    happiness: DataFrame


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the input directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the input directory using its declared schema."""
    return read_parquet(spark, input_path(data_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read any Parquet file, directory or glob using the declared schema of the given input table."""
    return spark.read.schema(to_ddl(INPUT_TABLES[table])).parquet(path)


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Read the four lookup tables from the input directory."""
    tables = ("country_codes", "mode_codes", "visa_codes", "happiness")
    return Lookups(*(read_input(spark, data_dir, table) for table in tables))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with roughly ``batch_bytes`` per micro-batch."""
    name = f"{table}.parquet"
    if Folder(spark, data_dir).is_file(name):
        # The file stream source requires a directory or glob, so wrap a single file name in glob braces.
        name = f"{{{name}}}"
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{data_dir}/{name}")
