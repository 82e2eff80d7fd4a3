"""Write, read and count rows in part files using a layout's file format and schema."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from landfall.functions.dates import month_start
from landfall.functions.text import require_width
from landfall.runtime import run_concurrently
from landfall.schemas import Layout, to_ddl, get_varchar_length, to_spark_type
from landfall.sources.delimited import CSV_WRITE_OPTIONS, ends_inside_quotes, read_csv
from landfall.sources.files import escape_glob

log = logging.getLogger(__name__)

TEXT_CODEC_SETTING = "spark.landfall.textCodec"

# Text files that are compressed or contain multiline records are not splittable, so cap their size.
RECORDS_PER_TEXT_FILE = 2_000_000


class EmptyTableError(ValueError):
    """Raised when a table that must contain rows is empty."""


def require_rows(inputs: Mapping[str, DataFrame]) -> None:
    """Raise :class:`EmptyTableError` if any named input is empty. Each scan stops at the first row."""
    spark = next(iter(inputs.values())).sparkSession
    for name, is_empty in zip(
        inputs,
        run_concurrently(spark, [df.isEmpty for df in inputs.values()]),
        strict=True,
    ):
        if is_empty:
            raise EmptyTableError(f"{name} has no rows")


def require_nonzero_count(row_count: int, name: str) -> int:
    """Log and return a row count, or raise :class:`EmptyTableError` if it is zero."""
    if row_count == 0:
        raise EmptyTableError(f"{name} has no rows")
    log.info("%s holds %d rows", name, row_count)
    return row_count


def write_files(
    df: DataFrame, layout: Layout, path: str, mode: str = "errorifexists"
) -> None:
    """Write a DataFrame, enforcing the layout's column types and varchar lengths.

    Month-partitioned data is rebalanced by month first, with large months split across tasks. Otherwise every task
    would write a small file for each month in which it had a few late-arriving records.
    """
    max_lengths = {
        name: max_len
        for name, dtype in layout.columns.items()
        if (max_len := get_varchar_length(dtype))
    }
    df = df.to(StructType.fromDDL(to_ddl(layout.columns)))
    df = df.withColumns(
        {name: require_width(name, max_len) for name, max_len in max_lengths.items()}
    )
    if layout.month_of:
        writer = (
            df.withColumn("month", month_start(layout.month_of))
            .hint("rebalance", "month")
            .write
        )
        writer = writer.partitionBy("month")
    else:
        writer = df.write
    if layout.file_format in ("csv", "json"):
        codec = df.sparkSession.conf.get(TEXT_CODEC_SETTING, layout.text_codec)
        writer = writer.options(
            compression=codec, maxRecordsPerFile=RECORDS_PER_TEXT_FILE
        )
    if layout.file_format == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(path, layout.file_format, mode)


def read_files(spark: SparkSession, layout: Layout, paths: Sequence[str]) -> DataFrame:
    """Read files or directories with the layout's schema. Returns an empty DataFrame if there are no paths."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {to_spark_type(dtype)}) AS `{name}`"
            for name, dtype in layout.columns.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).filter("false")
    paths = list(map(escape_glob, paths))
    if layout.file_format == "csv":
        return read_csv(spark, paths, layout.columns)
    return spark.read.load(
        paths,
        layout.file_format,
        to_ddl(layout.columns),
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def _read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema("line string").text(
        list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
    )


def count_rows_in_files(
    spark: SparkSession, layout: Layout, paths: Sequence[str]
) -> int:
    """Count the rows in files or directories. Text files are parsed only if they contain multiline records."""
    if layout.file_format == "json":
        return _read_text_lines(spark, paths).count()
    if layout.file_format == "csv":
        line_count, open_quote_count = (
            _read_text_lines(spark, paths)
            .agg(count("*"), count_if(ends_inside_quotes("line")))
            .first()
        )
        if not open_quote_count:
            return line_count
    return read_files(spark, layout, paths).count()
