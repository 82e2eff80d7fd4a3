"""Streaming ingestion of daily text extracts.

Clean records go to the fact table, malformed lines are quarantined, and every file is recorded in an audit log.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.cleaning import clean, is_clean
from landfall.runtime import run_concurrently, staged
from landfall.schemas import MONTHLY_FACT, Layout
from landfall.sources.delimited import DAILY_EXTRACTS, LineFormat, staged_lines
from landfall.sources.files import escape_glob
from landfall.sources.tables import Warehouse
from landfall.streaming.sinks import StreamOptions, append_once, start

FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_COUNT_COLUMNS = ("data_lines", "bad_lines", "clean_rows")
EXTRACT_LOG = Layout(
    "extract_log",
    {
        "file_name": "string",
        "export_date": "date",
        **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    },
)


def load_extracts(
    lines: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
    line_format: LineFormat = DAILY_EXTRACTS,
) -> StreamingQuery:
    """Load a stream of ``file_name, export_date, line_no, line``. A file's lines may span any number of batches."""
    warehouse.table(EXTRACT_LOG).create_if_missing()
    return start(lines, partial(_load_batch, warehouse, line_format), options)


def load_extract_files(
    path: str,
    warehouse: Warehouse,
    options: StreamOptions,
    line_format: LineFormat = DAILY_EXTRACTS,
) -> StreamingQuery:
    """Load the text files that land under a path, in folders named by export date (``yyyy-MM-dd``)."""
    spark = warehouse.spark
    warehouse.table(EXTRACT_LOG).create_if_missing()
    # The text source has no line numbers, so stream only the paths of new files and read them in each batch.
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    paths_df = (
        reader.options(recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH)
        .load(path)
        .select("path")
    )
    export_date = regexp_extract("file_name", r"([^/]*)/[^/]*$", 1).try_cast("date")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob(file_path) for (file_path,) in batch_df.collect()]:
            with staged_lines(spark, paths) as lines:
                _load_batch(
                    warehouse,
                    line_format,
                    lines.withColumn("export_date", export_date),
                    batch_id,
                )

    return start(paths_df, write_batch, options)


def read_file_log(warehouse: Warehouse) -> DataFrame:
    """Return one row of counts per ingested file, even if it spanned several batches or contained only headers."""
    entries_by_file = warehouse.read(EXTRACT_LOG).groupBy("file_name", "export_date")
    return entries_by_file.agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _load_batch(
    warehouse: Warehouse, line_format: LineFormat, lines: DataFrame, batch_id: int
) -> None:
    with staged(line_format.parse(lines)) as parsed_df:
        append_tasks = [
            partial(
                append_once,
                warehouse.table(MONTHLY_FACT),
                clean(parsed_df.filter("is_good")),
                batch_id,
            ),
            partial(
                append_once,
                warehouse.table(MONTHLY_FACT.bad_lines()),
                line_format.bad_lines(parsed_df),
                batch_id,
            ),
        ]
        run_concurrently(warehouse.spark, append_tasks)
        counts_df = parsed_df.groupBy("file_name", "export_date").agg(
            count("*").alias("data_lines"),
            count_if(~col("is_good")).alias("bad_lines"),
            count_if(col("is_good") & is_clean()).alias("clean_rows"),
        )
        headers_df = lines.filter(col("line_no") <= line_format.header_lines)
        log_entries_df = counts_df.union(
            headers_df.selectExpr("file_name", "export_date", "0", "0", "0")
        )
        append_once(warehouse.table(EXTRACT_LOG), log_entries_df, batch_id)
