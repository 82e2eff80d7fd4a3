"""Read-only data quality checks on stored outputs. They can run at any time, independently of the writing job."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from landfall.functions.dates import format_month, month_start
from landfall.operators.documents import MISSING_TEXT
from landfall.operators.reconciling import reconcile
from landfall.runtime import create_summary_df, run_concurrently
from landfall.schemas import DOCUMENTS, RESULT, Columns, to_ddl
from landfall.sources.delimited import read_csv_records
from landfall.sources.files import Folder, escape_glob
from landfall.sources.formats import EmptyTableError
from landfall.sources.plain import PlainFolder
from landfall.sources.tables import Table, is_table

log = logging.getLogger(__name__)

_TEXT_FILE = re.compile(r"\.(csv|json|txt)(\.\w+)?$")


class OutputMismatchError(ValueError):
    """Raised when outputs that should contain the same records differ."""


def check_targets(
    spark: SparkSession, targets: Mapping[str, str], gate: bool = False
) -> DataFrame:
    """Return the ``row_count`` and ``status`` ('ok', 'empty' or 'missing') of each named location.

    A location is a stored table, or a Parquet, CSV or JSON file or directory. Malformed rows are counted too.
    If ``gate`` is true, count all targets first, then raise an error listing any that are not 'ok'.
    """

    def check_target(name: str, location: str) -> tuple[str, int | None, str]:
        count = (
            _read_location(spark, location, {"line": "string"}).count()
            if Folder(spark, location).exists()
            else None
        )
        status = {None: "missing", 0: "empty"}.get(count, "ok")
        log.log(
            logging.INFO if count else logging.WARNING,
            "%s is %s: %d rows",
            name,
            status,
            count or 0,
        )
        return name, count, status

    results = run_concurrently(
        spark, [partial(check_target, *target) for target in targets.items()]
    )
    if gate and (
        failures := [
            f"{name} is {status}" for name, _, status in results if status != "ok"
        ]
    ):
        raise EmptyTableError(", ".join(failures))
    return create_summary_df(
        spark, results, "target string, row_count bigint, status string"
    )


def reconcile_outputs(
    spark: SparkSession, result_path: str, export_path: str, documents_path: str
) -> DataFrame:
    """Reconcile the stored result table, export and documents by month."""
    outputs = zip(
        (result_path, export_path, documents_path),
        (RESULT.columns, {"line": "string"}, DOCUMENTS.columns),
        strict=True,
    )
    return reconcile(
        *(_read_location(spark, location, columns) for location, columns in outputs)
    )


def require_matching_outputs(
    spark: SparkSession, result_path: str, export_path: str, documents_path: str
) -> None:
    """Raise an error listing any months in which the outputs differ in their records or duplicate counts."""
    mismatched_df = (
        reconcile_outputs(spark, result_path, export_path, documents_path)
        .filter("NOT agree")
        .select("arrival_month")
    )
    if months := sorted(str(month) for (month,) in mismatched_df.collect()):
        raise OutputMismatchError(f"the outputs differ in {', '.join(months)}")


def monthly_totals(outputs: Sequence[Table | PlainFolder]) -> DataFrame:
    """Return the row count and total stay duration per published ``output`` and month."""
    month = month_start("arrival_date").alias("arrival_month")
    dfs = [
        output.read().select(lit(output.layout.name).alias("output"), month, "duration")
        for output in outputs
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("output", "arrival_month")
        .agg(F.count("*").alias("row_count"), F.sum("duration").alias("total_stay"))
        .withColumn("arrival_month", format_month("arrival_month"))
    )


def label_totals(
    result_df: DataFrame, export_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Count each output's rows and sum the documents' stay durations and flags by country, visa type and mode."""
    label_cols = ["country", "visa", "mode"]
    document_metrics = [
        "1 AS documents",
        "duration AS total_stay",
        "int(is_more_happy = 'True') AS from_happier",
        "int(is_better_economy = 'True') AS from_richer",
    ]
    combined_df = (
        result_df.selectExpr(*label_cols, "1 AS result_rows")
        .unionByName(
            export_df.selectExpr(*label_cols, "1 AS export_rows"),
            allowMissingColumns=True,
        )
        .unionByName(
            documents_df.selectExpr(*label_cols, *document_metrics),
            allowMissingColumns=True,
        )
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in combined_df.columns
        if name not in label_cols
    ]
    return (
        combined_df.fillna(MISSING_TEXT).fillna(0).groupBy(*label_cols).agg(*agg_exprs)
    )


def _read_location(spark: SparkSession, location: str, columns: Columns) -> DataFrame:
    """Read a location, inferring the format from file extensions. Each CSV record is read as a single ``line``."""
    if is_table(spark, location):
        return Table.open(spark, location).read()
    reader = spark.read.schema(to_ddl(columns)).option("recursiveFileLookup", True)
    path = escape_glob(location)
    parquet_df = reader.parquet(path)
    extensions = {
        match[1]
        for name in parquet_df.inputFiles()
        if (match := _TEXT_FILE.search(name))
    }
    if "csv" in extensions:
        return read_csv_records(spark, path)
    if extensions:
        return reader.text(path) if "line" in columns else reader.json(path)
    return parquet_df
