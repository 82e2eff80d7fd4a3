"""Reconciliation of the result table with its export and the documents, including duplicate counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    when,
    xxhash64,
)

from landfall.functions.dates import format_iso_midnight
from landfall.operators.counting import row_hash
from landfall.operators.documents import MISSING_TEXT
from landfall.runtime import broadcast_if_small, checkpoint
from landfall.schemas import DOCUMENTS, RESULT

# Fields common to the result, its export and the documents, with their types in the result schema.
SHARED_FIELDS = {
    name: dtype for name, dtype in RESULT.columns.items() if name in DOCUMENTS.columns
}

BUCKETS_PER_MONTH = 4096
_MONTH = "([0-9]{4}-[0-9]{2})"


def reconcile(
    result: DataFrame, export_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each output's total, missing and surplus records per ``arrival_month``, and flag whether all ``agree``.

    Each result row should match one export ``line`` and one document. The comparison is exact, null-safe and
    counts duplicates. Records whose arrival date does not start with ``yyyy-MM`` are grouped under a null month.
    """
    iso_dates = {
        name: format_iso_midnight(name) for name in ("arrival_date", "departure_date")
    }
    export_diff = _count_differences(
        _to_csv_lines(result),
        export_lines.select("line"),
        _extract_month("line", rf"\A[^,]*,{_MONTH}"),
    )
    documents_diff = _count_differences(
        result.select(*SHARED_FIELDS).fillna(MISSING_TEXT).withColumns(iso_dates),
        documents.select(*SHARED_FIELDS),
        _extract_month("arrival_date", rf"\A{_MONTH}"),
    )
    mismatch_columns = [
        f"{output}_{mismatch}"
        for output in ("export", "documents")
        for mismatch in ("missing", "surplus")
    ]
    combined_df = export_diff.toDF(
        "arrival_month", "result_rows", "export_rows", *mismatch_columns[:2]
    ).unionByName(
        documents_diff.drop("expected").toDF(
            "arrival_month", "documents", *mismatch_columns[2:]
        ),
        allowMissingColumns=True,
    )
    count_columns = ("result_rows", "export_rows", "documents")
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*count_columns, *mismatch_columns)
    ]
    return (
        combined_df.groupBy("arrival_month")
        .agg(*sums)
        .withColumn("agree", greatest(*mismatch_columns) == 0)
    )


def _to_csv_lines(result: DataFrame) -> DataFrame:
    def format_field(name: str) -> Column:
        text = col(name).cast("string")
        if RESULT.columns[name] == "string":
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            text = when((text == "") | text.rlike('[,"\r\n]'), quoted).otherwise(text)
        return coalesce(text, lit(""))

    return result.select(
        concat_ws(",", *map(format_field, RESULT.columns)).alias("line")
    )


def _extract_month(column: str, pattern: str) -> Column:
    return nullif(regexp_extract(column, pattern, 1), lit(""))


def _count_differences(
    expected_df: DataFrame, actual_df: DataFrame, month: Column
) -> DataFrame:
    """Return partial ``expected``, ``found``, ``missing`` and ``surplus`` counts, to be summed per month.

    Both sides are first aggregated by hash bucket, which avoids shuffling individual records. Only buckets
    whose counts or checksums differ are then compared row by row.
    """
    content_hash = row_hash(*expected_df.columns)
    combined_df = (
        expected_df.withColumn("sign", lit(1))
        .union(actual_df.withColumn("sign", lit(-1)))
        .withColumns({"arrival_month": month, "hash": content_hash})
        .withColumn(
            "bucket", xxhash64("arrival_month", pmod("hash", lit(BUCKETS_PER_MONTH)))
        )
    )
    bucket_stats = checkpoint(
        combined_df.groupBy("arrival_month", "bucket").agg(
            expr("count_if(sign > 0) AS expected"),
            expr("count_if(sign < 0) AS found"),
            expr("sum(sign * CAST(hash AS decimal(20, 0))) AS imbalance"),
        )
    )
    mismatched_buckets = broadcast_if_small(
        bucket_stats.filter("expected != found OR imbalance != 0").select("bucket")
    )
    mismatch_counts = (
        combined_df.join(mismatched_buckets, "bucket", "left_semi")
        .groupBy("arrival_month", *expected_df.columns)
        .agg(
            expr("greatest(sum(sign), 0) AS missing"),
            expr("greatest(-sum(sign), 0) AS surplus"),
        )
        .drop(*expected_df.columns)
    )
    return bucket_stats.select("arrival_month", "expected", "found").unionByName(
        mismatch_counts, allowMissingColumns=True
    )
