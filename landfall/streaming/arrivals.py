"""Streaming jobs that process raw arrivals.

Records can arrive days or months late, so no watermark is set. Each job returns its running query.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.dates import from_sas_date, utc_date
from landfall.operators.cleaning import clean, is_clean
from landfall.operators.counting import aggregate_stays_by
from landfall.operators.documents import HomeScores, enrich, make_documents
from landfall.operators.joins import exclude_stored_rows
from landfall.operators.star import Dimensions
from landfall.runtime import staged
from landfall.schemas import DOCUMENTS, FACT_COLUMNS, MONTHLY_FACT, Layout
from landfall.sources.tables import Table, Warehouse
from landfall.streaming.sinks import (
    StreamOptions,
    append_once,
    start_append_sink,
    start_overwrite_sink,
    start,
)

log = logging.getLogger(__name__)

LATE_AFTER_DAYS = 7

# Use a table rather than a plain folder, because a batch's rows and its ID must be committed atomically.
STREAMED_DOCUMENTS = replace(DOCUMENTS.compressed(), name="streamed_documents")
DISTINCT_FACT = Layout("distinct_fact", FACT_COLUMNS, month_of="arrival_date")
WEEKLY_TRAFFIC = Layout(
    "weekly_traffic",
    {
        "week_start": "date",
        "region": "string",
        "visa": "string",
        "arrivals": "bigint",
        "avg_stay": "double",
    },
)
FEED_QUALITY = Layout(
    "feed_quality",
    {
        "filing_date": "date",
        "received": "bigint",
        "rejected": "bigint",
        "late": "bigint",
        "alert": "boolean",
    },
)


def append_clean(
    raw_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Append every clean arrival to the fact table."""
    return start_append_sink(clean(raw_df), warehouse.table(MONTHLY_FACT), options)


def append_documents(
    raw_df: DataFrame,
    dimensions: Dimensions,
    home_scores: HomeScores,
    table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Append a document for each clean arrival to the document store."""
    return start_append_sink(
        make_documents(clean(raw_df), dimensions, home_scores), table, options
    )


def append_distinct(
    raw_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Append clean records, deduplicated across batches. Records with a null ID are never treated as duplicates.

    Duplicates can arrive at any time, so a state store would grow without bound. Each batch is checked against
    the target table instead. Duplicates share an arrival date, so only the batch's month partitions are read.
    """
    table = warehouse.table(DISTINCT_FACT).create_if_missing()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with_id_df = batch_df.filter(isnotnull("id")).distinct()
        null_id_df = batch_df.filter(isnull("id"))
        if not table.paths():
            append_once(table, with_id_df.union(null_id_df), batch_id)
            return
        with staged(with_id_df) as staged_df:
            new_df = exclude_stored_rows(
                staged_df, table.read(table.months_of(staged_df)), "id"
            )
            append_once(table, new_df.union(null_id_df), batch_id)

    return start(clean(raw_df), write_batch, options)


def track_weekly_traffic(
    raw_df: DataFrame,
    dimensions: Dimensions,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain arrival counts and average stay by week, region and visa category. Weeks start on Monday."""
    week_start = trunc("arrival_date", "week").alias("week_start")
    weekly_metrics_df = aggregate_stays_by(
        enrich(clean(raw_df), dimensions), week_start, "region", "visa"
    )
    return start_overwrite_sink(
        weekly_metrics_df, warehouse.table(WEEKLY_TRAFFIC), options
    )


def monitor_quality(
    raw_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Maintain counts of received, rejected and late records per UTC filing date.

    Dates with more than a third of their records rejected are flagged. Only new alerts are logged.
    """
    daily_metrics_df = (
        raw_df.withColumn("filing_date", utc_date("filed_at"))
        .groupBy("filing_date")
        .agg(
            count("*").alias("received"),
            count_if(~is_clean()).alias("rejected"),
            count_if(
                datediff("filing_date", from_sas_date("arrdate")) > LATE_AFTER_DAYS
            ).alias("late"),
        )
        .withColumn("alert", expr("3 * rejected > received"))
    )
    table = warehouse.table(FEED_QUALITY).create_if_missing()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_alerts_df = table.read().filter("alert")
        table.replace(batch_df)
        new_alerts_df = (
            table.read()
            .filter("alert")
            .select("filing_date")
            .subtract(previous_alerts_df.select("filing_date"))
        )
        if alert_dates := sorted(str(day) for (day,) in new_alerts_df.collect()):
            log.warning(
                "more than a third of the records filed on %s are rejected",
                ", ".join(alert_dates),
            )

    return start(daily_metrics_df, write_batch, options, mode="complete")
