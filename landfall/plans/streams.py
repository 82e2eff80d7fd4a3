"""Streaming jobs, each run until it has processed all available files in an input directory.

When rerun with the same ``output_dir``, a query resumes from its checkpoint there and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs.merges import LATEST_REVISIONS
from landfall.operators.documents import DEFAULT_HOME
from landfall.operators.versions import filter_active_rows
from landfall.plans.common import get_warehouse
from landfall.plans.common_sql import (
    FACT_FIELDS,
    LATEST_REVISIONS_SQL,
    PARSED_EXTRACT_LINES,
    WITH_DOCUMENTS,
    WITH_FACT,
    typed_records_sql,
)
from landfall.schemas import MONTHLY_FACT
from landfall.streaming import arrivals, extracts, revisions
from landfall.streaming.feeds import Feeds


def stream_clean_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the arrivals stream and append it to the fact table with exactly-once semantics."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).clean().awaitTermination()
    return warehouse.read(MONTHLY_FACT)


def stream_publish_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = DEFAULT_HOME,
) -> DataFrame:
    """Enrich and flag the arrivals stream and write it to the document store with exactly-once semantics."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse, home=home).documents().awaitTermination()
    return warehouse.read(arrivals.STREAMED_DOCUMENTS)


def stream_weekly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly arrival counts and average stay per region and visa type for the dashboard."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).weekly().awaitTermination()
    return warehouse.read(arrivals.WEEKLY_TRAFFIC)


WEEKLY_TRAFFIC_SQL = f"""{WITH_DOCUMENTS}
SELECT date_trunc('week', arrival_date)::DATE AS week_start, region, visa,
    count(*) AS arrivals, avg(duration) AS avg_stay
FROM docs GROUP BY ALL"""


def stream_dedupe_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered records before writing to the fact table, however late the duplicate arrives."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).distinct().awaitTermination()
    return warehouse.read(arrivals.DISTINCT_FACT)


DISTINCT_FACT_SQL = f"""{WITH_FACT}
SELECT DISTINCT {FACT_FIELDS} FROM fact WHERE id IS NOT NULL
UNION ALL SELECT {FACT_FIELDS} FROM fact WHERE id IS NULL"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rejected and late records per filing date, and set an alert flag when the rejection rate is too high."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).quality().awaitTermination()
    return warehouse.read(arrivals.FEED_QUALITY)


FEED_QUALITY_SQL = f"""{WITH_FACT}
SELECT filing_date, count(*) AS received, count(*) FILTER (NOT is_clean) AS rejected,
    count(*) FILTER (filing_date > arrival_date + 7) AS late, rejected > received / 3 AS alert
FROM (SELECT *, make_timestamp(epoch_us(filed_at))::DATE AS filing_date FROM records) GROUP BY 1"""


def stream_apply_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each record, handling duplicate and out-of-order revisions."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).revisions().awaitTermination()
    return filter_active_rows(warehouse.read(LATEST_REVISIONS))


REVISED_RECORDS_SQL = f"""
SELECT {FACT_FIELDS}, revision_id FROM ({LATEST_REVISIONS_SQL}) WHERE is_clean AND withdrawn IS NOT TRUE"""


def stream_close_open_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match arrivals that lack a departure date with the revisions that supply one, using a stream-stream join."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).open_stays().awaitTermination()
    return revisions.read_closed_stays(warehouse)


CLOSED_STAYS_SQL = f"""{WITH_FACT}
SELECT DISTINCT revision_id, filed_at, a.arrival_date, id, r.departure_date,
    (r.departure_date - a.arrival_date)::INT AS stay_days
FROM records a JOIN ({typed_records_sql("arrival_revisions")}) r USING (id)
WHERE a.depdate IS NULL AND withdrawn IS NOT TRUE AND r.depdate >= a.arrdate
    AND revised_at BETWEEN filed_at AND filed_at + INTERVAL 2160 HOURS"""


def stream_load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming daily text extracts, load them into the fact table, and return the per-file load log."""
    warehouse = get_warehouse(spark, output_dir)
    Feeds(data_dir, warehouse).extracts().awaitTermination()
    return extracts.read_file_log(warehouse)


EXTRACT_LOG_SQL = f"""
SELECT file_name, export_date, count(*) FILTER (line_no > 2) AS data_lines,
    count(*) FILTER (line_no > 2 AND NOT good) AS bad_lines,
    count(*) FILTER (line_no > 2 AND good AND depdate >= arrdate AND i94res + i94bir + i94visa IS NOT NULL
        AND gender IS NOT NULL AND if(airline IS NULL, i94mode IN (2, 3, 9), i94mode = 1)) AS clean_rows
FROM {PARSED_EXTRACT_LINES} GROUP BY ALL"""
