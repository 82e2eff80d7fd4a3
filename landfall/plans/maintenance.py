"""Incremental loads and merges, each run from an empty warehouse over the full input."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from landfall.functions.dates import format_month, month_start
from landfall.jobs import history, incremental, merges, republishing
from landfall.operators.documents import DEFAULT_HOME
from landfall.operators.series import compute_yoy_growth
from landfall.operators.versions import filter_active_rows, summarize_revision_effects
from landfall.plans.common import (
    get_dimensions,
    get_fact,
    get_home_scores,
    read_raw_arrivals,
    get_warehouse,
)
from landfall.plans.common_sql import (
    FACT_FIELDS,
    LATEST_REVISIONS_SQL,
    WITH_FACT,
    typed_records_sql,
)
from landfall.plans.loading import EXTRACT_RECORDS_SQL, LOADED_FACT_SQL
from landfall.plans.publishing import COUNTRY_DIMENSION_SQL
from landfall.runtime import create_summary_df
from landfall.schemas import FACT_COLUMNS
from landfall.sources.inputs import read_input


def partition_fact_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition the fact table by arrival month, reload only the latest month, and summarize each partition."""
    raw = read_raw_arrivals(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    table = incremental.store_by_month(raw, warehouse)
    if months := table.version().folders:
        incremental.reload_month(raw, warehouse, max(months))
    by_month = table.read().groupBy(month_start("arrival_date").alias("arrival_month"))
    return by_month.agg(
        count("*").alias("row_count"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
        F.sum("duration").alias("total_stay"),
    ).withColumn("arrival_month", format_month("arrival_month"))


STORED_MONTHS_SQL = f"""{WITH_FACT}
SELECT arrival_month, count(*) AS row_count, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
    sum(duration)::BIGINT AS total_stay
FROM fact GROUP BY 1"""


def _get_due_dates(raw: DataFrame, num_dates: int) -> list[date]:
    """Return ``num_dates`` evenly spaced dates in ascending order, ending on the latest due date."""
    min_date, max_date = raw.agg(
        F.min(incremental.due_date()), F.max(incremental.due_date())
    ).first()
    if max_date is None:
        min_date = max_date = date.today()
    step_days = max((max_date - min_date).days // num_dates, 1)
    return [
        max_date - timedelta(days=step_days * offset)
        for offset in reversed(range(num_dates))
    ]


def daily_morning_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Load the input over ``runs`` morning loads, rerun the last one, and count rows per due date and month."""
    raw = read_raw_arrivals(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    run_dates = _get_due_dates(raw, runs)
    for run_date in (*run_dates, run_dates[-1]):
        incremental.load_morning(raw, warehouse, run_date)
    fact_df = warehouse.read(incremental.MORNING_FACT)
    grouped = fact_df.groupBy(
        "due_date", month_start("arrival_date").alias("arrival_month")
    )
    return grouped.agg(count("*").alias("loaded")).withColumn(
        "arrival_month", format_month("arrival_month")
    )


MORNING_LOADS_SQL = f"""{WITH_FACT}
SELECT filed::DATE + (filed::TIME >= TIME '07:00')::INT AS due_date, arrival_month, count(*) AS loaded
FROM (SELECT *, make_timestamp(epoch_us(filed_at)) AS filed FROM fact) GROUP BY ALL"""


def upsert_fact_by_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the earlier filings, then the later ones, and return the latest row for each record ID."""
    raw = read_raw_arrivals(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    midpoint, _ = _get_due_dates(raw, 2)
    is_after_midpoint = (incremental.due_date() > midpoint).eqNullSafe(True)
    merges.upsert_filings(raw.filter(~is_after_midpoint), warehouse)
    return (
        merges.upsert_filings(raw.filter(is_after_midpoint), warehouse)
        .read()
        .select(*FACT_COLUMNS)
    )


LATEST_FILINGS_SQL = f"""{WITH_FACT}
SELECT {FACT_FIELDS} FROM fact WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY filed_at DESC NULLS LAST, {FACT_FIELDS.replace(",", " DESC NULLS LAST,")} DESC) = 1"""


def merge_arrival_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned fact table, then merge in later departures, corrections, withdrawals and missed records."""
    table = merges.store_revisable_fact(
        read_raw_arrivals(spark, data_dir), get_warehouse(spark, output_dir)
    )
    merges.apply_revisions(read_input(spark, data_dir, "arrival_revisions"), table)
    return filter_active_rows(table.read()).select(*FACT_COLUMNS)


REVISED_FACT_SQL = f"""{WITH_FACT},
latest AS ({LATEST_REVISIONS_SQL})
SELECT {FACT_FIELDS} FROM fact ANTI JOIN latest USING (id)
UNION ALL SELECT {FACT_FIELDS} FROM latest WHERE is_clean AND withdrawn IS NOT TRUE"""


def preview_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact rows that the revisions would insert, update or delete, as a dry run before merging."""
    return summarize_revision_effects(
        get_fact(spark, data_dir), read_input(spark, data_dir, "arrival_revisions")
    )


REVISION_EFFECTS_SQL = f"""{WITH_FACT},
latest AS (SELECT *, is_clean AND withdrawn IS NOT TRUE AS stays FROM ({LATEST_REVISIONS_SQL})),
stored AS (SELECT id, list(({FACT_FIELDS})) AS old_rows, sum(duration) AS old_stay FROM fact GROUP BY id)
SELECT CASE WHEN old_rows IS NULL THEN if(stays, 'added', 'ignored') WHEN NOT stays THEN 'removed'
        WHEN old_rows IS DISTINCT FROM [({FACT_FIELDS})] THEN 'changed' ELSE 'unchanged' END AS effect,
    count(*) AS records, sum(coalesce(len(old_rows), 0))::BIGINT AS rows_before, count(*) FILTER (stays) AS rows_after,
    sum(if(stays, duration, 0) - coalesce(old_stay, 0))::BIGINT AS stay_change
FROM latest LEFT JOIN stored USING (id) GROUP BY 1"""


def maintain_trend_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly summary of the fact table, then update only the groups affected by the revisions."""
    fact_df = get_fact(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    merges.store_summary(fact_df, warehouse)
    return merges.revise_summary(
        fact_df, read_input(spark, data_dir, "arrival_revisions"), warehouse
    ).read()


REVISED_SUMMARY_SQL = f"""
SELECT strftime(arrival_date, '%Y-%m') AS arrival_month, arrival_country, visa_type,
    count(*) AS arrivals, sum(duration)::BIGINT AS total_stay
FROM ({REVISED_FACT_SQL}) GROUP BY ALL"""


def happiness_dim_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 country dimension by merging the yearly happiness report editions in order."""
    countries, editions = (
        read_input(spark, data_dir, name)
        for name in ("country_codes", "happiness_editions")
    )
    return merges.merge_editions(
        countries, editions, get_warehouse(spark, output_dir)
    ).read()


COUNTRY_HISTORY_SQL = """
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY edition) AS position FROM happiness_editions),
runs AS (
    SELECT c.id, e.country AS report_name, edition, region, happiness_score, economy,
        position - row_number() OVER (
            PARTITION BY c.id, e.country, region, happiness_score, economy ORDER BY edition) AS run
    FROM numbered e JOIN country_codes c ON rtrim(c.country, ' ') = rtrim(e.country, ' '))
SELECT id, report_name, min(edition) AS valid_from, max(edition) AS valid_to,
    max(edition) = (SELECT max(edition) FROM happiness_editions) AS is_current, region, happiness_score, economy
FROM runs GROUP BY id, report_name, region, happiness_score, economy, run"""


def backfill_fact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill history from staged files, raw records and extracts, reload the extracts, and compute YoY growth."""
    warehouse = get_warehouse(spark, output_dir)
    extracts = read_input(spark, data_dir, "arrival_lines")
    staged = read_input(spark, data_dir, "fact_lines")
    raw = read_raw_arrivals(spark, data_dir)
    history.backfill(warehouse, staged=staged, raw=raw, extracts=extracts)
    return compute_yoy_growth(
        history.backfill(warehouse, extracts=extracts).read(), history.FEEDS
    )


YEAR_ON_YEAR_SQL = f"""{WITH_FACT},
history AS (
    SELECT 'raw' AS feed, {FACT_FIELDS} FROM fact
    UNION ALL SELECT 'extracts', {FACT_FIELDS} FROM ({typed_records_sql(f"({EXTRACT_RECORDS_SQL})")}) WHERE is_clean
    UNION ALL SELECT 'staged', * FROM ({LOADED_FACT_SQL})
    WHERE duration >= 0 AND departure_date >= arrival_date AND if(airline IS NULL, mode IN (2, 3, 9), mode = 1)
        AND COLUMNS('arrival_country|age|gender|visa_type') IS NOT NULL),
months AS (
    SELECT date_trunc('month', arrival_date) AS first_day, visa_type, count(*) FILTER (feed = 'staged') AS from_staged,
        count(*) FILTER (feed = 'raw') AS from_raw, count(*) FILTER (feed = 'extracts') AS from_extracts,
        count(*) AS arrivals, sum(duration)::BIGINT AS total_stay
    FROM history GROUP BY ALL)
SELECT strftime(now.first_day, '%Y-%m') AS arrival_month, now.* EXCLUDE (first_day),
    coalesce(earlier.arrivals, 0) AS year_before, (now.arrivals - earlier.arrivals) / earlier.arrivals AS growth
FROM months now
LEFT JOIN months earlier ON earlier.visa_type = now.visa_type AND earlier.first_day = now.first_day - INTERVAL 1 YEAR"""


def republish_changed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    home: str = DEFAULT_HOME,
    late_from: datetime = datetime(2017, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Publish after each of four steps: the initial load, adding late filings, merging revisions, and a no-op.

    Returns one row per run and month, with whether the month was republished and its document store totals
    after that run.
    """
    raw = read_raw_arrivals(spark, data_dir)
    warehouse = get_warehouse(spark, output_dir)
    dimensions = get_dimensions(spark, data_dir)
    home_scores = get_home_scores(spark, data_dir, home)
    fact_table = warehouse.table(merges.REVISED_FACT)
    document_store = republishing.monthly_store(warehouse)
    is_late = (col("filed_at") >= late_from).eqNullSafe(True)
    steps = (
        lambda: merges.store_revisable_fact(raw.filter(~is_late), warehouse),
        lambda: merges.add_revisable_fact(raw.filter(is_late), warehouse),
        lambda: merges.apply_revisions(
            read_input(spark, data_dir, "arrival_revisions"), fact_table
        ),
        lambda: None,
    )
    rows, months = [], set()
    for run, apply_step in enumerate(steps, 1):
        apply_step()
        republished = republishing.republish(
            fact_table, dimensions, home_scores, warehouse
        )
        totals = document_store.read().groupBy(format_month("arrival_date"))
        totals = totals.agg(
            count("*"), F.sum("duration"), count_if(col("is_more_happy") == "True")
        )
        month_metrics = {month: metrics for month, *metrics in totals.collect()}
        months |= {*republished, *month_metrics}
        rows += [
            (run, month, month in republished, *month_metrics.get(month, (0, 0, 0)))
            for month in sorted(months)
        ]
    metrics_schema = "documents bigint, total_stay bigint, from_happier bigint"
    return create_summary_df(
        spark,
        rows,
        f"run int, arrival_month string, republished boolean, {metrics_schema}",
    )


PUBLICATIONS_SQL = f"""{WITH_FACT},
states AS (
    SELECT *, strftime(arrival_date, '%Y-%m') AS arrival_month FROM (
        SELECT 1 AS run, {FACT_FIELDS} FROM fact WHERE (epoch_us(filed_at) >= epoch_us(DATE '2017-01-01')) IS NOT TRUE
        UNION ALL SELECT 2, {FACT_FIELDS} FROM fact
        UNION ALL SELECT unnest([3, 4]), * FROM ({REVISED_FACT_SQL}))),
earlier AS (SELECT * REPLACE (run + 1 AS run) FROM states),
changed AS (
    SELECT DISTINCT run, arrival_month, true AS republished
    FROM ((FROM states EXCEPT ALL FROM earlier) UNION ALL (FROM earlier EXCEPT ALL FROM states))),
stored AS (
    SELECT run, arrival_month, count(*) AS documents, sum(duration)::BIGINT AS total_stay, count(*) FILTER (
        (happiness_score <= (SELECT happiness_score FROM happiness WHERE country = 'United States')) IS NOT TRUE
    ) AS from_happier
    FROM states f JOIN visa_codes v ON v.id = f.visa_type JOIN mode_codes m ON m.id = f.mode
    JOIN ({COUNTRY_DIMENSION_SQL}) c ON c.id = f.arrival_country GROUP BY 1, 2)
SELECT run::INT AS run, arrival_month, republished IS TRUE AS republished,
    coalesce(COLUMNS('(documents|total_stay|from_happier)'), 0) AS '\\1'
FROM (SELECT arrival_month, unnest(range(min(run), 5)) AS run FROM states GROUP BY 1)
LEFT JOIN changed USING (run, arrival_month) LEFT JOIN stored USING (run, arrival_month)"""
