"""Incremental fact table loads, by month partition or by daily morning batch."""

import logging
from calendar import monthrange
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, date, datetime, time, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, xxhash64

from landfall.functions.dates import SAS_EPOCH, utc_date
from landfall.operators.cleaning import clean
from landfall.operators.joins import SkewAwareLookup
from landfall.runtime import staged
from landfall.schemas import FACT_COLUMNS, MONTHLY_FACT, Layout
from landfall.sources.files import escape_glob
from landfall.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

LOAD_HOUR_UTC = 7
MORNING_FACT = Layout(
    "fact_by_morning", {**FACT_COLUMNS, "due_date": "date"}, month_of="arrival_date"
)
PROCESSED_FILES = Layout(
    "fact_by_morning_files",
    {"path": "string", "length": "bigint", "modificationTime": "timestamp"},
)


def store_by_month(raw: DataFrame, warehouse: Warehouse) -> Table:
    """Write all cleaned arrivals, partitioned by arrival month."""
    table = warehouse.table(MONTHLY_FACT)
    table.replace(clean(raw))
    return table


def reload_month(raw: DataFrame, warehouse: Warehouse, month: str) -> Table:
    """Overwrite the partition for one ``yyyy-MM`` month, leaving the files of other partitions untouched."""
    first_day = date.fromisoformat(f"{month}-01")
    sas_start = (first_day - SAS_EPOCH).days
    _, days_in_month = monthrange(first_day.year, first_day.month)
    # Filter on a range of raw SAS dates so that predicate pushdown can skip the other months.
    in_month = (col("arrdate") >= sas_start) & (
        col("arrdate") < sas_start + days_in_month
    )
    table = warehouse.table(MONTHLY_FACT)
    table.replace_months(clean(raw.filter(in_month)), [month])
    return table


def due_date() -> Column:
    """Return the date of the first morning load strictly after a record was filed."""
    return utc_date("filed_at", shift_hours=24 - LOAD_HOUR_UTC)


def load_morning(raw: DataFrame, warehouse: Warehouse, run_date: date) -> Table:
    """Append cleaned arrivals that are due by ``run_date`` and not yet loaded to their arrival month partitions.

    ``raw`` must be an unfiltered read of Parquet files. New rows are committed together with a high-water mark (the
    last date loaded) and the matching version of the processed-files log. This lets a run catch up on missed days,
    makes reruns and resumed runs idempotent, and picks up late-arriving records from any file that is not logged
    with its current size and modification time.
    """
    table, file_log = (
        warehouse.table(layout).create_if_missing()
        for layout in (MORNING_FACT, PROCESSED_FILES)
    )
    metadata = table.version().notes
    source_files_df = _list_source_files(raw)
    with ExitStack() as stack:
        if "loaded_through" not in metadata:
            new_rows = _clean_with_due_date(
                raw.filter(_filed_before(run_date) | isnull("filed_at"))
            )
        else:
            loaded_through = date.fromisoformat(metadata["loaded_through"])
            processed_files_df = file_log.read(
                version=file_log.version(metadata.get("ledger", 0))
            )
            new_files = [
                escape_glob(file.path)
                for file in source_files_df.subtract(processed_files_df).collect()
            ]
            if run_date <= loaded_through and not new_files:
                log.info("everything due by %s is loaded already", run_date)
                return table
            run_date = max(run_date, loaded_through)
            new_rows = _clean_with_due_date(
                raw.filter(_due_between(loaded_through + timedelta(days=1), run_date))
            )
            if new_files:
                unseen = warehouse.spark.read.schema(raw.schema).parquet(*new_files)
                new_rows = new_rows.union(
                    stack.enter_context(
                        _find_late_rows(raw, unseen, table, loaded_through)
                    )
                )
        file_log.replace(source_files_df.hint("rebalance"))
        table.append(
            new_rows,
            {
                "loaded_through": run_date.isoformat(),
                "ledger": file_log.version().number,
            },
        )
    return table


def _list_source_files(raw: DataFrame) -> DataFrame:
    """List the input files of ``raw`` in the ``PROCESSED_FILES`` schema, without opening them."""
    paths = [escape_glob(unquote(uri)) for uri in raw.inputFiles()]
    return raw.sparkSession.read.load(paths, "binaryFile").select(
        *PROCESSED_FILES.columns
    )


@contextmanager
def _find_late_rows(
    raw: DataFrame, unseen: DataFrame, table: Table, last: date
) -> Iterator[DataFrame]:
    """Yield the ``unseen`` records that are missing from the table and were due by ``last`` or have no due date.

    A new file may be a rewrite of an old one, so each record's occurrences across all source files are compared with
    those in the table. Both sides are first filtered by the candidates' row hashes to keep the comparison small.
    """
    min_due_date = unseen.agg(F.min(due_date())).first()[0] or last
    was_due = _due_between(min_due_date, last) | isnull("filed_at")
    row_hash = xxhash64(*MORNING_FACT.columns).alias("hash")
    source_df = _clean_with_due_date(raw.filter(was_due)).select("*", row_hash)
    target_df = (
        table.read()
        .filter(col("due_date").between(min_due_date, last) | isnull("due_date"))
        .select("*", row_hash)
    )
    with staged(
        _clean_with_due_date(unseen.filter(was_due)).select(row_hash).distinct()
    ) as late_hashes_df:
        lookup = SkewAwareLookup(late_hashes_df, "hash", source_df)
        yield lookup.join(source_df, "left_semi").exceptAll(
            lookup.join(target_df, "left_semi")
        ).drop("hash")


def _clean_with_due_date(raw: DataFrame) -> DataFrame:
    return clean(raw, due_date().alias("due_date"))


def _due_between(first: date, last: date) -> Column:
    return _filed_before(last) & ~_filed_before(first - timedelta(days=1))


def _filed_before(run_date: date) -> Column:
    """Match records due by ``run_date``, using a bound on ``filed_at`` so that the scan can skip files."""
    load_time = datetime.combine(run_date, time(LOAD_HOUR_UTC), UTC)
    return col("filed_at") < timestamp_seconds(lit(int(load_time.timestamp())))
