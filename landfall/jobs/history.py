"""Backfill a single fact history table from feeds spanning different formats and years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from landfall.operators.cleaning import clean
from landfall.operators.quality import passes_cleaning_rules
from landfall.runtime import staged
from landfall.schemas import FACT_COLUMNS, Layout
from landfall.sources.delimited import DAILY_EXTRACTS, FACT_FILES, LineFormat
from landfall.sources.formats import require_nonzero_count
from landfall.sources.tables import Table, Warehouse

FACT_HISTORY = Layout(
    "fact_history", {**FACT_COLUMNS, "feed": "string"}, month_of="arrival_date"
)

# Line format of each feed. Raw records are already typed and need no parsing.
FEEDS = {"staged": FACT_FILES, "raw": None, "extracts": DAILY_EXTRACTS}


def bad_lines_layout(feed: str) -> Layout:
    """Return the layout of the quarantine table for a feed's bad lines."""
    return Layout(f"{FACT_HISTORY.name}_{feed}", {}).bad_lines()


def backfill(warehouse: Warehouse, **feeds: DataFrame) -> Table:
    """Load the given feeds, replacing their existing rows and leaving other feeds unchanged.

    ``staged`` and ``extracts`` take text lines, and ``raw`` takes raw records. Only rows that pass the cleaning
    rules are stored, and duplicates are kept. Fails if the history table ends up empty.
    """
    history_table = warehouse.table(FACT_HISTORY).create_if_missing()
    for feed, feed_df in feeds.items():
        if line_format := FEEDS[feed]:
            _load_lines(feed_df, line_format, feed, warehouse)
        else:
            _reload_feed(history_table, feed, clean(feed_df))
    require_nonzero_count(history_table.count(), FACT_HISTORY.name)
    return history_table


def _load_lines(
    lines_df: DataFrame, line_format: LineFormat, feed: str, warehouse: Warehouse
) -> None:
    with staged(line_format.parse(lines_df)) as parsed_df:
        warehouse.table(bad_lines_layout(feed)).replace(
            line_format.bad_lines(parsed_df)
        )
        valid_df = parsed_df.filter("is_good")
        fact_df = (
            valid_df.filter(passes_cleaning_rules())
            if line_format is FACT_FILES
            else clean(valid_df)
        )
        _reload_feed(warehouse.table(FACT_HISTORY), feed, fact_df)


def _reload_feed(history_table: Table, feed: str, fact_df: DataFrame) -> None:
    """Replace one feed's rows. Feeds share a file only after compaction; other rows in such a file are rewritten."""
    files = history_table.files_of(lambda df: df.filter(col("feed") == feed))
    retained_df = history_table.read_files(files).filter(col("feed") != feed)
    history_table.append(
        fact_df.select(*FACT_COLUMNS, lit(feed).alias("feed")).union(retained_df),
        instead_of=files,
    )
