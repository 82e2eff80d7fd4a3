"""Streaming jobs that process revisions, which may be duplicated or arrive out of order."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from landfall.jobs import merges
from landfall.operators.versions import (
    CLOSING_PERIOD_MICROS,
    match_closed_stays,
    get_closing_revisions,
    get_open_arrivals,
    get_closing_period,
)
from landfall.runtime import staged
from landfall.schemas import Layout
from landfall.sources.tables import Warehouse
from landfall.streaming.sinks import StreamOptions, append_once, start

# Open arrivals (null revision_id) and closing revisions, each with its SAS date ``day`` and filing time ``at``.
# The time is stored as epoch microseconds, because Parquet readers can use numeric columns for data skipping.
STAY_EVENTS = Layout(
    "stay_events",
    {"id": "bigint", "revision_id": "bigint", "day": "double", "at": "bigint"},
)
CLOSED_STAYS = Layout(
    "closed_stays",
    {
        "revision_id": "bigint",
        "filed_at": "timestamp",
        "arrival_date": "date",
        "id": "bigint",
        "departure_date": "date",
        "stay_days": "int",
        "at": "bigint",
    },
)


def apply_revisions(
    revisions_df: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Upsert the latest revision of each record. The merge is idempotent, so batches can be replayed."""
    table = warehouse.table(merges.LATEST_REVISIONS).create_if_missing()
    return start(
        revisions_df,
        lambda batch_df, _: merges.apply_revisions(batch_df, table),
        options,
    )


def close_open_stays(
    raw_df: DataFrame,
    revisions_df: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Join arrivals that have no departure to revisions that supply one, appending each match exactly once.

    Either side can be arbitrarily late, so a stream-stream join could never evict state, nor could it
    split a skewed join key. Both sides are stored in a table instead. Each batch is joined only with its
    own and adjacent closing periods, so a late row does not trigger a scan of all subsequent history.
    """
    arrival_events_df = get_open_arrivals(raw_df).selectExpr(
        "id", "bigint(NULL)", "arrdate", "filed_at"
    )
    events_df = arrival_events_df.union(get_closing_revisions(revisions_df)).toDF(
        *STAY_EVENTS.columns
    )
    events_table = warehouse.table(STAY_EVENTS).create_if_missing()
    closed_stays_table = warehouse.table(CLOSED_STAYS).create_if_missing()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df.distinct()) as new_df:
            periods = [
                period
                for (period,) in new_df.select(get_closing_period("at"))
                .distinct()
                .collect()
            ]
            if not periods:
                return
            period_filter = _in_or_adjacent_to_periods(periods)
            stored_df = events_table.read().filter(period_filter)
            matches_df = (
                _match_stay_events(new_df, stored_df.union(new_df))
                .union(_match_stay_events(stored_df, new_df))
                .distinct()
            )
            new_matches_df = matches_df.join(
                closed_stays_table.read().filter(period_filter),
                ["revision_id", "at", "arrival_date"],
                "left_anti",
            )
            append_once(closed_stays_table, new_matches_df, batch_id)
            append_once(events_table, new_df, batch_id)

    return start(events_df.withColumn("at", unix_micros("at")), write_batch, options)


def read_closed_stays(warehouse: Warehouse) -> DataFrame:
    """Read the matches that :func:`close_open_stays` has written so far."""
    return warehouse.read(CLOSED_STAYS).drop("at")


def _in_or_adjacent_to_periods(periods: list[int]) -> Column:
    """Build a predicate on ``at`` for the given and adjacent closing periods, using ranges to allow data skipping."""
    expanded_periods = sorted(
        {period + offset for period in periods for offset in (-1, 0, 1)}
    )
    consecutive_runs = [
        [period for _, period in run]
        for _, run in groupby(
            enumerate(expanded_periods), lambda pair: pair[1] - pair[0]
        )
    ]
    ranges = [
        (run[0] * CLOSING_PERIOD_MICROS, (run[-1] + 1) * CLOSING_PERIOD_MICROS)
        for run in consecutive_runs
    ]
    return expr(
        " OR ".join(f"at >= {lower} AND at < {upper}" for lower, upper in ranges)
    )


def _match_stay_events(
    arrival_source_df: DataFrame, revision_source_df: DataFrame
) -> DataFrame:
    open_arrivals_df = arrival_source_df.filter("revision_id IS NULL")
    closing_revisions_df = revision_source_df.filter("revision_id IS NOT NULL")
    return match_closed_stays(
        open_arrivals_df.selectExpr(
            "id", "day AS arrdate", "timestamp_micros(at) AS filed_at"
        ),
        closing_revisions_df.selectExpr(
            "id", "revision_id", "day AS depdate", "timestamp_micros(at) AS revised_at"
        ),
    ).withColumn("at", unix_micros("filed_at"))
