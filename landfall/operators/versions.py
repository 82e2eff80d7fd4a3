"""Record versioning: refilings, revisions, open stays and country dimension history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from landfall.functions.dates import from_sas_date
from landfall.functions.numbers import is_present
from landfall.operators.cleaning import fact_columns, is_clean
from landfall.operators.joins import SkewAwareLookup, salted_join
from landfall.runtime import stage
from landfall.schemas import FACT_COLUMNS

# Maximum time between the filing of an open stay and a revision that closes it.
CLOSING_PERIOD_MICROS = 90 * 24 * 3600 * 1_000_000


def get_latest_per_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per ``id``, sorting by ``order_cols`` then the other columns, descending with nulls last.

    The ordering is total, so the result is deterministic regardless of batching. Spark applies the limit of one
    row per id in each task before the shuffle, so a hot key never sends all of its rows to one partition.
    """
    tiebreak_cols = [
        name for name in df.columns if name != "id" and name not in order_cols
    ]
    latest_window = Window.partitionBy("id").orderBy(
        *map(desc_nulls_last, [*order_cols, *tiebreak_cols])
    )
    return (
        df.withColumn("position", row_number().over(latest_window))
        .filter("position = 1")
        .drop("position")
    )


def revisions_to_fact_rows(revisions: DataFrame) -> DataFrame:
    """Convert revisions that have a record ID to fact rows with ``revision_id`` and ``removed``.

    A revision that is withdrawn or fails validation deletes its record. It is kept as a tombstone with null
    values, so a late-arriving older revision cannot restore the record.
    """
    is_removed = expr("withdrawn IS TRUE") | ~is_clean()
    fact_exprs = [
        column if name == "id" else when(~col("removed"), column).alias(name)
        for name, column in fact_columns(revisions).items()
    ]
    keyed_revisions = revisions.filter(is_present("cicid")).withColumn(
        "removed", is_removed
    )
    return keyed_revisions.select(*fact_exprs, "revision_id", "removed")


def filter_active_rows(df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``removed`` flag."""
    return df.filter(~col("removed")).drop("removed")


def summarize_revision_effects(fact: DataFrame, revisions: DataFrame) -> DataFrame:
    """Preview a merge of revisions into the fact table: record counts, row counts and stay change by ``effect``.

    An ID missing from the fact table is 'added', or 'ignored' if its latest revision is a delete. An existing ID is
    'removed' on a delete, 'unchanged' if its only row equals the revision, and 'changed' otherwise.
    """
    latest_revisions = stage(
        get_latest_per_id(revisions_to_fact_rows(revisions), ["revision_id"])
    )
    row_struct = struct(*FACT_COLUMNS)
    existing_records = (
        SkewAwareLookup(latest_revisions.select("id"), "id", fact)
        .join(fact, "left_semi")
        .groupBy("id")
        .agg(
            count("*").alias("rows"),
            F.sum("duration").alias("stay"),
            F.max(row_struct).alias("content"),
        )
    )
    effect = (
        when(isnull("rows"), expr("if(removed, 'ignored', 'added')"))
        .when(col("removed"), "removed")
        .when((col("rows") == 1) & row_struct.eqNullSafe(col("content")), "unchanged")
        .otherwise("changed")
    )
    return (
        latest_revisions.join(existing_records, "id", "left")
        .groupBy(effect.alias("effect"))
        .agg(
            expr("count(*) AS records"),
            expr("coalesce(sum(rows), 0) AS rows_before"),
            expr("count_if(NOT removed) AS rows_after"),
            expr("coalesce(sum(duration), 0) - coalesce(sum(stay), 0) AS stay_change"),
        )
    )


def get_open_arrivals(raw: DataFrame) -> DataFrame:
    """Return ``id, arrdate, filed_at`` for records filed without a departure date."""
    is_open = (
        ~is_present("depdate")
        & is_present("cicid")
        & is_present("arrdate")
        & isnotnull("filed_at")
    )
    return raw.filter(is_open).select(fact_columns(raw)["id"], "arrdate", "filed_at")


def get_closing_revisions(revisions: DataFrame) -> DataFrame:
    """Return ``id, revision_id, depdate, revised_at`` for revisions that supply a departure date."""
    is_closing = (
        is_present("cicid")
        & is_present("depdate")
        & expr("revised_at IS NOT NULL AND withdrawn IS NOT TRUE")
    )
    return revisions.filter(is_closing).select(
        fact_columns(revisions)["id"], "revision_id", "depdate", "revised_at"
    )


def get_closing_period(micros_expr: str) -> Column:
    """Return the index of the fixed-length closing period containing a timestamp in epoch microseconds."""
    return expr(
        f"({micros_expr} - pmod({micros_expr}, {CLOSING_PERIOD_MICROS})) DIV {CLOSING_PERIOD_MICROS}"
    )


def join_closing_candidates(
    open_arrivals: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Join open arrivals to closing revisions with the same ID in the same or the next closing period.

    The period is part of the join key, so a hot ID is not cross joined over its entire history. Arrivals that would
    produce the same match are first deduplicated to the earliest, which matches every revision the others would.
    """
    earliest = open_arrivals.groupBy("id", "filed_at", floor("arrdate")).agg(
        F.min("arrdate").alias("arrdate")
    )
    keyed_arrivals = earliest.select(
        *open_arrivals.columns,
        xxhash64("id", get_closing_period("unix_micros(filed_at)")).alias("key"),
    )
    period = get_closing_period("unix_micros(revised_at)")
    keyed_revisions = revisions.withColumn(
        "key", explode(array(xxhash64("id", period - 1), xxhash64("id", period)))
    )
    return salted_join(
        keyed_arrivals, keyed_revisions.withColumnRenamed("id", "revised_id"), "key"
    ).filter("id = revised_id")


def match_closed_stays(open_arrivals: DataFrame, revisions: DataFrame) -> DataFrame:
    """Match open arrivals by ID to revisions made within the closing period that supply a valid departure date."""
    within_period = expr(
        f"unix_micros(revised_at) - unix_micros(filed_at) BETWEEN 0 AND {CLOSING_PERIOD_MICROS}"
    )
    matches = join_closing_candidates(open_arrivals, revisions).filter(
        within_period & expr("depdate >= arrdate")
    )
    return matches.select(
        "revision_id",
        "filed_at",
        from_sas_date("arrdate").alias("arrival_date"),
        "id",
        from_sas_date("depdate").alias("departure_date"),
    ).withColumn("stay_days", datediff("departure_date", "arrival_date"))


def merge_country_history(
    history: DataFrame, dimension: DataFrame, edition: int
) -> DataFrame:
    """Merge the next ``edition`` of the country dimension into its SCD Type 2 history.

    Current versions are extended if unchanged, and closed if changed or missing from the edition.
    New and changed rows start a new version.
    """
    tracked_cols = ["id", "report_name", "region", "happiness_score", "economy"]
    incoming = dimension.select(
        *tracked_cols, lit(edition).alias("valid_from"), lit(edition).alias("valid_to")
    )
    merged = (
        history.filter("is_current")
        .drop("is_current")
        .unionByName(incoming)
        .groupBy(*tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .withColumn("is_current", col("valid_to") == edition)
    )
    return history.filter("NOT is_current").unionByName(merged)
