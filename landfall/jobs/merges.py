"""Merge refiled records, revisions and new happiness report editions into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from landfall.functions.dates import format_month, month_start
from landfall.operators.cleaning import clean
from landfall.operators.counting import aggregate_stays_by
from landfall.operators.joins import SkewAwareLookup
from landfall.operators.star import build_country_dimension
from landfall.operators.versions import (
    merge_country_history,
    filter_active_rows,
    get_latest_per_id,
    revisions_to_fact_rows,
)
from landfall.runtime import staged
from landfall.schemas import FACT_COLUMNS, SCORE, Layout
from landfall.sources.tables import Table, Warehouse

CURRENT_FACT = Layout(
    "current_fact", {**FACT_COLUMNS, "filed_at": "timestamp"}, month_of="arrival_date"
)

_REVISED_COLUMNS = {**FACT_COLUMNS, "revision_id": "bigint", "removed": "boolean"}
REVISED_FACT = Layout("revised_fact", _REVISED_COLUMNS, month_of="arrival_date")
LATEST_REVISIONS = Layout("latest_revisions", _REVISED_COLUMNS, month_of="arrival_date")

SUMMARY_GROUP_COLUMNS = {
    "arrival_month": "string",
    "arrival_country": "int",
    "visa_type": "int",
}
TREND_SUMMARY = Layout(
    "trend_summary",
    {**SUMMARY_GROUP_COLUMNS, "arrivals": "bigint", "total_stay": "bigint"},
    month_of="arrival_month",
)

COUNTRY_HISTORY = Layout(
    "happiness_dim_history",
    {
        "id": "bigint",
        "report_name": "string",
        "valid_from": "int",
        "valid_to": "int",
        "is_current": "boolean",
        "region": "string",
        "happiness_score": SCORE,
        "economy": SCORE,
    },
)


def upsert(table: Table, source_df: DataFrame, order_by: Sequence[str]) -> None:
    """Upsert ``source_df`` on ``id``, keeping only the latest incoming or existing row according to ``order_by``.

    Only ids within the source's id range are scanned, and only files that contain a matching id are rewritten.
    The commit is atomic: an interrupted merge leaves the table unchanged.
    """
    updates_df = get_latest_per_id(source_df.filter(isnotnull("id")), order_by)
    if not table.create_if_missing().paths():
        table.replace(updates_df)
        return
    with staged(updates_df) as updates_df:
        ids_df = updates_df.select("id")
        in_range = col("id").between(*ids_df.agg(F.min("id"), F.max("id")).first())
        id_lookup = SkewAwareLookup(ids_df, "id", table.read().filter(in_range))
        matched_files = table.files_of(
            lambda df: id_lookup.join(df.filter(in_range), "left_semi")
        )
        existing_df = table.read_files(matched_files)
        latest_df = get_latest_per_id(
            id_lookup.join(existing_df, "left_semi").unionByName(updates_df), order_by
        )
        table.append(
            id_lookup.join(existing_df, "left_anti").unionByName(latest_df),
            instead_of=matched_files,
        )


def upsert_filings(raw_df: DataFrame, warehouse: Warehouse) -> Table:
    """Upsert cleaned arrivals into the current fact table, keeping the latest filing for each record id."""
    table = warehouse.table(CURRENT_FACT)
    upsert(table, clean(raw_df, "filed_at"), ["filed_at"])
    return table


def store_revisable_fact(raw_df: DataFrame, warehouse: Warehouse) -> Table:
    """Write all cleaned arrivals as unrevised rows to a table that :func:`apply_revisions` can update."""
    table = warehouse.table(REVISED_FACT)
    table.replace(_build_unrevised_fact(raw_df))
    return table


def add_revisable_fact(raw_df: DataFrame, warehouse: Warehouse) -> Table:
    """Append cleaned arrivals to the revised fact table. Later revisions replace them like any other row."""
    table = warehouse.table(REVISED_FACT)
    table.append(_build_unrevised_fact(raw_df))
    return table


def _build_unrevised_fact(raw_df: DataFrame) -> DataFrame:
    return clean(raw_df).selectExpr(
        "*", "bigint(NULL) AS revision_id", "false AS removed"
    )


def apply_revisions(revisions_df: DataFrame, table: Table) -> None:
    """Replace all rows of each revised id with its highest revision, tolerating out-of-order and duplicate delivery."""
    upsert(table, revisions_to_fact_rows(revisions_df), ["revision_id"])


def store_summary(fact_df: DataFrame, warehouse: Warehouse) -> Table:
    """Write the arrival count and total stay of the unrevised fact rows by month, country and visa type."""
    summary_table = warehouse.table(TREND_SUMMARY)
    summary_table.replace(_summarise(fact_df), notes={"revisions_version": 0})
    return summary_table


def revise_summary(
    fact_df: DataFrame, revisions_df: DataFrame, warehouse: Warehouse
) -> Table:
    """Incrementally update the summary of the unrevised ``fact_df`` with the deltas from the revisions.

    The latest revision of each record is kept in a separate table, and the summary records which version
    of that table it reflects. Only files added or removed since then are read, so duplicate revisions
    or a failure between the two writes are safe. Groups that become empty are deleted.
    """
    summary_table = warehouse.table(TREND_SUMMARY)
    revisions_table = warehouse.table(LATEST_REVISIONS)
    applied_version = summary_table.version().notes["revisions_version"]
    apply_revisions(revisions_df, revisions_table)
    applied_files = revisions_table.files(revisions_table.version(applied_version))
    current_files = revisions_table.files()
    removed_df = revisions_table.read_files(applied_files - current_files)
    added_df = revisions_table.read_files(current_files - applied_files)
    newly_revised_ids = SkewAwareLookup(
        added_df.join(removed_df, "id", "left_anti").select("id"), "id", fact_df
    )
    superseded_df = newly_revised_ids.join(fact_df, "left_semi").unionByName(
        filter_active_rows(removed_df).drop("revision_id")
    )
    deltas_df = _merge_summaries(
        _summarise(filter_active_rows(added_df)), _summarise(superseded_df, sign=-1)
    )
    with staged(deltas_df.filter("arrivals != 0 OR total_stay != 0")) as deltas_df:
        months = summary_table.months_of(deltas_df)
        updated_df = _merge_summaries(summary_table.read(months), deltas_df).filter(
            "arrivals > 0"
        )
        summary_table.replace_months(
            updated_df,
            months,
            notes={"revisions_version": revisions_table.version().number},
        )
    return summary_table


def _summarise(fact_df: DataFrame, sign: int = 1) -> DataFrame:
    totals_df = aggregate_stays_by(
        fact_df,
        month_start("arrival_date").alias("month"),
        "arrival_country",
        "visa_type",
    )
    return totals_df.withColumn("arrival_month", format_month("month")).selectExpr(
        *SUMMARY_GROUP_COLUMNS,
        f"{sign} * arrivals AS arrivals",
        f"{sign} * total_stay AS total_stay",
    )


def _merge_summaries(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    agg_exprs = [F.sum(name).alias(name) for name in ("arrivals", "total_stay")]
    return left_df.unionByName(right_df).groupBy(*SUMMARY_GROUP_COLUMNS).agg(*agg_exprs)


def merge_editions(
    countries_df: DataFrame, editions_df: DataFrame, warehouse: Warehouse
) -> Table:
    """Merge the yearly report editions, oldest first, into the country dimension history (SCD Type 2).

    Editions that are already merged are skipped. An unmerged edition older than the latest merged one raises an error.
    """
    history_table = warehouse.table(COUNTRY_HISTORY).create_if_missing()
    merged_editions = history_table.version().notes.get("editions", [])
    for (edition,) in sorted(editions_df.select("edition").distinct().collect()):
        if edition in merged_editions:
            continue
        if merged_editions and edition < merged_editions[-1]:
            raise ValueError(
                f"edition {edition} comes after edition {merged_editions[-1]} has been merged"
            )
        dimension_df = build_country_dimension(
            countries_df, editions_df.filter(col("edition") == edition)
        )
        merged_editions = [*merged_editions, edition]
        history_table.replace(
            merge_country_history(history_table.read(), dimension_df, edition),
            notes={"editions": merged_editions},
        )
    return history_table
