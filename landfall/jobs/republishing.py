"""Incrementally sync the document store with a fact table updated by daily loads, merges or streams."""

import logging
from collections.abc import Collection
from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import month_start
from landfall.operators.counting import fingerprint
from landfall.operators.documents import HomeScores, make_documents
from landfall.operators.star import Dimensions
from landfall.operators.versions import filter_active_rows
from landfall.runtime import staged
from landfall.schemas import DOCUMENTS, FACT_COLUMNS
from landfall.sources.files import Folder
from landfall.sources.formats import require_nonzero_count
from landfall.sources.plain import PlainFolder
from landfall.sources.tables import Table, Version, Warehouse, extract_month

log = logging.getLogger(__name__)

MONTHLY_DOCUMENTS = replace(
    DOCUMENTS.compressed(), name="documents_by_month", month_of="arrival_date"
)


def monthly_store(warehouse: Warehouse) -> PlainFolder:
    """Return the document store maintained by :func:`republish`: gzipped JSON partitioned by arrival month."""
    return PlainFolder(
        warehouse.spark, f"{warehouse.path}/{MONTHLY_DOCUMENTS.name}", MONTHLY_DOCUMENTS
    )


def republish(
    fact: Table, dimensions: Dimensions, home_scores: HomeScores, warehouse: Warehouse
) -> list[str]:
    """Rebuild the documents for months whose fact rows have changed, and return those months.

    Each run writes a manifest with per-month fingerprints of the fact table's file list and rows. Only months whose
    files changed are read, and only those whose rows also changed are overwritten. A change to the dimensions or
    home scores triggers a full rebuild. Fails if the store ends up empty.
    """
    version = fact.version()
    if version.layout.month_of != MONTHLY_DOCUMENTS.month_of:
        raise ValueError(f"{version.layout.name} is not stored by month of arrival")
    store = monthly_store(warehouse)
    manifests = Folder(fact.spark, f"{warehouse.path}/_publications")
    latest = manifests.last_name("*.json")
    previous = (
        manifests.read_json(latest)
        if latest
        else {"number": 0, "lookups": None, "files": {}, "rows": {}}
    )

    file_hashes = {
        month: sha256(repr(fact.paths([month], version)).encode()).hexdigest()
        for month in version.folders
    }
    unchanged_months = {
        month
        for month in file_hashes
        if file_hashes[month] == previous["files"].get(month)
    }
    row_hashes = {
        month: digest
        for month, digest in previous["rows"].items()
        if month in unchanged_months
    }
    row_hashes |= _monthly_fingerprints(
        _current_rows(fact, version, file_hashes.keys() - unchanged_months)
    )
    lookup_state = [
        *map(str, home_scores),
        *(str(df.agg(fingerprint(*df.columns)).first()[0]) for df in dimensions),
    ]
    stale_months = sorted({*row_hashes, *previous["rows"]})
    if lookup_state == previous["lookups"]:
        stale_months = [
            month
            for month in stale_months
            if row_hashes.get(month) != previous["rows"].get(month)
        ]
    log.info(
        "%d months of %s need new documents", len(stale_months), version.layout.name
    )

    def write_manifest(number: int, **state) -> None:
        manifests.create_json(
            f"{number:08d}.json", {"number": number, "lookups": lookup_state, **state}
        )

    def build_documents(countries_df: DataFrame, month: str) -> DataFrame:
        return make_documents(
            _current_rows(fact, version, [month]),
            dimensions._replace(countries=countries_df),
            home_scores,
        )

    if stale_months:
        # Mark these months as unknown before overwriting them, so the next run rebuilds them if this one is interrupted.
        synced_files = {
            month: digest
            for month, digest in file_hashes.items()
            if month not in stale_months
        }
        write_manifest(
            previous["number"] + 1,
            files=synced_files,
            rows=row_hashes | dict.fromkeys(stale_months, "unknown"),
        )
        # Stage the country dimension: it may be a join that would otherwise be sized and recomputed for every month.
        with staged(dimensions.countries) as countries_df:
            store.replace_months(partial(build_documents, countries_df), stale_months)
    write_manifest(previous["number"] + 2, files=file_hashes, rows=row_hashes)
    require_nonzero_count(store.count() if store.exists() else 0, "the document store")
    return stale_months


def _current_rows(fact: Table, version: Version, months: Collection[str]) -> DataFrame:
    df = fact.read(months, version)
    return filter_active_rows(df) if "removed" in df.columns else df


def _monthly_fingerprints(df: DataFrame) -> dict[str, str]:
    stats_df = df.groupBy(month_start("arrival_date")).agg(
        F.count("*"), fingerprint(*FACT_COLUMNS)
    )
    return {
        extract_month(str(first_day)): f"{count} rows, {digest}"
        for first_day, count, digest in stats_df.collect()
    }
