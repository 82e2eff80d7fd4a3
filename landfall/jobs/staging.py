"""Stage clean records as files, load them into the fact table, and quarantine rejected records."""

from pyspark.sql import DataFrame

from landfall.operators import cleaning
from landfall.schemas import FACT, RAW_COLUMNS, STAGED_FACT, Layout
from landfall.sources.plain import PlainFolder
from landfall.sources.tables import Table, Warehouse

QUARANTINE = Layout("quarantine", {**RAW_COLUMNS, "reasons": "string"})


def stage_fact(
    raw_df: DataFrame, output_path: str, overwrite: bool = False
) -> PlainFolder:
    """Write the cleaned fact rows as headerless CSV. Fails if the folder exists, unless ``overwrite`` is set."""
    staging_folder = PlainFolder(raw_df.sparkSession, output_path, STAGED_FACT)
    if staging_folder.exists() and not overwrite:
        raise FileExistsError(f"{output_path} exists already")
    staging_folder.replace(cleaning.clean(raw_df))
    return staging_folder


def load_staged(staging_folder: PlainFolder, warehouse: Warehouse) -> int:
    """Reload the fact table with all rows written by :func:`stage_fact` and return the row count. Fails if it is 0."""
    return warehouse.table(FACT.widened()).reload(staging_folder.read())


def quarantine(raw_df: DataFrame, warehouse: Warehouse) -> Table:
    """Write rejected records and their rejection reasons to the quarantine table so they can be repaired."""
    table = warehouse.table(QUARANTINE)
    table.replace(cleaning.get_rejected_records(raw_df))
    return table
