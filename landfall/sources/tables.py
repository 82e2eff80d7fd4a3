"""Versioned tables with atomic commits.

Each write goes to a new subfolder and is committed by a JSON manifest listing the subfolders that
make up the table. Readers use the latest manifest, so they never see a partial write, a failed
load leaves the previous version intact, and a job can read the table that it is overwriting::

    immigration_fact/
        _versions/00000002.json
        v00000001-3f9c1a7e52d0/part-....parquet
        v00000002-b81d04c29e6f/part-....parquet

Files from earlier versions are never deleted; :meth:`Table.unused_folders` lists them for
retention cleanup. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from landfall.functions.dates import month_start
from landfall.schemas import Layout
from landfall.sources.files import Folder, run_token
from landfall.sources.formats import (
    require_nonzero_count,
    count_rows_in_files,
    read_files,
    write_files,
)

NO_MONTH = "none"

# Placeholder prefix for staged files, which do not belong to a version yet.
_STAGING_VERSION = "v00000000"

# Extracts the table-relative path from a data file's URI.
_FILE_NAME = r"(v[0-9]{8}-[0-9a-f]+/(?:month=[^/]*/)?[^/]+)$"

PartitionFolders = dict[str, list[str]]
VersionMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A table snapshot: the subfolders of each month partition, plus load progress metadata in ``notes``.

    If a merge has replaced some files in a subfolder, the remaining files are listed individually.
    Metadata is committed atomically with the data, so jobs can resume with exactly-once semantics.
    """

    number: int
    layout: Layout
    folders: PartitionFolders = field(default_factory=dict)
    notes: VersionMetadata = field(default_factory=dict)


def _read_version(folder: Folder, number: int | None = None) -> Version:
    name = (
        folder.last_name("_versions/*.json") if number is None else f"{number:08d}.json"
    )
    if name is None:
        raise FileNotFoundError(f"there is no table at {folder.path}")
    manifest = folder.read_json(f"_versions/{name}")
    return Version(**manifest | {"layout": Layout(**manifest["layout"])})


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a table exists at the given path."""
    return Folder(spark, path).last_name("_versions/*.json") is not None


def extract_month(text: str) -> str:
    """Extract ``yyyy-MM`` from a date string or partition folder name, falling back to ``NO_MONTH``."""
    match = re.search(r"\d{4,}-\d\d", text)
    return match[0] if match else NO_MONTH


def month_partition_name(month: str) -> str:
    """Return Spark's partition folder name for a ``yyyy-MM`` month."""
    return (
        "month=__HIVE_DEFAULT_PARTITION__" if month == NO_MONTH else f"month={month}-01"
    )


class Table:
    """A versioned table at a path. Writes use the given layout; reads use the stored layout.

    Every write creates the table if it is missing. With a ``run_id``, retrying an interrupted write
    replaces its partial output.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, run_id: str | None = None
    ):
        self.spark = spark
        self.layout = layout
        self.run_id = run_id
        self.folder = Folder(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored layout."""
        return cls(spark, path, _read_version(Folder(spark, path)).layout)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return is_table(self.spark, self.folder.path)

    def is_loaded(self) -> bool:
        """Return whether at least one write has been committed."""
        return self.exists() and self.version().number > 0

    def create_if_missing(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version(0, self.layout))
        return self

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        return _read_version(self.folder, number)

    def paths(
        self, months: Collection[str] | None = None, version: Version | None = None
    ) -> list[str]:
        """Return the data paths, for tools that read the files directly."""
        folders = (version or self.version()).folders
        selected_months = folders if months is None else sorted(set(months))
        return [
            f"{self.folder.path}/{name}"
            for month in selected_months
            for name in folders.get(month, [])
        ]

    def read(
        self, months: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all rows, or only the given ``yyyy-MM`` partitions; others are pruned before file listing."""
        version = version or self.version()
        return read_files(self.spark, version.layout, self.paths(months, version))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the data files at the given table-relative paths."""
        return read_files(
            self.spark,
            self.layout,
            [f"{self.folder.path}/{name}" for name in sorted(files)],
        )

    def files(self, version: Version | None = None) -> set[str]:
        """Return the table-relative paths of the data files."""
        return {
            re.search(_FILE_NAME, uri)[1]
            for uri in self.read(version=version).inputFiles()
        }

    def files_of(self, row_filter: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Return the :meth:`files` that contain at least one row selected by ``row_filter``."""
        if not self.paths():
            return set()
        paths_df = (
            row_filter(self.read().select("*", "_metadata.file_path"))
            .select("file_path")
            .distinct()
        )
        return {
            name
            for (name,) in paths_df.select(
                regexp_extract("file_path", _FILE_NAME, 1)
            ).collect()
        }

    def count(self, version: Version | None = None) -> int:
        """Count the rows in the data files."""
        version = version or self.version()
        return count_rows_in_files(
            self.spark, version.layout, self.paths(version=version)
        )

    def months_of(self, rows: DataFrame) -> set[str]:
        """Return the month partitions that the given rows belong to."""
        month_starts_df = rows.select(month_start(self.layout.month_of)).distinct()
        return {
            extract_month(str(first_day)) for (first_day,) in month_starts_df.collect()
        }

    def replace(self, rows: DataFrame, notes: VersionMetadata | None = None) -> None:
        """Overwrite the table, even if ``rows`` is empty."""
        self._write(rows, keep=lambda month, names: [], notes=notes)

    def reload(self, rows: DataFrame) -> int:
        """Overwrite the table and return the row count of the new files. Empty loads are rejected."""
        return self._write(
            rows, keep=lambda month, names: [], check=self._checked_count
        )

    def stage(self, rows: DataFrame) -> None:
        """Stage files for :meth:`adopt_staged` to commit in the same run. They are not yet visible to readers."""
        with self.folder.new_entry(
            _STAGING_VERSION, run_id=self.run_id
        ) as staging_folder:
            self.save_files(rows, f"{self.folder.path}/{staging_folder}")

    def adopt_staged(self) -> int:
        """Commit this run's staged files as a full :meth:`reload`, without rewriting any data."""
        base_version = self.create_if_missing().version()
        folders = self._folders_of(f"{_STAGING_VERSION}-{run_token(self.run_id)}")
        new_version = Version(
            base_version.number + 1, self.layout, folders, base_version.notes
        )
        count = self._checked_count(new_version)
        self._publish(new_version)
        return count

    def append(
        self,
        rows: DataFrame,
        notes: VersionMetadata | None = None,
        instead_of: Collection[str] = (),
    ) -> None:
        """Append rows to any partition and drop the files listed in ``instead_of`` in the same commit."""
        dropped_files = set(instead_of)
        affected_folders = {name.rpartition("/")[0] for name in dropped_files}

        def expand_if_affected(name: str) -> list[str]:
            return (
                [f"{name}/{file}" for file in self.folder.names(f"{name}/part-*")]
                if name in affected_folders
                else [name]
            )

        def get_retained_paths(month: str, names: list[str]) -> list[str]:
            return [
                path
                for name in names
                for path in expand_if_affected(name)
                if path not in dropped_files
            ]

        self._write(rows, get_retained_paths, notes)

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[str],
        notes: VersionMetadata | None = None,
    ) -> None:
        """Overwrite only the given month partitions. A listed month with no input rows is emptied."""

        def validate_partitions(pending_version: Version) -> None:
            if unexpected_months := sorted(set(pending_version.folders) - set(months)):
                raise ValueError(
                    f"rows of {unexpected_months} do not belong to the months being replaced"
                )

        self._write(
            rows,
            keep=lambda month, names: [] if month in months else names,
            notes=notes,
            check=validate_partitions,
        )

    def compact(self, months: Collection[str] | None = None) -> None:
        """Compact partitions into evenly sized files, by default those fragmented by appends and merges.

        Rows and version metadata are unchanged.
        """
        if months is None:
            months = [
                month
                for month, names in self.version().folders.items()
                if len(names) > 1
            ]
        if months:
            df = self.read(months)
            self.replace_months(
                df if self.layout.month_of else df.hint("rebalance"), months
            )

    def unused_folders(self) -> list[str]:
        """List folders and files from old versions or interrupted jobs that the current version does not reference."""
        referenced = {
            name for names in self.version().folders.values() for name in names
        }
        referenced_parents = {
            name.rsplit("/", depth)[0] for name in referenced for depth in (1, 2)
        }

        def find_unreferenced(name: str) -> list[str]:
            if name in referenced:
                return []
            if name not in referenced_parents:
                return [f"{self.folder.path}/{name}"]
            children = self.folder.names(f"{name}/{{month=,part-}}*")
            return [
                path
                for child in children
                for path in find_unreferenced(f"{name}/{child}")
            ]

        return [
            path
            for subfolder in self.folder.names("v[0-9]*-*")
            for path in find_unreferenced(subfolder)
        ]

    def save_files(self, rows: DataFrame, path: str) -> None:
        """Write data files with this table's column types and widths, without committing them."""
        write_files(rows, self.layout, path)

    def _write(
        self,
        rows: DataFrame,
        keep: Callable[[str, list[str]], list[str]],
        notes: VersionMetadata | None = None,
        check: Callable[[Version], Any] = lambda pending_version: None,
    ) -> Any:
        """Write and commit new files alongside the paths ``keep`` retains per month. Return the result of ``check``."""
        base_version = self.create_if_missing().version()
        number = base_version.number + 1
        folders = {
            month: retained
            for month, names in base_version.folders.items()
            if (retained := keep(month, names))
        }
        if folders and base_version.layout != self.layout:
            raise ValueError(
                f"{self.folder.path} was declared differently: {base_version.layout}"
            )
        with self.folder.new_entry(f"v{number:08d}", run_id=self.run_id) as new_folder:
            self.save_files(rows, f"{self.folder.path}/{new_folder}")
            pending_version = Version(number, self.layout, self._folders_of(new_folder))
            check_result = check(pending_version)
        for month, names in pending_version.folders.items():
            folders[month] = folders.get(month, []) + names
        self._publish(
            Version(
                number, self.layout, folders, {**base_version.notes, **(notes or {})}
            )
        )
        return check_result

    def _checked_count(self, version: Version) -> int:
        return require_nonzero_count(self.count(version), self.layout.name)

    def _publish(self, version: Version) -> None:
        self.folder.create_json(f"_versions/{version.number:08d}.json", asdict(version))

    def _folders_of(self, subfolder: str) -> PartitionFolders:
        if not self.layout.month_of:
            return {NO_MONTH: [subfolder]}
        return {
            extract_month(name): [f"{subfolder}/{name}"]
            for name in self.folder.names(f"{subfolder}/month=*")
        }


@dataclass(frozen=True)
class Warehouse:
    """A root folder with a subfolder named after each table. The optional ``run_id`` identifies the writing run."""

    spark: SparkSession
    path: str
    run_id: str | None = None

    def table(self, layout: Layout) -> Table:
        """Return the table for a layout, whether or not it exists yet."""
        return Table(self.spark, f"{self.path}/{layout.name}", layout, self.run_id)

    def read(self, layout: Layout) -> DataFrame:
        """Read the current version of a table."""
        return self.table(layout).read()

    def register(self, layout: Layout, database: str) -> None:
        """Register the current files of a full-refresh table in the catalog for SQL access."""
        table = self.table(layout)
        version = table.version()
        folders = [name for names in version.folders.values() for name in names]
        if len(folders) != 1:
            raise ValueError(
                f"{layout.name} lies in {len(folders)} folders; a catalog table needs exactly one"
            )
        name = f"`{database}`.`{layout.name}`"
        columns = ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in version.layout.columns.items()
        )
        location = (
            "'"
            + table.folder.uri(folders[0]).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION {location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(name)
