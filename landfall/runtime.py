"""Helpers for materializing intermediate results, sizing broadcast joins and running actions concurrently."""

import atexit
import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from importlib import resources
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.sources.files import Folder, escape_glob

BROADCAST_LIMIT_SETTING = "spark.landfall.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
DECOMPRESSION_FACTOR = 64

Outcome = TypeVar("Outcome")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which all executors share and which survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _create_local_temp_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _create_local_temp_dir() -> str:
    """Create a local temporary directory that is deleted on exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="landfall-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique absolute path in the shared scratch directory and delete it when the ``with`` block exits."""
    scratch_dir = Folder(spark, _get_scratch_dir(spark))
    with scratch_dir.new_entry(purpose, temporary=True) as name:
        yield scratch_dir.uri(name)


def _get_scratch_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/landfall"


@cache
def send_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip, so Python workers can import it without it being installed."""
    package, zip_buffer = __package__, io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        entries = [(package, resources.files(package))]
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    scratch_dir = Folder(spark, _get_scratch_dir(spark))
    with scratch_dir.entry_until_exit(package) as name:
        scratch_dir.create(f"{name}/{name}.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(scratch_dir.uri(f"{name}/{name}.zip"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so it can be reused without rescanning the input."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet in the shared scratch directory.

    Unlike a checkpoint, this allows downstream column pruning and gives the optimizer accurate size statistics.
    The files are deleted when the application exits.
    """
    scratch_dir = Folder(rows.sparkSession, _get_scratch_dir(rows.sparkSession))
    with scratch_dir.entry_until_exit("stage") as name:
        return _materialize_as_parquet(rows, scratch_dir.uri(name))


@contextmanager
def staged(rows: DataFrame, divided_by: str | None = None) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the files when the ``with`` block exits.

    ``divided_by`` is an optional numeric partition column, so filters on it benefit from partition pruning.
    """
    with temporary_path(rows.sparkSession, "stage") as path:
        yield _materialize_as_parquet(rows, path, divided_by)


def _materialize_as_parquet(
    rows: DataFrame, path: str, divided_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=divided_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast limit. Runs a job to measure it if the estimate is too high."""
    limit = int(
        frame.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return _estimate_size_bytes(frame) <= limit or _measure_size_bytes(frame) <= limit


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast limit.

    A larger DataFrame is returned unchanged and falls back to a shuffle join, where adaptive
    query execution splits skewed partitions.
    """
    return broadcast(frame) if fits_broadcast(frame) else frame


def _estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the size from plan statistics without running a job.

    The estimate is conservative: it allows for decompression, and a join is sized as the product of its inputs.
    """
    plan = frame._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    source_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return max(plan.stats().sizeInBytes(), DECOMPRESSION_FACTOR * source_bytes)


def _measure_size_bytes(frame: DataFrame) -> int:
    fixed_bytes = 8 * (len(frame.columns) + 2)
    string_size_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in frame.dtypes
        if dtype == "string"
    ]
    row_size_expr = " + ".join([f"{fixed_bytes}L", *string_size_exprs])
    return frame.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Outcome]],
    max_workers: int | None = None,
) -> list[Outcome]:
    """Run independent Spark actions concurrently, optionally limited to ``max_workers`` at a time.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of row counts or coefficients, via Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
