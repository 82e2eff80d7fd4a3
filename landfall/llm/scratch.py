"""Intermediate tables in shared storage. They truncate lineage, survive executor loss and allow shuffle file cleanup."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import stage, staged

STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit batch size: the executor and its Python worker hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class ScratchTables(ExitStack):
    """Temporary tables scoped to a ``with`` block.

    Adaptive query execution optimises a skewed join only if both sides come directly from a shuffle, so
    materialize an aggregate here before joining it back to its input rows.
    """

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back."""
        with _step_settings(df.sparkSession):
            return self.enter_context(staged(df))


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :meth:`ScratchTables.table`, but retain the table so an operator's result can read it."""
    with _step_settings(df.sparkSession):
        return stage(df)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    for key, value in STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
