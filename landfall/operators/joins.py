"""Skew-aware joins on high-cardinality keys that may be hot, such as record IDs and admission numbers.

If one side is small, it is broadcast. Otherwise hot keys are detected from a sample and salted: their rows
are distributed across many tasks and the matching rows are replicated to each. Adaptive query execution
alone is not enough, because it detects skew by compressed partition size and duplicate rows compress to
almost nothing. Sampling only affects partitioning, never the join result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from landfall.operators.counting import with_share
from landfall.runtime import fits_broadcast

SAMPLE_FRACTION = 0.01
MIN_HOT_SAMPLES = 20
SALTS_PER_TASK = 8


class SkewAwareLookup:
    """A lookup table with few rows per key, prepared for joins with data that has the same key skew as ``probe_df``."""

    def __init__(self, table: DataFrame, key: str, probe_df: DataFrame):
        self._table, self._key = table, key
        self._is_small = fits_broadcast(table)
        self._hot_keys = {} if self._is_small else find_hot_keys(probe_df, key)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on its key. Supports inner, left, left semi and left anti joins."""
        if self._is_small:
            return df.join(broadcast(self._table), self._key, how)
        df, lookup_df = _add_salt(df, self._table, self._key, self._hot_keys, "salt")
        return df.join(lookup_df, [self._key, "salt"], how).drop("salt")


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames on a key that may be skewed on either or both sides."""
    for large_df, small_df in ((left, right), (right, left)):
        if fits_broadcast(small_df):
            # A few rows can have a very high fan-out, so first repartition the matching rows across all tasks.
            repartitioned_df = large_df.join(
                broadcast(small_df), key, "left_semi"
            ).repartition(_num_shuffle_partitions(large_df), *large_df.columns)
            return repartitioned_df.join(broadcast(small_df), key)
    left_hot_keys = find_hot_keys(left, key)
    right_hot_keys = find_hot_keys(right, key)
    left, right = _add_salt(left, right, key, left_hot_keys, "left_salt")
    right, left = _add_salt(right, left, key, right_hot_keys, "right_salt")
    return left.join(right, [key, "left_salt", "right_salt"]).drop(
        "left_salt", "right_salt"
    )


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Return the number of salts for each key that would fill at least half a shuffle partition.

    Key frequencies are estimated from a sample. There are at most twice as many hot keys as partitions.
    """
    sample_counts = (
        df.select(key).sample(SAMPLE_FRACTION, seed=0).dropna().groupBy(key).count()
    )
    estimated_partitions = col("share") * _num_shuffle_partitions(df)
    hot_keys_df = with_share(sample_counts, of="count").filter(
        (estimated_partitions >= 0.5) & (col("count") >= MIN_HOT_SAMPLES)
    )
    return dict(
        hot_keys_df.select(key, ceil(estimated_partitions * SALTS_PER_TASK)).collect()
    )


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    hot_keys: dict,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot and null keys in ``skewed_df``, and repeat each hot-key row of ``replicated_df`` once per salt."""
    salt_counts = map_from_arrays(
        lit(list(hot_keys)).cast(f"array<{dict(skewed_df.dtypes)[key]}>"),
        lit(list(hot_keys.values())),
    )
    num_salts = when(col(key).isin(list(hot_keys)), salt_counts[col(key)]).otherwise(1)
    # Duplicate rows differ only by partition ID, which is stable across task retries.
    salt_hash = F.hash(*skewed_df.columns).cast("bigint") + spark_partition_id()
    row_salt = pmod(
        salt_hash,
        when(
            isnull(key), SALTS_PER_TASK * _num_shuffle_partitions(skewed_df)
        ).otherwise(num_salts),
    ).cast("int")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return skewed_df.withColumn(salt_column, row_salt), replicated_df.withColumn(
        salt_column, all_salts
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exclude_stored_rows(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows that are not already stored. Assumes deduplicated inputs and a non-null ``key``.

    Comparing whole rows avoids key skew. If the incoming keys are small enough to broadcast, they filter
    ``stored_df`` during the scan, so only the matching stored rows are shuffled.
    """
    incoming_keys = incoming_df.select(key)
    if fits_broadcast(incoming_keys):
        stored_df = stored_df.join(broadcast(incoming_keys), key, "left_semi")
    return incoming_df.subtract(
        stored_df.filter(isnotnull(key)).select(*incoming_df.columns)
    )
