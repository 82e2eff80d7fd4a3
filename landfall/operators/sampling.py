"""Deterministic, exact-size stratified sampling that depends only on the input rows and the seed.

A random number per row would depend on input order and partitioning, and a row hash would select either
all duplicates of a row or none. Instead, the rows of each stratum are logically ordered by hash bucket and
value, positions in that order are sampled, and the rows at those positions are looked up. Per-bucket counts
map each position to its bucket, and the selected buckets are subdivided until they are small. Only those
buckets are ever shuffled or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from landfall.operators.counting import count_arrivals_by
from landfall.runtime import broadcast_if_small, checkpoint

BUCKET_ROWS = 100_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int,
    buckets: int = 4096,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, uniformly and without replacement. Smaller strata are kept in full.

    Each sampled row's ``weight`` is the number of input rows it represents.
    """
    if sample_size < 1:
        raise ValueError("a sample needs at least one row per stratum")
    value_columns = [name for name in df.columns if name not in strata]
    group_keys = list(strata)
    candidates = df
    sample_positions = None
    while True:
        bucketed_df = candidates.withColumn(
            "bucket", pmod(xxhash64(lit(len(group_keys)), *value_columns), lit(buckets))
        )
        bucket_counts = checkpoint(
            count_arrivals_by(bucketed_df, *group_keys, "bucket")
        )
        if sample_positions is None:
            sample_positions = _draw_positions(bucket_counts, strata, sample_size, seed)
            (estimated_max_rows,) = sample_positions.agg(
                coalesce(F.max("weight") * sample_size, lit(0))
            ).first()
        bucket_column = f"bucket_{len(group_keys)}"
        sample_positions = broadcast_if_small(
            checkpoint(
                _assign_buckets(
                    sample_positions, bucket_counts, group_keys
                ).withColumnRenamed("bucket", bucket_column)
            )
        )
        group_keys.append(bucket_column)
        group_hash = xxhash64(*group_keys).alias("place_hash")
        bucketed_df = bucketed_df.withColumnRenamed("bucket", bucket_column).select(
            "*", group_hash
        )
        candidates = bucketed_df.join(
            sample_positions.select(group_hash), "place_hash", "left_semi"
        ).drop("place_hash")
        estimated_max_rows /= buckets
        if estimated_max_rows <= bucket_rows:
            break

    row_counts = count_arrivals_by(candidates, *group_keys, *value_columns)
    sample_positions = sample_positions.withColumnsRenamed(
        {name: f"hit_{name}" for name in group_keys}
    )
    join_conditions = [col(name).eqNullSafe(col(f"hit_{name}")) for name in group_keys]
    cumulative_counts = row_counts.withColumn(
        "through",
        F.sum("arrivals").over(Window.partitionBy(*group_keys).orderBy(*value_columns)),
    )
    return (
        cumulative_counts.join(sample_positions, join_conditions)
        .filter("through - arrivals <= position AND position < through")
        .select(*df.columns, "weight")
    )


def _draw_positions(
    bucket_counts: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample distinct row positions in each stratum using Floyd's algorithm."""
    stratum_sizes = bucket_counts.groupBy(*strata).agg(F.sum("arrivals").alias("total"))
    total = col("total")
    num_samples = least(total, lit(sample_size))

    def draw_next(acc, upper_bound):
        candidate = pmod(xxhash64(lit(seed), *strata, upper_bound), upper_bound + 1)
        return array_append(
            acc, when(array_contains(acc, candidate), upper_bound).otherwise(candidate)
        )

    positions = aggregate(
        sequence(total - num_samples, total - 1),
        array().cast("array<bigint>"),
        draw_next,
    )
    return stratum_sizes.select(
        *strata,
        explode(positions).alias("position"),
        (total / num_samples).alias("weight"),
    )


def _assign_buckets(
    sample_positions: DataFrame, bucket_counts: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Map each sampled position to the last ``bucket`` starting at or before it, and to its ``position`` within it."""
    stratum_window = Window.partitionBy(*strata)
    start_offset = F.sum("arrivals").over(stratum_window.orderBy("bucket")) - col(
        "arrivals"
    )
    bucket_starts = bucket_counts.select(
        *strata, "bucket", start_offset.alias("start")
    ).withColumn("position", col("start"))
    cumulative_window = stratum_window.orderBy("position")
    assigned_df = bucket_starts.unionByName(
        sample_positions, allowMissingColumns=True
    ).select(
        *strata,
        F.max("bucket").over(cumulative_window).alias("bucket"),
        (col("position") - F.max("start").over(cumulative_window)).alias("offset"),
        "weight",
    )
    return assigned_df.filter(isnotnull("weight")).withColumnRenamed(
        "offset", "position"
    )
