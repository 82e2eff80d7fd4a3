"""Helpers for models with per-level weights, where a level is a distinct value of a categorical column."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, from_json, lit

from landfall.runtime import broadcast_if_small, checkpoint, create_summary_df

# Fitting keeps a few values per level in memory and sends them to every task. Levels come from code lists.
MAX_LEVELS = 1_000_000


def level_key(factor: str) -> Column:
    """Hash a column's name and value (including null) to a 64-bit key, so one table can hold all levels."""
    return expr(f"xxhash64('{factor}', `{factor}`)")


def with_summed_weights(
    df: DataFrame, weights: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Add each column of ``weights`` except ``level``, summed over the row's levels. Unseen levels contribute 0."""
    weight_cols = [name for name in weights.columns if name != "level"]
    weights = broadcast_if_small(weights)
    joined = df
    for factor in factors:
        factor_weights = weights.toDF(*(f"{factor}_{name}" for name in weights.columns))
        joined = joined.join(
            factor_weights, level_key(factor) == col(f"{factor}_level"), "left"
        )
    sums = [
        " + ".join(f"coalesce({factor}_{name}, 0)" for factor in factors)
        + f" AS {name}"
        for name in weight_cols
    ]
    return joined.selectExpr(*df.columns, *sums)


def index_levels(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[int]]:
    """Encode the levels in ``columns`` as indices. Return the checkpointed DataFrame and the sorted levels."""
    df = checkpoint(df)
    levels = sorted(
        level
        for (level,) in df.select(explode(array(*columns)))
        .distinct()
        .take(MAX_LEVELS + 1)
    )
    if len(levels) > MAX_LEVELS:
        raise ValueError(f"a model can have at most {MAX_LEVELS} levels")
    lookup_df = broadcast(
        create_summary_df(df.sparkSession, enumerate(levels), "place int, key bigint")
    )
    for name in columns:
        df = (
            df.join(lookup_df.withColumnRenamed("key", name), name)
            .withColumn(name, col("place"))
            .drop("place")
        )
    return checkpoint(df), levels


def value_at_index(vector: np.ndarray, index_col: str) -> Column:
    """Look up each row's level index in a vector with one entry per level."""
    return from_json(lit(json.dumps(vector.tolist())), "array<double>")[col(index_col)]


def level_sums(
    df: DataFrame, index_col: str, value: Column, num_levels: int
) -> np.ndarray:
    """Sum ``value`` by level index and collect the result as a dense vector."""
    sums = np.zeros(num_levels)
    for index, total in df.groupBy(index_col).agg(F.sum(value)).collect():
        sums[index] = total
    return sums
