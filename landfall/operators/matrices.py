"""Pairwise dot products of sparse matrix columns, computed by tiled matrix multiplication."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, greatest, least

from landfall.runtime import checkpoint


def column_products(entries: DataFrame, tile_size: int = 512) -> DataFrame:
    """Compute the pairwise column dot products of a matrix given as ``row, column, value`` entries.

    Returns ``left, right, product, shared`` with left < right. ``shared`` counts the rows in which both
    columns have an entry; pairs with no such row are omitted. A self-join would emit every column pair once
    per row, all in the task that holds the row. Instead, each task multiplies two tiles of about
    ``tile_size`` by ``tile_size``, so its work is bounded even if a row is fully dense.
    """
    entries = checkpoint(entries)
    shape = entries.agg(count_distinct("row"), count_distinct("column")).first()
    num_row_bands, num_column_blocks = (
        max(1, ceil(size / tile_size)) for size in shape
    )

    def multiply_tiles(
        key: tuple[int, int, int], tile_entries: pd.DataFrame
    ) -> pd.DataFrame:
        _, low_block, high_block = key
        row_indices, rows = pd.factorize(tile_entries["row"], use_na_sentinel=False)
        columns, first_indices, column_indices = np.unique(
            tile_entries["column"], return_index=True, return_inverse=True
        )
        values, indicators = np.zeros((2, len(rows), len(columns)))
        values[row_indices, column_indices] = tile_entries["value"]
        indicators[row_indices, column_indices] = 1
        column_blocks = tile_entries["block"].to_numpy()[first_indices]
        low_mask = column_blocks == low_block
        high_mask = column_blocks == high_block
        shared_counts = indicators[:, low_mask].T @ indicators[:, high_mask]
        i, j = np.nonzero(
            np.triu(shared_counts, 1) if low_block == high_block else shared_counts
        )
        column_pairs = columns[low_mask][i], columns[high_mask][j]
        return pd.DataFrame(
            {
                "left": np.minimum(*column_pairs),
                "right": np.maximum(*column_pairs),
                "product": (values[:, low_mask].T @ values[:, high_mask])[i, j],
                "shared": shared_counts[i, j].astype("int64"),
            }
        )

    tiled_df = entries.selectExpr(
        "*",
        f"pmod(xxhash64(`row`), {num_row_bands}) AS band",
        f"pmod(xxhash64(`column`), {num_column_blocks}) AS block",
        f"explode(sequence(0, {num_column_blocks - 1})) AS partner",
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    column_type = dict(entries.dtypes)["column"]
    partial_products = tiled_df.groupBy("band", "low", "high").applyInPandas(
        multiply_tiles,
        f"`left` {column_type}, `right` {column_type}, product double, shared bigint",
    )
    return partial_products.groupBy("left", "right").agg(
        F.sum("product").alias("product"), F.sum("shared").alias("shared")
    )
