"""Running totals and ranks within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from landfall.llm.scratch import ScratchTables

BLOCK_BITS = 20


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    scratch: ScratchTables,
    **value_cols: Column
) -> DataFrame:
    """Add a column for each keyword argument, summing its expression over the preceding rows of the same group.

    A window partitioned by group would send a hot key to a single task. Instead, rows are range-partitioned, sorted
    and split into blocks of at most ``2 ** BLOCK_BITS`` rows; one window runs within each block, another over the
    block totals. Null keys form their own group, and the order of ties in ``order_cols`` is nondeterministic.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    indexed_df = scratch.table(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    ).withColumns(
        {
            "_group": struct(lit(0), *group_cols),
            "_block": shiftright("_serial", BLOCK_BITS),
        }
    )
    preceding_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_group", "_block")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.sum(F.sum(value_col)).over(preceding_blocks).alias(name)
        for name, value_col in value_cols.items()
    ]
    block_offsets_df = indexed_df.groupBy("_group", "_block").agg(
        struct(*offset_cols).alias("_carried")
    )
    prefix_sums = {
        name: coalesce(col("_carried")[name], lit(0))
        + coalesce(F.sum(value_col).over(preceding_rows), lit(0))
        for name, value_col in value_cols.items()
    }
    return (
        indexed_df.join(block_offsets_df, ["_group", "_block"])
        .withColumns(prefix_sums)
        .select(*df.columns, *value_cols)
    )
