"""Group hash bucket members into tiles of bounded size for pairwise comparison, regardless of bucket skew.

Each bucket is partitioned into blocks, and a tile contains one or two blocks. Every stored member shares a tile with
every other member of its bucket, so no bucket is truncated. Pairs are compared within a tile and are never
materialized as rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from landfall.llm.scratch import ScratchTables
from landfall.runtime import broadcast_if_small


def assign_blocks(
    entries: DataFrame, block_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Add each entry's ``block`` and ``partners`` (its number of paired blocks), dropping buckets with no pairs.

    Entries have an ``id``, a ``bucket`` and an ``is_stored`` flag. If the flag is false, the entry only probes the
    bucket's stored entries. An optional ``n_members`` lets one entry represent several members, and an optional
    ``weight`` lets a large entry count as several rows.
    """
    member_count = col("n_members") if "n_members" in entries.columns else lit(1)
    weight = col("weight") if "weight" in entries.columns else member_count
    bucket_sizes = scratch.table(
        entries.groupBy("bucket")
        .agg(
            F.sum(member_count).alias("members"),
            ceil(F.sum(weight) / block_rows).alias("blocks"),
            ceil(F.sum(when(col("is_stored"), weight)) / block_rows).alias(
                "stored_blocks"
            ),
        )
        .filter("members > 1 AND stored_blocks > 0")
        .drop("members")
    )
    # Assign stored entries to the first blocks, so that two probe-only blocks never need to be paired.
    n_eligible_blocks = when(col("is_stored"), col("stored_blocks")).otherwise(
        col("blocks")
    )
    block = pmod(xxhash64("id", "bucket"), n_eligible_blocks)
    n_partners = when(block < col("stored_blocks"), col("blocks")).otherwise(
        col("stored_blocks")
    )
    joined = entries.join(broadcast_if_small(bucket_sizes), "bucket")
    return joined.select(
        *entries.columns, block.alias("block"), n_partners.alias("partners")
    )


def group_into_tiles(block_entries: DataFrame, *member_columns: str) -> DataFrame:
    """Return one row per tile: ``bucket``, ``has_two_blocks`` and ``members``, an array of ``member_columns`` structs."""
    return (
        block_entries.withColumn(
            "partner", explode(sequence(lit(0), col("partners") - 1))
        )
        .groupBy(
            "bucket",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .agg(collect_list(struct(*member_columns)).alias("members"))
        .select(
            "bucket", (col("low") != col("high")).alias("has_two_blocks"), "members"
        )
    )
