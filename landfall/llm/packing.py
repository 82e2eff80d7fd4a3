"""Best-fit bin packing of documents into training sequences, planned from a histogram of piece lengths.

The plan uses only aggregate counts: it allocates slots for the pieces of each length. Pieces are then assigned to
slots by their rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    from_flat_bytes,
    split_batches,
)
from landfall.llm.corpus import text_or_empty
from landfall.llm.ranking import with_exclusive_prefix_sums
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.tokens import TOKEN_BATCH_BYTES, Encoder
from landfall.runtime import broadcast_if_small, create_summary_df, send_package

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotAllocation(NamedTuple):
    """Slots for ``count`` pieces of one length across consecutive sequences, ``per_sequence`` adjacent slots in each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int, end_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_token_id`` and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32). Null or empty text yields
    one piece containing only ``end_token_id``. Every row is processed, including duplicates and null ids, so all
    copies of an upsampled document are packed. Other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TOKEN_BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(token_ids, offsets[1:], end_token_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": from_flat_bytes(
                        terminated_ids,
                        4 * counts_to_offsets(piece_lengths),
                        pa.binary(),
                    ),
                }
            )

    send_package(documents.sparkSession)
    texts_df = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(tokenize_and_split, PIECES_SCHEMA)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Consecutive sequences with the same layout are filled as a group. Each length adds at most three groups, so the
    running time and plan size depend only on ``capacity``, not on the number of pieces.
    """
    plan = []
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_assigned = 0
        while n_assigned < n_pieces:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_pieces - n_assigned)
            n_used = min(n_sequences, (n_pieces - n_assigned) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_assigned,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            n_assigned += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < n_sequences:
                insort(
                    groups, (free_space, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between pieces.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are passed through, except
    that an existing ``sequence_id`` or ``offset`` is overwritten. Pieces of equal length are assigned in order of
    ``doc_id`` and ``piece``, and each duplicate gets its own slot. Empty input produces an empty result.
    """
    with ScratchTables() as scratch:
        staged_df = scratch.table(
            pieces_df.drop("sequence_id", "offset").select(
                "length",
                "doc_id",
                "piece",
                monotonically_increasing_id().alias("copy"),
                struct("*").alias("row"),
            )
        )
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(staged_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
            )
        plan_schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
        plan_df = create_summary_df(
            pieces_df.sparkSession, plan_best_fit(histogram, capacity), plan_schema
        )
        ranked_df = with_exclusive_prefix_sums(
            staged_df, ["length"], ["doc_id", "piece", "copy"], scratch, rank=lit(1)
        )
        return materialize_table(
            ranked_df.join(broadcast_if_small(plan_df), "length")
            .filter("rank >= first_rank AND rank < first_rank + count")
            .selectExpr(
                "row.*",
                "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
                "first_offset + (rank - first_rank) % per_sequence * length AS offset",
            )
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``ids`` concatenated in order and ``pieces`` metadata for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
