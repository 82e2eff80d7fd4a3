"""Random-hyperplane locality-sensitive hashing (LSH) for cosine similarity.

Two vectors at an angle ``a`` fall on the same side of a random hyperplane with probability ``1 - a / pi``. The
sign bits from several hyperplanes form a bucket key, and multiple hash tables recover pairs that one table misses.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size

from landfall.llm.arrays import (
    concat_ranges,
    extract_fields,
    list_row_slices,
    run_starts,
)
from landfall.llm.scratch import ScratchTables
from landfall.llm.tiles import assign_blocks, group_into_tiles

BUCKET_ROWS = 128
MIN_BITS = 8
CHUNKS_PER_BLOCK = 16
VECTOR_BATCH_SIZE = 1024
QUANTIZATION_SCALE = 1 << 16


@dataclass(frozen=True)
class Hyperplanes:
    """``tables`` sets of ``bits`` random hyperplanes each, in any number of dimensions."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits for small buckets, and enough tables to keep misses at ``threshold`` within ``miss_rate``."""
        bits = max(MIN_BITS, (n_vectors // BUCKET_ROWS).bit_length())
        table_miss_rate = 1 - (1 - bit_flip_probability(threshold)) ** bits
        return cls(
            bits,
            math.ceil(math.log(miss_rate) / math.log(max(table_miss_rate, miss_rate))),
            seed,
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Pack each vector's sign bits into one integer signature per table. Components must lie between -1 and 1.

        Vectors and hyperplanes are quantized to integers so that dot products are exact and deterministic across tasks.
        """
        sign_bits = (
            np.rint(vectors * QUANTIZATION_SCALE)
            @ _random_hyperplanes(vectors.shape[1], self.tables * self.bits, self.seed)
            > 0
        )
        return sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def sign(self, vectors: pa.Array) -> np.ndarray:
        """Compute :meth:`signatures` for vectors of arbitrary dimensionality and magnitude."""
        lengths = pc.list_value_length(vectors).to_numpy()
        signatures = np.empty((len(vectors), self.tables), np.int64)
        for dimensions in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == dimensions)
            for batch_indices in np.array_split(
                row_indices, math.ceil(len(row_indices) / VECTOR_BATCH_SIZE)
            ):
                signatures[batch_indices] = self.signatures(
                    scaled_matrix(vectors.take(batch_indices))
                )
        return signatures


class Bucket(NamedTuple):
    """The members of a tile that share a signature in its hash table, with each member's block assignment."""

    table: int
    members: pa.StructArray
    blocks: np.ndarray
    has_two_blocks: bool


BucketProcessor = Callable[[Bucket], np.ndarray]


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH tables, each partitioned into ``shards``. Oversized shards are split into blocks of ``block_rows``.

    Only ``tables_per_pass`` tables are shuffled at a time, to bound disk usage. Within a batch, rows for the same
    shard are grouped into chunks, because Spark's per-row overhead far exceeds the cost of moving a small payload.
    """

    planes: Hyperplanes
    shards: int
    block_rows: int
    tables_per_pass: int

    def search(
        self,
        vectors_df: DataFrame,
        payload_cols: Sequence[Column],
        examine: BucketProcessor,
        names: list[str],
        scratch: ScratchTables,
    ) -> DataFrame:
        """Hash the ``vector`` column, apply ``examine`` to each bucket with multiple members, and union the results.

        Members include ``id`` and ``payload_cols``. ``examine`` returns one array row per output column in ``names``.
        """

        @arrow_udf("array<bigint>")
        def compute_signatures(batch: pa.Array) -> pa.Array:
            signatures = self.planes.sign(batch)
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * self.planes.tables, signatures.ravel()
            )

        # Store each pass's signatures in a separate column so that column pruning skips the others.
        pass_starts = {
            f"from_{start}": start
            for start in range(0, self.planes.tables, self.tables_per_pass)
        }
        signatures_df = scratch.table(
            vectors_df.select(
                "id",
                *payload_cols,
                size("vector").alias("dimensions"),
                compute_signatures("vector").alias("signs"),
            )
            .withColumns(
                {
                    pass_col: F.slice("signs", start + 1, self.tables_per_pass)
                    for pass_col, start in pass_starts.items()
                }
            )
            .drop("signs")
        )
        process_tiles = partial(self._examine_tiles, examine=examine, names=names)
        result_dfs = []
        for pass_col, start in pass_starts.items():
            tiles_df = self._tiles(
                signatures_df.withColumnRenamed(pass_col, "signs").drop(*pass_starts),
                start,
                scratch,
            )
            result_dfs.append(
                scratch.table(
                    tiles_df.mapInArrow(
                        process_tiles, ", ".join(f"{name} bigint" for name in names)
                    )
                )
            )
        return reduce(DataFrame.unionByName, result_dfs)

    def _tiles(
        self, signatures_df: DataFrame, first_table: int, scratch: ScratchTables
    ) -> DataFrame:
        """Build one pass's tiles. ``signatures_df`` is read directly from files, so task retries yield the same chunks."""
        member_schema = signatures_df.withColumn(
            "signs", col("signs")[0]
        ).schema.simpleString()
        chunks_df = signatures_df.mapInArrow(
            partial(self._make_parcels, first_table=first_table),
            f"id bigint, bucket bigint, n_members bigint, parcel array<{member_schema}>",
        )
        blocks_df = assign_blocks(
            chunks_df.withColumn("is_stored", lit(True)), self.block_rows, scratch
        )
        return group_into_tiles(blocks_df, "block", "n_members", "parcel")

    def _make_parcels(
        self, batches: Iterator[pa.RecordBatch], first_table: int
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = math.ceil(self.block_rows / CHUNKS_PER_BLOCK)
        for batch in batches:
            signatures_by_table = (
                batch["signs"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            for table, signatures in enumerate(signatures_by_table, first_table):
                order = np.argsort(signatures % self.shards, kind="stable")
                members = (
                    batch.drop_columns("signs")
                    .append_column("signs", pa.array(signatures))
                    .take(order)
                )
                shard_ids = signatures[order] % self.shards
                positions_in_shard = concat_ranges(
                    np.diff(run_starts(shard_ids), append=len(shard_ids))
                )
                starts = np.flatnonzero(positions_in_shard % chunk_size == 0)
                offsets = np.append(starts, len(shard_ids))
                yield pa.record_batch(
                    {
                        "id": members["id"].take(starts),
                        "bucket": table * self.shards + shard_ids[starts],
                        "n_members": np.diff(offsets),
                        "parcel": pa.ListArray.from_arrays(
                            offsets, members.to_struct_array()
                        ),
                    }
                )

    def _examine_tiles(
        self,
        batches: Iterator[pa.RecordBatch],
        examine: BucketProcessor,
        names: list[str],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if results := list(map(examine, self._buckets(batch))):
                yield pa.record_batch(list(np.hstack(results)), names)

    def _buckets(self, tiles: pa.RecordBatch) -> Iterator[Bucket]:
        chunks = tiles["members"].flatten()
        tables = (tiles["bucket"].to_numpy() // self.shards).tolist()
        for table, has_two_blocks, tile_slice in zip(
            tables,
            tiles["has_two_blocks"],
            list_row_slices(tiles["members"]),
            strict=True,
        ):
            members = chunks[tile_slice].field("parcel").flatten()
            keys = extract_fields(members, "signs", "dimensions")
            order = np.lexsort(keys)
            members = members.take(order)
            blocks = np.repeat(
                *extract_fields(chunks[tile_slice], "block", "n_members")
            )[order]
            starts = np.union1d(*(run_starts(key[order]) for key in keys))
            for start, end in pairwise([*starts.tolist(), len(order)]):
                if end - start > 1:
                    yield Bucket(
                        table,
                        members[start:end],
                        blocks[start:end],
                        has_two_blocks.as_py(),
                    )


def bit_flip_probability(cosine_similarity: float) -> float:
    """Return the probability that a random hyperplane separates two vectors with the given cosine similarity."""
    return math.acos(cosine_similarity) / math.pi


def scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled into (-1, 1) by a power of two, preserving cosines."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


@lru_cache(maxsize=4)
def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.rint(
        np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))
        * QUANTIZATION_SCALE
    )
