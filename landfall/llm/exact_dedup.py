"""Exact deduplication using composable polynomial fingerprints, verified by a chunked byte comparison.

A text's fingerprint is the sum of ``byte[i] * base ** i`` modulo a prime, computed for two primes. Multiplying a
chunk's hash by ``base ** offset`` gives its contribution to the fingerprint, so the chunks of a large document can
be hashed in separate tasks and summed.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, explode, expr, first, shiftleft

from landfall.llm.arrays import (
    concat_ranges,
    flatten_bytes,
    from_flat_bytes,
    split_batches,
)
from landfall.llm.corpus import get_texts_by_id
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.runtime import broadcast_if_small, send_package

CHUNK_BYTES = 1 << 16
COPIES_PER_SALT = 128

# (base, prime modulus) for each half of the fingerprint. All values are below 2 ** 31 so that sums fit in 64 bits.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))

Polynomials = Sequence[tuple[int, int]]


def find_exact_duplicates(
    documents: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Group identical texts, returning ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    The largest id in each group is kept. Null text is treated as empty. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input returns no rows. Fingerprint
    collisions are detected, and the mismatched texts are regrouped in another pass.
    """
    texts_df = get_texts_by_id(documents).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    with ScratchTables() as scratch:
        fingerprints_df = scratch.table(
            compute_fingerprints(texts_df, scratch, chunk_bytes, polynomials)
        )
        unresolved_df, verified_dfs = fingerprints_df, []
        while True:
            candidates_df = broadcast_if_small(
                scratch.table(_select_canonical_documents(unresolved_df, scratch))
            )
            compared_df = scratch.table(
                _compare_with_canonical(texts_df, candidates_df, chunk_bytes)
            )
            verified_dfs.append(
                compared_df.filter("is_equal").select("doc_id", "keep_id")
            )
            if compared_df.filter("NOT is_equal").isEmpty():
                break
            unresolved_df = fingerprints_df.join(
                compared_df.filter("NOT is_equal"), "doc_id", "left_semi"
            )
        matches_df = reduce(DataFrame.unionByName, verified_dfs)
        group_sizes_df = scratch.table(
            matches_df.groupBy("keep_id").agg(F.count("*").alias("group_size"))
        )
        return materialize_table(
            fingerprints_df.join(
                matches_df.join(group_sizes_df, "keep_id"), "doc_id", "left"
            )
            .selectExpr(
                "doc_id",
                "coalesce(keep_id, doc_id) AS keep_id",
                "coalesce(group_size, 1) AS group_size",
            )
            .withColumn("kept", col("doc_id") == col("keep_id"))
        )


def compute_fingerprints(
    texts_df: DataFrame,
    scratch: ScratchTables,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Hash the ``bytes`` column, returning ``doc_id``, ``n_bytes`` and ``fingerprint``.

    The result is independent of the chunk size. A document's first chunk is hashed in the task that reads it, so
    only the remaining chunks of long documents are shuffled.
    """
    send_package(texts_df.sparkSession)
    schema = "doc_id bigint, offset bigint, n_bytes bigint, shares array<bigint>, bytes binary"

    def hash_first_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        powers = _powers(polynomials, chunk_bytes)
        for chunks in _split_into_chunks(batches, chunk_bytes):
            yield _hash_chunks(
                chunks, chunks["offset"].to_numpy() == 0, polynomials, powers
            )

    def hash_all_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(polynomials, chunk_bytes)
        for chunks in batches:
            yield _hash_chunks(chunks, np.ones(len(chunks), bool), polynomials, powers)

    chunks_df = scratch.table(texts_df.mapInArrow(hash_first_chunks, schema))
    tail_hashes_df = (
        chunks_df.filter("offset > 0")
        .repartition("doc_id", "offset")
        .mapInArrow(hash_all_chunks, schema)
    )
    high, low = (
        F.sum(col("shares")[index]) % prime
        for index, (_, prime) in enumerate(polynomials)
    )
    return (
        chunks_df.filter("offset = 0")
        .unionByName(tail_hashes_df)
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            (shiftleft(high, 31) + low).alias("fingerprint"),
        )
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``bytes`` into chunk rows with an ``offset`` and all other columns. Empty text yields one empty chunk."""
    for batch in split_batches(batches, "bytes"):
        data, text_offsets = flatten_bytes(batch["bytes"])
        chunk_counts = np.maximum(-(-np.diff(text_offsets) // chunk_bytes), 1)
        rows = np.repeat(np.arange(len(batch)), chunk_counts)
        offsets = concat_ranges(chunk_counts) * chunk_bytes
        chunks = from_flat_bytes(
            data, np.append(text_offsets[rows] + offsets, len(data)), pa.binary()
        )
        yield batch.drop_columns("bytes").take(rows).append_column(
            "offset", offsets
        ).append_column("bytes", chunks)


def _powers(polynomials: Polynomials, count: int) -> np.ndarray:
    """Precompute at least the first ``count`` powers of each base, modulo its prime."""
    bases, primes = np.array(polynomials, np.int64).T[:, :, None]
    powers = np.ones_like(bases)
    while powers.shape[1] < count:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * bases % primes) % primes]
        )
    return powers


def _hash_chunks(
    chunks: pa.RecordBatch,
    should_hash: np.ndarray,
    polynomials: Polynomials,
    powers: np.ndarray,
) -> pa.RecordBatch:
    """Replace the bytes of each chunk selected by ``should_hash`` with its contribution to the document fingerprint."""
    data, buffer_offsets = flatten_bytes(chunks["bytes"])
    offsets = chunks["offset"].to_numpy().tolist()
    partial_hashes = [None] * len(chunks)
    for row in np.flatnonzero(should_hash).tolist():
        chunk = data[buffer_offsets[row] : buffer_offsets[row + 1]]
        totals = (powers[:, : len(chunk)] @ chunk).tolist()
        partial_hashes[row] = [
            total * pow(base, offsets[row], prime) % prime
            for total, (base, prime) in zip(totals, polynomials, strict=True)
        ]
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"],
            "offset": chunks["offset"],
            "n_bytes": np.diff(buffer_offsets),
            "shares": pa.array(partial_hashes, pa.list_(pa.int64())),
            "bytes": chunks["bytes"].take(
                pa.array(np.arange(len(chunks)), mask=should_hash)
            ),
        }
    )


def _select_canonical_documents(
    fingerprints_df: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return documents that share a fingerprint, with their group's largest id and salt bucket count (``lanes``)."""
    groups_df = fingerprints_df.groupBy("n_bytes", "fingerprint").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("size")
    )
    candidates_df = fingerprints_df.join(
        scratch.table(groups_df.filter("size > 1")), ["n_bytes", "fingerprint"]
    )
    return candidates_df.select(
        "doc_id", "keep_id", ceil(col("size") / COPIES_PER_SALT).alias("lanes")
    )


def _compare_with_canonical(
    texts_df: DataFrame, candidates_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Compare each candidate with its canonical document, returning ``doc_id``, ``keep_id`` and ``is_equal``.

    Each group is salted by ``lane``. For each salt and offset, the canonical chunk sorts first and the other chunks
    are compared with it, so neither a large group nor a long text has to fit in a single task.
    """
    schema = "doc_id bigint, keep_id bigint, lanes bigint, offset bigint, bytes binary"
    chunks_df = candidates_df.join(texts_df, "doc_id").mapInArrow(
        partial(_split_into_chunks, chunk_bytes=chunk_bytes), schema
    )
    salts = expr(
        "IF(doc_id = keep_id, sequence(0, lanes - 1), array(pmod(xxhash64(doc_id), lanes)))"
    )
    canonical_first_window = Window.partitionBy("keep_id", "lane", "offset").orderBy(
        desc("doc_id")
    )
    return (
        chunks_df.withColumn("lane", explode(salts))
        .withColumn(
            "is_equal", col("bytes") == first("bytes").over(canonical_first_window)
        )
        .groupBy("doc_id", "keep_id")
        .agg(F.min("is_equal").alias("is_equal"))
    )
