"""Near-duplicate detection for embeddings using random-hyperplane LSH, verified by exact cosine similarity.

Rows are shuffled once per hash table, so the first stage uses only a compact sign sketch of each vector to find
those with a likely match. The second stage rehashes these candidates and compares the full vectors.
"""

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from landfall.llm.arrays import extract_fields, flatten_bytes, from_flat_bytes
from landfall.llm.components import UnionFind, connected_components
from landfall.llm.corpus import deduplicate_by_key
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.sign_tables import (
    Bucket,
    Hyperplanes,
    HyperplaneLSH,
    bit_flip_probability,
    scaled_matrix,
)
from landfall.runtime import broadcast_if_small, send_package

BLOCK_ROWS = 512
SKETCH_BITS = 256
SKETCH_BLOCK_ROWS = 1 << 14
SKETCH_TABLES_PER_PASS = 10
# Each candidate pass shuffles about as many vectors as the full dataset has. This minimum amortises the job overhead.
MIN_PASS_ROWS = 1 << 17


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate ``embedding`` vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. The false negative
    probability is at most ``miss_rate`` at the threshold, and lower for more similar pairs. ``component_id`` is the
    smallest id in the connected component, and that vector is kept.

    Null, empty and zero vectors, and vectors with null or non-finite elements, are never linked. Neither are vectors
    of different lengths. Rows with a null id are dropped, and duplicate ids keep the greatest vector. Other columns
    are ignored, and empty input returns no rows. Identical vectors are deduplicated by two 64-bit hashes before
    the search.
    """
    send_package(embeddings.sparkSession)
    df = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(*(xxhash64(lit(salt), "embedding") for salt in range(2)))
    df = df.withColumn("digest", when(is_valid, digest))
    with ScratchTables() as scratch:
        distinct_df = scratch.table(
            df.groupBy("digest")
            .agg(
                F.min("vec_id").alias("id"),
                count("digest").alias("copies"),
                first("embedding").alias("vector"),
            )
            .filter("copies > 0")
        )
        edges_df = _find_similarity_edges(
            distinct_df, threshold, miss_rate, seed, block_rows, scratch
        )
        clusters_df = (
            distinct_df.select("digest", "id", "copies")
            .join(
                edges_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(connected_components(edges_df, scratch), "id", "left")
        )
        return materialize_table(
            df.join(clusters_df, "digest", "left")
            .selectExpr(
                "vec_id",
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
                "coalesce(component, id, vec_id) AS component_id",
            )
            .withColumn("kept", col("vec_id") == col("component_id"))
        )


def find_candidate_ids(
    vectors_df: DataFrame,
    threshold: float,
    miss_rate: float,
    seed: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the ``id`` of each ``vector`` that shares a bucket with a similar sketch or is in an oversized bucket.

    The ``miss_rate`` budget is split evenly between pairs that collide in no hash table and pairs whose sketches
    exceed the Hamming distance cutoff.
    """
    sketch_planes = Hyperplanes(8, SKETCH_BITS // 8, seed + 1)

    @arrow_udf("binary")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        data = sketch_planes.sign(batch).astype(np.uint8).ravel()
        return from_flat_bytes(
            data, np.arange(len(batch) + 1) * sketch_planes.tables, pa.binary()
        )

    n_vectors = vectors_df.count()
    planes = Hyperplanes.sized_for(n_vectors, threshold, miss_rate / 2, seed)
    lsh = HyperplaneLSH(
        planes,
        2 * n_vectors // SKETCH_BLOCK_ROWS + 1,
        SKETCH_BLOCK_ROWS,
        SKETCH_TABLES_PER_PASS,
    )
    prefilter = partial(
        _prefilter_bucket, max_flips=max_hamming_distance(threshold, miss_rate / 2)
    )
    return scratch.table(
        lsh.search(
            vectors_df,
            [compute_sketch("vector").alias("sketch")],
            prefilter,
            ["id"],
            scratch,
        ).distinct()
    )


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the sketch Hamming distance that a pair at ``threshold`` exceeds with probability at most ``miss_rate``."""
    p = bit_flip_probability(threshold)
    n_bits = SKETCH_BITS
    probabilities = (
        math.comb(n_bits, k) * p**k * (1 - p) ** (n_bits - k)
        for k in range(n_bits, 0, -1)
    )
    return sum(tail_prob > miss_rate for tail_prob in accumulate(probabilities))


def _find_similarity_edges(
    distinct: DataFrame,
    threshold: float,
    miss_rate: float,
    seed: int,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return one row per tile and linked vector: ``id``, ``other`` (its root in the tile) and its new ``links`` count."""
    candidate_ids_df = find_candidate_ids(
        distinct, threshold, miss_rate / 2, seed, scratch
    )
    n_candidates = candidate_ids_df.count()
    planes = Hyperplanes.sized_for(n_candidates, threshold, miss_rate / 2, seed)
    lsh = HyperplaneLSH(
        planes,
        1 << planes.bits,
        block_rows,
        max(distinct.count(), MIN_PASS_ROWS) // max(n_candidates, 1),
    )
    candidates_df = distinct.join(
        broadcast_if_small(candidate_ids_df), "id", "left_semi"
    )
    compare = partial(_compare_bucket, planes=planes, threshold=threshold)
    return lsh.search(
        candidates_df,
        [col("copies"), col("vector")],
        compare,
        ["id", "other", "links"],
        scratch,
    )


def _prefilter_bucket(bucket: Bucket, max_flips: int) -> np.ndarray:
    """Return a 1 x N array of the ids whose sketch is within ``max_flips`` bits of another sketch.

    Oversized buckets skip the filter, so all their ids go on to the exact cosine comparison.
    """
    ids = bucket.members.field("id").to_numpy()
    if len(ids) > BLOCK_ROWS:
        return ids[None]
    data, _ = flatten_bytes(bucket.members.field("sketch"))
    hamming_distances = np.zeros((len(ids), len(ids)), np.uint16)
    for words in data.view(np.uint64).reshape(len(ids), -1).T.copy():
        hamming_distances += np.bitwise_count(words[:, None] ^ words)
    return ids[None, np.count_nonzero(hamming_distances <= max_flips, axis=1) > 1]


def _compare_bucket(
    bucket: Bucket, planes: Hyperplanes, threshold: float
) -> np.ndarray:
    """Return a 3 x N array of the ids with new edges, their union-find roots and their new neighbour counts.

    Each pair is counted in exactly one tile: the one for its two blocks, in the first hash table where it collides.
    """
    vectors = scaled_matrix(bucket.members.field("vector"))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    if bucket.has_two_blocks:
        adjacency &= bucket.blocks[:, None] != bucket.blocks
    matched_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    ids, copy_counts = (
        values[matched_indices]
        for values in extract_fields(bucket.members, "id", "copies")
    )
    adjacency = adjacency[np.ix_(matched_indices, matched_indices)]
    for signatures in (
        planes.signatures(vectors[matched_indices]).T[: bucket.table].copy()
    ):
        adjacency &= signatures[:, None] != signatures
    union_find = UnionFind(len(matched_indices))
    union_find.link(*np.nonzero(adjacency))
    degrees = (adjacency | adjacency.T) @ copy_counts
    return np.stack([ids, ids[union_find.roots()], degrees])[:, degrees > 0]
