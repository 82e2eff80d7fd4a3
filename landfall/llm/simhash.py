"""Near-duplicate detection with SimHash fingerprints and exact search by multi-index hashing.

If two fingerprints are within a given Hamming distance, at least one of their 32-bit segments is within half that
distance. Each segment keys an index. A fingerprint probes the small Hamming ball around its own segment, and the
candidates are verified on all 64 bits. Each index is sharded by the leading bits of its key: Spark enumerates the
bit flips in that prefix, and the shard's task enumerates those in the remaining bits.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64
from xxhash import xxh64_intdigest

from landfall.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    extract_fields,
    flatten_bytes,
    split_batches,
    list_row_slices,
    run_starts,
    split_words,
)
from landfall.llm.components import UnionFind, connected_components
from landfall.llm.corpus import get_texts_by_id
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.tiles import assign_blocks, group_into_tiles
from landfall.runtime import send_package

SEGMENTS = 2
SEGMENT_BITS = 32
SHARD_ROWS = 1 << 16
SHINGLE_BATCH_SIZE = 1 << 15
PREFILTER_MASK = (1 << 20) - 1


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component.

    See :func:`compute_fingerprints` for short texts; null text is treated as empty. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the maximum text value. Other columns are ignored, and empty input
    returns no rows. Fingerprints are deduplicated before the search.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", compute_fingerprints(batch["text"], shingle_words, seed)
            )

    send_package(documents.sparkSession)
    with ScratchTables() as scratch:
        fingerprints = scratch.table(
            get_texts_by_id(documents).mapInArrow(
                fingerprint_batches, "doc_id bigint, fingerprint bigint"
            )
        )
        distinct = scratch.table(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
        )
        components = connected_components(
            find_spanning_edges(distinct, max_distance, scratch, shard_rows), scratch
        )
        clustered = fingerprints.join(
            distinct.join(components, "id", "left"), "fingerprint"
        )
        return materialize_table(
            clustered.selectExpr(
                "doc_id", "fingerprint", "coalesce(component, id) AS component_id"
            )
        )


def compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Compute each text's SimHash: the bits that are set in more than half of the XXH64 hashes of its shingles.

    Shingles are consecutive ASCII-lowercased words joined by one space. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words, rows = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = flatten_bytes(words)
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    word_counts = np.bincount(rows, minlength=len(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    shingle_rows = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = counts_to_offsets(word_counts)[shingle_rows] + concat_ranges(
        shingle_counts
    )
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths[shingle_rows]] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk_start in range(0, len(shingle_rows), SHINGLE_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + SHINGLE_BATCH_SIZE)
        shingles = [
            joined_words[start:end]
            for start, end in zip(
                starts[chunk].tolist(), ends[chunk].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles)
        )
        # Sum four 16-bit counters per uint64; a chunk has too few shingles to overflow a counter.
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(np.uint16)
            .view(np.uint64)
            .reshape(-1, 16)
        )
        row_starts = run_starts(shingle_rows[chunk])
        bit_counts[shingle_rows[chunk][row_starts]] += np.add.reduceat(
            bits, row_starts
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view(np.int64)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchTables,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return edges (``id``, ``other``) with the same connected components as all pairs within ``max_distance`` bits."""
    send_package(fingerprints.sparkSession)
    target_shards = max(
        2 * fingerprints.count() / shard_rows,
        4 * fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    shard_bits = min(math.ceil(math.log2(target_shards)), SEGMENT_BITS)
    routes = [
        flip_mask * SEGMENTS + segment
        for segment in range(SEGMENTS)
        for flip_mask in _hamming_ball_masks(
            shard_bits, _search_radius(segment, max_distance)
        )
    ]
    leading_bits = f"shiftrightunsigned(shiftleft(fingerprint, int(segment) * {SEGMENT_BITS}), {64 - shard_bits})"
    entries = (
        fingerprints.withColumn("route", explode(lit(routes).cast("array<bigint>")))
        .withColumn("segment", col("route") % SEGMENTS)
        .withColumn("home", expr(leading_bits))
        .withColumn("shard", expr(f"home ^ (route DIV {SEGMENTS})"))
        # Neighbouring shards only need probing in one direction; choose it by hash to keep shards balanced.
        .filter(xxhash64("home", "shard") >= xxhash64("shard", "home"))
        .selectExpr(
            "id",
            "fingerprint",
            f"shard * {SEGMENTS} + segment AS bucket",
            "shard = home AS is_stored",
        )
    )
    tiles = group_into_tiles(
        assign_blocks(entries, shard_rows, scratch), "id", "fingerprint"
    )
    search = partial(_search_tiles, shard_bits=shard_bits, max_distance=max_distance)
    return tiles.mapInArrow(search, "id bigint, other bigint")


def _search_radius(segment: int, max_distance: int) -> int:
    """Return a segment's Hamming search radius. A pair exceeding it in every segment exceeds ``max_distance``."""
    return (max_distance - segment) // SEGMENTS


@cache
def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return every mask of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for size in range(radius + 1)
        for set_bits in combinations(range(bits), size)
    ]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], shard_bits: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, fingerprints = extract_fields(
            batch["members"].flatten(), "id", "fingerprint"
        )
        for bucket, tile in zip(
            batch["bucket"].to_pylist(), list_row_slices(batch["members"]), strict=True
        ):
            roots = ids[tile][
                _search_tile(
                    fingerprints[tile].view(np.uint64), bucket, shard_bits, max_distance
                )
            ]
            is_linked = roots != ids[tile]
            yield pa.record_batch(
                {"id": ids[tile][is_linked], "other": roots[is_linked]}
            )


def _search_tile(
    fingerprints: np.ndarray, bucket: int, shard_bits: int, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each tile member's connected component."""
    shard, segment = divmod(bucket, SEGMENTS)
    key_bits = SEGMENT_BITS - shard_bits
    radius = _search_radius(segment, max_distance)
    segments = (
        (fingerprints << (segment * SEGMENT_BITS)) >> (64 - SEGMENT_BITS)
    ).astype(np.int64)
    prefixes, keys = np.divmod(segments, 1 << key_bits)
    prefix_distances = np.bitwise_count(prefixes ^ shard)
    index = _TileIndex(keys, np.flatnonzero(prefix_distances == 0))
    union_find = UnionFind(len(fingerprints))
    for prefix_distance in np.unique(prefix_distances).tolist():
        queries = np.flatnonzero(prefix_distances == prefix_distance)
        query_keys = keys[queries]
        for flip_mask in _hamming_ball_masks(key_bits, radius - prefix_distance):
            for query_indices, candidates in index.fetch(query_keys ^ flip_mask):
                is_match = (
                    np.bitwise_count(
                        fingerprints[queries[query_indices]] ^ fingerprints[candidates]
                    )
                    <= max_distance
                )
                union_find.link(queries[query_indices[is_match]], candidates[is_match])
    return union_find.roots()


class _TileIndex:
    """Sorted key index over a tile's stored members, with a prefilter that short-circuits most lookups."""

    def __init__(self, keys: np.ndarray, stored_indices: np.ndarray):
        self._members = stored_indices[np.argsort(keys[stored_indices])]
        self._keys = keys[self._members]
        self._sieve = np.zeros(PREFILTER_MASK + 1, bool)
        self._sieve[self._keys & PREFILTER_MASK] = True

    def fetch(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into ``keys`` and their matching members: each key's first match, then its second, and so on."""
        query_indices = np.flatnonzero(self._sieve[keys & PREFILTER_MASK])
        cursors, ends = (
            np.searchsorted(self._keys, keys[query_indices], side)
            for side in ("left", "right")
        )
        while (has_more := cursors < ends).any():
            query_indices, cursors, ends = (
                query_indices[has_more],
                cursors[has_more],
                ends[has_more],
            )
            yield query_indices, self._members[cursors]
            cursors = cursors + 1
