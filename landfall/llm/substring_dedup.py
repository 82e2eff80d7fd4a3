"""Exact substring deduplication: remove long passages that occur earlier in the corpus, using sharded suffix arrays.

A window is a fixed-length byte substring. Its anchor (minimizer) is the smallest hash among the shorter substrings
inside it, so equal windows have equal anchors and neighbouring windows usually share one. Runs of windows are
partitioned into shards by anchor, which puts all occurrences of a window in the same suffix array regardless of their
position in the corpus. A run whose anchor occurs only once has no duplicates, so its bytes are never shuffled.

A skewed anchor with too many runs is salted across several shards. Its remaining windows are repartitioned with
the hash of the whole window as their anchor, repeating until no anchor needs to be split.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from landfall.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    uint64_windows,
    extract_fields,
    flatten_bytes,
    from_flat_bytes,
    split_batches,
    run_starts,
)
from landfall.llm.corpus import get_texts_by_id
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.suffix_array import permuted_lcp_array, suffix_array
from landfall.runtime import send_package

ANCHOR_FRACTION = 0.4
WINDOWS_PER_RUN = 256
RUNS_PER_GROUP = 4096
HASH_BATCH_BYTES = 1 << 16
REMOVAL_BATCH_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

RUNS_SCHEMA = "doc_id bigint, base bigint, offset int, windows int, anchor bigint, occurrences int"
PIECES_SCHEMA = "group bigint, is_split boolean, occurrences int, doc_id bigint, start bigint, size int, bytes binary"
SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint, bytes binary"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 100, runs_per_group: int = RUNS_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    The corpus is ordered by document id, then by byte offset. Occurrences may overlap, never cross documents and are
    matched against the original input. Returns ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, as ``start``
    and ``end`` byte offsets) and the ``kept`` bytes. A span may end inside a multi-byte character; see
    :func:`decode_deduplicated_text`.

    Null text is treated as empty, and text shorter than the window is unchanged. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the maximum text value. Other columns are ignored, and empty input
    returns no rows.
    """
    if window < 1 or runs_per_group < 4:
        raise ValueError(
            "a window needs at least one byte, and a group room for four runs"
        )
    send_package(documents.sparkSession)
    texts = get_texts_by_id(documents).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    with ScratchTables() as scratch:
        pending, anchor_bytes = texts.withColumn("base", lit(0).cast("bigint")), max(
            int(window * ANCHOR_FRACTION), 1
        )
        pass_results = []
        while not pass_results or not pending.isEmpty():
            spans = _find_duplicate_spans(
                pending, window, anchor_bytes, runs_per_group, scratch
            )
            pass_results.append(spans.filter(isnull("bytes")))
            pending = spans.filter(isnotnull("bytes")).selectExpr(
                "doc_id", "bytes", "start AS base"
            )
            anchor_bytes = window
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("repeats")
        duplicates = materialize_table(
            reduce(DataFrame.unionByName, pass_results)
            .groupBy("doc_id")
            .agg(sorted_spans)
        )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return texts.join(duplicates, "doc_id", "left").mapInArrow(_remove_spans, schema)


def decode_deduplicated_text(deduplicated: DataFrame) -> DataFrame:
    """Decode :func:`remove_duplicate_substrings` output to ``doc_id`` and ``text``. Partial characters become U+FFFD."""
    return deduplicated.select(
        "doc_id", make_valid_utf8(col("kept").cast("string")).alias("text")
    )


def _find_duplicate_spans(
    texts: DataFrame,
    window: int,
    anchor_bytes: int,
    runs_per_group: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Run one deduplication pass over ``bytes`` fragments that start at offset ``base`` in their document.

    Returns spans of windows. ``bytes`` is null for confirmed duplicates and set for spans that need another pass.
    """
    with ScratchTables() as anchor_scratch:
        runs = anchor_scratch.table(
            texts.mapInArrow(
                partial(_extract_anchor_runs, window=window, anchor_bytes=anchor_bytes),
                RUNS_SCHEMA,
            )
        )
        repeated_anchors = anchor_scratch.table(
            runs.groupBy("anchor")
            .agg(F.sum("occurrences").alias("total"))
            .filter("total > 1")
        )
        n_groups = ceil(col("total") / runs_per_group)
        salted_key = xxhash64(
            "anchor", pmod(xxhash64("doc_id", "base", "offset", "total"), n_groups)
        )
        run = struct(
            "offset",
            "windows",
            "occurrences",
            salted_key.alias("group"),
            (n_groups > 1).alias("is_split"),
        )
        candidate_runs = scratch.table(
            runs.join(repeated_anchors, "anchor")
            .groupBy("doc_id", "base")
            .agg(collect_list(run).alias("runs"))
        )
    pieces = texts.join(candidate_runs, ["doc_id", "base"]).mapInArrow(
        partial(_extract_pieces, window=window), PIECES_SCHEMA
    )
    shards = pieces.repartition("group").sortWithinPartitions("group")
    return scratch.table(
        shards.mapInArrow(partial(_process_shards, window=window), SPANS_SCHEMA)
    )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        if len(data) < window:
            continue
        starts, anchors, ties = _anchor_changes(
            data, offsets[:-1], window, anchor_bytes
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1
        )
        # A run that contains its anchor twice may have internal duplicates.
        occurrences = 1 + (
            np.searchsorted(ties, ends) > np.searchsorted(ties, starts, "right")
        )
        chunk_counts = -(-np.maximum(ends - starts, 0) // WINDOWS_PER_RUN)
        run_indices = np.repeat(np.arange(len(starts)), chunk_counts)
        chunk_starts = (
            starts[run_indices] + concat_ranges(chunk_counts) * WINDOWS_PER_RUN
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[run_indices]),
                "base": batch["base"].take(rows[run_indices]),
                "offset": (chunk_starts - offsets[rows[run_indices]]).astype(np.int32),
                "windows": np.minimum(
                    ends[run_indices] - chunk_starts, WINDOWS_PER_RUN
                ).astype(np.int32),
                "anchor": anchors[run_indices].view(np.int64),
                "occurrences": occurrences[run_indices].astype(np.int32),
            }
        )


def _anchor_changes(
    data: np.ndarray, boundaries: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return run starts, their anchors, and the window positions where the incoming hash ties the current anchor.

    A new run also starts at each of the ``boundaries``. Data is hashed in chunks that fit the CPU cache.
    """
    chunk_results = []
    for chunk_start in range(0, len(data) - window + 1, HASH_BATCH_BYTES):
        offset = max(chunk_start - 1, 0)
        hashes = _string_hashes(
            data[offset : chunk_start + HASH_BATCH_BYTES + window - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_run_start = np.zeros(len(anchors), bool)
        is_run_start[1:] = anchors[1:] != anchors[:-1]
        is_run_start[
            boundaries[
                (boundaries >= chunk_start) & (boundaries < offset + len(anchors))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_run_start)
        ties = np.flatnonzero((hashes[-len(anchors) :] == anchors) & ~is_run_start)
        chunk_results.append(
            (starts + offset, anchors[starts], ties[ties > 0] + offset)
        )
    return [np.concatenate(parts) for parts in zip(*chunk_results, strict=True)]


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly doubling the hashed length."""
    covered = min(length, 8)
    hashes = (
        uint64_windows(data)[: len(data) - covered + 1] << 64 - 8 * covered
    ) * HASH_MULTIPLIER
    while covered < length:
        shift = min(covered, length - covered)
        hashes ^= hashes >> 32
        hashes = hashes[:-shift] * HASH_MULTIPLIER + hashes[shift:]
        covered += shift
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """The bytes of each run. A text with very many copies meets itself in every slab, and is shuffled once for all."""
    for batch in split_batches(batches, "bytes", REMOVAL_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        runs, rows = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        run_offsets, window_counts = extract_fields(runs, "offset", "windows")
        sizes = window_counts + window - 1
        pieces = {
            **{name: runs.field(name) for name in ("group", "is_split", "occurrences")},
            "doc_id": batch["doc_id"].take(rows),
            "start": batch["base"].to_numpy()[rows] + run_offsets,
            "size": sizes,
            "bytes": _slice_bytes(data, offsets[rows] + run_offsets, sizes),
        }
        yield _clear_duplicate_pieces(pa.record_batch(pieces))


def _clear_duplicate_pieces(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces into corpus order and set ``bytes`` to null for exact duplicates of an earlier piece."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    codes = pieces["bytes"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return pieces.drop_columns("bytes").append_column(
        "bytes", pc.if_else(is_duplicate, None, pieces["bytes"])
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffer, ends = data.tobytes(), starts + lengths
    return pa.array(
        [
            buffer[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        pa.binary(),
    )


def _process_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition, already sorted by group, into shards of whole groups and find the duplicates in each."""
    buffered = None
    for batch in split_batches(batches, "bytes", SHARD_BYTES // 4):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_group_start = run_starts(buffered["group"].to_numpy())[-1]
        if buffered.nbytes >= SHARD_BYTES and last_group_start > 0:
            yield from _process_shard(buffered[:last_group_start], window)
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield from _process_shard(buffered, window)


def _process_shard(pieces: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate and pending spans, searching only the pieces that can affect the result.

    Exact duplicates skip the suffix array. So does the only remaining piece of an unsplit group, if it contains
    its anchor once.
    """
    pieces = _clear_duplicate_pieces(pieces)
    originals = pieces.drop_null()
    duplicates = pieces.filter(pieces["bytes"].is_null())
    yield _build_span_batch(
        *extract_fields(duplicates.to_struct_array(), "doc_id", "start", "size")
    )

    groups, is_split, occurrences = extract_fields(
        originals.to_struct_array(), "group", "is_split", "occurrences"
    )
    _, group_indices, group_sizes = np.unique(
        groups, return_inverse=True, return_counts=True
    )
    candidates = originals.filter(
        (group_sizes[group_indices] > 1) | is_split | (occurrences > 1)
    )
    if len(candidates):
        yield from _search_shard(candidates, window)


def _search_shard(pieces: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Find duplicate and pending spans with a suffix array.

    ``pieces`` must be in corpus order, so that a smaller position means an earlier occurrence.
    """
    ids, starts, is_split = extract_fields(
        pieces.to_struct_array(), "doc_id", "start", "is_split"
    )
    text, offsets = flatten_bytes(pieces["bytes"])
    is_window_start = np.arange(len(text)) <= np.repeat(
        offsets[1:] - window, np.diff(offsets)
    )
    is_split = np.repeat(is_split, np.diff(offsets))
    is_duplicate = _duplicate_window_mask(text, is_window_start, window)
    for mask, is_pending in (
        (is_duplicate, False),
        (is_window_start & is_split & ~is_duplicate, True),
    ):
        span_starts = np.union1d(run_starts(mask), offsets[:-1])
        span_starts, sizes = (
            span_starts[mask[span_starts]],
            np.diff(span_starts, append=len(text))[mask[span_starts]] + window - 1,
        )
        rows = np.searchsorted(offsets, span_starts, "right") - 1
        content = _slice_bytes(text, span_starts, sizes) if is_pending else None
        yield _build_span_batch(
            ids[rows], starts[rows] + span_starts - offsets[rows], sizes, content
        )


def _duplicate_window_mask(
    text: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions that start a window identical to an earlier one."""
    sa = suffix_array(text)
    class_ids = np.cumsum(permuted_lcp_array(text, sa)[sa] < window)
    is_valid = is_window_start[sa]
    is_duplicate = is_window_start.copy()
    is_duplicate[np.minimum.reduceat(sa[is_valid], run_starts(class_ids[is_valid]))] = (
        False
    )
    return is_duplicate


def _build_span_batch(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    content = pa.nulls(len(ids), pa.binary()) if content is None else content
    return pa.record_batch(
        {"doc_id": ids, "start": starts, "end": starts + sizes, "bytes": content}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate spans and remove their bytes. Span starts and ends must both be ascending."""
    for batch in split_batches(batches, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        rows = pc.list_parent_indices(batch["repeats"]).to_numpy()
        starts, ends = extract_fields(batch["repeats"].flatten(), "start", "end")
        is_span_start = np.ones(len(rows), bool)
        is_span_start[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        boundaries = np.column_stack(
            [offsets[rows] + starts, offsets[rows] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        list_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(list_offsets, spans),
                "kept": from_flat_bytes(
                    data[keep_mask],
                    offsets - counts_to_offsets(ends - starts)[list_offsets],
                    pa.binary(),
                ),
            }
        )
