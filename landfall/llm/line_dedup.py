"""Removing lines that repeat across the corpus, exactly or within a few edits. Only built-in functions are used.

``k`` edits cannot touch all of ``k + 1`` segments of a line, so a similar line holds one of them unchanged and
nearly in place. Lines are indexed by their segments and probe the index with the few substrings that could be
such a segment (Li, Deng, Wang and Feng, Pass-Join, 2011).
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from landfall.llm.components import connected_components
from landfall.llm.corpus import get_texts_by_id
from landfall.llm.edit_distance import banded_edit_distance, characters, let
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.tiles import assign_blocks, group_into_tiles

WHITESPACE_CHARS = " \t\v\f\r"
SEGMENT_LENGTH_STEP = 4
BLOCK_ROWS = 256
CHARS_PER_ROW = 4096
DIGEST_BYTES = 16


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep only the first line, by ``doc_id`` and line number, of each class of similar lines.

    Lines end at line feeds. Two are linked if they are equal, or if both have ``min_chars`` characters and they are
    at most ``max_edits`` apart; in a shorter line that many edits change what it says. A class is whatever links
    connect, within a document or across documents. Blank lines always stay.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed``: for each removed line its
    ``line_no``, from 0, and its class as the ``kept_doc_id`` and ``kept_line_no`` of the line that stays.

    A missing text is empty. Rows without an id are left out, and rows that share one are one document with the
    greatest of their texts. Other columns are ignored, and no documents give no rows. Equal lines are recognised
    by 128 bits of their SHA-256 digest and are searched once, however often they occur.
    """
    texts = get_texts_by_id(documents)
    with ScratchTables() as scratch:
        occurrences = scratch.table(_extract_line_metadata(texts, max_edits, min_chars))
        first = F.min(struct("id", "n_chars", "buckets")).alias("first")
        distinct = scratch.table(
            occurrences.groupBy("digest")
            .agg(first, count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        classes = connected_components(
            _find_similarity_edges(distinct, texts, max_edits, block_rows, scratch),
            scratch,
        )
        copies = (
            occurrences.select("digest", col("id").alias("copy"))
            .join(distinct.filter("copies > 1").select("digest", "id"), "digest")
            .filter("copy != id")
            .join(classes, "id", "left")
            .selectExpr("copy AS id", "coalesce(component, id) AS component")
        )
        removal = expr(
            "struct(id.line_no, component.doc_id AS kept_doc_id, component.line_no AS kept_line_no)"
        )
        removals = materialize_table(
            classes.unionByName(copies)
            .groupBy("id.doc_id")
            .agg(sort_array(collect_list(removal)).alias("removed"))
        )
    marked = texts.join(removals, "doc_id", "left").select(
        "doc_id",
        _split_lines().alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    staying = array_except(
        sequence(lit(0), F.size("lines") - 1), col("removed.line_no")
    )
    return marked.select(
        "doc_id",
        array_join(transform(staying, lambda number: col("lines")[number]), "\n").alias(
            "text"
        ),
        F.size("lines").alias("n_lines"),
        F.size("removed").alias("n_removed"),
        "removed",
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _extract_line_metadata(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Every line that is not blank: its place as ``id``, ``digest``, ``n_chars`` and ``buckets``, but not its text."""
    line, n_chars = col("line"), col("n_chars")
    # As columns the sizes are worked out once, which keeps the generated code small enough to be compiled.
    sizes = {
        f"size_{fewer}": _segment_length(n_chars - fewer, max_edits)
        for fewer in range(max_edits + 1)
    }
    return (
        texts.select("doc_id", posexplode(_split_lines()).alias("line_no", "line"))
        .filter(ltrim(line, lit(WHITESPACE_CHARS)) != "")
        .withColumn("n_chars", length(line))
        .withColumns(sizes)
        .select(
            struct("doc_id", "line_no").alias("id"),
            unhex(left(sha2(line, 256), lit(2 * DIGEST_BYTES))).alias("digest"),
            n_chars,
            when(
                n_chars >= min_chars, _buckets(line, n_chars, list(map(col, sizes)))
            ).alias("buckets"),
        )
    )


def _segment_length(n_chars: Column, max_edits: int) -> Column:
    """The length of a line's segments. It is rounded down, so that lines of nearly equal length share an index."""
    exact = floor(greatest(n_chars, lit(0)) / (max_edits + 1)).cast("int")
    return when(exact < 2 * SEGMENT_LENGTH_STEP, exact).otherwise(
        exact - exact % SEGMENT_LENGTH_STEP
    )


def _buckets(line: Column, n_chars: Column, sizes: list[Column]) -> Column:
    """The buckets of the line's own segments, then those that it probes.

    A line looks for partners that are 0 to ``max_edits`` characters shorter, whose segments have these ``sizes``.
    The last segment stands at the end of a line and the others at its beginning. Some segment ``i`` is intact with
    at most ``i`` edits before it and ``max_edits - i`` after it, which bounds how far it can have moved.
    """
    max_edits = len(sizes) - 1
    in_place = [(segment, 0) for segment in range(max_edits + 1)]
    moved = [
        (segment, shift)
        for segment in range(max_edits)
        for shift in range(-min(segment, max_edits - segment), segment + 1)
        if shift != 0
    ]

    def in_index(size: Column) -> Column:
        def bucket(segment: int, shift: int) -> Column:
            start = n_chars - size if segment == max_edits else size * segment + shift
            return xxhash64(size, lit(segment), substr(line, start + 1, size))

        return array(*(bucket(segment, shift) for segment, shift in in_place + moved))

    of_shorter_lines = [
        when(size < larger, in_index(size)).otherwise(array())
        for larger, size in pairwise(sizes)
    ]
    return concat(in_index(sizes[0]), *of_shorter_lines)


def _find_similarity_edges(
    distinct: DataFrame,
    texts: DataFrame,
    max_edits: int,
    block_rows: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Pairs of ``id`` and ``other`` that connect exactly what all pairs within ``max_edits`` would connect.

    Only lines that share a bucket are fetched, and a tile gives fewer pairs than it has members.
    """
    entries = distinct.select(
        "id", "n_chars", posexplode("buckets").alias("place", "bucket")
    ).select(
        "id",
        "bucket",
        (col("place") <= max_edits).alias("is_stored"),
        least(ceil(col("n_chars") / CHARS_PER_ROW), lit(block_rows)).alias("weight"),
    )
    seat = struct("bucket", "is_stored", "block", "partners")
    wanted = (
        assign_blocks(entries, block_rows, scratch)
        .groupBy("id")
        .agg(collect_list(seat).alias("seats"))
        .groupBy("id.doc_id")
        .agg(collect_list(struct("id", "seats")).alias("wanted"))
    )
    with_lines = transform(
        array(_split_lines()),
        lambda lines: transform(
            "wanted", lambda one: one.withField("line", lines[one["id"]["line_no"]])
        ),
    )
    fetched = texts.join(scratch.table(wanted), "doc_id").select(inline(with_lines[0]))
    described = fetched.withColumns(
        {"n_chars": length("line"), "parities": _char_parity_mask(col("line"))}
    )
    seated = described.select("id", "line", "n_chars", "parities", inline("seats"))
    tiles = group_into_tiles(seated, "id", "is_stored", "n_chars", "parities", "line")
    trees = tiles.select(
        explode(_connected_component_ids(col("members"), max_edits)).alias("ids")
    )
    headed = trees.withColumn("other", array_min("ids"))
    return headed.select(explode("ids").alias("id"), "other").filter("id != other")


def _connected_component_ids(members: Column, max_edits: int) -> Column:
    """The ids of each set of several members that links connect.

    Members join one by one. A newcomer is verified against a set only until one line matches, so a crowd of near
    copies costs about one edit distance for each.
    """

    def join(trees: Column, member: Column) -> Column:
        def merge(reached: Column) -> Column:
            apart = F.filter(
                trees,
                lambda tree: forall(
                    reached, lambda other: other[0]["id"] != tree[0]["id"]
                ),
            )
            grown = concat(flatten(reached), array(member))
            return concat(
                when(F.size(reached) == 0, trees).otherwise(apart), array(grown)
            )

        def is_reached(tree: Column) -> Column:
            return exists(tree, lambda other: _are_similar(member, other, max_edits))

        return let(F.filter(trees, is_reached), merge)

    trees = aggregate(members, array_repeat(members, 0), join)
    return transform(
        F.filter(trees, lambda tree: F.size(tree) > 1), lambda tree: tree["id"]
    )


def _char_parity_mask(line: Column) -> Column:
    """For 64 classes of characters, whether the line has an odd number of them. An edit changes at most two."""

    def flip(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.hash(character))
        )

    return aggregate(characters(line), lit(0).cast("bigint"), flip)


def _are_similar(one: Column, other: Column, max_edits: int) -> Column:
    return (
        (bit_count(one["parities"].bitwiseXOR(other["parities"])) <= 2 * max_edits)
        & (F.abs(one["n_chars"] - other["n_chars"]) <= max_edits)
        & (one["is_stored"] | other["is_stored"])
        & (banded_edit_distance(one["line"], other["line"], max_edits) <= max_edits)
    )
