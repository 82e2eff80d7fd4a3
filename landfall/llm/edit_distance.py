"""Banded bit-parallel edit distance, implemented with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

MAX_DISTANCE_LIMIT = 30


def banded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two strings, or ``limit + 1`` if it exceeds ``limit``.

    The common prefix and suffix are stripped first. Only the ``2 * limit + 1`` central diagonals of the dynamic
    programming matrix are needed. Each column of that band is encoded as two bit vectors and updated in one step
    (Myers 1999, in the diagonal form of Hyyrö 2003).
    """
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"the limit must be from 0 to {MAX_DISTANCE_LIMIT}")
    ordered = when(length(left) >= length(right), _pair(left, right)).otherwise(
        _pair(right, left)
    )
    stripped = let(let(ordered, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    char_arrays = let(
        stripped,
        lambda pair: _pair(characters(pair["longer"]), characters(pair["shorter"])),
    )
    return let(
        char_arrays,
        lambda pair: _compute_band_distance(pair["longer"], pair["shorter"], limit),
    )


def characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return when(text == "", array().cast("array<string>")).otherwise(split(text, ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), body)[0]


def _pair(longer: Column, shorter: Column) -> Column:
    return struct(longer.alias("longer"), shorter.alias("shorter"))


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings."""
    longer, shorter = pair["longer"], pair["shorter"]

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        step = call_function("shiftleft", lit(1), bit)
        is_match = substr(longer, prefix_len + 1, step) == substr(
            shorter, prefix_len + 1, step
        )
        return when(is_match, prefix_len + step).otherwise(prefix_len)

    def reverse_suffixes(prefix_len: Column) -> Column:
        return _pair(
            reverse(substr(longer, prefix_len + 1)),
            reverse(substr(shorter, prefix_len + 1)),
        )

    bits = sequence(log2(length(shorter) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), extend_prefix, reverse_suffixes)


def _compute_band_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Compute the distance along the diagonal ending in the last cell. It never decreases, so work stops past ``limit``.

    The ``rises`` and ``falls`` state fields are bit vectors marking vertical deltas of +1 and -1 in the current column.
    """
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    above_matrix_mask = (1 << limit) - 1
    length_diff = size(longer) - size(shorter)

    def make_state(
        column: Column, vert_pos: Column, vert_neg: Column, distance: Column
    ) -> Column:
        return struct(
            column.alias("column"),
            vert_pos.alias("rises"),
            vert_neg.alias("falls"),
            distance.alias("distance"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def advance_column(state: Column, char: Column) -> Column:
        column = state["column"]
        vert_pos = state["rises"]
        vert_neg = state["falls"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_mask = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(
                vert_pos
            )
            return (
                carry_mask.bitwiseOR(match_mask)
                .bitwiseOR(vert_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = vert_neg.bitwiseOR(bitwise_nor(diag_zero, vert_pos))
            shifted = shiftright(diag_zero, 1)
            next_vert_pos = diag_zero.bitwiseAND(vert_pos).bitwiseOR(
                bitwise_nor(shifted, horiz_pos)
            )
            distance = state["distance"] + 1 - getbit(diag_zero, limit + length_diff)
            return make_state(
                column + 1, next_vert_pos, shifted.bitwiseAND(horiz_pos), distance
            )

        band_chars = [get(longer, column + (bit - limit)) for bit in range(width)]
        match_mask = sum(
            when(band_char == char, 1 << bit).otherwise(0)
            for bit, band_char in enumerate(band_chars)
        )
        diag_zero = let(match_mask.cast("bigint"), compute_diag_zero)
        return when(state["distance"] > limit, state).otherwise(
            let(diag_zero, compute_next_state)
        )

    initial = make_state(
        lit(0),
        lit(band_mask - above_matrix_mask).cast("bigint"),
        lit(above_matrix_mask).cast("bigint"),
        length_diff,
    )
    return aggregate(
        shorter,
        initial,
        advance_column,
        lambda final: least(final["distance"], lit(limit + 1)),
    )
