import random
import re

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from landfall.llm import line_dedup, queries
from landfall.llm.components import connected_components
from landfall.llm.edit_distance import banded_edit_distance
from landfall.llm.line_dedup import remove_repeated_lines
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
)

LETTERS = "abé😀 "


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *LETTERS])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def brute_force_dedup(spark, texts, max_edits, min_chars):
    """Deduplicate lines by comparing all pairs of similar length with Spark's built-in Levenshtein function."""
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    first_positions = {
        line: position
        for position, line in reversed(lines.items())
        if line.encode().strip()
    }
    long_lines = [line for line in first_positions if len(line) >= min_chars]
    pairs = [
        (left, right)
        for left in long_lines
        for right in long_lines
        if abs(len(left) - len(right)) <= max_edits and left < right
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similar_pairs = pairs_df.where(
        levenshtein("one", "other", max_edits) >= 0
    ).collect()
    roots = find_connected_components(
        first_positions.values(),
        [
            (first_positions[left], first_positions[right])
            for left, right in similar_pairs
        ],
    )
    results = {doc_id: ([], []) for doc_id in texts}
    for position, line in lines.items():
        retained, removed = results[position[0]]
        root = roots[first_positions[line]] if line in first_positions else position
        (
            retained.append(line)
            if root == position
            else removed.append((position[1], *root))
        )
    return [
        (
            doc_id,
            "\n".join(retained),
            len(retained) + len(removed),
            len(removed),
            removed,
        )
        for doc_id, (retained, removed) in results.items()
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 2, 3, 8, 16, 90])))
        for _ in range(2000)
    ]
    pairs = [
        (line, apply_random_edits(line, rng.randint(0, limit + 3), rng))
        for line in lines
    ]
    distance = banded_edit_distance(col("one"), col("other"), limit)
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    assert (
        pairs_df.where(
            ~distance.eqNullSafe(least(levenshtein("one", "other"), lit(limit + 1)))
        ).take(3)
        == []
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(2, 20), (3, 1), (1, 5)])
def test_finds_similar_lines_across_lengths_and_in_skewed_buckets(
    spark, max_edits, min_chars
):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices(LETTERS, k=rng.randint(1, 75))) for _ in range(300)]
    lines += [
        apply_random_edits(line, rng.randint(0, max_edits + 1), rng) for line in lines
    ]
    lines += [
        f"A made-up footer that differs only in its number {rng.getrandbits(24):x}"
        for _ in range(100)
    ]
    rng.shuffle(lines)
    rows = make_edge_case_rows() + [
        (doc_id, "\n".join(lines[doc_id::70]) + "\n\n") for doc_id in range(70)
    ]
    actual_df = remove_repeated_lines(
        make_documents_df(spark, rows), max_edits, min_chars, block_rows=16
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(
        spark, deduplicate_by_id(rows), max_edits, min_chars
    )


def test_near_duplicate_cluster_produces_linear_edge_count(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges_df, scratch):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, scratch)

    monkeypatch.setattr(line_dedup, "connected_components", connected_components_spy)
    rows = [
        (doc_id, f"A made-up footer that differs in one sign: {chr(0x4E00 + doc_id)}")
        for doc_id in range(200)
    ]
    actual_df = remove_repeated_lines(make_documents_df(spark, rows)).select(
        "doc_id", "removed"
    )
    assert sorted(actual_df.collect()) == [
        (0, []),
        *((doc_id, [(0, 0, 0)]) for doc_id in range(1, 200)),
    ]
    assert edge_counts[0] < 3 * len(rows)


def test_query_matches_brute_force_without_python_udfs(
    spark, small_dir, written_plans, tmp_path
):
    actual_df = queries.line_dedup(spark, small_dir)
    actual_df.write.parquet(str(tmp_path / "lines"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )
    texts = deduplicate_by_id(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(spark, texts, 2, 20)
