import random

import pytest

from landfall.llm import queries
from landfall.llm.scratch import ScratchTables
from landfall.llm.simhash import simhash_groups, find_spanning_edges
from tests.llm.brute_force import (
    group_by_hamming_distance,
    simhash,
    find_connected_components,
)
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
)


@pytest.mark.parametrize(
    ("max_distance", "shard_rows"), [(4, 4096), (4, 8), (3, 64), (1, 64)]
)
def test_index_connects_all_pairs_within_hamming_distance(
    spark, max_distance, shard_rows
):
    rng = random.Random(max_distance)
    values = {0, 2**64 - 1}
    for _ in range(400):
        value = rng.getrandbits(64)
        values |= {
            value,
            value
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), max_distance + rng.randint(0, 1))
            ),
        }
    values |= {rng.getrandbits(22) for _ in range(200)}
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    with ScratchTables() as scratch:
        fingerprints_df = spark.createDataFrame(
            signed_rows, "id bigint, fingerprint bigint"
        )
        edges = find_spanning_edges(
            fingerprints_df, max_distance, scratch, shard_rows
        ).collect()
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_distance
    )


def test_handles_short_empty_and_edge_case_texts(spark):
    rows = make_edge_case_rows() + [
        (1, "One"),
        (2, " oNE\n"),
        (3, "a b c"),
        (4, "A\tB\vC"),
        (5, "a b c d"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, "a b c d e"), (9, "again " * 70_000)]
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    actual = simhash_groups(make_documents_df(spark, rows)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert sorted((row.doc_id, row.component_id) for row in actual) == list(
        group_by_hamming_distance(fingerprints).items()
    )


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: simhash(text)
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    roots = group_by_hamming_distance(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert sorted(queries.simhash_dedup(spark, medium_dir).collect()) == sorted(
        expected
    )
