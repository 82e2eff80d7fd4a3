import random
from collections import Counter
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql.functions import col, desc, lit

from landfall.llm.components import UnionFind, connected_components
from landfall.llm.corpus import get_texts_by_id, sample_training_texts
from landfall.llm.ranking import with_exclusive_prefix_sums
from landfall.llm.scratch import STEP_SETTINGS, ScratchTables
from landfall.llm.tiles import assign_blocks, group_into_tiles
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import deduplicate_by_id, make_documents_df, make_edge_case_rows


def test_deduplicates_rows_by_id(spark):
    assert sorted(
        get_texts_by_id(make_documents_df(spark, make_edge_case_rows())).collect()
    ) == list(deduplicate_by_id(make_edge_case_rows()).items())


def test_training_sample_is_bounded_and_labelled(spark):
    documents_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(300)])
    labels_df = spark.range(100, 5000).selectExpr(
        "id AS doc_id", "IF(id % 10 = 0, NULL, id % 2) AS mark"
    )
    sample = sample_training_texts(
        documents_df, labels_df.union(labels_df), "mark", 50
    ).collect()
    assert 30 <= len({row.doc_id for row in sample}) == len(sample) <= 50
    assert all(row.label == row.doc_id % 2 and row.doc_id % 10 for row in sample)
    assert sample_training_texts(documents_df, labels_df, "mark", 180).count() == 180


def test_connected_components_on_chain_star_and_random_graphs(
    spark, without_broadcasts
):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(999, leaf) for leaf in range(300, 400)]
        + [(7, 7), (998, 998)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(260)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchTables() as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "id bigint, other bigint"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_union_find_matches_brute_force():
    edge_batches = np.random.default_rng(0).integers(0, 500, (3, 2, 130))
    union_find = UnionFind(500)
    for src, dst in edge_batches:
        union_find.link(src, dst)
    assert dict(enumerate(union_find.roots())) == find_connected_components(
        range(500), np.hstack(edge_batches).T.tolist()
    )


def test_prefix_sums_span_partitions_within_skewed_group(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(600).selectExpr(
        "id", "IF(id % 5 = 0, string(id % 3), NULL) AS kind"
    )
    with ScratchTables() as scratch:
        actual = with_exclusive_prefix_sums(
            df, ["kind"], [desc("id")], scratch, rank=lit(1), total=col("id")
        ).collect()
    assert len(actual) == 600
    for row in actual:
        preceding_ids = [
            other.id for other in actual if other.kind == row.kind and other.id > row.id
        ]
        assert (row.rank, row.total) == (len(preceding_ids), sum(preceding_ids))


def test_tiling_oversized_bucket_preserves_candidate_pairs(spark):
    entries_df = spark.range(200).selectExpr(
        "id", "IF(id < 190, 0, id) AS bucket", "id % 4 = 0 AS is_stored"
    )
    with ScratchTables() as scratch:
        tiles = group_into_tiles(assign_blocks(entries_df, 10, scratch), "id").collect()
    pair_counts = Counter(
        pair
        for tile in tiles
        for pair in combinations(sorted(member.id for member in tile.members), 2)
    )
    assert all(
        pair_counts[left, right]
        for left, right in combinations(range(190), 2)
        if left % 4 == 0 or right % 4 == 0
    )
    assert max(len(tile.members) for tile in tiles) < 60
    assert {tile.bucket for tile in tiles} == {0}


def test_scratch_tables_are_deleted_and_config_restored_on_exit(spark):
    original_conf = {key: spark.conf.get(key) for key in STEP_SETTINGS}
    with ScratchTables() as scratch:
        table_dir = Path(
            urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path
        ).parent
        assert table_dir.exists()
    assert not table_dir.exists()
    assert {key: spark.conf.get(key) for key in STEP_SETTINGS} == original_conf
