import numpy as np
import pyarrow as pa

from landfall.llm import embedding_dedup, queries
from landfall.llm.embedding_dedup import (
    SKETCH_BITS,
    max_hamming_distance,
    embedding_groups,
    find_candidate_ids,
)
from landfall.llm.scratch import ScratchTables
from landfall.llm.sign_tables import Hyperplanes
from landfall.runtime import send_package
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import read_stored_rows, make_df_with_conflicting_columns


def make_embeddings_df(spark, rows):
    ids, vectors = zip(*rows, strict=True)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return make_df_with_conflicting_columns(spark, table)


def brute_force_dedup(rows, planes=None):
    """Group by all-pairs cosine similarity. With ``planes``, drop pairs that share no LSH bucket (at most 1 in 10,000)."""
    ids, vectors = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    if planes:
        signatures, (src, dst) = planes.sign(pa.array(vectors.tolist())), np.nonzero(
            adjacency
        )
        adjacency[src, dst] = (signatures[src] == signatures[dst]).any(axis=1)
        assert adjacency.sum() >= 0.9999 * len(src)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(1), strict=True)
    )


def rotate_vectors(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_near_threshold_pairs_dense_cluster_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((150, 32))
    cluster = base_vectors[0] + 0.22 * rng.standard_normal((150, 32))
    vector_sets = [
        base_vectors,
        7 * rotate_vectors(base_vectors[:100], 0.9501, rng),
        rotate_vectors(base_vectors[50:], 0.9499, rng),
        cluster,
        cluster[[3] * 40],
    ]
    rows = list(enumerate(rng.permutation(np.vstack(vector_sets)).tolist()))
    assert sorted(
        embedding_groups(make_embeddings_df(spark, rows), block_rows=16).collect()
    ) == brute_force_dedup(rows)


def test_lsh_tables_meet_target_recall_across_corpus_sizes():
    rng = np.random.default_rng(1)
    base_vectors = rng.uniform(-1, 1, (2000, 64))
    for corpus_size in (100, 10**6, 10**10):
        planes = Hyperplanes.sized_for(corpus_size, 0.95, 0.01, seed=0)
        assert (
            planes.signatures(base_vectors)
            == planes.signatures(rotate_vectors(base_vectors, 0.95, rng))
        ).any(axis=1).mean() > 0.975


def test_sketch_false_negative_rate_at_threshold_matches_target():
    rng = np.random.default_rng(2)
    base_vectors = rng.uniform(-1, 1, (5000, 64))
    planes = Hyperplanes(1, SKETCH_BITS, seed=0)
    hamming_distances = (
        planes.signatures(base_vectors)
        != planes.signatures(rotate_vectors(base_vectors, 0.95, rng))
    ).sum(axis=1)
    assert 0.02 < (hamming_distances > max_hamming_distance(0.95, 0.05)).mean() < 0.06
    assert max_hamming_distance(1.0, 0.05) == 0


def test_only_near_duplicates_are_candidates_when_shards_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "SKETCH_BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((1000, 64))
    cluster = base_vectors[0] + 0.01 * rng.standard_normal((200, 64))
    rows = list(
        enumerate(
            np.vstack(
                [base_vectors, rotate_vectors(base_vectors[:100], 0.9501, rng), cluster]
            ).tolist()
        )
    )
    vectors_df = make_embeddings_df(spark, rows).selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    send_package(spark)
    with ScratchTables() as scratch:
        candidate_ids = sorted(
            row.id
            for row in find_candidate_ids(vectors_df, 0.95, 1e-4, 0, scratch).collect()
        )
    assert candidate_ids == [*range(100), *range(1000, 1300)]


def test_cluster_too_large_to_prefilter_keeps_all_same_bucket_edges(spark):
    rng = np.random.default_rng(4)
    noise = rng.choice([0.001, 0.25], (900, 1), p=[0.7, 0.3]) * rng.standard_normal(
        (900, 16)
    )
    rows = list(
        enumerate(
            (rng.standard_normal(16) + noise).tolist()
            + rng.standard_normal((3000, 16)).tolist()
        )
    )
    expected = brute_force_dedup(
        rows, Hyperplanes.sized_for(len(rows), 0.95, 1e-4 / 2, seed=0)
    )
    assert (
        sorted(embedding_groups(make_embeddings_df(spark, rows)).collect()) == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
        (22, [1.0, 1.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(12)]
    expected += [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert (
        sorted(embedding_groups(make_embeddings_df(spark, rows)).collect()) == expected
    )


def test_query_matches_brute_force(spark, large_dir):
    expected = brute_force_dedup(
        read_stored_rows(large_dir, "embeddings", "vec_id", "embedding")
    )
    assert sorted(queries.embedding_dedup(spark, large_dir).collect()) == expected
