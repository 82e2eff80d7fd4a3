from collections import defaultdict

import duckdb

from landfall.llm import queries
from landfall.llm.__main__ import main
from landfall.llm.exact_dedup import (
    POLYNOMIALS,
    find_exact_duplicates,
    compute_fingerprints,
)
from landfall.llm.scratch import ScratchTables
from tests.llm.corpora import (
    deduplicate_by_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_fingerprints_match_polynomial_hash_for_any_chunk_size(spark):
    data = generate_text(0, 50).encode()
    texts_df = spark.createDataFrame(
        [(1, data), (2, b"")], "doc_id bigint, bytes binary"
    )
    high, low = (
        sum(byte * base**position for position, byte in enumerate(data)) % prime
        for base, prime in POLYNOMIALS
    )
    for chunk_bytes in (1, 7, 1000):
        with ScratchTables() as scratch:
            actual = sorted(
                compute_fingerprints(texts_df, scratch, chunk_bytes).collect()
            )
        assert actual == [(1, len(data), (high << 31) + low), (2, 0, 0)]


def test_handles_long_texts_and_large_duplicate_groups(spark, without_broadcasts):
    long_text = generate_text("long", 30_000)
    rows = make_edge_case_rows() + [
        (1, long_text),
        (2, long_text[:-1] + "!"),
        (3, "Case"),
        (4, "case"),
        (5, "case "),
        (6, "case\0"),
    ]
    rows += [(100 + i, "a text with very many copies") for i in range(700)]
    assert sorted(
        find_exact_duplicates(make_documents_df(spark, rows)).collect()
    ) == brute_force_dedup(deduplicate_by_id(rows))


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # With a base of 1 the fingerprint is the sum of the bytes, so anagrams collide.
    rows = list(
        enumerate(
            [
                "same: abc",
                "same: acb",
                "same: abc",
                "same: cba",
                "same: acb",
                "same: bac",
                "other",
            ]
        )
    )
    actual_df = find_exact_duplicates(
        make_documents_df(spark, rows), chunk_bytes=4, polynomials=((1, 7), (1, 11))
    )
    assert sorted(actual_df.collect()) == brute_force_dedup(deduplicate_by_id(rows))


def test_query_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.IDENTICAL_TEXTS_SQL).fetchall()
    assert sorted(queries.exact_dedup(spark, medium_dir).collect()) == sorted(expected)


def test_cli_saves_query_result(spark, small_dir, tmp_path):
    main(["exact_dedup", "--input", small_dir, "--save", f"{tmp_path}/groups"])
    saved_df = spark.read.parquet(f"{tmp_path}/groups")
    assert sorted(saved_df.collect()) == sorted(
        queries.exact_dedup(spark, small_dir).collect()
    )
