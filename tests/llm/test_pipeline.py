from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.llm import queries
from landfall.llm.corpus import read_table
from landfall.llm.quality import score_quality
from tests.llm.brute_force import group_by_hamming_distance, simhash
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    collect_sorted_tuples,
    split_words,
)

QUERIES = [
    queries.quality_scores,
    queries.toxicity_grades,
    queries.suffix_array_dedup,
    queries.best_fit_packing,
    queries.line_dedup,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.source_mix,
    queries.token_counts,
    queries.embedding_dedup,
    corpus_pipeline.run,
]


def run_stages(spark, documents_df, data_dir, output_dir):
    """Run the pipeline stages in order and return the output rows of each."""
    columns, stage_outputs = documents_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        stage(spark, documents_df, data_dir).write.parquet(str(output_dir / name))
        documents_df = spark.read.parquet(str(output_dir / name))
        stage_outputs.append(documents_df.collect())
    return stage_outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_consumes_previous_stage_output(
    spark, medium_dir, tmp_path, request
):
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(
        spark, read_table(spark, medium_dir, "documents"), medium_dir, tmp_path
    )
    assert ids(filtered) == ids(
        queries.quality_scores(spark, medium_dir).filter("predicted = 1").collect()
    )
    assert ids(exact_deduped) == ids(
        {row.text: row for row in sorted(filtered)}.values()
    )
    assert ids(near_deduped) == Counter(
        set(
            group_by_hamming_distance(
                {row.doc_id: simhash(row.text) for row in exact_deduped}
            ).values()
        )
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) <= set(near_deduped) and set(ids(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)
    request.getfixturevalue("without_broadcasts")
    assert collect_sorted_tuples(corpus_pipeline.run(spark, medium_dir)) == sorted(
        map(tuple, packed), key=repr
    )


def test_each_stage_handles_edge_case_rows(spark, small_dir):
    documents_df = make_documents_df(spark, make_edge_case_rows())

    def count_output_ids(stage):
        output_df = stage(spark, documents_df, small_dir)
        assert output_df.columns == documents_df.columns and set(
            rows := output_df.collect()
        ) <= set(documents_df.collect())
        return ids(rows)

    accepted_df = score_quality(
        documents_df, queries.quality_model(spark, small_dir)
    ).filter("predicted = 1")
    assert count_output_ids(corpus_pipeline.drop_poor_documents) == ids(
        accepted_df.collect()
    )
    assert count_output_ids(corpus_pipeline.drop_exact_copies) == Counter(
        [-5, 9002, 9003, 9004, 9006, 9007, 9008]
    )
    assert count_output_ids(corpus_pipeline.drop_near_copies) == Counter(
        [-5, 9001, 9004, 9005, 9007, 9008]
    )
    mixed_counts = count_output_ids(corpus_pipeline.mix_sources)
    assert [mixed_counts[doc_id] for doc_id in (9005, 9006, 9007, 9008, None)] == [
        2,
        2,
        2,
        2,
        0,
    ]
    packed_df = corpus_pipeline.pack_sequences(spark, documents_df, small_dir)
    assert ids(packed_df.filter("piece = 0").collect()) == ids(documents_df.collect())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, query):
    for table in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
