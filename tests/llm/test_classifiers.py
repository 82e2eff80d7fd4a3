import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.llm import queries
from landfall.llm.ordinal import SparseMatrix, fit_cumulative_link
from landfall.llm.quality import (
    STATISTICS,
    QualityModel,
    fit_quality,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from landfall.llm.toxicity import fit_severity, score_severity, term_features
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def compute_recall_per_label(predictions, labels):
    """Return the recall for labels 0 and 1 on the held-out documents."""
    hits_by_label = [
        [
            predictions[doc_id] == target
            for doc_id, label in labels
            if label == target and is_held_out(doc_id)
        ]
        for target in (0, 1)
    ]
    return [np.mean(hits) for hits in hits_by_label]


def make_labels_df(spark, rows, label_col):
    return spark.createDataFrame(rows, f"doc_id bigint, {label_col} int")


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics(pa.array(["", "Go go go GO\nnée, 42 $$", "go go"]))
    ratios = np.array([3 / 16, 2 / 16, 1 / 16, 2 / 16, 6 / 7, 3 / 7, 3 / 7, 1 / 7])
    assert actual[1] == pytest.approx(
        [*np.log1p([7, 16 / 7, 3.5]), *np.arcsin(np.sqrt(ratios))]
    )
    assert actual[0].tolist() == [0] * len(STATISTICS)


def test_quality_model_matches_gaussian_posterior():
    rng = np.random.default_rng(0)
    is_good = np.arange(600) < 400
    features = (
        rng.standard_normal((600, 3))
        @ rng.standard_normal((3, 3))
        * np.where(is_good, 1, 4)[:, None]
    )

    def compute_weighted_density(samples):
        covariance = np.cov(samples.T, bias=True)
        centred = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    good_density = compute_weighted_density(features[is_good])
    poor_density = compute_weighted_density(features[~is_good])
    assert QualityModel.of(features, is_good, 0, 0).probabilities(
        features
    ) == pytest.approx(good_density / (good_density + poor_density))


def test_quality_scores_edge_cases_with_few_single_class_or_no_labels(spark):
    rows = make_edge_case_rows() + [
        (1, generate_text(1, 80)),
        (2, generate_text(2, 20)),
        (3, "BUY!! " * 50),
    ]
    documents_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(
        spark,
        [(1, 1), (2, 1), (3, 0), (3, 0), (9001, None), (None, 0), (77, 0)],
        "quality",
    )
    model = fit_quality(documents_df, labels_df)
    scored = score_quality(documents_df, model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert sorted(
        (row.doc_id, row.predicted) for row in scored if row.doc_id in (1, 2, 3)
    ) == [(1, 1), (2, 1), (3, 0)]
    filtered_df = filter_by_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored
    )
    for condition, prior in (("quality = 1", 0.75), ("false", 0.5)):
        scores = score_quality(
            documents_df, fit_quality(documents_df, labels_df.where(condition))
        ).collect()
        assert all(
            row.score == pytest.approx(prior) and row.predicted == 1 for row in scores
        )


def test_quality_recall_on_held_out_documents(spark, large_dir):
    scored = queries.quality_scores(spark, large_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    labels = read_stored_rows(large_dir, "labels", "doc_id", "quality")
    assert (
        min(
            compute_recall_per_label(
                {row.doc_id: row.predicted for row in scored}, labels
            )
        )
        > 0.98
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_grades])
def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path, query):
    labels_pdf = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    labels_pdf.loc[labels_pdf.doc_id.map(is_held_out), ["quality", "toxic"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == collect_sorted_tuples(
        query(spark, small_dir)
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 3.0, 0.5])
    thresholds = np.array([0.5, 1.5, 4.0])
    matrix = rng.random((40_000, 5)) < [0.3, 0.5, 0.9, 0.1, 0.4]
    ranks = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    actual = fit_cumulative_link(
        SparseMatrix(*np.nonzero(matrix), np.ones(matrix.sum()), matrix.shape),
        ranks,
        1.0,
    )
    assert np.concatenate(actual) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.12
    )


def test_term_features_count_words_and_stems_ignoring_case_and_punctuation():
    features = term_features(
        pa.array(["", "“Blörp”, BLÖRPING blörps—blo"]),
        ["blörp", "blör-", "blörpin-", "blo-"],
    )
    entries = zip(features.rows, features.columns, features.values, strict=True)
    counts = {
        (row, column // 2): np.expm1(value)
        for row, column, value in entries
        if column % 2 == 0
    }
    assert counts == pytest.approx({(1, 0): 1, (1, 1): 3, (1, 2): 1})


def test_predicts_four_severity_grades_for_unseen_documents(spark):
    # Synthetic insults in order of increasing severity.
    insults = {0: "", 1: "Blorp,", 2: "“snarg”", 5: "ZÖRGLE!"}
    rng = random.Random(0)
    grades = dict(enumerate(rng.choices(list(insults), [6, 2, 1, 1], k=900)))
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {insults[grade]} {generate_text(-doc_id, 9)}",
        )
        for doc_id, grade in grades.items()
    ]
    documents_df = make_documents_df(spark, rows + make_edge_case_rows())
    model = fit_severity(
        documents_df, make_labels_df(spark, list(grades.items())[:600], "toxic")
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    scored = score_severity(documents_df, model).collect()
    assert len(scored) == len(rows + make_edge_case_rows())
    unseen = [row for row in scored if row.doc_id in range(600, 900)]
    assert all(
        row.grade == grades[row.doc_id] and row.toxic == (row.grade > 0)
        for row in unseen
    )
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in unseen])
        < 0.1
    )
    assert not any(row.toxic for row in scored if row.doc_id not in grades)


def test_binary_labels_yield_grades_increasing_with_insult_count(spark):
    # "blorp" is a synthetic insult.
    insult_counts = [(0, 0, 0, 2, 8, 30)[doc_id % 6] for doc_id in range(600)]
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + " blorp" * count)
            for doc_id, count in enumerate(insult_counts)
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(count > 0)) for doc_id, count in enumerate(insult_counts[:420])],
        "toxic",
    )
    scored = (
        score_severity(documents_df, fit_severity(documents_df, labels_df, levels=3))
        .where("doc_id >= 420")
        .collect()
    )
    assert {(insult_counts[row.doc_id], row.grade) for row in scored} == {
        (0, 0),
        (2, 1),
        (8, 2),
        (30, 3),
    }


@pytest.mark.parametrize(
    ("labels", "grade"), [([], 0), ([(9001, 2), (9005, 2), (9006, None)], 2)]
)
def test_severity_is_constant_with_no_labels_or_single_grade(spark, labels, grade):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    scored_df = score_severity(
        documents_df, fit_severity(documents_df, make_labels_df(spark, labels, "toxic"))
    )
    assert collect_sorted_tuples(scored_df, "expected_severity", "grade") == [
        (grade, grade)
    ] * len(make_edge_case_rows())


def test_toxicity_recall_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_grades(spark, large_dir).collect()
    assert {row.grade for row in scored} == {0, 1, 2, 3}
    predictions = {row.doc_id: row.toxic for row in scored}
    labels = read_stored_rows(large_dir, "labels", "doc_id", "toxic", "quality")
    assert (
        min(
            compute_recall_per_label(
                predictions,
                [(doc_id, toxic) for doc_id, toxic, quality in labels if quality],
            )
        )
        > 0.98
    )
    # Allow for label noise: 5% of toxic labels are on corrupted texts that no longer contain an insult.
    assert (
        min(compute_recall_per_label(predictions, [label[:2] for label in labels]))
        > 0.9
    )
