"""Toxicity severity grading using ordinal regression on term features.

Terms include words and their stems, so the model generalizes to word forms absent from the labelled data. Each term
produces two features: count and density.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    desc,
    make_valid_utf8,
    min_by,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from landfall.llm.arrays import (
    flatten_bytes,
    from_flat_bytes,
    split_batches,
    run_starts,
    batch_slices,
    split_words,
)
from landfall.llm.corpus import sample_training_texts, text_or_empty
from landfall.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid
from landfall.llm.scratch import ScratchTables
from landfall.runtime import send_package

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 500
MIN_DOCUMENT_FREQUENCY = 2
MIN_EFFECT_SIZE = 0.1
STEM_LENGTHS = (4, 5, 6, 7)
DENSITY_WORDS = 100
SHINGLE_WORDS = 5

ASCII_SYMBOLS_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with two weights per term, ascending grades and a threshold between adjacent grades."""

    terms: list[str]
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text's grade exceeds each threshold."""
        scores = np.zeros(len(texts))
        for row_slice in batch_slices(texts):
            scores[row_slice] = term_features(texts[row_slice], self.terms).times(
                self.weights.ravel()
            )
        return sigmoid(scores[:, None] - self.thresholds)


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    levels: int = 1,
    l1_penalty: float = 0.3,
    max_terms: int = MAX_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SeverityModel:
    """Fit a model on up to ``max_rows`` labelled documents. Labels are integers: 0 is harmless, higher is more severe.

    Feature selection runs in Spark, and only the features of the top ``max_terms`` terms are collected to the driver.
    The lasso ``l1_penalty`` zeroes the weights of uninformative terms. The model predicts only grades seen in
    training: a single grade gives a constant prediction, and an empty training set always gives 0.

    With binary labels and ``levels`` > 1, toxic documents are ranked by their score from an initial fit and binned
    into that many quantiles. The model is then refitted with those bins as grades.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            coo = term_features(batch["text"], terms)
            yield pa.record_batch(
                [batch["doc_id"].take(coo.rows), coo.columns, coo.values],
                ["id", "at", "value"],
            )

    send_package(documents.sparkSession)
    with ScratchTables() as scratch:
        train_df = scratch.table(
            _drop_near_duplicates(
                sample_training_texts(documents, labels, label_col, max_rows)
            )
        )
        doc_ids, targets = map(
            np.asarray,
            train_df.select("doc_id", "label").toArrow().sort_by("doc_id").columns,
        )
        if len(doc_ids) == 0:
            return SeverityModel([], np.zeros((0, 2)), np.zeros(1), np.zeros(0))
        terms = _select_terms_by_chi_square(
            train_df, Counter(targets.tolist()), max_terms
        )
        entries = (
            train_df.mapInArrow(extract_features, "id bigint, at bigint, value double")
            .toArrow()
            .sort_by("id")
        )
    entry_doc_ids, columns, values = map(np.asarray, entries.columns)
    features = SparseMatrix(
        np.searchsorted(doc_ids, entry_doc_ids),
        columns,
        values,
        (len(doc_ids), 2 * len(terms)),
    )
    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, ranks, l1_penalty)
    if levels > 1 and len(grades) == 2:
        grades, ranks = np.unique(
            _assign_grades(features.times(weights), ranks > 0, levels),
            return_inverse=True,
        )
        weights, thresholds = fit_cumulative_link(features, ranks, l1_penalty)
    weights = weights.reshape(-1, 2)
    active_indices = np.flatnonzero(weights.any(axis=1))
    return SeverityModel(
        [terms[i] for i in active_indices], weights[active_indices], grades, thresholds
    )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade`` and a ``toxic`` flag, without a shuffle.

    Every row is scored on its full text, including duplicates and rows with a null id. Null or empty text has no
    terms. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("expected_severity double, grade int")
    def predict_severity(texts: pa.Array) -> pa.Array:
        exceedance_probs = model.exceedance(texts)
        expected = model.grades[0] + exceedance_probs @ np.diff(model.grades)
        median = model.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32)
        return pa.StructArray.from_arrays(
            [expected, median], ["expected_severity", "grade"]
        )

    send_package(documents.sparkSession)
    scored = documents.select(
        "doc_id", predict_severity(make_valid_utf8(text_or_empty())).alias("severity")
    )
    return scored.select("doc_id", "severity.*").withColumn("toxic", col("grade") > 0)


def term_features(texts: pa.Array, terms: list[str]) -> SparseMatrix:
    """Build two ``ln(1 + x)`` features per term: its count in each text and its count per 100 words."""
    rows, word_ids, forms = _extract_words_and_stems(texts)
    vocabulary = pa.array(terms, pa.string())
    doc_indices, term_ids, counts = _count_terms(
        rows, word_ids, [pc.index_in(form, vocabulary) for form in forms]
    )
    # Smooth the denominator by 100 words so a single match does not inflate the density of a short text.
    densities = (
        DENSITY_WORDS * counts / (np.bincount(rows)[doc_indices] + DENSITY_WORDS)
    )
    columns = np.concatenate([2 * term_ids, 2 * term_ids + 1])
    values = np.log1p(np.concatenate([counts, densities]))
    return SparseMatrix(
        np.tile(doc_indices, 2), columns, values, (len(texts), 2 * len(terms))
    )


def _assign_grades(scores: np.ndarray, is_toxic: np.ndarray, levels: int) -> np.ndarray:
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, levels) / levels)
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)


def _drop_near_duplicates(train_df: DataFrame) -> DataFrame:
    """Deduplicate by label and shingle MinHash, so words in frequently copied texts do not appear predictive."""
    words = col("words")
    shingles = arrays_zip(
        *(F.slice(words, offset + 1, F.size(words)) for offset in range(SHINGLE_WORDS))
    )
    return (
        train_df.withColumn("words", split("text", " "))
        .groupBy(
            "label", array_min(transform(shingles, lambda shingle: xxhash64(shingle)))
        )
        .agg(
            F.min("doc_id").alias("doc_id"),
            make_valid_utf8(min_by("text", "doc_id")).alias("text"),
        )
        .select("doc_id", "text", "label")
    )


def _select_terms_by_chi_square(
    train_df: DataFrame, grade_counts: Counter, max_terms: int
) -> list[str]:
    """Select the top terms by chi-square between presence and grade. Correlation would miss intermediate grades.

    In a large sample, even a weak association is significant for a common word. Such words are uninformative and make
    the features dense, so a term's chi-square must also reach ``MIN_EFFECT_SIZE`` times its document frequency.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, word_ids, forms = _extract_words_and_stems(batch["text"])
            terms = pc.unique(pa.concat_arrays(forms)).drop_null()
            doc_indices, term_ids, _ = _count_terms(
                rows, word_ids, [pc.index_in(form, terms) for form in forms]
            )
            grades = batch["label"].to_numpy()[doc_indices]
            doc_freqs = [
                np.bincount(term_ids[grades == grade], minlength=len(terms))
                for grade in grade_counts
            ]
            yield pa.record_batch([terms, *doc_freqs], ["term", *class_sizes])

    class_sizes = {f"grade_{i}": size for i, size in enumerate(grade_counts.values())}
    doc_freq = sum(map(F.sum, class_sizes))
    doc_fraction = doc_freq / grade_counts.total()
    squared_deviations = sum(
        (F.sum(name) - doc_fraction * size) ** 2 / size
        for name, size in class_sizes.items()
    )
    chi_square = try_divide(squared_deviations, doc_fraction * (1 - doc_fraction))
    is_informative = (doc_freq >= MIN_DOCUMENT_FREQUENCY) & (
        chi_square >= MIN_EFFECT_SIZE * doc_freq
    )
    term_scores = (
        train_df.mapInArrow(
            count_doc_freqs,
            ", ".join(["term string", *(f"{name} bigint" for name in class_sizes)]),
        )
        .groupBy("term")
        .agg(when(is_informative, chi_square).alias("chi_square"))
        .filter("chi_square > 0")
    )
    return [
        row.term
        for row in term_scores.orderBy(desc("chi_square"), "term")
        .limit(max_terms)
        .collect()
    ]


def _extract_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each alphanumeric token's row index and vocabulary index, plus the vocabulary and its stems."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SYMBOL_PATTERN, " ")
    )
    words, rows = split_words(
        from_flat_bytes(ASCII_SYMBOLS_TO_SPACES[data], offsets, pa.string())
    )
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(vocabulary, length, len(data), "-")
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return rows, encoded.indices.to_numpy(), forms


def _count_terms(
    rows: np.ndarray, word_ids: np.ndarray, term_ids_by_form: list[pa.Array]
) -> tuple[np.ndarray, ...]:
    """Return sparse term frequencies as arrays of row indices, term indices and counts."""
    term_ids = [
        form_ids.fill_null(-1).to_numpy()[word_ids] for form_ids in term_ids_by_form
    ]
    keys = np.sort(
        np.concatenate([rows[ids >= 0] << 32 | ids[ids >= 0] for ids in term_ids])
    )
    run_offsets = run_starts(keys)
    return *np.divmod(keys[run_offsets], 1 << 32), np.diff(
        run_offsets, append=len(keys)
    )
