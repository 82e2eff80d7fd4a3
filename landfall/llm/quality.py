"""Classify document quality with regularised quadratic discriminant analysis (Friedman 1989) on text statistics."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from landfall.llm.arrays import flatten_bytes, run_starts, batch_slices, split_words
from landfall.llm.corpus import sample_training_texts, text_or_empty
from landfall.runtime import send_package

MAX_TRAINING_ROWS = 100_000
SHORT_WORD_BYTES = 3
MIN_VARIANCE = 1e-4
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "repeated_words",
    "doubled_words",
    "repeated_trigrams",
)

# Byte classes to count. A non-ASCII character counts as one letter, identified by its UTF-8 leading byte.
BYTE_CLASSES = {
    "letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_feeds": b"\n",
}


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian weighted by its class prior. The covariance is factored once, at fit time."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build a class density from its mean, covariance and prior."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the joint log density of each sample and this class, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier defined by the class densities of low-quality and high-quality documents."""

    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def of(
        cls, features: np.ndarray, is_good: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit both class densities.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk by ``shrinkage`` towards
        the overall feature variances to keep it invertible. If either class is empty, only the priors differ.
        """
        class_samples = [features[~is_good], features[is_good]]
        priors = [(len(samples) + 1) / (len(features) + 2) for samples in class_samples]
        if min(map(len, class_samples)) == 0:
            mean = np.zeros(features.shape[1])
            covariance = np.eye(features.shape[1])
            return cls(*(ClassDensity.of(mean, covariance, prior) for prior in priors))
        class_covs = [
            np.cov(samples, rowvar=False, bias=True) for samples in class_samples
        ]
        pooled_cov = np.average(class_covs, axis=0, weights=priors)
        diagonal_cov = np.diag(np.maximum(features.var(axis=0), MIN_VARIANCE))
        shrunk_covs = [
            (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
            + shrinkage * diagonal_cov
            for cov in class_covs
        ]
        return cls(
            *map(
                ClassDensity.of,
                [samples.mean(axis=0) for samples in class_samples],
                shrunk_covs,
                priors,
            )
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each sample is a high-quality document."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    documents: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.05,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the classifier on at most ``max_rows`` labelled documents, treating labels above 0 as high quality.

    Features are derived from the text only. If there are no labels, every document scores 0.5.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    send_package(documents.sparkSession)
    training_df = sample_training_texts(documents, labels_df, label_col, max_rows)
    training_table = (
        training_df.select("doc_id", "label", extract_features("text").alias("point"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(training_table["point"]).to_numpy().reshape(-1, len(STATISTICS))
    )
    return QualityModel.of(
        features, training_table["label"].to_numpy() > 0, pooling, shrinkage
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5). Requires no shuffle.

    Every row is scored on its full text, including duplicates and null ids. Null text is treated as empty, so all
    its features are zero. Other columns are ignored. Empty input produces an empty result.
    """
    scored_df = documents.select("doc_id", _score(documents, model).alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that :func:`score_quality` classifies as high quality, preserving all columns."""
    return documents.filter(_score(documents, model) >= 0.5)


def _score(documents: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_statistics(texts)))

    send_package(documents.sparkSession)
    return quality_score(text_or_empty())


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the :data:`STATISTICS` of each text: log-transformed sizes and arcsine-square-root-transformed ratios."""
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *(_batch_statistics(texts[row_slice]) for row_slice in batch_slices(texts)),
        ]
    )


def _batch_statistics(texts: pa.Array) -> np.ndarray:
    byte_counts = _count_byte_classes(texts)
    n_visible = sum(
        counts
        for byte_class, counts in byte_counts.items()
        if byte_class != "line_feeds"
    )
    words, doc_indices = split_words(pc.ascii_lower(texts))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint64)

    def count_per_doc(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_duplicates(indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        index_bits = len(texts).bit_length()
        keys = np.sort(
            (indices.astype(np.uint64) << (64 - index_bits))
            | ((hashes * HASH_MULTIPLIER) >> index_bits)
        )
        return count_per_doc(indices) - count_per_doc(indices[run_starts(keys)])

    n_words = count_per_doc(doc_indices)
    is_trigram = doc_indices[2:] == doc_indices[:-2]
    trigram_hashes = (
        word_ids[:-2] * HASH_MULTIPLIER + word_ids[1:-1]
    ) * HASH_MULTIPLIER + word_ids[2:]
    sizes = [
        n_words,
        n_visible / np.maximum(n_words, 1),
        n_words / (byte_counts["line_feeds"] + 1),
    ]
    ratios = [
        byte_counts[byte_class] / np.maximum(n_visible, 1)
        for byte_class in ("capitals", "digits", "punctuation", "symbols")
    ]
    word_feature_counts = [
        count_per_doc(
            doc_indices[pc.binary_length(words).to_numpy() <= SHORT_WORD_BYTES]
        ),
        count_duplicates(doc_indices, word_ids),
        count_per_doc(
            doc_indices[1:][
                (doc_indices[1:] == doc_indices[:-1]) & (word_ids[1:] == word_ids[:-1])
            ]
        ),
        count_duplicates(doc_indices[2:][is_trigram], trigram_hashes[is_trigram]),
    ]
    ratios += [counts / np.maximum(n_words, 1) for counts in word_feature_counts]
    return np.vstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    bin_indices = np.repeat(256 * np.arange(len(texts)), np.diff(offsets)) + data
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    return {
        byte_class: counts[:, list(byte_values)].sum(axis=1)
        for byte_class, byte_values in BYTE_CLASSES.items()
    }
