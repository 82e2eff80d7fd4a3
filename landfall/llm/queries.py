"""Queries that run the corpus operators on an input directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from landfall.llm.corpus import get_texts_by_id, read_table
from landfall.llm.embedding_dedup import embedding_groups
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.line_dedup import remove_repeated_lines
from landfall.llm.mixing import compute_mixture
from landfall.llm.packing import split_into_pieces, pack
from landfall.llm.quality import QualityModel, fit_quality, score_quality
from landfall.llm.simhash import simhash_groups
from landfall.llm.substring_dedup import remove_duplicate_substrings
from landfall.llm.token_counts import length_histogram, length_profile
from landfall.llm.tokens import Encoder
from landfall.llm.toxicity import fit_severity, score_severity

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SIMHASH = {"shingle_words": 4, "max_distance": 4, "seed": 42}
MIX = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled training documents in ``data_dir``."""
    return fit_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )


def word_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Return the production tokenizer from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces_df = split_into_pieces(
        documents, word_encoder(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted class and a holdout flag."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and grade: 0 is non-toxic, and 1 to 3 are tertiles of toxic documents."""
    documents = read_table(spark, data_dir, "documents")
    return score_severity(
        documents, fit_severity(documents, training_labels(spark, data_dir), levels=3)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier, returning per-document removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest for packing all documents into sequences of 2,048 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document, and report what they matched."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents"), max_edits=2, min_chars=20
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text hash, along with the retained id and size of its exact-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    hashes_df = get_texts_by_id(documents).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return find_exact_duplicates(documents).join(hashes_df, "doc_id")


IDENTICAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, marking the first in each group as kept."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    return compute_mixture(read_table(spark, data_dir, "documents"), **MIX)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """For each length in tokens, return its document count, quantile and the tokens retained at that context limit."""
    return length_profile(
        length_histogram(
            read_table(spark, data_dir, "documents"), word_encoder(tokenizer_dir)
        )
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95 and its group. The first in each group is kept."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.95)


QUERIES = (
    quality_scores,
    toxicity_grades,
    exact_dedup,
    simhash_dedup,
    embedding_dedup,
    line_dedup,
    suffix_array_dedup,
    source_mix,
    token_counts,
    best_fit_packing,
)
