"""Exact token statistics for a corpus, computed from a histogram of document lengths in tokens."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, make_valid_utf8

from landfall.llm.arrays import split_batches
from landfall.llm.corpus import text_or_empty
from landfall.llm.ranking import with_exclusive_prefix_sums
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.tokens import TOKEN_BATCH_BYTES, Encoder
from landfall.runtime import send_package


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``n_documents`` for each ``length`` in tokens. Duplicate rows are counted, and null text has length 0."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TOKEN_BATCH_BYTES):
            _, offsets = encoder.encode(batch["text"])
            yield pa.record_batch({"length": np.diff(offsets)})

    send_package(documents.sparkSession)
    texts = documents.select(make_valid_utf8(text_or_empty()).alias("text"))
    return (
        texts.mapInArrow(count_tokens, "length bigint")
        .groupBy("length")
        .agg(F.count("*").alias("n_documents"))
    )


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a :func:`length_histogram`. An empty corpus returns no rows.

    ``documents_longer`` and ``tokens_longer`` cover the documents longer than the row's length. ``quantile`` is the
    fraction of documents at or below that length, and ``truncated_tokens`` is what remains of ``total_tokens`` when
    that length is the context limit.
    """
    length = col("length")
    count = col("n_documents")
    n_longer = col("documents_longer")
    with ScratchTables() as scratch:
        histogram = scratch.table(histogram.select(length, count))
        totals = histogram.agg(F.sum(count), F.sum(length * count)).first()
        total_documents, total_tokens = (lit(total).cast("bigint") for total in totals)
        cumulative = with_exclusive_prefix_sums(
            histogram,
            [],
            [length.desc()],
            scratch,
            documents_longer=count,
            tokens_longer=length * count,
        )
        metrics = {
            "quantile": (total_documents - n_longer) / total_documents,
            "truncated_tokens": total_tokens - col("tokens_longer") + length * n_longer,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
        return materialize_table(cumulative.withColumns(metrics))


def quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` covering at least that fraction of documents."""
    exploded = profile.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``documents_cut``) and remaining tokens (``truncated_tokens``) per ``context_limit``."""
    exploded = profile.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        expr(
            "max(IF(length > context_limit, documents_longer + n_documents, 0)) AS documents_cut"
        ),
        expr(
            "max(IF(length > context_limit, tokens_longer + length * n_documents, 0)) AS their_tokens"
        ),
    )
    remaining_tokens = expr(
        "total_tokens - their_tokens + context_limit * documents_cut"
    )
    return over_limit.select(
        "context_limit", "documents_cut", remaining_tokens.alias("truncated_tokens")
    )
