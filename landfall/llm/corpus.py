"""Helpers for reading corpus tables and handling null and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest ``order_by`` value is kept.
    The uniqueness check reads and shuffles only the key column.
    """
    df = df.filter(isnotnull(key))
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    nested_df = df.select(key, order_by, struct("*").alias("row"))
    return (
        nested_df.groupBy(key)
        .agg(max_by("row", struct(order_by, to_json("row"))).alias("row"))
        .select("row.*")
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text``, deduplicated by id with :func:`deduplicate_by_key`."""
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("bigint"), text_or_empty())
    )


def sample_training_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels and labels with no matching document are ignored. If a document has several labels, the greatest is
    used. The sampled labels are bounded by ``max_rows`` and broadcast to avoid shuffling the text.
    """
    valid_labels_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample_key = uniform("doc_id")
    sample_df = (
        valid_labels_df.filter(sample_key * valid_labels_df.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    return deduplicate_by_key(
        documents.select("doc_id", text_or_empty()).join(broadcast(sample_df), "doc_id")
    )
