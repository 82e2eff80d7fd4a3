"""Pipeline from raw documents to packed training sequences: filter, deduplicate (exact and near), mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and all but the last preserve
the input schema. Null text is treated as empty, and empty input produces empty output. The deduplication and
mixing stages key documents by id: they drop rows with a null id and, for duplicate ids, keep the row with the
maximum text value.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import queries
from landfall.llm.corpus import deduplicate_by_key, read_table
from landfall.llm.exact_dedup import find_exact_duplicates
from landfall.llm.mixing import compute_mixture, repeat_documents
from landfall.llm.quality import filter_by_quality
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.llm.simhash import simhash_groups
from landfall.runtime import broadcast_if_small


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in the input directory."""
    return filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id in each group."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each group."""
    return _exclude_documents(
        docs, simhash_groups(docs, **queries.SIMHASH).filter("doc_id != component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mixture, emitting each document zero, one or two times. Copies keep their id."""
    docs = deduplicate_by_key(docs)
    return repeat_documents(docs, compute_mixture(docs, **queries.MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest mapping each chunk of each document copy to its position in the training sequences."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join against ``excluded_docs``. Text is shuffled only if there are too many excluded ids to broadcast."""
    docs = deduplicate_by_key(docs)
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
