"""Mixing sources to target weights, by whole copies and Pareto order sampling. Only built-in functions are used."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from landfall.llm.corpus import WORD_PATTERN, uniform, text_or_empty
from landfall.llm.ranking import with_exclusive_prefix_sums
from landfall.llm.scratch import ScratchTables, materialize_table
from landfall.runtime import broadcast_if_small


def compute_mixture(
    documents: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_copies: int,
    size_power: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Sizes are numbers of words. The sources, in the order of their names, take the positive ``weights`` in turn and
    share ``total_share`` times all words. A target stops at ``max_copies`` times its source, and the excess goes
    to the others by weight.

    Every document first gets the whole copies that fit into its source's target. The rest of the target fixes the
    size, in words, of a sample without replacement. A document's chance to be in it is proportional to its size to
    the power ``size_power``: 0 treats documents alike, 1 treats words alike. Documents are ranked by random odds
    over inclusion odds, and the sample is the head of that order that comes nearest to its size. So a source
    misses its target by at most half a document. The random numbers are hashes of ``doc_id`` and ``seed``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words), ``source`` and ``copies`` for every
    row, also a repeated one or one without an id. A missing text has no words, a missing source is a source and
    comes last, and ties go to the smaller id. Other columns are ignored, and no documents give no rows.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    measure = F.pow(size, size_power)
    with ScratchTables() as scratch:
        words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
        sized = scratch.table(documents.select("doc_id", "source", words.alias("size")))
        # Decimals add up to the same in any order, which doubles do not.
        measured_words = (
            F.sum((measure * size).cast("decimal(28,6)"))
            .cast("double")
            .alias("measured_words")
        )
        sources = scratch.table(
            sized.groupBy("source").agg(
                F.sum(size).alias("source_size"), measured_words
            )
        )
        targets = _with_targets(
            sources, weights, total_share, max_copies, scratch
        ).withColumnRenamed("source", "name")

        whole_copies = coalesce(floor(try_divide(target, source_size)), lit(0))
        sample_words = target - whole_copies * source_size
        inclusion = coalesce(
            try_divide(sample_words * measure, col("measured_words")), lit(0.0)
        )
        ranked = sized.join(
            broadcast_if_small(targets), col("source").eqNullSafe(col("name"))
        ).withColumn(
            "pareto_rank", _pareto_rank(uniform("doc_id", lit(seed)), inclusion)
        )
        ordered = with_exclusive_prefix_sums(
            ranked,
            ["source"],
            ["pareto_rank", "doc_id", "size"],
            scratch,
            words_before=size,
        )
        is_drawn = (inclusion > 0) & (col("words_before") + size / 2 < sample_words)
        mixed = ordered.withColumn("copies", whole_copies + is_drawn.cast("int"))
        taken = (col("copies") * size).alias("taken")
        return materialize_table(
            mixed.select("doc_id", size, source_size, target, taken, "source", "copies")
        )


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix itself: the documents, whose ids must be unique, with all their columns and ``copies`` times each."""
    changed = broadcast_if_small(
        mixed.filter("copies != 1").select("doc_id", col("copies").cast("int"))
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        changed, "doc_id", "left"
    )
    return rows.select(
        "row", explode(array_repeat(lit(0), coalesce("copies", lit(1))))
    ).select("row.*")


def _pareto_rank(random: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds. A certain document comes first, an impossible one last."""
    odds_ratio = (random / (1 - random)) / (inclusion / (1 - inclusion))
    return (
        when(inclusion >= 1, 0.0)
        .when(inclusion > 0, odds_ratio)
        .otherwise(float("inf"))
    )


def _with_targets(
    sources: DataFrame,
    weights: Sequence[float],
    total_share: float,
    max_copies: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Add ``target``. The words per unit of weight are raised until no further source reaches its limit."""
    numbered = with_exclusive_prefix_sums(
        sources, [], [asc_nulls_last("source")], scratch, place=lit(1)
    )
    in_turn = lit([float(weight) for weight in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    weighted = scratch.table(numbered.select(*sources.columns, in_turn.alias("weight")))
    weight = col("weight")
    limit = col("source_size") * max_copies
    level = 0.0
    while True:
        is_full = limit < weight * level
        all_words, full_words, open_weight = weighted.agg(
            F.sum("source_size"),
            F.sum(when(is_full, limit).otherwise(0)),
            F.sum(when(~is_full, weight.cast("decimal(28,12)"))),
        ).first()
        raised = (
            (total_share * all_words - full_words) / float(open_weight)
            if open_weight
            else level
        )
        if raised <= level:
            return weighted.select(
                *sources.columns,
                least(limit.cast("double"), weight * level).alias("target")
            )
        level = raised
