"""Counts, shares and percentiles.

Arrival columns have low cardinality, so grouped counts stay small regardless of input size. Spark
partially aggregates them before the shuffle, so skewed keys add no cost. Reports run windows and
joins on these aggregates, never on individual arrivals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, min_by, struct, xxhash64

# Attributes with hundreds of distinct values. All others have about a dozen at most.
HIGH_CARDINALITY_ATTRIBUTES = ("airline", "country")


def count_arrivals_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``arrivals`` per group."""
    return df.groupBy(*keys).agg(count("*").alias("arrivals"))


def aggregate_stays_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``arrivals``, ``total_stay`` and ``avg_stay`` per group."""
    totals = df.groupBy(*keys).agg(
        count("*").alias("arrivals"), F.sum("duration").alias("total_stay")
    )
    return with_average_stay(totals)


def with_average_stay(totals: DataFrame) -> DataFrame:
    """Add ``avg_stay``, computed from integer totals so it is independent of summation order."""
    return totals.withColumn("avg_stay", expr("total_stay / arrivals"))


def group_total(*keys: str, of: Column | str = "arrivals") -> Column:
    """Return a window sum over aggregated counts, partitioned by ``keys``."""
    return F.sum(of).over(Window.partitionBy(*keys))


def with_share(counts: DataFrame, *keys: str, of: str = "arrivals") -> DataFrame:
    """Add each count's ``share`` of its group total, or of the grand total if no keys are given."""
    total = group_total(*keys, of=of) if keys else counts.agg(F.sum(of)).scalar()
    return counts.withColumn("share", col(of) / total)


def count_by_attribute(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], **sums: str
) -> DataFrame:
    """Aggregate ``arrivals`` and the named ``sums`` by ``keys``, ``attribute`` and string ``value`` in one pass.

    Low-cardinality attributes share one grouping set and are unpivoted afterwards to limit row expansion.
    """
    low_card = [name for name in attributes if name not in HIGH_CARDINALITY_ATTRIBUTES]
    grouping_sets = [
        [*keys, *low_card],
        *([*keys, name] for name in attributes if name in HIGH_CARDINALITY_ATTRIBUTES),
    ]
    cells = df.groupingSets(grouping_sets, *keys, *attributes).agg(
        count("*").alias("arrivals"),
        *(F.sum(column).alias(name) for name, column in sums.items()),
        *(expr(f"grouping({name}) = 0 AS by_{name}") for name in attributes),
    )
    metrics = ["arrivals", *sums]
    args = ", ".join(f"by_{name}, '{name}', string({name})" for name in attributes)
    unpivoted = cells.selectExpr(
        *keys,
        *metrics,
        f"stack({len(attributes)}, {args}) AS (applies, attribute, value)",
    )
    return (
        unpivoted.filter("applies")
        .groupBy(*keys, "attribute", "value")
        .agg(*(F.sum(c).alias(c) for c in metrics))
    )


def with_running_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count ``at_or_below`` and group total ``in_group`` required by :func:`percentile`."""
    cumulative_count = F.sum("arrivals").over(
        Window.partitionBy(*keys).orderBy(value_col)
    )
    return histogram.withColumns(
        {"at_or_below": cumulative_count, "in_group": group_total(*keys)}
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent`` percent of the group's arrivals at or below it."""
    return F.min(
        expr(
            f"CASE WHEN 100 * at_or_below >= {percent} * in_group THEN {value_col} END"
        )
    )


def most_frequent(value_col: str, count_col: str = "arrivals") -> Column:
    """Aggregate to the value with the highest count, breaking ties by ascending code point order."""
    return min_by(value_col, struct(-col(count_col), value_col))


def row_hash(*columns: str) -> Column:
    """Return a 64-bit row hash. Null indicators are included because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent checksum."""
    return F.sum(row_hash(*columns).cast("decimal(28,0)"))
