"""Raking weights that adjust clean arrivals for the records rejected during cleaning."""

from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, least

from landfall.models.levels import level_key, level_sums, index_levels, value_at_index
from landfall.operators.cleaning import fact_columns, is_clean
from landfall.operators.counting import group_total

MARGINS = ("arrival_country", "visa_type", "mode")


def raking_weights(raw: DataFrame, sweeps: int = 20) -> DataFrame:
    """Compute clean-arrival weights per country, purpose and mode using iterative proportional fitting.

    Target marginals count all records, clean or rejected, whose three codes each appear in the clean
    data. Each sweep rescales the weights to match each margin in turn. Arrivals with the same codes
    share a weight, so the raw data is scanned once and the sweeps run on aggregated counts.
    A weight is the product of one scale factor per code, and rescaling a margin takes one aggregation.
    """
    level_cols = {f"{margin}_level": level_key(margin) for margin in MARGINS}
    cells, levels = index_levels(
        _population(raw).withColumns(level_cols), list(level_cols)
    )
    targets = {
        level_col: level_sums(cells, level_col, col("records"), len(levels))
        for level_col in level_cols
    }
    scale_factors = np.ones(len(levels))

    def build_weight_expr() -> Column:
        return prod(
            value_at_index(scale_factors, level_col) for level_col in level_cols
        )

    for level_col, target in [*targets.items()] * sweeps:
        weighted_totals = level_sums(
            cells, level_col, col("arrivals") * build_weight_expr(), len(levels)
        )
        scale_factors[target > 0] *= target[target > 0] / weighted_totals[target > 0]
    return cells.filter("arrivals > 0").select(
        *MARGINS, "arrivals", build_weight_expr().alias("weight")
    )


def _population(raw: DataFrame) -> DataFrame:
    """Count ``records`` and clean ``arrivals`` per code combination, excluding codes absent from the clean data."""
    cells = raw.groupBy(*(fact_columns(raw)[margin] for margin in MARGINS)).agg(
        count("*").alias("records"), count_if(is_clean()).alias("arrivals")
    )
    all_codes_observed = least(*map(group_total, MARGINS)) > 0
    return (
        cells.withColumn("counted", all_codes_observed)
        .filter("counted")
        .drop("counted")
    )
