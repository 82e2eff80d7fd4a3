"""Least-squares estimation of additive effects for categorical columns."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    log1p,
    struct,
    when,
)

from landfall.models.equations import solve
from landfall.models.levels import level_key, with_summed_weights
from landfall.operators.cleaning import filter_air_arrivals
from landfall.runtime import checkpoint


def log_stay_cells(fact: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Group by ``factors`` and compute the ``arrivals`` count and the mean ln(1 + stay) as ``target``."""
    cells = fact.groupBy(*factors).agg(
        count("*").alias("arrivals"), avg(log1p("duration")).alias("target")
    )
    return checkpoint(cells)


def stay_effects(fact: DataFrame) -> DataFrame:
    """Return observed and fitted 1 + stay for air arrivals, using main effects for country, airline and purpose."""
    factors = ["arrival_country", "airline", "visa_type"]
    cells = log_stay_cells(filter_air_arrivals(fact), factors)
    fitted = with_summed_weights(cells, fit_effects(cells, factors), factors)
    return fitted.selectExpr(
        *factors, "arrivals", "exp(target) AS observed", "exp(effect) AS fitted"
    )


def fit_effects(
    cells: DataFrame, factors: Sequence[str], l2_penalty: float = 0.0
) -> DataFrame:
    """Fit an additive ``effect`` per ``level`` to ``target`` by least squares, weighting cells by ``arrivals``.

    ``l2_penalty`` acts as a pseudocount of arrivals that shrinks each effect toward 0. The normal equations are
    aggregated over the cells, with one entry per pair of co-occurring levels.
    """
    pairs = [
        struct(level_key(a).alias("level"), level_key(b).alias("other"))
        for a, b in product(factors, repeat=2)
    ]
    coefficient = F.sum("arrivals") + when(
        col("level") == col("other"), l2_penalty
    ).otherwise(0.0)
    equations = (
        cells.select(inline(array(*pairs)), "arrivals", "target")
        .groupBy("level", "other")
        .agg(coefficient.alias("coefficient"), expr("sum(arrivals * target) AS total"))
    )
    return solve(equations)
