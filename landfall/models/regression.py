"""Ordinary least squares regression of ln(1 + stay) on visitor and country features.

Spark aggregates the 7 x 7 normal equations in one pass. All terms are integers or scaled to integers,
so the Gram matrix is exact and linear dependence can be detected without a numerical tolerance.
"""

from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log1p

from landfall.operators.cleaning import AIR
from landfall.runtime import create_summary_df

# Each term's SQL expression and the scale factor that converts it to an integer.
TERMS = {
    "intercept": ("1", 1),
    "age": ("age", 1),
    "air": (f"int(mode_id = {AIR})", 1),
    "visa_2": ("int(visa_type = 2)", 1),
    "visa_3": ("int(visa_type = 3)", 1),
    "happiness_score": ("happiness_score", 100_000),
    "economy": ("economy", 100_000),
}


def stay_regression(documents: DataFrame) -> DataFrame:
    """Estimate coefficients and classical standard errors from documents with happiness and economy scores.

    All estimates are null if the terms are linearly dependent or there are no residual degrees of freedom.
    """
    sums = _normal_equations(documents)
    num_observations = sums["observations"] or 0
    size = len(TERMS)
    inverse = None
    if num_observations > size:
        inverse = _invert(
            [
                [sums[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(size)]
                for i in range(size)
            ]
        )
    if inverse is None:
        estimates = [(None, None)] * size
    else:
        moments = np.array([Fraction(sums[f"xy_{i}"]) for i in range(size)])
        coefficients = inverse @ moments
        residual_variance = max(Fraction(sums["yy"]) - coefficients @ moments, 0) / (
            num_observations - size
        )
        estimates = [
            (
                float(coefficients[i] * scale),
                sqrt(residual_variance * inverse[i, i]) * scale,
            )
            for i, (_, scale) in enumerate(TERMS.values())
        ]
    return create_summary_df(
        documents.sparkSession,
        [
            (term, *estimate, num_observations)
            for term, estimate in zip(TERMS, estimates, strict=True)
        ],
        "term string, coefficient double, std_error double, observations bigint",
    )


def _normal_equations(documents: DataFrame) -> Row:
    """Compute X'X, X'y and y'y, pre-aggregating identical rows of X to reduce high-precision decimal arithmetic."""
    log_stay = log1p("duration")
    cells = (
        documents.filter("happiness_score IS NOT NULL AND economy IS NOT NULL")
        .groupBy("age", "mode_id", "visa_type", "happiness_score", "economy")
        .agg(
            count("*").alias("n"),
            F.sum(log_stay).alias("y"),
            F.sum(log_stay * log_stay).alias("yy"),
        )
    )
    term_exprs = [
        f"bigint({expr} * {scale}) AS x{i}"
        for i, (expr, scale) in enumerate(TERMS.values())
    ]
    indices = range(len(TERMS))
    xx_exprs = [
        f"sum(CAST(x{i} * x{j} AS decimal(19, 0)) * n) AS xx_{i}_{j}"
        for i, j in combinations_with_replacement(indices, 2)
    ]
    xy_exprs = [f"sum(x{i} * y) AS xy_{i}" for i in indices]
    design_df = cells.selectExpr("n", "y", "yy", *term_exprs)
    return design_df.selectExpr(
        "sum(n) AS observations", "sum(yy) AS yy", *xx_exprs, *xy_exprs
    ).first()


def _invert(gram: list[list]) -> np.ndarray | None:
    """Return the exact inverse of a positive semidefinite matrix, or None if it is singular."""
    size = len(gram)
    rows = np.array(
        [
            [*map(Fraction, row), *(Fraction(i == j) for j in range(size))]
            for i, row in enumerate(gram)
        ]
    )
    for i in range(size):
        if rows[i, i] == 0:
            return None
        pivot_row = rows[i] / rows[i, i]
        rows -= np.outer(rows[:, i], pivot_row)
        rows[i] = pivot_row
    return rows[:, size:]
