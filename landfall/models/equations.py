"""Conjugate gradient solver for sparse normal equations.

Equations are stored as rows of ``level, other, coefficient, total``. Each pair of levels appears in both orders, and
``total`` on the diagonal holds the right-hand side. The system may be singular. Jacobi (diagonal) preconditioning
lets rare levels converge as fast as common ones.
"""

from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landfall.models.levels import level_sums, index_levels, value_at_index
from landfall.runtime import create_summary_df

MAX_STEPS = 20_000

# Convergence tolerance, relative to the initial squared residual norm.
TOLERANCE = 1e-26

# Floating-point error can make a singular system inconsistent, causing the solver to diverge. Increasing the
# diagonal by this fraction makes it solvable and perturbs fitted values by a similarly small amount.
DAMPING = 1e-12


def solve(equations: DataFrame) -> DataFrame:
    """Solve for the ``effect`` per ``level``. Equations stay on the executors; each iteration runs one aggregation."""
    damped = expr(f"coefficient * if(level = other, 1 + {DAMPING}D, 1)")
    equations, levels = index_levels(
        equations.withColumn("coefficient", damped), ["level", "other"]
    )
    diag_df = equations.filter("level = other")
    diagonal, residual = (
        level_sums(diag_df, "level", col(name), len(levels))
        for name in ("coefficient", "total")
    )
    effects = np.zeros(len(levels))
    direction = 0
    prev_sq_norm = inf
    threshold = TOLERANCE * residual @ (residual / diagonal)
    for _ in range(MAX_STEPS):
        sq_norm = residual @ (residual / diagonal)
        if sq_norm <= threshold:
            return create_summary_df(
                equations.sparkSession,
                zip(levels, effects, strict=True),
                "level long, effect double",
            )
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        matvec = level_sums(
            equations,
            "level",
            col("coefficient") * value_at_index(direction, "other"),
            len(levels),
        )
        step_size = sq_norm / (direction @ matvec)
        prev_sq_norm = sq_norm
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
    raise ArithmeticError(f"the effects did not settle within {MAX_STEPS} steps")
