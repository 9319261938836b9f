"""Least squares with coefficients constrained to [0, 1], for a sparse design matrix with any number of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from supplytrace.scratch import materialized
from supplytrace.session import create_small_df

# Maximum number of Gram matrix entries collected to the driver, at tens of bytes each.
MAX_ENTRIES = 5_000_000
MAX_STEPS = 1_000_000

# Maps coefficients to the sum of squared errors and half of its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_least_squares(
    design: DataFrame, tolerance: float = 1e-5, max_entries: int = MAX_ENTRIES
) -> DataFrame:
    """Fit the ``coefficient`` of each ``variable``, with a squared error within ``tolerance`` of the minimum.

    ``design`` has a row per ``observation`` and string ``variable``, with its ``weight`` and the observation's
    ``target``. An observation's weights must be positive and sum to 1. One pass reduces it to a sparse Gram
    matrix, whose size depends only on the variables. Raises ``ValueError`` if that exceeds ``max_entries``.
    """
    with materialized(_compute_gram_matrix(design)) as gram_df:
        if gram_df.count() > max_entries:
            raise ValueError(
                f"More than {max_entries} pairs of variables share an observation"
            )
        gram = gram_df.toArrow().sort_by(
            [("row", "ascending"), ("column", "ascending")]
        )
    names = gram["row"].unique()
    rows, columns = (
        pc.index_in(gram[axis], names).to_numpy() for axis in ("row", "column")
    )
    products, target_terms, squared_target_terms = (
        gram[f"power_{power}"].to_numpy() for power in range(3)
    )

    def sum_by_variable(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(names))

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = sum_by_variable(products * coefficients[columns]) - weighted_targets
        return (
            float(coefficients @ (gradient - weighted_targets) + target_sum_squares),
            gradient,
        )

    # The weights of an observation sum to 1, so summing over the columns leaves the row variable's weight.
    weighted_targets = sum_by_variable(target_terms)
    target_sum_squares = squared_target_terms.sum()
    fitted = zip(
        names.to_pylist(),
        _minimize(objective, sum_by_variable(products), tolerance).tolist(),
        strict=True,
    )
    return create_small_df(
        design.sparkSession, fitted, "variable string, coefficient double"
    )


def _compute_gram_matrix(design: DataFrame) -> DataFrame:
    """For each pair of co-occurring variables, sum their weight product times the target to the powers 0, 1 and 2."""
    # An observation has at most one entry per variable, so each list is bounded by the number of variables.
    entries = F.collect_list(F.struct("variable", "weight")).alias("entries")
    observations = design.groupBy("observation", "target").agg(entries)
    product = F.col("one.weight") * F.col("other.weight")
    return (
        observations.withColumn("one", F.explode("entries"))
        .withColumn("other", F.explode("entries"))
        .groupBy(
            F.col("one.variable").alias("row"), F.col("other.variable").alias("column")
        )
        .agg(
            *[
                F.sum(product * F.pow("target", power)).alias(f"power_{power}")
                for power in range(3)
            ]
        )
    )


def _minimize(
    objective: Objective, curvature: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run accelerated projected gradient descent with restarts (O'Donoghue and Candès, 2015).

    Stops once the duality gap proves that no feasible point is better by more than ``tolerance``.
    The gradient is linear in the coefficients, so the extrapolated point needs no extra objective evaluation.
    """
    point = prev_point = np.full(len(curvature), 0.5)
    prev_gradient = np.zeros(len(curvature))
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        error, gradient = objective(point)
        duality_gap = 2 * (gradient @ point - np.minimum(gradient, 0).sum())
        if duality_gap <= tolerance * (error + 0.01) + 1e-14 * curvature.sum():
            return point
        momentum = momentum_steps / (momentum_steps + 3)
        extrapolated = point + momentum * (point - prev_point)
        next_point = np.clip(
            extrapolated
            - (gradient + momentum * (gradient - prev_gradient)) / curvature,
            0,
            1,
        )
        restart = (curvature * (extrapolated - next_point)) @ (next_point - point) > 0
        point, prev_point, prev_gradient, momentum_steps = (
            next_point,
            point,
            gradient,
            0 if restart else momentum_steps + 1,
        )
    raise ArithmeticError(
        f"The least squares fit did not converge in {MAX_STEPS} steps"
    )
