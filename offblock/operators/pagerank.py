"""Weighted PageRank using iterative joins, accelerated to reduce the number of iterations.

With uniform teleportation, the scores are proportional to the solution of ``x = 1 + Mx``, where M
is the damped transition matrix. Dangling nodes need no handling beyond the final normalisation.

Power iteration gains one digit of accuracy every 14 steps. Instead, each job propagates the
residual several times and takes the linear combination of those Krylov vectors that minimises the
residual (restarted GMRES; Saad and Schultz, 1986). Only their inner products reach the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.sources.scratch import checkpoint, materialize

_PROPAGATION_STEPS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute a ``score`` per ``node`` from one ``source``, ``target``, ``weight`` row per edge."""
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    # Add a self-loop per node that contributes no score but preserves the node's state columns.
    transitions = materialize(
        edges.join(out_weights, "source")
        .select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("outflow")).alias("share"),
        )
        .union(nodes.selectExpr("node", "node", "NULL"))
    )
    state = transitions.filter("share IS NULL").selectExpr(
        "source AS node", "0D AS x", "1D AS r0"
    )
    threshold = best_residual = None
    while best_residual is None or best_residual > threshold:
        krylov_df = checkpoint(_propagate_residuals(state, transitions))
        gram = _inner_products(krylov_df)
        if best_residual is None:
            best_residual = np.sqrt(gram[0, 0])
            threshold = tolerance * best_residual
        step_sizes, residual = _choose_step_sizes(gram, to_beat=best_residual / 2)
        best_residual = min(best_residual, residual)
        state = krylov_df.select(
            "node",
            (F.col("x") + _linear_combination(step_sizes)).alias("x"),
            _linear_combination(_residual_coefficients(step_sizes)).alias("r0"),
        )
    (total,) = state.agg(F.sum("x")).first()
    return state.select("node", (F.col("x") / F.lit(total)).alias("score"))


def _propagate_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``r1 = M r0``, ``r2 = M r1`` and so on, with one shuffle each."""
    for step in range(_PROPAGATION_STEPS):
        state_exprs = [
            f"max(if(share IS NULL, {name}, NULL)) AS {name}"
            for name in state.columns[1:]
        ]
        residual_expr = f"zeroifnull(sum(share * r{step})) AS r{step + 1}"
        state = (
            state.join(transitions, F.expr("node = source"))
            .groupBy(F.expr("target AS node"))
            .agg(*map(F.expr, [*state_exprs, residual_expr]))
        )
    return state


def _inner_products(krylov_df: DataFrame) -> np.ndarray:
    upper = np.triu_indices(_PROPAGATION_STEPS + 1)
    sums = krylov_df.selectExpr(
        *(f"sum(r{i} * r{j})" for i, j in zip(*upper, strict=True))
    ).first()
    gram = np.zeros((_PROPAGATION_STEPS + 1, _PROPAGATION_STEPS + 1))
    gram[upper] = gram.T[upper] = [value or 0.0 for value in sums]
    return gram


def _residual_coefficients(step_sizes: np.ndarray) -> np.ndarray:
    """Return the residual's Krylov coefficients after adding each ``step_sizes[k] * rk`` to x."""
    return np.append(1.0, step_sizes) - np.append(step_sizes, 0.0)


def _choose_step_sizes(gram: np.ndarray, to_beat: float) -> tuple[np.ndarray, float]:
    """Return the least-squares step sizes and an upper bound on their residual norm.

    Falls back to unit steps, which always converge, if the bound is not below ``to_beat``.
    """
    diff_matrix = np.eye(_PROPAGATION_STEPS + 1, _PROPAGATION_STEPS) - np.eye(
        _PROPAGATION_STEPS + 1, _PROPAGATION_STEPS, -1
    )
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    scale = 1 / np.sqrt(
        np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1)
    )
    rhs = scale * (diff_matrix.T @ gram[:, 0])
    step_sizes = (
        scale
        * np.linalg.lstsq(normal_matrix * np.outer(scale, scale), rhs, rcond=1e-14)[0]
    )
    coeffs = _residual_coefficients(step_sizes)
    rounding_error = (
        np.finfo(float).eps * (np.abs(coeffs) @ np.sqrt(gram.diagonal())) ** 2
    )
    residual = np.sqrt(abs(coeffs @ gram @ coeffs) + rounding_error)
    if residual < to_beat:
        return step_sizes, residual
    return np.ones(_PROPAGATION_STEPS), np.sqrt(gram[-1, -1])


def _linear_combination(coeffs: np.ndarray) -> Column:
    return F.expr(" + ".join(f"{coeff:.17e}D * r{k}" for k, coeff in enumerate(coeffs)))
