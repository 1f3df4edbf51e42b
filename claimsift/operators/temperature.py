"""Temperature scaling (Guo et al., 2017) for any number of groups in one pass over the rows.

A group's mean loss is a smooth function of the log temperature, regardless of the magnitude of its
logits. Interpolating it at a few dozen Chebyshev nodes is therefore accurate to about machine
precision. The values at the nodes are simple means, so Spark computes them in one aggregation, and
the minimization runs on each group's interpolated curve instead of on its rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.arrays import flatten_lists, list_lengths, lists_from_matrix

_CHEBYSHEV_NODES = chebyshev.chebpts2(48)
_BISECTION_STEPS = 50


def _compute_row_losses(
    logits: pa.Array, targets: pa.Array, temperatures: np.ndarray
) -> np.ndarray:
    """Compute each row's cross-entropy loss at each temperature, preserving precision near 0."""
    row_ids, values = flatten_lists(logits)
    offsets = list_lengths(logits).cumsum() - list_lengths(logits)
    shifted = values.astype(np.float64) - np.maximum.reduceat(values, offsets)[row_ids]
    is_below_max = shifted < 0
    n_ties = np.bincount(row_ids[~is_below_max]) - 1
    target_logits, row_ids, non_max_logits = (
        shifted[offsets + targets.to_numpy()],
        row_ids[is_below_max],
        shifted[is_below_max],
    )
    losses = [
        np.log1p(n_ties + np.bincount(row_ids, np.exp(non_max_logits / t), len(logits)))
        - target_logits / t
        for t in temperatures
    ]
    return np.stack(losses, axis=1)


def _find_minima(curves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the location in [-1, 1] and the value of each curve's minimum.

    The loss is convex in the inverse temperature, so the minimum is next to the lowest-loss node.
    """
    coeffs = chebyshev.chebfit(_CHEBYSHEV_NODES, curves.T, len(_CHEBYSHEV_NODES) - 1)
    derivative = chebyshev.chebder(coeffs)
    min_index = curves.argmin(axis=1)
    low, high = (
        _CHEBYSHEV_NODES.take(min_index + offset, mode="clip") for offset in (-1, 1)
    )
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        is_increasing = chebyshev.chebval(mid, derivative, tensor=False) > 0
        low = np.where(is_increasing, low, mid)
        high = np.where(is_increasing, mid, high)
    min_loss = chebyshev.chebval(low, coeffs, tensor=False)
    # If a curve flattens towards an endpoint, use that endpoint and ignore numerical noise.
    tolerance = 1e-13 * curves.max(axis=1) + abs(coeffs[-8:]).sum(axis=0)
    at_endpoint = (abs(_CHEBYSHEV_NODES[min_index]) == 1) & (
        min_loss > curves.min(axis=1) - tolerance
    )
    return np.where(at_endpoint, _CHEBYSHEV_NODES[min_index], low), np.where(
        at_endpoint, curves.min(axis=1), min_loss
    )


def find_optimal_temperature(
    df: DataFrame,
    group_cols: Sequence[str],
    min_temp: float = 0.5,
    max_temp: float = 10.0,
) -> DataFrame:
    """Return each group's loss-minimizing temperature and its loss before and after scaling.

    The temperature is 1 if the loss does not depend on it.
    """
    if not 0 < min_temp <= 1 <= max_temp:
        raise ValueError("the range of temperatures must be positive and include 1")

    def to_temperature(points: np.ndarray) -> np.ndarray:
        return min_temp * (max_temp / min_temp) ** ((points + 1) / 2)

    @F.arrow_udf("array<double>")
    def compute_losses(logits: pa.Array, targets: pa.Array) -> pa.Array:
        return lists_from_matrix(
            _compute_row_losses(
                logits, targets, np.r_[1, to_temperature(_CHEBYSHEV_NODES)]
            )
        )

    @F.arrow_udf("temperature double, loss_before double, loss_after double")
    def minimize_loss(mean_losses: pa.Array) -> pa.Array:
        loss_matrix = mean_losses.flatten().to_numpy().reshape(len(mean_losses), -1)
        loss_before = loss_matrix[:, 0]
        curves = loss_matrix[:, 1:]
        min_point, loss_after = _find_minima(curves)
        temperature = np.where(
            np.ptp(curves, axis=1) == 0, 1.0, to_temperature(min_point)
        )
        return pa.StructArray.from_arrays(
            [temperature, loss_before, np.minimum(loss_after, loss_before)],
            ["temperature", "loss_before", "loss_after"],
        )

    means_sql = ", ".join(f"avg(losses[{i}])" for i in range(len(_CHEBYSHEV_NODES) + 1))
    return (
        df.select(*group_cols, compute_losses("logits", "target_class").alias("losses"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), F.expr(f"array({means_sql})").alias("means"))
        .withColumn("minimum", minimize_loss("means"))
        .select(*group_cols, "n_rows", "minimum.*")
    )
