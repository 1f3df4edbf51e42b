"""Bootstrap confidence intervals for accuracy and macro F1.

Both metrics depend only on the confusion matrix, and sampling n rows with replacement is
equivalent to one multinomial draw over its cells. Spark therefore aggregates the counts once, and
the cost of resampling is independent of the row count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.splitting import DEFAULT_SEED, draw

_METRIC_COLUMNS = [
    name + end for name in ("accuracy", "macro_f1") for end in ("", "_low", "_high")
]


def _compute_metrics(
    targets: np.ndarray, predictions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute accuracy and macro F1 for each row of confusion matrix cell counts."""
    classes = np.union1d(targets, predictions)
    target_mask = targets[:, None] == classes
    prediction_mask = predictions[:, None] == classes
    counts = counts.astype(np.float64)
    true_positives = counts @ (target_mask & prediction_mask)
    denom = counts @ target_mask + counts @ prediction_mask
    macro_f1 = (2 * true_positives / np.maximum(denom, 1)).sum(axis=-1) / (
        denom > 0
    ).sum(axis=-1)
    return np.stack(
        [true_positives.sum(axis=-1) / counts.sum(axis=-1), macro_f1], axis=-1
    )


def bootstrap_intervals(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    confidence_level: float = 0.95,
    n_resamples: int = 2_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute per-group accuracy and macro F1 with percentile bounds from ``confusion_counts``."""
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def bootstrap_group(group_cells: list, group_seed: int) -> tuple:
        targets, predictions, counts = np.array(group_cells).T
        rng = np.random.default_rng(group_seed)
        resampled_counts = rng.multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        )
        resampled_metrics = _compute_metrics(targets, predictions, resampled_counts)
        bounds = np.quantile(
            resampled_metrics, quantiles, axis=0, method="inverted_cdf"
        )
        return tuple(
            np.vstack(
                [_compute_metrics(targets, predictions, counts), bounds]
            ).T.ravel()
        )

    @F.arrow_udf(", ".join(f"{name} double" for name in _METRIC_COLUMNS))
    def compute_intervals(cells_by_group: pa.Array, seeds: pa.Array) -> pa.Array:
        results = map(bootstrap_group, cells_by_group.to_pylist(), seeds.to_pylist())
        return pa.array(
            list(results), pa.struct(dict.fromkeys(_METRIC_COLUMNS, pa.float64()))
        )

    matrix = F.sort_array(
        F.collect_list(F.array("target_class", "prediction", "n_rows"))
    )
    return (
        confusion_df.groupBy(*group_cols)
        .agg(F.sum("n_rows").alias("n_rows"), matrix.alias("cells"))
        .withColumn("intervals", compute_intervals("cells", draw(seed, *group_cols)))
        .select(*group_cols, "n_rows", "intervals.*")
    )
