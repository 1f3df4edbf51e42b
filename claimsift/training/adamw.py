"""AdamW (Loshchilov and Hutter, 2019) for gradients aggregated across the cluster."""

from dataclasses import dataclass

# Aggregated gradients have little noise and an epoch has few steps, so momentum is low. The large
# epsilon prevents a token seen only once from being updated as fast as a frequent one.
BETA1, BETA2, EPSILON = 0.5, 0.999, 1e-4


@dataclass(frozen=True)
class AdamW:
    learning_rate: float
    weight_decay: float

    def step[T](
        self, step_num: int, weights: T, exp_avg: T, exp_avg_sq: T, gradient: T
    ) -> tuple[T, T, T]:
        """Return the updated weights and both moment estimates after step ``step_num`` (1-based).

        Values may be NumPy arrays or Spark columns, so in-memory and table-backed weights share the
        same update rule. Weight decay applies to all weights, including those unused by the batch.
        """
        exp_avg = BETA1 * exp_avg + (1 - BETA1) * gradient
        exp_avg_sq = BETA2 * exp_avg_sq + (1 - BETA2) * gradient * gradient
        update = (
            exp_avg
            / (1 - BETA1**step_num)
            / ((exp_avg_sq / (1 - BETA2**step_num)) ** 0.5 + EPSILON)
        )
        return (
            weights - self.learning_rate * (update + self.weight_decay * weights),
            exp_avg,
            exp_avg_sq,
        )
