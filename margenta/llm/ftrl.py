"""FTRL-proximal logistic regression (McMahan et al., 2013) on sparse examples.

In each epoch, every shard of the examples runs the online updates from the same state, and each
coordinate is then averaged over the shards that updated it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from margenta.llm.arrays import get_values_and_offsets

_EXAMPLES_PER_SHARD = 4096


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``.

    The optimizer state is ``z``, the adjusted sum of each coordinate's gradients, and ``n``, the
    sum of squared gradients. Coordinate 0 is the intercept. All other weights are constrained to be
    non-negative, so that no amount of benign text can outweigh the features that flag a document.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.25
    l2: float = 0.01
    epochs: int = 4

    def weights(
        self, coordinates: np.ndarray, z: np.ndarray, n: np.ndarray
    ) -> np.ndarray:
        """Compute weights from the optimizer state; a weight is exactly zero if ``|z| <= l1``."""
        thresholded = -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        weights = thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        return np.where(coordinates == 0, weights, np.maximum(weights, 0))

    def update(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place from one sparse example with ``values`` at ``indices``."""
        z, n = state[:, indices]
        weights = self.weights(indices, z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, indices] = z + gradient - sigma * weights, new_n

    def _epoch(self, shards: DataFrame, values: np.ndarray, state: np.ndarray) -> None:
        epoch_broadcast = shards.sparkSession.sparkContext.broadcast((values, state))

        def train_shard(shard: pa.Table) -> pa.Table:
            scales = epoch_broadcast.value[0]
            local_state = epoch_broadcast.value[1].copy()
            shard = shard.sort_by("order")
            coordinates, offsets = get_values_and_offsets(
                shard["present"].combine_chunks(), "<i4"
            )
            examples = np.split(coordinates, offsets[1:-1])
            for indices, label in zip(
                examples, shard["label"].to_pylist(), strict=True
            ):
                self.update(local_state, indices, scales[indices], label)
            updated = np.unique(coordinates)
            return pa.table(
                {
                    "coordinate": updated,
                    "z": local_state[0, updated],
                    "n": local_state[1, updated],
                }
            )

        shard_states = shards.groupBy("shard").applyInArrow(
            train_shard, "coordinate int, z double, n double"
        )
        coordinates, z, n = (
            shard_states.groupBy("coordinate").avg("z", "n").toArrow().columns
        )
        epoch_broadcast.destroy()
        state[:, coordinates.to_numpy()] = z.to_numpy(), n.to_numpy()

    def fit(
        self, examples: DataFrame, values: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Fit one weight per coordinate on a materialized table of ``(order, label, present)``.

        ``present`` holds an example's active coordinates as 32-bit integers, and ``values`` holds
        each coordinate's feature value. ``order`` is a hash used to shard and sort the examples.
        The intercept is initialized so that every example scores ``base_rate``.
        """
        n_shards = examples.count() // _EXAMPLES_PER_SHARD + 1
        shards = examples.withColumn("shard", pmod("order", lit(n_shards)))
        state = np.zeros((2, len(values)))
        intercept = np.log(base_rate / (1 - base_rate)) / values[0]
        state[0, 0] = (
            -intercept * (self.beta / self.alpha + self.l2)
            - np.sign(intercept) * self.l1
        )
        for _ in range(self.epochs):
            self._epoch(shards, values, state)
        return self.weights(np.arange(len(values)), *state)
