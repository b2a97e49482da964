"""Linear models over hashed text features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillhouse.llm.arrays import Ragged, changes
from tillhouse.llm.frames import map_texts

LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse (CSR) matrix with one row per text, stored as column indices (`columns`) and their `values`."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def counted(cls, hash_bits: int, *hashes: Ragged) -> SparseFeatures:
        """Count the occurrences of each hash per text. Hashes must be less than 2 ** `hash_bits`."""
        num_texts = len(hashes[0])
        row_keys = (
            np.arange(
                num_texts + 1, dtype=np.min_scalar_type((num_texts + 1) << hash_bits)
            )
            << hash_bits
        )
        cell_keys = np.concatenate(
            [
                part.spread(row_keys[:-1]) | part.values.astype(row_keys.dtype)
                for part in hashes
            ]
        )
        cell_keys.sort()
        run_starts = np.flatnonzero(changes(cell_keys))
        counts = np.diff(run_starts, append=len(cell_keys))
        cell_keys = cell_keys[run_starts]
        columns = (cell_keys & (1 << hash_bits) - 1).astype(np.int32)
        return cls(
            Ragged(columns, np.searchsorted(cell_keys, row_keys)),
            counts.astype(np.float32),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a weight vector, returning one score per text."""
        return self.columns.holding(
            weights.take(self.columns.values) * self.values
        ).sums()

    def pull_back(self, score_gradients: np.ndarray, num_features: int) -> np.ndarray:
        """Backpropagate the per-text score gradients to the `num_features` weights."""
        return np.bincount(
            self.columns.values,
            self.columns.spread(score_gradients) * self.values,
            num_features,
        )

    def only(self, column_mask: np.ndarray) -> SparseFeatures:
        """Select the columns in `column_mask` and reindex them from 0."""
        value_mask = column_mask[self.columns.values]
        columns = self.columns.where(value_mask)
        return SparseFeatures(
            columns.holding((np.cumsum(column_mask) - 1)[columns.values]),
            self.values[value_mask],
        )


def collect_training_set(
    sample: DataFrame, featurize: Callable[[Ragged], SparseFeatures]
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect features and labels in a deterministic order. `sample` must be bounded and have `text` and `label`."""

    def serialize(texts: Ragged) -> pa.Array:
        features = featurize(texts)
        fields = [
            features.columns.to_binary(),
            features.columns.holding(features.values).to_binary(),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    features = map_texts(serialize, "struct<columns: binary, values: binary>").alias(
        "features"
    )
    features_df = sample.select(
        "label", xxhash64("text", "label").alias("lot"), features
    )
    table = features_df.select("label", "lot", "features.*").toArrow().sort_by("lot")
    columns = Ragged.from_binary(table["columns"], np.int32)
    values = Ragged.from_binary(table["values"], np.float32)
    return SparseFeatures(columns, values.values), table["label"].to_numpy()


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    steps: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a smooth `objective`, which returns (loss, gradient), using L-BFGS with a backtracking line search."""
    params = initial_params
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(steps):
        step = -_newton_step(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * loss and history:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / (np.linalg.norm(gradient) or 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
