"""Training utilities shared by the two classifiers: bounded, deterministic sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from pulsekeep.llm.frames import select_texts, deterministic_uniform

# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def sample_ids(ids: DataFrame, limit: int) -> np.ndarray:
    """Sample up to ``limit`` distinct integer rows by hash, dropping rows with nulls. Return one array per column."""
    ids = (
        ids.select(*[col(name).cast("long") for name in ids.columns])
        .dropna()
        .distinct()
    )
    sample_key = deterministic_uniform(lit("sample"), *ids.columns)
    # Pre-filter to keep the final merge small; twice the limit plus a margin leaves enough rows.
    candidates = ids.filter(sample_key * ids.count() < 2 * limit + 100)
    return np.array(
        [
            column.to_numpy()
            for column in candidates.orderBy(sample_key, *ids.columns)
            .limit(limit)
            .toArrow()
        ]
    )


def get_sampled_texts(docs: DataFrame, ids: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the sampled ids, keeping the maximum text for duplicate ids."""
    ids_df = docs.sparkSession.createDataFrame(pa.table({"doc_id": np.unique(ids)}))
    sampled_texts = select_texts(
        docs.select("doc_id", "text").join(broadcast(ids_df), "doc_id", "left_semi")
    )
    return sampled_texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero, clipping weights at ``lower_bound``."""
    weights = initial_weights.astype(float)
    grad_avg = 0.0
    grad_sq_avg = 0.0
    for step in range(1, num_steps + 1):
        grad = gradient_fn(weights)
        grad_avg = MEAN_DECAY * grad_avg + (1 - MEAN_DECAY) * grad
        grad_sq_avg = SQUARE_DECAY * grad_sq_avg + (1 - SQUARE_DECAY) * grad**2
        direction = (
            grad_avg
            / (1 - MEAN_DECAY**step)
            / (np.sqrt(grad_sq_avg / (1 - SQUARE_DECAY**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / num_steps) * direction, lower_bound
        )
    return weights
