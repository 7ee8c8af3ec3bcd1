"""Shared training utilities: bounded sampling, sharded fitting, and Newton and Adam optimisers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.sinks.scratch import materialize


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a deterministic sample of at most ``max_rows`` rows, based only on row values.

    A hash filter first keeps about twice that many rows, so tasks do not each emit a full sample.
    """
    row_hash = F.xxhash64(*df.columns)
    candidates = df.filter(F.pmod(row_hash, F.lit(max(1, df.count()))) < 2 * max_rows)
    return materialize(candidates.orderBy(row_hash).limit(max_rows), "sample")


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, non-binary values and conflicts."""
    return (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("int")).alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
    )


def fit_in_shards(
    examples: DataFrame, shard_rows: int, fit_fn: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Fit weights on each shard of about ``shard_rows`` examples, and return their mean.

    Examples are partitioned by the hash column ``draw``, so each shard is a representative sample.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = fit_fn(shard.sort_by("draw"))
        return pa.table(
            {"slot": np.arange(len(weights)), "weight": weights.astype(np.float64)}
        )

    num_shards = max(1, math.ceil(examples.count() / shard_rows))
    mean_weights = (
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot long, weight double")
        .groupBy("slot")
        .agg(F.avg("weight").alias("weight"))
    )
    return mean_weights.toArrow().sort_by("slot")["weight"].to_numpy()


def sigmoid(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * odds)


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a unit Gaussian prior at ``prior_mean``."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = np.sum((weights - prior_mean) ** 2) / 2
        return sample_weight @ (np.logaddexp(0, logits) - labels * logits) + penalty

    weights = prior_mean
    for _ in range(30):
        probs = sigmoid(features @ weights)
        scaled = features * np.sqrt(sample_weight * probs * (1 - probs))[:, None]
        grad = features.T @ (sample_weight * (probs - labels)) + weights - prior_mean
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(weights)), grad)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-2:
            break
    return weights


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for param, grad, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
