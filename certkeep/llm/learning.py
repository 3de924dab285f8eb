"""Shared training utilities for the small NumPy networks: sampling, activations and an optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.columns import deterministic_uniform


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``doc_id`` hashes, independent of partitioning.

    Pre-filtering at twice the required fraction limits the rows emitted to about ``2 * size`` in
    total, rather than ``size`` per task.
    """
    sample_key = deterministic_uniform(F.lit(seed), "doc_id")
    return (
        df.filter(sample_key < 2 * size / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def sample_text_windows(
    df: DataFrame, windows_per_row: int, window_chars: int, seed: int
) -> DataFrame:
    """Explode each row into ``windows_per_row`` rows, each with a random window of its ``text``.

    Start positions are uniform over the full text. Sampling on the executors means that only the
    data needed for training is collected, regardless of text length.
    """
    position_count = F.greatest(F.length("text") - window_chars, F.lit(0)) + 1

    def extract_window(window_idx: Column) -> Column:
        start = F.pmod(F.xxhash64(F.lit(seed), "doc_id", window_idx), F.col("_places"))
        return F.substring("text", start.cast("int") + 1, window_chars)

    windows = F.transform(F.sequence(F.lit(1), F.lit(windows_per_row)), extract_window)
    with_position_count = df.withColumn("_places", position_count)
    return with_position_count.withColumn("text", F.explode(windows)).drop("_places")


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015); the learning rate decays to 0 over ``steps``."""

    def __init__(self, weights: list[np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        rate *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weight -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
