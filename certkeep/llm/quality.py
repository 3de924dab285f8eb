"""Text quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import pack_ragged, unpack_ragged
from certkeep.llm.learning import Adam, bounded_sample, sigmoid
from certkeep.llm.random_indexing import WordVectors, train_word_vectors

DEFAULT_QUALITY_THRESHOLD = 0.3

_CALIBRATION_FRACTION = 0.2
_WEIGHT_DECAY = 1e-3
_BATCH_SIZE = 128


class TwoLayerNetwork:
    """Binary classifier with standardized inputs, one ReLU hidden layer and a single output logit."""

    def __init__(self, features: np.ndarray, hidden: int, random: np.random.Generator):
        num_features = features.shape[1]
        self._centre = features.mean(axis=0)
        self._spread = features.std(axis=0) + 0.01
        self.weights = [
            random.normal(0, num_features**-0.5, (num_features, hidden)),
            np.zeros(hidden),
            np.zeros(hidden),
            np.zeros(1),
        ]

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = ((features - self._centre) / self._spread).clip(-8, 8)
        activations = np.maximum(inputs @ w1 + b1, 0)
        return inputs, activations, activations @ w2 + b2

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._layers(features)[2]

    def fit(self, features, labels, steps: int, random: np.random.Generator) -> None:
        """Minimize cross-entropy loss with weight decay."""
        w1, _, w2, _ = self.weights
        optimizer = Adam(self.weights, rate=0.005, steps=steps)
        for batch in random.integers(len(labels), size=(steps, _BATCH_SIZE)):
            inputs, activations, logits = self._layers(features[batch])
            logit_grads = (sigmoid(logits) - labels[batch]) / len(batch)
            hidden_grads = np.outer(logit_grads, w2) * (activations > 0)
            optimizer.step(
                [
                    inputs.T @ hidden_grads + _WEIGHT_DECAY * w1,
                    hidden_grads.sum(axis=0),
                    logit_grads @ activations + _WEIGHT_DECAY * w2,
                    logit_grads.sum(keepdims=True),
                ]
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes the likelihood of held-out labels (Guo et al., 2017).

    Labels are smoothed with one pseudo-count per class, so a few easy examples do not make the
    model overconfident. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    candidates = np.geomspace(0.25, 16, 121)
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum() for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


@dataclass(frozen=True)
class QualityModel:
    """A self-contained text scoring model, about 4 MB regardless of corpus size."""

    vectors: WordVectors
    network: TwoLayerNetwork | None
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)


def _collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    sample_size: int,
    seed: int,
) -> pa.Table:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors.table)

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = WordVectors(broadcast_vectors.value).pool(texts)
        return pack_ragged(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("quality").isin(0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(bounded_sample(valid_labels, sample_size, seed)), "doc_id")
        .select("doc_id", "quality", extract_features("text").alias("features"))
        .orderBy(F.xxhash64("doc_id"), "quality", "features")
        .limit(sample_size)
        .toArrow()
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    hidden: int = 32,
    epochs: int = 12,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all texts and a classifier on at most ``sample_size`` labelled rows.

    The target is ``labels.quality``, and 20% of the sample is held out for temperature calibration.
    Labels other than 0 and 1, and labels with no matching document, are ignored. If no labels
    remain, every text scores 0.5.
    """
    vectors = train_word_vectors(docs, seed)
    examples = _collect_training_examples(docs, labels, vectors, sample_size, seed)
    if not len(examples):
        return QualityModel(vectors, None)
    features = unpack_ragged(examples["features"], np.float32)[0].reshape(
        len(examples), -1
    )
    targets = examples["quality"].to_numpy().astype(np.float64)
    holdout_size = int(_CALIBRATION_FRACTION * len(targets))
    random = np.random.default_rng(seed)
    network = TwoLayerNetwork(features[holdout_size:], hidden, random)
    steps = 60 + epochs * len(targets) // _BATCH_SIZE
    network.fit(features[holdout_size:], targets[holdout_size:], steps, random)
    temperature = fit_temperature(
        network.logits(features[:holdout_size]), targets[:holdout_size]
    )
    return QualityModel(vectors, network, temperature)


def _build_score_column(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts), pa.float64())

    return quality_score("text")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if score >= threshold, else 0).

    Existing columns with those names are replaced. Texts are never truncated, and a null text is
    scored as an empty string. Rows are scored independently and all are preserved, including
    duplicates. Empty input produces empty output.
    """
    scored = docs.withColumn("score", _build_score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least ``threshold``, with columns unchanged."""
    return docs.filter(_build_score_column(model) >= threshold)
