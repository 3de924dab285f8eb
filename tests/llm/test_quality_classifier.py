from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from certkeep.llm import quality, random_indexing
from certkeep.llm.learning import sigmoid
from certkeep.llm.random_indexing import EMBEDDING_DIM, train_word_vectors
from certkeep.llm.words import split_words
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def sample_text(i: int) -> str:
    """Generate a synthetic text; every third one is deliberately corrupted in one of three ways."""
    words = generate_text(i, 30 + i % 50).split()
    corrupted = [
        [f"{w.upper()}!!" for w in words],
        [f"{w} |" for w in words],
        words[:1] * 40,
    ]
    return " ".join(words if i % 3 else corrupted[i // 3 % 3])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sample_text(i)) for i in range(450)] + [
        (1000, None),
        (None, "nameless"),
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (5000, 0),
    ]
    return quality.train_quality_model(
        spark.createDataFrame(rows, "doc_id long, text string").withColumn(
            "quality", F.lit("x")
        ),
        spark.createDataFrame(labels, "doc_id long, quality int"),
        sample_size=250,
    )


def test_classifies_held_out_documents_correctly(documents, model):
    docs = documents((i, sample_text(i)) for i in range(300, 450))
    docs = docs.withColumn("score", F.lit("mine"))
    scored = quality.score_quality(docs, model).collect()
    assert np.mean([row.predicted == (row.doc_id % 3 > 0) for row in scored]) >= 0.98
    filtered = quality.drop_low_quality(docs, model).collect()
    assert sorted(filtered) == [
        (row.doc_id, row.text, "mine") for row in scored if row.predicted
    ]


def get_table_row_indices(text: str | None) -> list[list[int]]:
    return [
        indices.tolist()
        for indices in random_indexing._get_embedding_indices(
            split_words(pa.array([text]))
        )
    ]


def test_word_vectors_match_reference_implementation(documents):
    texts = [*map(sample_text, range(30)), *EDGE_CASE_TEXTS]
    nonzero_dims = random_indexing._generate_index_vectors(0).T
    expected = np.zeros((len(nonzero_dims), EMBEDDING_DIM))
    for indices in (
        indices for text in texts for indices in get_table_row_indices(text or "")
    ):
        for left, right in pairwise(indices):
            expected[left, nonzero_dims[right]] += [1, -1, 1, -1]
            expected[right, nonzero_dims[left]] += [1, -1, 1, -1]
    is_nonzero = expected.any(axis=1)
    normalized = expected[is_nonzero] / np.linalg.norm(
        expected[is_nonzero], axis=1, keepdims=True
    )
    centred = normalized - normalized.mean(axis=0)
    expected[is_nonzero] = centred / np.linalg.norm(centred, axis=1, keepdims=True)

    assert np.allclose(
        train_word_vectors(documents(enumerate(texts))).table, expected, atol=1e-6
    )


def test_scores_match_reference_pooling_and_forward_pass(model):
    def reference_score(text: str) -> float:
        features, network = [], model.network
        for indices in get_table_row_indices(text):
            mean = sum(model.vectors.table[idx] for idx in indices) / len(indices)
            repeats = sum(left == right for left, right in pairwise(indices))
            features += [
                *mean,
                np.sqrt(mean @ mean),
                repeats / len(indices),
                len({*indices}) / len(indices),
            ]
        inputs = (
            [*features, np.log(1 + len(indices))] - network._centre
        ) / network._spread
        w1, b1, w2, (b2,) = network.weights
        hidden = [
            max(0, inputs.clip(-8, 8) @ weights + bias)
            for weights, bias in zip(w1.T, b1)
        ]
        return 1 / (1 + np.exp(-(hidden @ w2 + b2) / model.temperature))

    texts = [sample_text(i) for i in range(500, 520)]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        [*map(reference_score, texts)], 1e-4
    )


def test_edge_case_rows_get_valid_scores(documents, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "x"]
    scored = quality.score_quality(
        documents((None, text) for text in texts), model
    ).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(texts) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])


def test_score_is_one_half_without_training_data(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    untrained_model = quality.train_quality_model(documents([]), labels)
    assert quality.score_quality(documents([(1, "a")]), untrained_model).collect() == [
        (1, "a", 0.5, 1)
    ]
    assert quality.score_quality(documents([]), untrained_model).collect() == []


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)) * 1.0
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_words_with_the_same_context_get_the_same_vector(documents):
    texts = ["the cat sleeps", "the dog sleeps", "buy pills now", generate_text(0, 500)]
    vectors = train_word_vectors(documents(enumerate(texts)))
    cat, dog, pills = vectors.pool(pa.array(["cat", "dog", "pills"]))[:, :EMBEDDING_DIM]
    assert cat @ dog == pytest.approx(1) and cat @ pills < 0.7
