import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from certkeep.llm import language
from certkeep.llm.gru import ByteGru
from certkeep.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from certkeep.llm.learning import sample_text_windows
from tests.llm.texts import generate_text

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"ab": "ka lo mi su", "ba": "ak ol im us", "ru": "да не ро жи"}
LANGUAGES = list(SYLLABLES)


def make_labelled_rows(ids: range) -> list[tuple]:
    return [
        (i, generate_text(i, 20, SYLLABLES[LANGUAGES[i % 3]]), LANGUAGES[i % 3])
        for i in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(range(150)),
        (200, None, "ab"),
        (201, "123", "xx"),
        (None, "kalo", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(
        docs.withColumn("draw", F.lit("clash")), sample_size=120, steps=120
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(classes=3, hidden=3, embedding=2, random=rng)
    network.embeddings, network.recurrent, network.output, network.output_bias = (
        weights.astype(np.float64) for weights in network.weights
    )
    windows = rng.integers(4, size=(5, 6))
    labels = rng.integers(3, size=5)
    loss_weights = rng.random((6, 5))

    def compute_loss() -> float:
        return -(
            np.log(network.probabilities(windows)[:, labels, np.arange(5)])
            * loss_weights
        ).sum()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels, loss_weights)
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def reference_probabilities(network: ByteGru, text: str) -> np.ndarray:
    """Return mean class probabilities from a byte-by-byte bidirectional pass over the full text."""

    def softsign(values: np.ndarray) -> np.ndarray:
        return values / (1 + np.abs(values))

    def compute_logits(direction: int, data: bytes) -> np.ndarray:
        state, states = np.zeros(network.hidden), []
        for byte in data:
            preactivations = network.recurrent[direction] @ [
                *state,
                *network.embeddings[:, byte],
                1,
            ]
            update, reset, hidden_term, input_term = np.split(preactivations, 4)
            update = (1 + softsign(update)) / 2
            reset = (1 + softsign(reset)) / 2
            state = update * state + (1 - update) * softsign(
                input_term + reset * hidden_term
            )
            states.append(state)
        return np.array(states) @ network.output[direction].T

    data = text.lower().encode()
    exp_logits = np.exp(
        compute_logits(0, data)
        + compute_logits(1, data[::-1])[::-1]
        + network.output_bias.T
    )
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("slow_to_forget", [False, True])
def test_chunked_prediction_matches_full_sequence_reference(
    model, monkeypatch, slow_to_forget
):
    if slow_to_forget:
        model = LanguageModel(
            tuple(LANGUAGES), ByteGru(3, 5, 4, np.random.default_rng(0))
        )
        model.network.recurrent[:, :5, -1] = 200
        monkeypatch.setattr(language, "_STRETCH", 128)
        monkeypatch.setattr(language, "_RUN_UP", 32)
    mixed_text = " ".join(
        generate_text(i, 300, SYLLABLES[lang]) for i, lang in enumerate(LANGUAGES)
    )
    texts = ["X", mixed_text, "ka" * 2048, "Ak" * 2048 + "ж", generate_text(1, 30)]

    expected = [reference_probabilities(model.network, text) for text in texts]

    assert np.allclose(model.probabilities(pa.array(texts)), expected, atol=5e-5)


def test_training_windows_cover_every_offset(documents):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 700)))
    samples = sample_text_windows(documents([(1, text)]), 8000, 64, seed=0).collect()
    assert {row.text for row in samples} == {text[i : i + 64] for i in range(700 - 63)}


def test_ties_resolve_to_first_language(documents):
    uniform_model = LanguageModel(
        ("aa", "bb"), ByteGru(2, 3, 2, np.random.default_rng(0))
    )
    uniform_model.network.output[:] = 0
    assert identify_languages(documents([(1, "word")]), uniform_model).first()[2:] == (
        "aa",
        0.5,
    )


def test_identifies_language_of_held_out_documents(documents, model):
    docs = documents(make_labelled_rows(range(1000, 1090)), "score string")
    rows = identify_languages(docs.withColumn("truth", docs.score), model).collect()
    assert model.languages == tuple(LANGUAGES)
    assert all(row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in rows)


def test_long_text_is_scored_without_truncation(documents, model):
    text = generate_text(0, 20_000, SYLLABLES["ab"]) + generate_text(
        1, 60_000, SYLLABLES["ba"]
    )
    first, second = identify_languages(documents([(1, text)] * 2), model).collect()
    assert first.lang_pred == second.lang_pred == "ba"
    assert first.score == pytest.approx(0.75, abs=0.05)


def test_texts_without_letters_are_undetermined(documents, model):
    docs = documents((None, text) for text in (None, "", " 12 ?! 😀", "ж"))
    rows = identify_languages(docs, model).collect()
    assert [row[2:] for row in rows[:3]] == [("und", 0.0)] * 3 and rows[
        3
    ].lang_pred in LANGUAGES


def test_empty_tables(documents, model):
    assert identify_languages(documents([]), model).collect() == []
    untrained_model = train_language_model(documents([], "lang string"))
    assert (
        identify_languages(documents([(1, "a")]), untrained_model).first().lang_pred
        == "und"
    )
