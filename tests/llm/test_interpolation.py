import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from certkeep.llm import ngram_counts
from certkeep.llm.interpolation import fit_mixture_weights, score_documents
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, tokenize_words


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *tokenize_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Dictionary-based reference implementation of deleted interpolation, computed per token."""

    def __init__(self, texts: list[str | None]):
        self.ngrams, self.contexts = self.count(texts)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)
        held_out = defaultdict(list)
        for text in texts:
            excluded_counts = self.count([text])
            for trigram in trigrams(text):
                bucket, estimates = self.estimate(trigram, *excluded_counts)
                held_out[bucket].append(estimates)
        self.weights = {
            bucket: fit_mixture_weights(
                np.array(rows), np.ones(len(rows)), self.even(bucket)
            )
            for bucket, rows in held_out.items()
        }

    @staticmethod
    def count(texts) -> tuple[Counter, Counter]:
        ngrams = [
            trigram[skip:]
            for text in texts
            for trigram in trigrams(text)
            for skip in range(3)
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    @staticmethod
    def even(bucket: tuple) -> np.ndarray:
        active_mask = np.sign([1, *bucket])
        return active_mask / active_mask.sum()

    def estimate(
        self, trigram: tuple, excluded_ngrams: Counter, excluded_contexts: Counter
    ) -> tuple:
        bucket = []
        estimates = [1 / (self.vocabulary + 1)]
        for ngram in (trigram[2:], trigram[1:], trigram):
            context_count = self.contexts[ngram[:-1]] - excluded_contexts[ngram[:-1]]
            bucket.append(
                context_count
                and (len(np.base_repr(context_count, 3)) if ngram[:-1] else 1)
            )
            estimates.append(
                (self.ngrams[ngram] - excluded_ngrams[ngram]) / max(context_count, 1)
            )
        return tuple(bucket), estimates

    def score(self, text: str | None, leave_one_out: bool = False) -> float:
        excluded_counts = self.count([text] * leave_one_out)
        estimates = (
            self.estimate(trigram, *excluded_counts) for trigram in trigrams(text)
        )
        return sum(
            math.log10(self.weights.get(b, self.even(b)) @ p) for b, p in estimates
        )


def phrases(seed: int, count: int = 8) -> str:
    rng = random.Random(seed)
    return " ".join(
        generate_text(rng.randrange(40), rng.randint(2, 6)) for _ in range(count)
    )


def test_scores_match_reference_model(documents):
    texts = [
        *map(phrases, range(150)),
        *EDGE_CASE_TEXTS * 2,
        phrases(1).upper(),
        phrases(0, 3000),
    ]
    rows = [(i, text, i % 5 > 0) for i, text in enumerate(texts)]
    rows += [rows[1], (None, "nameless words", None)]
    docs = documents(rows, "learn boolean").withColumn("training", F.lit("clash"))
    reference = ReferenceModel([text for _, text, is_training in rows if is_training])
    total_tokens = reference.contexts[()]
    scored = score_documents(docs, F.col("learn")).collect()
    assert len(scored) == len(rows)
    for row in scored:
        _, text, is_training = next(
            input_row for input_row in rows if input_row[0] == row.doc_id
        )
        counts = [reference.ngrams[trigram[2:]] for trigram in trigrams(text)]
        base_score = sum(
            math.log10((c + 0.1) / (total_tokens + 0.1 * (reference.vocabulary + 1)))
            for c in counts
        )
        assert (row.training, row.train_tokens) == (bool(is_training), total_tokens)
        assert (row.n_tokens, row.n_known) == (len(counts), np.count_nonzero(counts))
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(reference.score(text), rel=0.02)
        assert row.score_by_others == pytest.approx(
            reference.score(text, row.training), rel=0.02
        )
    held_out = [row for row in scored if not row.training]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_scores_are_independent_of_fan_out_and_shard_size(documents, monkeypatch):
    docs = documents(enumerate(map(phrases, range(80)))).repartition(6)
    expected = score_documents(docs, F.col("doc_id") > 9, order=2).collect()
    monkeypatch.setattr(ngram_counts, "FAN_OUT", 3)
    monkeypatch.setattr(ngram_counts, "_TOKENS_PER_SHARD", 200)
    assert sorted(
        score_documents(docs, F.col("doc_id") > 9, order=2).collect()
    ) == sorted(expected)


def test_expectation_maximisation_recovers_mixture_weights():
    component_probs = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    weights = fit_mixture_weights(
        component_probs, 1e6 * component_probs @ [0.25, 0.75], np.array([0.5, 0.5])
    )
    assert weights == pytest.approx([0.25, 0.75], abs=1e-4)


def test_empty_training_set_and_empty_table(documents):
    (row,) = score_documents(
        documents([(1, "two words")]), F.lit(False), order=2
    ).collect()
    assert tuple(row) == (1, False, 3, 0, 0.0, 0.0, 0.0, 0)
    assert score_documents(documents([]), F.lit(True), order=1).collect() == []
