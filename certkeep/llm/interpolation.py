"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate
of each order. Mixture weights are bucketed by the approximate frequency of the token's contexts,
and are fitted by expectation-maximisation on leave-one-out counts: each training document is
removed from the counts in turn and predicted from all the others.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import segment_sums
from certkeep.llm.ngram_counts import (
    TokenBlock,
    TrainingTotals,
    count_ngrams,
    token_counts,
)
from certkeep.llm.staging import self_cleaning, write_staging_table

MAX_ORDER = 5
SMOOTHING_COUNT = 0.1

_LEVELS = 64
_BUCKET_RATIO = 3.0
_EM_STEPS = 300
_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double,"
    " score_by_others double"
)


class _NgramEstimates:
    """Bucket ids and per-order maximum-likelihood estimates for a sequence of tokens."""

    def __init__(self, size: int):
        self.buckets = np.zeros(size, np.int64)
        self.by_order: list[np.ndarray] = []

    def add_order(self, counts: np.ndarray, context_counts: np.ndarray) -> None:
        """Append the next order's estimates and add its digit to the bucket ids.

        The digit is 0 for an unseen context. Above the unigram order, it grows by one per factor
        of 3 in the context count.
        """
        clipped_counts = np.maximum(context_counts, 1)
        if self.by_order:
            level = np.log(clipped_counts.astype(np.float32) + 0.5) / np.float32(
                np.log(_BUCKET_RATIO)
            )
            digit = (level.astype(np.int64) + 1) * (context_counts > 0)
        else:
            digit = context_counts > 0
        self.buckets += digit * _LEVELS ** len(self.by_order)
        self.by_order.append(counts / clipped_counts)


def _uniform_weights(buckets: np.ndarray, order: int) -> np.ndarray:
    """Return equal weights for the uniform distribution and each order whose context was seen."""
    digits = buckets[:, None] // _LEVELS ** np.arange(order) % _LEVELS
    is_active = np.column_stack([np.ones(len(buckets)), digits > 0])
    return is_active / is_active.sum(axis=1, keepdims=True)


class _MixtureWeights(NamedTuple):
    """Fitted weights per bucket. The bucket count grows polylogarithmically with corpus size."""

    order: int
    learned: dict[int, list[float]]

    def probabilities(
        self, estimates: _NgramEstimates, uniform_prob: float
    ) -> np.ndarray:
        buckets = pa.array(estimates.buckets).dictionary_encode()
        unique_buckets = buckets.dictionary.to_numpy()
        bucket_idx = buckets.indices.to_numpy()
        defaults = _uniform_weights(unique_buckets, self.order)
        weights = np.array(
            [self.learned.get(*pair) for pair in zip(unique_buckets.tolist(), defaults)]
        )
        return sum(
            w[bucket_idx] * p
            for w, p in zip(weights.T, [uniform_prob, *estimates.by_order])
        )


def _leave_one_out_estimates(
    block: TokenBlock,
    ngram_counts: list[tuple[np.ndarray, np.ndarray]],
    totals: TrainingTotals,
) -> _NgramEstimates:
    """Compute estimates for a block's training tokens, excluding each token's own document."""
    is_training = block.training[block.owner]
    estimates = _NgramEstimates(is_training.sum())
    context_counts = totals.tokens - np.diff(block.bounds)[block.owner]
    for ngram_idx, counts in ngram_counts:
        other_doc_counts = counts - block.own_counts(ngram_idx)
        estimates.add_order(other_doc_counts[is_training], context_counts[is_training])
        context_counts = block.before(other_doc_counts, totals.docs - 1)
    return estimates


def _held_out_counts(
    block_row: pa.Table, block_counts: pa.Table, totals: TrainingTotals, order: int
) -> pa.Table:
    """Aggregate the leave-one-out estimates of a block's training tokens by cell.

    A cell groups the tokens of a bucket whose estimates agree within a factor of two, which bounds
    the number of cells per bucket regardless of corpus size.
    """
    block = TokenBlock(block_row)
    ngram_counts = [token_counts(block, block_counts, n) for n in range(1, order + 1)]
    estimates = _leave_one_out_estimates(block, ngram_counts, totals)
    keys = estimates.buckets
    for estimate in estimates.by_order:
        keys = keys * _LEVELS + (2 - np.frexp(estimate)[1]) * (estimate > 0)
    cells = pa.array(keys).dictionary_encode()
    cell_idx = cells.indices.to_numpy()
    sums = {
        f"sum{n}": np.float32(np.bincount(cell_idx, p))
        for n, p in enumerate(estimates.by_order)
    }
    return pa.table({"cell": cells.dictionary, "tokens": np.bincount(cell_idx)} | sums)


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, weighting rows of estimates by ``counts``.

    The initial weights act as a pseudo-count of one token, so no active component reaches zero.
    """
    weights = initial_weights
    for _ in range(_EM_STEPS):
        expected_counts = weights * ((counts / (estimates @ weights)) @ estimates)
        weights = (expected_counts + initial_weights) / (counts.sum() + 1)
    return weights


def _fit_mixture(
    held_out: DataFrame, order: int, uniform_prob: float
) -> _MixtureWeights:
    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"].to_numpy()[:1]
        counts = cells["tokens"].to_numpy()
        means = [cells[f"sum{n}"].to_numpy() / counts for n in range(order)]
        estimates = np.column_stack([np.full(len(cells), uniform_prob), *means])
        weights = fit_mixture_weights(
            estimates, counts, _uniform_weights(bucket, order)[0]
        )
        return pa.table({"bucket": bucket, "weights": [weights]})

    bucket_weights = (
        held_out.groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in held_out.columns[1:]))
        .withColumn("bucket", F.expr(f"cell DIV {_LEVELS**order}"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    return _MixtureWeights(order, dict(bucket_weights.collect()))


def _score_block(
    block_row: pa.Table,
    block_counts: pa.Table,
    totals: TrainingTotals,
    mixture: _MixtureWeights,
) -> pa.Table:
    block = TokenBlock(block_row)
    estimates = _NgramEstimates(len(block.owner))
    context_counts = np.full(len(block.owner), totals.tokens)
    ngram_counts = [
        token_counts(block, block_counts, n) for n in range(1, mixture.order + 1)
    ]
    counts_by_order = [counts for _, counts in ngram_counts]
    for counts in counts_by_order:
        estimates.add_order(counts, context_counts)
        context_counts = block.before(counts, totals.docs)
    base_probs = (counts_by_order[0] + SMOOTHING_COUNT) / (
        totals.tokens + SMOOTHING_COUNT * (totals.vocabulary + 1)
    )
    uniform_prob = 1 / (totals.vocabulary + 1)
    is_training = block.training[block.owner]
    probs = mixture.probabilities(estimates, uniform_prob)
    held_out_probs = probs.copy()
    held_out_probs[is_training] = mixture.probabilities(
        _leave_one_out_estimates(block, ngram_counts, totals), uniform_prob
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.bounds),
            "n_known": segment_sums(np.sign(counts_by_order[0]), block.bounds),
            "base_score": segment_sums(np.log10(base_probs), block.bounds),
            "score": segment_sums(np.log10(probs), block.bounds),
            "score_by_others": segment_sums(np.log10(held_out_probs), block.bounds),
        }
    )


@self_cleaning
def score_documents(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Score all documents with an n-gram model trained on the rows where ``training`` is true.

    Texts are tokenized into words, with A to Z lowercased, plus one end token; a null or empty text
    yields only the end token. Returns per row: ``doc_id``, ``training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and the log10 probabilities ``score`` and
    ``base_score``. The baseline is a unigram model with add-0.1 smoothing. Both models reserve
    probability for one out-of-vocabulary token. ``score_by_others`` is the leave-one-out score,
    which excludes the row's own counts and is therefore comparable across all documents.

    Duplicate rows are each counted and scored, regardless of id. With no training text, every
    token is out-of-vocabulary and has probability 1. Texts are never truncated. Other columns are
    ignored, and an empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    blocks, block_counts, totals = count_ngrams(docs, training, order)
    cogrouped = blocks.groupBy("block").cogroup(block_counts.groupBy("block"))
    held_out = cogrouped.applyInArrow(
        lambda row, counts: _held_out_counts(row, counts, totals, order),
        ", ".join(
            ["cell long", "tokens long", *(f"sum{n} float" for n in range(order))]
        ),
    )
    mixture = _fit_mixture(
        write_staging_table(held_out), order, 1 / (totals.vocabulary + 1)
    )
    scores = cogrouped.applyInArrow(
        lambda row, counts: _score_block(row, counts, totals, mixture), _SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", F.lit(totals.tokens).cast("long"))
