"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into labelled segments of bounded length and single outside
tokens. A segment's score is the sum of its feature weights for its label, plus a transition weight
when it directly follows another segment. Outside tokens score 0.
"""

from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from certkeep.llm.arrays import concat_ranges
from certkeep.llm.learning import Adam

OUTSIDE_LABEL = -1

# Scores are scaled by this factor and rounded to integers for decoding, so their sums are exact.
_QUANTIZATION_SCALE = 1 << 16
_WEIGHT_DECAY = 1e-4


class SegmentExamples(NamedTuple):
    """Candidate segments of short sequences, sorted by sequence and first token.

    ``features`` holds one row of feature indices per segment. ``label`` holds the segment's
    ground-truth label, or ``OUTSIDE_LABEL`` if it has none.
    """

    sequence: np.ndarray
    first: np.ndarray
    size: np.ndarray
    features: np.ndarray
    label: np.ndarray


class SemiMarkovCRF:
    """A CRF with per-label feature ``weights`` and label transition weights (``joins``)."""

    def __init__(self, num_features: int, num_labels: int):
        self.weights = np.zeros((num_features, num_labels), np.float32)
        self.joins = np.zeros((num_labels, num_labels), np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for each label."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def is_viable(self, scores: np.ndarray) -> np.ndarray:
        """Return whether each segment can outscore outside tokens, given best-case transitions."""
        positive_transitions = self.joins.clip(min=0)
        return (
            scores + positive_transitions.max(axis=0) + positive_transitions.max(axis=1)
            > 0
        )

    def decode(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the segments in the highest-scoring segmentation, in order.

        Runs the Viterbi recursion, visiting only the positions where a segment ends. Ties are
        broken in favour of the segmentation that ends first.
        """
        transitions = (
            np.rint(self.joins * _QUANTIZATION_SCALE).astype(np.int64).tolist()
        )
        quantized_scores = np.rint(scores * _QUANTIZATION_SCALE).astype(np.int64)
        rows = np.stack(
            [np.arange(len(starts)), starts, stops, labels, quantized_scores], axis=1
        )
        segments_by_end = defaultdict(list)
        backpointers = {}
        best_stops, best_paths = [-1], [(0, None)]
        for segment, start, end, label, score in rows[
            np.argsort(stops, kind="stable")
        ].tolist():
            total, predecessor = best_paths[bisect_left(best_stops, start) - 1]
            for prev_segment, prev_label, prev_total in segments_by_end.get(start, ()):
                if prev_total + transitions[prev_label][label] > total:
                    total = prev_total + transitions[prev_label][label]
                    predecessor = prev_segment
            backpointers[segment] = predecessor
            segments_by_end[end].append((segment, label, total + score))
            if total + score > best_paths[-1][0]:
                best_stops.append(end)
                best_paths.append((total + score, segment))
        path, segment = [], best_paths[-1][1]
        while segment is not None:
            path.append(segment)
            segment = backpointers[segment]
        return np.array(path[::-1], np.int64)

    def marginals(self, batch: SegmentExamples) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-label segment marginals and expected transition counts (forward-backward)."""
        num_sequences = batch.sequence.max() + 1
        max_size = batch.size.max()
        num_labels = len(self.joins)
        length = (batch.first + batch.size).max()
        potentials = np.exp(self.scores(batch.features), dtype=float)
        transitions = np.exp(self.joins)
        lattice = np.zeros((length, max_size, num_sequences, num_labels))
        lattice[batch.first, batch.size - 1, batch.sequence] = potentials

        # Forward pass: total weight of the prefixes where a segment ends, or starts, at each token.
        alpha_end, alpha_start = np.zeros(
            (2, length + max_size + 1, num_sequences, num_labels)
        )
        alpha_outside = np.ones((num_sequences, 1))
        for pos in range(length):
            alpha_start[pos] = alpha_outside + alpha_end[pos] @ transitions
            alpha_end[pos + 1 : pos + 1 + max_size] += alpha_start[pos] * lattice[pos]
            alpha_outside = alpha_outside + alpha_end[pos].sum(axis=1, keepdims=True)

        # Backward pass: total weight of the suffixes that follow a segment, or start with one.
        beta_end = np.ones_like(alpha_end)
        beta_start = np.zeros_like(alpha_end)
        normalizer = np.ones((num_sequences, 1))
        for pos in reversed(range(length)):
            beta_start[pos] = (
                lattice[pos] * beta_end[pos + 1 : pos + 1 + max_size]
            ).sum(axis=0)
            beta_end[pos] = normalizer + beta_start[pos] @ transitions.T
            normalizer = normalizer + beta_start[pos].sum(axis=1, keepdims=True)

        normalized_alpha = (alpha_start / normalizer)[batch.first, batch.sequence]
        segment_probs = (
            normalized_alpha
            * potentials
            * beta_end[batch.first + batch.size, batch.sequence]
        )
        return segment_probs, transitions * (
            (alpha_end / normalizer).reshape(-1, num_labels).T
            @ beta_start.reshape(-1, num_labels)
        )

    def gradients(self, batch: SegmentExamples) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood: expected minus observed counts."""
        score_grads, transition_grads = self.marginals(batch)
        gold_indices = np.flatnonzero(batch.label != OUTSIDE_LABEL)
        sequence, first, size, _, label = (column[gold_indices] for column in batch)
        score_grads[gold_indices, label] -= 1
        is_adjacent = (sequence[1:] == sequence[:-1]) & (
            first[1:] == (first + size)[:-1]
        )
        np.subtract.at(
            transition_grads, (label[:-1][is_adjacent], label[1:][is_adjacent]), 1
        )
        feature_ids = batch.features.ravel()
        features_per_segment = batch.features.shape[1]
        grads_by_label = (
            np.repeat(column, features_per_segment) for column in score_grads.T
        )
        weight_grads = [
            np.bincount(feature_ids, column, len(self.weights))
            for column in grads_by_label
        ]
        return [np.stack(weight_grads, axis=1), transition_grads]

    def fit(
        self,
        examples: SegmentExamples,
        steps: int,
        rng: np.random.Generator,
        batch_size: int = 32,
    ) -> None:
        """Maximize the likelihood of the ground-truth labels on random mini-batches of sequences."""
        _, starts, sizes = np.unique(
            examples.sequence, return_index=True, return_counts=True
        )
        parameters = [self.weights, self.joins]
        optimizer = Adam(parameters, rate=0.15, steps=steps)
        for batch_indices in rng.integers(len(starts), size=(steps, batch_size)):
            rows = concat_ranges(starts[batch_indices], sizes[batch_indices])
            sequence = np.repeat(np.arange(batch_size), sizes[batch_indices])
            gradients = self.gradients(
                SegmentExamples(sequence, *(column[rows] for column in examples[1:]))
            )
            optimizer.step(
                [
                    g / batch_size + _WEIGHT_DECAY * w
                    for g, w in zip(gradients, parameters)
                ]
            )
