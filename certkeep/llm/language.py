"""Language identification with a byte-level bidirectional GRU.

The network is trained on windows drawn from the full texts of a bounded sample. At inference it
processes each full text in both directions and averages the per-byte probabilities.

NumPy needs large batches to be efficient, so each text is split into segments that are processed in
parallel, starting from estimates of the hidden states at their boundaries. Segments whose initial
states differ from their neighbours' final states are recomputed until all boundaries converge. The
result matches a single sequential pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    segment_sums,
    owners,
    concat_ranges,
    iter_text_chunks,
)
from certkeep.llm.columns import deterministic_uniform, with_struct_fields
from certkeep.llm.gru import ByteGru
from certkeep.llm.learning import sample_text_windows
from certkeep.llm.workers import configure_python_workers

UNDETERMINED = "und"
WINDOW = 64

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_STEP = 64
_STRETCH = 4096
_SEGMENT_BATCH_SIZE = 512
_MAX_VOTES_PER_BATCH = 1 << 23
# Warm-up bytes used to estimate an initial state, which is accepted if within rounding error.
_RUN_UP = 320
_TOLERANCE = 1e-4
_TEXT_BATCH_BYTES = 32 << 20


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the ``width`` bytes starting at each position, right-padded with spaces."""
    return sliding_window_view(
        np.append(data, np.full(width, ord(" "), np.uint8)), width
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels."""

    languages: tuple[str, ...]
    network: ByteGru

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-language probabilities, averaged over all of its bytes."""
        data, text_bounds = flatten_bytes(pc.utf8_lower(texts))
        windows = _sliding_windows(data, _STRETCH)
        lengths = np.diff(text_bounds)
        segment_bounds = sizes_to_bounds(-(-lengths // _STRETCH))
        text_idx = owners(segment_bounds)
        segment_counts = np.diff(segment_bounds)
        starts = (
            text_bounds[text_idx]
            + lengths[text_idx]
            * concat_ranges(0, segment_counts)
            // segment_counts[text_idx]
        )
        sizes = np.diff(starts, append=len(data))
        left = np.flatnonzero(text_idx[1:] == text_idx[:-1])
        right = left + 1

        initial_states = self._blank_states(len(starts))
        final_states = self._blank_states(len(starts))
        for offset in range(0, len(left), _SEGMENT_BATCH_SIZE):
            batch_idx = right[offset : offset + _SEGMENT_BATCH_SIZE]
            warmup_windows = (
                windows[starts[batch_idx] + shift, :_RUN_UP] for shift in (-_RUN_UP, 0)
            )
            initial_states[batch_idx, 0], initial_states[batch_idx - 1, 1] = (
                self.network.run_up(*warmup_windows).swapaxes(1, 2)
            )

        prob_sums = np.zeros((len(starts), len(self.languages)))
        stale = np.arange(len(starts))
        while len(stale):
            segments = (starts[stale], sizes[stale], initial_states[stale])
            prob_sums[stale], final_states[stale] = self._read(windows, *segments)
            propagated_states = self._blank_states(len(starts))
            propagated_states[right, 0], propagated_states[left, 1] = (
                final_states[left, 0],
                final_states[right, 1],
            )
            stale = np.flatnonzero(
                (np.abs(propagated_states - initial_states) > _TOLERANCE).any(
                    axis=(1, 2)
                )
            )
            initial_states[stale] = propagated_states[stale]
        return segment_sums(prob_sums, segment_bounds) / np.maximum(lengths, 1)[:, None]

    def _blank_states(self, count: int) -> np.ndarray:
        return np.zeros((count, 2, self.network.hidden), np.float32)

    def _read(
        self,
        windows: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        initial_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's summed probabilities and final states, batching by length."""
        prob_sums = np.zeros((len(starts), len(self.languages)))
        final_states = np.empty_like(initial_states)
        order = np.argsort(sizes, kind="stable")
        batch_size = min(
            _SEGMENT_BATCH_SIZE,
            1 + _MAX_VOTES_PER_BATCH // (_STRETCH * len(self.languages)),
        )
        for offset in range(0, len(order), batch_size):
            batch_idx = order[offset : offset + batch_size]
            inputs = windows[starts[batch_idx], : sizes[batch_idx[-1]]]
            states = initial_states[batch_idx]
            prob_sums[batch_idx], last_states = self.network.read(
                inputs, sizes[batch_idx], np.moveaxis(states, 0, 2)
            )
            final_states[batch_idx] = np.moveaxis(last_states, 2, 0)
        return prob_sums, final_states


def _sample_training_windows(
    docs: DataFrame, size: int, windows: int, max_languages: int, seed: int
) -> pa.Table:
    """Sample about ``windows`` text windows from at most ``size`` documents, balanced by language."""
    labelled = docs.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    fraction_entries = [
        F.lit(value)
        for lang, n in lang_counts
        for value in (lang, size / len(lang_counts) / n)
    ]
    fraction = (
        F.create_map(*fraction_entries)[F.col("lang")] if lang_counts else F.lit(0)
    )
    sample_key = deterministic_uniform(F.lit(seed), "doc_id")
    windows_per_doc = math.ceil(
        windows / max(sum(min(n, size / len(lang_counts)) for _, n in lang_counts), 1)
    )
    sample = labelled.filter(
        (sample_key < fraction) & F.col("text").rlike(_LETTER_PATTERN)
    )
    return (
        sample_text_windows(sample, windows_per_doc, WINDOW, seed)
        .select(sample_key.alias("draw"), "lang", "text")
        .orderBy("draw", "lang", "text")
        .limit(min(size, sum(n for _, n in lang_counts)) * windows_per_doc)
        .toArrow()
    )


def train_language_model(
    docs: DataFrame,
    sample_size: int = 20_000,
    steps: int = 400,
    hidden: int = 12,
    max_languages: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full ``text`` of at most ``sample_size`` documents.

    Rows with a null language or no letters are ignored; if no rows remain, the model predicts
    ``und``. Increase ``hidden`` (units per direction) and ``steps`` when there are many languages.
    """
    sample = _sample_training_windows(
        docs, sample_size, steps * _WINDOWS_PER_STEP, max_languages, seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru(max(len(languages), 1), hidden, embedding=8, random=rng)
    if len(languages) > 1:
        data, bounds = flatten_bytes(pc.utf8_lower(sample["text"]))
        sizes = np.minimum(np.diff(bounds), WINDOW)
        starts = bounds[:-1] + rng.integers(np.diff(bounds) - sizes + 1)
        network.fit(
            _sliding_windows(data, WINDOW)[starts],
            sizes,
            labels,
            steps,
            rng,
            _WINDOWS_PER_STEP,
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its mean probability ``score``, overwriting columns with those names.

    Texts that are null or contain no letters get ``und`` with score 0. Ties are broken by language
    name. Each row is classified independently on its full text, without truncation. All rows are
    preserved, including duplicates, and an empty input returns no rows.
    """
    configure_python_workers(docs.sparkSession)
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _TEXT_BATCH_BYTES)
        probs = np.concatenate([model.probabilities(chunk) for chunk in chunks])
        labels = pa.array(model.languages).take(probs.argmax(axis=1))
        scores = pa.array(probs.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    prediction = undetermined
    if model.languages:
        prediction = F.when(
            F.col("text").rlike(_LETTER_PATTERN), predict("text")
        ).otherwise(undetermined)
    return with_struct_fields(docs, prediction, ("lang_pred", "score"))
