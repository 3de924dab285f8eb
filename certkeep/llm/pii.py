"""Detect and mask personally identifiable information (PII).

Regexes match well-formed email and IP addresses, card numbers and international phone numbers. A
semi-Markov conditional random field (CRF) covers what they miss: obfuscated addresses, national
phone formats, mistyped cards, account numbers, secrets, names, streets and birth dates. It scores
each candidate segment as a whole and decodes all boundaries and types jointly. Once a name, secret
or birth date is detected, its other mentions in the same text are labelled too.

Texts are processed independently, so detection needs no shuffle. Model size is bounded by the
training examples.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import sizes_to_bounds, concat_ranges, iter_text_chunks
from certkeep.llm.learning import bounded_sample, sample_text_windows
from certkeep.llm.pii_examples import PII_TYPES, generate_labelled_sentence
from certkeep.llm.pii_mentions import find_mentions
from certkeep.llm.pii_patterns import Span, find_pattern_spans
from certkeep.llm.semi_markov import OUTSIDE_LABEL, SegmentExamples, SemiMarkovCRF
from certkeep.llm.span_features import PII_CUE_PATTERN, TokenizedTexts
from certkeep.llm.workers import configure_python_workers

_PII_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, stop: long, by_pattern: boolean>>"
)
_PII_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_PASSAGE_CHARS = 120
# A feature value gets its own weight if it occurs in enough positive segments or enough overall.
_MIN_TRUE_SEGMENTS = 2
_MIN_SEGMENTS = 40
# Fraction of training segments whose exact shape is masked, to generalize to unseen shapes.
_SHAPE_DROPOUT = 0.3
# Much larger than any transition weight, so transitions never cause a mention to be dropped.
_MENTION_SCORE = 1000.0


class _TokenCoverage:
    """Tracks which tokens are covered by a set of segments."""

    def __init__(self, tokens: TokenizedTexts, first: np.ndarray, last: np.ndarray):
        is_covered = np.zeros(len(tokens.starts), bool)
        is_covered[concat_ranges(first, last + 1 - first)] = True
        self._taken_before = sizes_to_bounds(is_covered)

    def spares(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return a mask of the segments that contain no covered tokens."""
        return self._taken_before[first] == self._taken_before[last + 1]


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and, per feature, a sorted vocabulary of values that have their own weight."""

    vocabularies: list[np.ndarray]
    field: SemiMarkovCRF

    def further_spans(
        self, texts: Sequence[str], known_spans: Sequence[list[Span]]
    ) -> list[list[Span]]:
        """Predict the best labelling of each text's tokens outside its ``known_spans``.

        Other mentions of the predicted values are then added where they do not overlap an existing
        span, preferring longer mentions.
        """
        tokens = TokenizedTexts(texts)
        results = [[] for _ in texts]
        known_ranges = np.array(
            [span[1:] for span in _to_token_spans(tokens, known_spans)], np.int64
        ).reshape(-1, 2)
        predicted = self._best_labelling(
            tokens, _TokenCoverage(tokens, *known_ranges.T)
        )
        mentions = find_mentions(tokens, predicted)
        mentions = mentions[
            :,
            _TokenCoverage(tokens, *np.hstack([known_ranges.T, predicted[:2]])).spares(
                *mentions[:2]
            ),
        ]
        lengths = mentions[1] + 1 - mentions[0]
        mentions = mentions[
            :, self.field.decode(*mentions, _MENTION_SCORE * lengths**2)
        ]

        first, last, label = np.hstack([predicted, mentions])
        text_ids = tokens.text_of[first]
        char_offsets = (
            np.stack([tokens.starts[first], tokens.stops[last]])
            - tokens.origins[text_ids]
        )
        for text_id, type_id, *span in np.vstack(
            [text_ids, label, char_offsets]
        ).T.tolist():
            results[text_id].append((PII_TYPES[type_id], *span))
        return results

    def _best_labelling(
        self, tokens: TokenizedTexts, coverage: _TokenCoverage
    ) -> np.ndarray:
        """Return the segments decoded by the CRF as columns of (first token, last token, type)."""
        viable = []
        for first, last in tokens.candidates():
            is_uncovered = coverage.spares(first, last)
            first = first[is_uncovered]
            last = last[is_uncovered]
            scores = self.field.scores(
                _encode_features(tokens.features(first, last), self.vocabularies)
            )
            row, label = np.nonzero(self.field.is_viable(scores))
            viable.append((first[row], last[row], label, scores[row, label]))
        if not viable:
            return np.zeros((3, 0), np.int64)
        first, last, label, score = map(np.concatenate, zip(*viable))
        # Count line breaks as tokens so that segments on different lines are never adjacent.
        line_breaks = tokens.lines[first]
        selected = self.field.decode(
            first + line_breaks, last + 1 + line_breaks, label, score
        )
        return np.stack([first, last, label])[:, selected]

    def findings(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (kind, start, stop, by_pattern) spans, sorted by type and start."""
        results = []
        for chunk in iter_text_chunks(texts, 1 << 20):
            cue_mask = pc.match_substring_regex(chunk, PII_CUE_PATTERN).fill_null(False)
            candidate_texts = chunk.filter(cue_mask).to_pylist()
            pattern_spans = [find_pattern_spans(text) for text in candidate_texts]
            merged = map(
                _combine_and_sort_spans,
                pattern_spans,
                self.further_spans(candidate_texts, pattern_spans),
            )
            results += [
                next(merged) if has_cue else [] for has_cue in cue_mask.to_pylist()
            ]
        return results


def _combine_and_sort_spans(
    matched: list[Span], learned: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in matched] + [(*span, False) for span in learned]
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))


def _to_token_spans(
    tokens: TokenizedTexts, spans: Sequence[list[Span]]
) -> list[tuple[str, int, int]]:
    """Convert character spans to (type, first overlapping token, last overlapping token)."""
    return [
        (
            pii_type,
            tokens.stops.searchsorted(text_offset + start, "right"),
            tokens.starts.searchsorted(text_offset + stop) - 1,
        )
        for text_offset, text_spans in zip(tokens.origins, spans)
        for pii_type, start, stop in text_spans
    ]


def _encode_features(
    features: list[np.ndarray], vocabularies: list[np.ndarray]
) -> np.ndarray:
    """Map feature values to weight indices, with one out-of-vocabulary index per feature."""
    columns, offset = [], 0
    for values, vocab in zip(features, vocabularies):
        indices = np.searchsorted(vocab, values)
        in_vocab = np.append(vocab, np.uint64(0))[indices] == values
        columns.append(
            offset + np.where(in_vocab, indices, len(vocab)).astype(np.int32)
        )
        offset += len(vocab) + 1
    return np.stack(columns, axis=1)


def fit_pii_model(
    sentences: Sequence[tuple[str, list[Span]]], steps: int = 400, seed: int = 0
) -> PiiModel:
    """Fit a model on short texts, each fully labelled with (one of ``PII_TYPES``, start, stop)."""
    texts, spans = zip(*sentences)
    tokens = TokenizedTexts(texts)
    first, last = map(np.concatenate, zip(*tokens.candidates()))
    label = np.full(len(first), OUTSIDE_LABEL)
    for pii_type, true_first, true_last in _to_token_spans(tokens, spans):
        same_start = slice(*first.searchsorted([true_first, true_first + 1]))
        label[same_start][last[same_start] == true_last] = PII_TYPES.index(pii_type)

    def get_frequent_values(values: np.ndarray, min_count: int) -> np.ndarray:
        distinct, counts = np.unique_counts(values)
        return distinct[counts >= min_count]

    features = tokens.features(first, last)
    is_positive = label != OUTSIDE_LABEL
    vocabularies = [
        np.union1d(
            get_frequent_values(values[is_positive], _MIN_TRUE_SEGMENTS),
            get_frequent_values(values, _MIN_SEGMENTS),
        )
        for values in features
    ]
    text_ids = tokens.text_of[first]
    positions = first - np.searchsorted(tokens.starts, tokens.origins)[text_ids]
    rng = np.random.default_rng(seed)
    shapes, *other_features = features
    train_features = [
        shapes * (rng.random(len(shapes)) >= _SHAPE_DROPOUT),
        *other_features,
    ]
    examples = SegmentExamples(
        text_ids,
        positions,
        last + 1 - first,
        _encode_features(train_features, vocabularies),
        label,
    )
    crf = SemiMarkovCRF(sum(len(vocab) + 1 for vocab in vocabularies), len(PII_TYPES))
    crf.fit(examples, steps, rng)
    return PiiModel(vocabularies, crf)


def train_pii_model(
    docs: DataFrame,
    sample_size: int = 6000,
    steps: int = 400,
    seed: int = 0,
    labelled: Iterable[tuple[str, list[Span]]] = (),
) -> PiiModel:
    """Train on ``sample_size`` synthetic sentences plus any manually ``labelled`` examples.

    Random values are embedded in passages sampled from anywhere in at most ``sample_size``
    documents. Null and empty texts contribute no words, and empty input still produces a model.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), sample_size, seed)
    windows = (
        sample_text_windows(sample, 1, _PASSAGE_CHARS, seed).select("text").dropna()
    )
    passages = sorted(
        text for (text,) in windows.select(_valid_utf8_text()).collect()
    ) or [""]
    rng = Random(seed)
    synthetic = [
        generate_labelled_sentence(passages[n % len(passages)], rng)
        for n in range(sample_size)
    ]
    return fit_pii_model([*synthetic, *labelled], steps, seed)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column of detected spans, replacing any existing column with that name.

    Each span has a ``kind``, a ``start`` and an exclusive ``stop`` in code points, and a
    ``by_pattern`` flag. Spans are sorted in ``PII_TYPES`` order, then by start. Spans from
    different patterns may overlap; model spans never overlap any other span. Ties between
    labellings go to the one that ends first.

    Texts are never truncated, and a null or empty text has no spans. Rows are processed
    independently and all are preserved, including duplicates. Empty input produces empty output.
    """
    configure_python_workers(docs.sparkSession)

    @F.arrow_udf(_PII_SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(model.findings(texts), pa.list_(_PII_SPAN_TYPE))

    return docs.withColumn("pii", find_spans(_valid_utf8_text()))


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a type placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and take the type of the first. Null texts and other columns are
    unchanged.
    """
    configure_python_workers(docs.sparkSession)

    def mask_text(text: str | None, spans: list[tuple]) -> str | None:
        parts, cursor = [], 0
        for pii_type, start, stop, _ in sorted(spans, key=lambda span: span[1]):
            parts += (
                [text[cursor:start], f"<{pii_type.upper()}>"] if start >= cursor else []
            )
            cursor = max(cursor, stop)
        return "".join(parts) + text[cursor:] if spans else text

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), model.findings(texts)), pa.string()
        )

    return docs.withColumn("text", mask_batch(_valid_utf8_text()))
