"""Candidate span generation and span-level feature extraction for PII detection.

A token is a run of letters and digits, or any other single non-whitespace character. A candidate
span lies within one line, has at most ``MAX_SPAN_TOKENS`` tokens and ``MAX_BLANKS`` whitespace
gaps, and contains a PII cue. Offsets are in code points.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from certkeep.llm.arrays import (
    sizes_to_bounds,
    extend_hash,
    segment_sums,
    concat_ranges,
    splitmix64,
)

MAX_SPAN_TOKENS = 16
MAX_BLANKS = 7
# Matches digits, plain and obfuscated email separators, an access key prefix, and titles or phrases
# that precede a name. The cue is the token in which a match ends.
PII_CUE_PATTERN = (
    r"[0-9]+|@|[(\[]at[)\]]| dot [a-z]|AKIA"
    r"|(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear|Name:|name is)\.? [^\x00-\x40a-z]"
)

_SPACE = 0
_MARK = 1
_DIGIT = 2
_UPPER = 4
_LOWER = 8
_ATTACHED, _BLANK, _NEW_LINE = 0, 1, 2
_NUM_CODE_POINTS = 0x110000
# Lower edges of the length bins, for alphabetic words and for everything else.
_WORD_LENGTH_BINS = (2, 3, 24)
_SPAN_LENGTH_BINS = (2, 3, 5, 8, 12, 16, 24, 32, 48)
# Offsets from the end of a token. The suffix identifies the type of a compound such as "Lindenweg".
_ENDING = (1, 2, 3)
_SPAN_START_BATCH_SIZE = 1 << 13


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _MARK


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    return reduce(extend_hash, (part.astype(np.uint64) for part in parts))


class TokenizedTexts:
    """The tokens of a batch of texts joined by newlines; text ``i`` starts at ``origins[i]``."""

    def __init__(self, texts: Sequence[str]):
        joined = self._joined = "\n" + "\n".join(texts) + "\n"
        self.origins = 1 + sizes_to_bounds([len(text) + 1 for text in texts])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.int64)
        distinct_code_points = np.flatnonzero(np.bincount(code_points))
        class_lookup = np.zeros(distinct_code_points[-1] + 1, np.uint8)
        class_lookup[distinct_code_points] = [
            _classify_character(chr(code_point)) for code_point in distinct_code_points
        ]
        char_classes = class_lookup[code_points]
        is_continuation = (char_classes[1:] > _MARK) & (char_classes[:-1] > _MARK)
        self.starts = 1 + np.flatnonzero(
            (char_classes[1:] != _SPACE) & ~is_continuation
        )
        self.stops = 1 + np.flatnonzero(
            (char_classes[:-1] != _SPACE) & ~is_continuation
        )
        self.lines = np.searchsorted(
            np.flatnonzero(code_points == ord("\n")), self.starts
        )
        self.text_of = np.searchsorted(self.origins, self.starts, "right") - 1
        cue_ends = [match.end() for match in re.finditer(PII_CUE_PATTERN, joined)]
        self._cues = np.unique(np.searchsorted(self.stops, cue_ends))

        sizes = self.stops - self.starts
        is_non_space = char_classes != _SPACE
        bounds = sizes_to_bounds(sizes)
        first_char_classes = char_classes[self.starts]
        self._digits = segment_sums(
            (char_classes[is_non_space] == _DIGIT).astype(np.int64), bounds
        )
        # Setting the 0x20 bit lowercases ASCII letters.
        self._words = segment_sums(
            splitmix64(
                (code_points[is_non_space] | 0x20) + (concat_ranges(0, sizes) << 21)
            ),
            bounds,
        )
        self._endings = _combine_hashes(
            *(code_points[np.maximum(self.stops - n, self.starts)] for n in _ENDING)
        )
        self._made_of = np.bitwise_or.reduceat(char_classes, self.starts).astype(
            np.int64
        )
        self._kinds = np.where(
            first_char_classes == _MARK,
            code_points[self.starts],
            _NUM_CODE_POINTS + self._made_of,
        )
        length_bin = np.select(
            [self._made_of == _DIGIT, self._digits == 0],
            [np.minimum(sizes, 20), np.digitize(sizes, _WORD_LENGTH_BINS)],
            np.digitize(sizes, _SPAN_LENGTH_BINS),
        )
        self._shapes = self._kinds * 32 + length_bin
        self._gaps = np.where(
            char_classes[self.starts - 1] == _SPACE, _BLANK, _ATTACHED
        )
        self._gaps[np.diff(self.lines, prepend=0) > 0] = _NEW_LINE
        token_stats = [self._gaps != _ATTACHED, self._digits, self._made_of == _LOWER]
        token_stats += [
            self._made_of >= _UPPER,
            *(self._kinds == ord(char) for char in "@.:"),
        ]
        self._totals = np.stack([sizes_to_bounds(stat) for stat in token_stats])

    def spelled(self, first: int, last: int) -> str:
        """Return the text of the span from token ``first`` to token ``last``, inclusive."""
        return self._joined[self.starts[first] : self.stops[last]]

    def namesakes(self, token_indices: Sequence[int]) -> np.ndarray:
        """Return all case-insensitive occurrences of the given tokens within their own texts."""
        word_keys = _combine_hashes(self._words, self.text_of)
        return np.flatnonzero(np.isin(word_keys, word_keys[token_indices]))

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the first and last token indices of all candidate spans, in order."""
        starts = np.unique(
            (self._cues[:, None] - np.arange(MAX_SPAN_TOKENS)).clip(min=0)
        )
        cumulative_gaps = self._totals[0, 1:]
        for offset in range(0, len(starts), _SPAN_START_BATCH_SIZE):
            first = starts[offset : offset + _SPAN_START_BATCH_SIZE]
            next_cue = self._cues[np.searchsorted(self._cues, first)]
            line_end = np.searchsorted(self.lines, self.lines[first], "right")
            gap_limit_end = np.searchsorted(
                cumulative_gaps, cumulative_gaps[first] + MAX_BLANKS, "right"
            )
            stop = np.minimum.reduce([first + MAX_SPAN_TOKENS, line_end, gap_limit_end])
            counts = (stop - next_cue).clip(min=0)
            yield np.repeat(first, counts), concat_ranges(next_cue, counts)

    def features(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Return one array of per-span hashes for each feature template, span shape first."""
        span_features = self._whole(first, last)
        return [
            _combine_hashes(*parts)
            for parts in (*span_features, *self._edge(first, -1), *self._edge(last, 1))
        ]

    def _whole(
        self, first: np.ndarray, last: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        _, num_digits, num_lowercase, num_alpha, *punctuation_counts = (
            self._totals[:, last + 1] - self._totals[:, first]
        )
        num_gaps = self._totals[0, last + 1] - self._totals[0, first + 1]
        length_bin = np.digitize(
            self.stops[last] - self.starts[first], _SPAN_LENGTH_BINS
        )
        return [
            (self._pattern(self._shapes, first, last),),
            (self._pattern(self._kinds, first, last),),
            (last - first, num_gaps),
            (num_digits.clip(max=30), num_alpha > 0),
            (length_bin, np.minimum(last - first, 3), num_digits > 0, num_alpha > 0),
            (*(count.clip(max=4) for count in punctuation_counts), num_gaps > 0),
            (num_lowercase, num_gaps),
            (self._shapes[first], self._shapes[last], num_gaps > 0),
            (self._endings[first], self._kinds[first], self._kinds[last], last - first),
        ]

    def _pattern(
        self, values: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Hash each span's sequence of token values together with the gaps between its tokens."""
        starts, start_indices = np.unique(first, return_inverse=True)
        prefix_hashes = [splitmix64(values[starts])]
        for offset in range(1, MAX_SPAN_TOKENS):
            positions = np.minimum(starts + offset, len(values) - 1)
            prefix_hashes.append(
                _combine_hashes(
                    prefix_hashes[-1], 4 * values[positions] + self._gaps[positions]
                )
            )
        return np.stack(prefix_hashes)[last - first, start_indices]

    def _edge(self, token: np.ndarray, direction: int) -> list[tuple[np.ndarray, ...]]:
        """Return features of each span's boundary token and its context on the same line."""

        def get_context(values: np.ndarray, distance: int) -> np.ndarray:
            positions = (token + direction * distance).clip(0, len(values) - 1)
            is_valid = (positions == token + direction * distance) & (
                self.lines[positions] == self.lines[token]
            )
            return np.where(is_valid, values[positions], 0)

        near_gap, far_gap = (
            get_context(self._gaps + 1, offset + (direction > 0)) for offset in (0, 1)
        )
        return [
            (self._words[token],),
            (get_context(self._words, 1),),
            (get_context(self._words, 2),),
            (get_context(self._words, 3),),
            (self._kinds[token], near_gap),
            (self._kinds[token], near_gap, get_context(self._kinds, 1)),
            (
                near_gap,
                get_context(self._kinds, 1),
                far_gap,
                get_context(self._made_of, 2),
            ),
        ]
