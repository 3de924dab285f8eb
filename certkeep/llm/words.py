"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certkeep.llm.arrays import (
    sizes_to_bounds,
    sliding_uint64,
    extend_hash,
    flatten_bytes,
    segment_sums,
    concat_ranges,
)


class WordSpans(NamedTuple):
    """The byte range of each word in ``data``, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""
    data, text_bounds = flatten_bytes(texts)
    return _find_word_spans(
        data, text_bounds, (data != 0x20) & (data - np.uint8(0x09) > 0x04)
    )


def split_terms(texts: pa.Array) -> WordSpans:
    """Split ASCII-lowercased texts into maximal runs of digits, letters and non-ASCII characters."""
    data, text_bounds = flatten_bytes(pc.ascii_lower(texts))
    is_digit = data - np.uint8(ord("0")) < 10
    is_letter = data - np.uint8(ord("a")) < 26
    return _find_word_spans(data, text_bounds, is_digit | is_letter | (data > 0x7F))


def _find_word_spans(
    data: np.ndarray, text_bounds: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    stops = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return WordSpans(data, starts, stops - starts, np.searchsorted(starts, text_bounds))


def to_word_array(words: WordSpans) -> pa.Array:
    """Convert word spans to an Arrow binary array with one element per word."""
    offsets = np.full(2 * len(words.starts) + 1, len(words.data), np.int64)
    offsets[:-1:2], offsets[1::2] = words.starts, words.starts + words.sizes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    words_and_separators = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def hash_words(words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all of its bytes."""
    chunks = sliding_uint64(words.data)

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return extend_hash(
            remaining_bytes.astype(np.uint64), chunks[starts] << excess_bits
        )

    hashes = hash_chunks(words.starts, words.sizes)
    long_word_indices = np.flatnonzero(words.sizes > 8)
    num_tail_chunks = (words.sizes[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, num_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = hash_chunks(
        words.starts[word_indices] + chunk_offsets,
        words.sizes[word_indices] - chunk_offsets,
    )
    hashes[long_word_indices] += segment_sums(
        tail_hashes, sizes_to_bounds(num_tail_chunks)
    )
    return hashes


def hash_lowercase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the ASCII-lowercased words and the per-text offsets into them."""
    words = split_words(pc.ascii_lower(texts))
    return hash_words(words), words.bounds
