"""Tokenization of text columns with a ``tokenizers`` vocabulary file."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from certkeep.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    pack_ragged,
    concat_ranges,
    iter_text_chunks,
)

_WORDS_PER_PHRASE = 48


class ColumnTokenizer:
    """Computes the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for a text column.

    A plain byte-level vocabulary never merges a word with the whitespace or punctuation after it.
    With such a vocabulary, each distinct word in a column is tokenized only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text offsets for each chunk of texts. Nulls have no tokens."""
        if self._token_bytes is None:
            for chunk in iter_text_chunks(texts):
                ids_per_text = [self._ids(text or "") for text in chunk.to_pylist()]
                yield np.concatenate(ids_per_text), sizes_to_bounds(
                    [len(ids) for ids in ids_per_text]
                )
            return
        chunks = [_pretokenize(chunk) for chunk in iter_text_chunks(texts)]
        words = pa.concat_arrays([words for words, _ in chunks]).dictionary_encode()
        ids, bounds = self._encode_words(words.dictionary)
        tokens_per_word = np.diff(bounds)
        chunk_ends = np.cumsum([len(words) for words, _ in chunks])
        for word_indices, (_, text_bounds) in zip(
            np.split(words.indices.to_numpy(), chunk_ends), chunks
        ):
            counts = tokens_per_word[word_indices]
            yield ids[concat_ranges(bounds[word_indices], counts)], sizes_to_bounds(
                counts
            )[text_bounds]

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as short phrases, joining them only where the tokenizer will split again."""
        data, byte_bounds = flatten_bytes(words)
        is_phrase_boundary = ~_find_safe_split_points(data)[byte_bounds]
        is_phrase_boundary[::_WORDS_PER_PHRASE] = True
        phrases = (
            pack_ragged(data, byte_bounds[is_phrase_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        ids_per_phrase = (self._ids(phrase) for phrase in phrases)
        ids = np.concatenate([self._ids(""), *ids_per_phrase])
        return ids, np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), byte_bounds
        )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless the vocabulary is plain byte-level."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    size_lookup = np.zeros(max(sizes) + 1, np.int64)
    size_lookup[list(sizes)] = list(sizes.values())
    return size_lookup


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently tokenizable words; return them with per-text offsets."""
    data, text_bounds = flatten_bytes(texts)
    split_mask = _find_safe_split_points(data)
    split_mask[text_bounds] = True
    split_points = np.flatnonzero(split_mask)
    return pack_ragged(data, split_points), np.searchsorted(split_points, text_bounds)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries that no token can span, whatever the surrounding text."""
    # No two-byte UTF-8 character from U+00C0 onward is whitespace.
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_non_space[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    split_mask[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return split_mask
