"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), pooled per document.

Each word has a fixed sparse index vector with a few random +1 and -1 entries. Its word vector is
the sum of its neighbours' index vectors across the corpus, so words used in similar contexts get
similar vectors. Each word is indexed twice: by its hash, and by its word shape, which is still
informative for out-of-vocabulary words. Both tables have a fixed number of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from certkeep.llm.arrays import (
    segment_sums,
    owners,
    pack_ragged,
    iter_text_chunks,
    unpack_ragged,
)
from certkeep.llm.words import WordSpans, hash_words, split_words
from certkeep.llm.workers import configure_python_workers

NUM_WORD_BUCKETS = 1 << 15
EMBEDDING_DIM = 32

_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    bytes(range(0x80, 0x100)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_LENGTH_CLASSES = np.array(
    [0, 0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4, 4, 4, 4, 4, 4, 5]
)
_NUM_EMBEDDING_ROWS = NUM_WORD_BUCKETS + _NUM_BYTE_CLASSES**3 * (
    int(_LENGTH_CLASSES[-1]) + 1
)
_NUM_NONZEROS = 4
_NUM_SLICES = 64


def _get_embedding_indices(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's embedding row indices by hash and by shape.

    The shape combines the word's length class with the classes of its first and last two bytes.
    """
    class_by_byte = np.zeros(256, np.int64)
    for class_id, byte_values in enumerate(_BYTE_CLASSES, 1):
        class_by_byte[list(byte_values)] = class_id
    last = words.starts + words.sizes - 1
    shapes = _LENGTH_CLASSES.take(words.sizes, mode="clip")
    for position in (words.starts, np.maximum(last - 1, words.starts), last):
        shapes = shapes * _NUM_BYTE_CLASSES + class_by_byte[words.data[position]]
    return (
        hash_words(words).view(np.int64) & (NUM_WORD_BUCKETS - 1),
        NUM_WORD_BUCKETS + shapes,
    )


def _generate_index_vectors(seed: int) -> np.ndarray:
    """Return the coordinates of each index vector's nonzero entries, which alternate +1 and -1."""
    block_size = EMBEDDING_DIM // _NUM_NONZEROS
    rng = np.random.default_rng(seed)
    block_ids = rng.permuted(
        np.tile(np.arange(_NUM_NONZEROS)[:, None], _NUM_EMBEDDING_ROWS), axis=0
    )
    return (
        block_ids * block_size + rng.integers(block_size, size=block_ids.shape)
    ).astype(np.int8)


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial word vector sums, split into slices."""
    sums = np.zeros(_NUM_EMBEDDING_ROWS * EMBEDDING_DIM, np.int64)
    coordinates = _generate_index_vectors(seed)
    for texts in (
        chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
    ):
        words = split_words(texts)
        bigram_starts = np.flatnonzero(np.diff(owners(words.bounds)) == 0)
        for rows in _get_embedding_indices(words):
            left = rows[bigram_starts]
            right = rows[bigram_starts + 1]
            for row_offset, neighbour in (
                (left * EMBEDDING_DIM, right),
                (right * EMBEDDING_DIM, left),
            ):
                for i, coordinate in enumerate(coordinates):
                    np.add.at(sums, row_offset + coordinate[neighbour], 1 - 2 * (i % 2))
    if sums.any():
        bounds = np.arange(_NUM_SLICES + 1) * len(sums) // _NUM_SLICES
        yield pa.record_batch(
            {"slice": np.arange(_NUM_SLICES), "sums": pack_ragged(sums, bounds)}
        )


def _sum_slices(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in parts:
        total = total + unpack_ragged(batch["sums"], np.int64)[0].reshape(
            len(batch), -1
        ).sum(axis=0)
    yield pa.record_batch({"slice": batch["slice"][:1], "sums": pack_ragged(total)})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class WordVectors:
    """A 4 MB embedding table with a unit vector per hash bucket and word shape, or zeros if unseen."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, pooled over all of its words.

        For both word hashes and shapes, the features are the mean vector, its norm, the fraction of
        consecutive repeats and the ratio of distinct values to words. The last feature is the log
        word count.
        """
        return np.concatenate(
            [self._pool(split_words(chunk)) for chunk in iter_text_chunks(texts)]
        )

    def _pool(self, words: WordSpans) -> np.ndarray:
        word_counts = np.diff(words.bounds)
        text_ids = owners(words.bounds)
        scale = 1 / np.maximum(word_counts, 1)
        features = []
        for rows in _get_embedding_indices(words):
            keys = text_ids * _NUM_EMBEDDING_ROWS + rows
            distinct, counts = np.unique(keys, return_counts=True)
            bounds = np.searchsorted(
                distinct, np.arange(len(word_counts) + 1) * _NUM_EMBEDDING_ROWS
            )
            vectors = (
                self.table[distinct % _NUM_EMBEDDING_ROWS]
                * counts.astype(np.float32)[:, None]
            )
            means = segment_sums(vectors, bounds) * scale[:, None]
            repeats = np.bincount(
                text_ids[1:][keys[1:] == keys[:-1]], minlength=len(word_counts)
            )
            distinct_ratio = np.diff(bounds) * scale
            features += [
                means,
                np.linalg.norm(means, axis=1),
                repeats * scale,
                distinct_ratio,
            ]
        return np.column_stack([*features, np.log1p(word_counts)]).astype(np.float32)


def train_word_vectors(docs: DataFrame, seed: int = 0) -> WordVectors:
    """Train word vectors by summing the index vectors of each word's neighbours across all texts."""
    configure_python_workers(docs.sparkSession)
    schema = "slice long, sums binary"
    slices = (
        docs.select("text")
        .mapInArrow(lambda batches: _sum_context_vectors(batches, seed), schema)
        .groupBy("slice")
        .applyInArrow(_sum_slices, schema)
        .toArrow()
        .sort_by("slice")
    )
    sums = (
        unpack_ragged(slices["sums"], np.int64)[0]
        if len(slices)
        else np.zeros(_NUM_EMBEDDING_ROWS * EMBEDDING_DIM)
    )
    vectors = _l2_normalize(
        sums.reshape(_NUM_EMBEDDING_ROWS, EMBEDDING_DIM).astype(np.float64)
    )
    # Subtract the mean: all words co-occur with the most frequent ones, so it carries no signal.
    seen = vectors.any(axis=1)
    vectors[seen] -= vectors.sum(axis=0) / max(seen.sum(), 1)
    return WordVectors(_l2_normalize(vectors).astype(np.float32))
