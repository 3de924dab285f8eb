"""Word shingles and their circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from certkeep.llm.arrays import extend_hash, iter_text_chunks
from certkeep.llm.words import hash_lowercase_words

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_words`` words as sorted 64-bit hashes.

    A shorter text has a single shingle containing all its words. A text with no words has none.
    """
    for chunk in iter_text_chunks(texts):
        word_hashes, bounds = hash_lowercase_words(chunk)
        padded = np.insert(word_hashes, np.repeat(bounds[1:], shingle_words), 0)
        shingles = padded[:-shingle_words]
        for shift in range(1, shingle_words):
            shingles = extend_hash(shingles, padded[shift : shift - shingle_words])
        starts = bounds[:-1] + shingle_words * np.arange(len(chunk))
        for start, num_words in zip(starts.tolist(), np.diff(bounds).tolist()):
            hashes = np.sort(
                shingles[
                    start : start
                    + max(num_words - shingle_words + 1, min(num_words, 1))
                ]
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class CirculantMinHash:
    """MinHash that derives every signature coordinate from just two permutations.

    The first permutes the shingles. Coordinate ``k`` is their minimum under the second, circularly
    shifted by ``k`` positions, so a shingle's values for all coordinates are contiguous in memory.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        signature_length = bands * rows
        self._shape = (bands, rows)
        self._scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        values = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        self._shifted = sliding_window_view(
            np.concatenate([values, values[: signature_length - 1]]), signature_length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._scatter[shingles.view(np.int64) & (_UNIVERSE_SIZE - 1)]
        min_hashes = np.full(self._shifted.shape[1], _UNIVERSE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            batch = self._shifted[positions[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, batch.min(axis=0), out=min_hashes)
        return min_hashes

    def bits(self, shingles: np.ndarray) -> np.ndarray:
        """Return the 1-bit MinHash signature (Li and König, 2010), packed into 64-bit words."""
        signature = self.signature(shingles).astype(np.uint64)
        rehashed = extend_hash(np.arange(len(signature), dtype=np.uint64), signature)
        return np.packbits(rehashed & np.uint64(1)).view(np.int64)

    def band_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per set and band. Signatures that match in a band share its key."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        keys = np.arange(self._shape[0], dtype=np.uint64)
        for coordinates in np.moveaxis(signatures.reshape(-1, *self._shape), 2, 0):
            keys = extend_hash(keys, coordinates)
        return keys.view(np.int64)
