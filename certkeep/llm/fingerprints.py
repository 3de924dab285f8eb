"""Document fingerprints based on polynomial prefix hashes.

A single pass over a text computes the hash of every prefix. Any span can then be hashed in constant
time, and the longest common extension of two positions found by binary search. Positions are in
code points. Three primes give a 96-bit hash, which is enough to avoid accidental collisions but is
not cryptographically secure.

A fingerprint holds a text's length, its hash, and a one-permutation MinHash sketch of its shingles
of ``SPAN`` code points: shingle hashes are bucketed into ``SLOTS`` slots, and each slot keeps 16
bits of its minimum. Two fingerprints can therefore be used both to test for equality and to
estimate how much content the texts share, regardless of its position.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    to_list_array,
    chunk_slices,
)
from certkeep.llm.staging import get_shuffle_partitions
from certkeep.llm.workers import configure_python_workers

# The three largest primes below 2**32, each with an arbitrary base.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

SPAN = 12
SLOTS = 64

_NO_SPAN, _EMPTY_SLOT = 2**32 - 1, "ffff"
_MODULI = np.array(PRIMES, np.uint64)[:, None]
_POWER_TABLE_STRIDE = 1 << 16
_CHUNK_BYTES = 1 << 21
_RANGES_PER_PARTITION = 8


class _PowerTable:
    """Two-level (baby-step, giant-step) lookup table of modular powers, with one base per prime."""

    def __init__(self, bases: list[int]):
        self.small = self._table(bases)
        self._large = self._table(
            [pow(b, _POWER_TABLE_STRIDE, p) for b, p in zip(bases, PRIMES)]
        )

    @staticmethod
    def _table(bases: list[int]) -> np.ndarray:
        table = np.ones_like(_MODULI)
        step = np.array(bases, np.uint64)[:, None]
        while table.shape[1] < _POWER_TABLE_STRIDE:
            table = np.hstack([table, table * step % _MODULI])
            step = step * step % _MODULI
        return table

    def __call__(self, exponents: np.ndarray) -> np.ndarray:
        return (
            self._large[:, exponents // _POWER_TABLE_STRIDE]
            * self.small[:, exponents % _POWER_TABLE_STRIDE]
            % _MODULI
        )


class PolynomialHasher:
    """Lookup tables of powers and inverse powers, built once per task."""

    def __init__(self):
        self.powers = _PowerTable(list(BASES))
        self.inverse_powers = _PowerTable(
            [pow(b, -1, p) for b, p in zip(BASES, PRIMES)]
        )


class PrefixHashes:
    """Prefix hashes for a text column. Methods are vectorized, with one value per text."""

    def __init__(self, texts: pa.Array, hasher: PolynomialHasher):
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        self.lengths = np.array([len(text) for text in strings], np.int64)
        self._origins = sizes_to_bounds(self.lengths)[:-1]
        self._hasher = hasher
        self._prefixes = np.zeros((len(PRIMES), len(code_points) + 1), np.uint32)
        for start in range(0, len(code_points), _POWER_TABLE_STRIDE):
            self._extend(
                start, code_points[start : start + _POWER_TABLE_STRIDE] + np.uint64(1)
            )

    def _extend(self, start: int, digits: np.ndarray) -> None:
        scales = self._hasher.powers(np.array(start)[None])[:, 0]
        for prefixes, powers, scale, prime in zip(
            self._prefixes, self._hasher.powers.small, scales, _MODULI[:, 0]
        ):
            sums = _fast_mod(
                np.cumsum(_fast_mod(digits * powers[: len(digits)], prime)), prime
            )
            prefixes[start + 1 : start + 1 + len(digits)] = _fast_mod(
                sums * scale + prefixes[start], prime
            )

    def spans(self, starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
        """Hash one span per text, returning residues with shape (prime, text)."""
        offsets = self._origins + starts
        shifted = (
            self._prefixes[:, offsets + sizes] + _MODULI - self._prefixes[:, offsets]
        ) % _MODULI
        return shifted * self._hasher.inverse_powers(offsets) % _MODULI

    def digests(self) -> list[str]:
        """Return each text's length and full-text hash as a 32-character hex string."""
        parts = np.vstack([self.lengths.astype(np.uint64), self.spans(0, self.lengths)])
        return [row.tobytes().hex() for row in parts.T.astype(">u4")]

    def _sketches(self) -> np.ndarray:
        """Return 16 bits of the minimum shingle hash per text and slot, using the first prime."""
        prefixes = self._prefixes[0]
        prime = _MODULI[0, 0]
        inverses = self._hasher.inverse_powers
        num_texts = len(self.lengths)
        num_shingles = np.maximum(self.lengths - SPAN + 1, 0)
        # Shingles that cross a text boundary go to an extra row, which is dropped at the end.
        rows = np.stack(
            [np.arange(num_texts), np.full(num_texts, num_texts)], axis=1
        ).astype(np.int32)
        slot_offsets = np.repeat(
            SLOTS * rows,
            np.stack([num_shingles, self.lengths - num_shingles]).T.ravel(),
        )
        min_hashes = np.full((num_texts + 1) * SLOTS, _NO_SPAN, np.uint32)
        for start in range(0, len(prefixes) - SPAN, _POWER_TABLE_STRIDE):
            end_prefixes = prefixes[start + SPAN : start + SPAN + _POWER_TABLE_STRIDE]
            shifted = _fast_mod(
                end_prefixes + prime - prefixes[start : start + len(end_prefixes)],
                prime,
            )
            scale = inverses(np.array([start]))[0, 0]
            unscaled = _fast_mod(
                shifted * inverses.small[0, : len(end_prefixes)], prime
            )
            hashes = _fast_mod(unscaled * scale, prime).astype(np.uint32)
            np.minimum.at(
                min_hashes,
                slot_offsets[start : start + len(end_prefixes)] + hashes % SLOTS,
                hashes,
            )
        return (min_hashes.reshape(-1, SLOTS)[:-1] // SLOTS).astype(">u2")

    def fingerprints(self) -> list[str]:
        """Return each text's digest followed by its sketch, as a hex string."""
        return [
            digest + sketch.tobytes().hex()
            for digest, sketch in zip(self.digests(), self._sketches())
        ]


def _fast_mod(values: np.ndarray, prime: np.uint64) -> np.ndarray:
    """Compute ``values % prime`` in place. NumPy vectorizes division by a scalar but not modulo."""
    values -= values // prime * prime
    return values


def _common_extension_length(
    left: PrefixHashes,
    left_at,
    right: PrefixHashes,
    right_at,
    most: np.ndarray,
    backward=False,
) -> np.ndarray:
    """Binary search for the longest common extension of two positions, capped at ``most``.

    If ``backward`` is set, match the text before the positions instead.
    """
    low, high = np.zeros_like(most), most
    while (low < high).any():
        mid = (low + high + 1) // 2
        shift = mid * backward
        is_equal = (
            left.spans(left_at - shift, mid) == right.spans(right_at - shift, mid)
        ).all(axis=0)
        low = np.where(is_equal, mid, low)
        high = np.where(is_equal, high, mid - 1)
    return low


def _prefix_suffix_similarity(left: PrefixHashes, right: PrefixHashes) -> np.ndarray:
    min_len = np.minimum(left.lengths, right.lengths)
    max_len = np.maximum(left.lengths, right.lengths)
    prefix_len = _common_extension_length(left, 0, right, 0, min_len)
    suffix_len = _common_extension_length(
        left, left.lengths, right, right.lengths, min_len - prefix_len, backward=True
    )
    return np.where(
        max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
    )


def _iter_prefix_hashes(
    columns: list[pa.Array], hasher: PolynomialHasher
) -> Iterator[tuple[slice, list[PrefixHashes]]]:
    offsets = sum(flatten_bytes(column)[1] for column in columns)
    for chunk in chunk_slices(offsets, _CHUNK_BYTES):
        yield chunk, [PrefixHashes(column[chunk], hasher) for column in columns]


def _text_struct(*columns: Column | str) -> Column:
    return F.struct(
        *(F.concat(text).alias(f"text{i}") for i, text in enumerate(columns))
    )


def compare(text: Column | str, *others: Column | str) -> Column:
    """Fingerprint text columns and compute each one's prefix/suffix similarity to the first.

    Returns a struct of two arrays with one entry per argument: ``fingerprints``, which are equal
    for equal texts, and ``shared_ends``, the fraction of the longer text covered by the common
    prefix and suffix. Nulls are treated as empty strings, and two empty strings have similarity 1.
    Texts are never truncated. As a column expression, this does not affect rows or other columns.
    """
    configure_python_workers(SparkSession.active())

    @F.arrow_udf("fingerprints array<string>, shared_ends array<double>")
    def compare_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = PolynomialHasher()
        for batch in batches:
            fingerprints, similarities = [], []
            for _, column_hashes in _iter_prefix_hashes(batch.flatten(), hasher):
                fingerprints += chain(
                    *zip(*(hashes.fingerprints() for hashes in column_hashes))
                )
                similarities += chain(
                    *zip(
                        *(
                            _prefix_suffix_similarity(column_hashes[0], hashes).tolist()
                            for hashes in column_hashes
                        )
                    )
                )
            offsets = np.arange(len(batch) + 1) * batch.type.num_fields
            fields = [
                to_list_array(values, offsets)
                for values in (fingerprints, similarities)
            ]
            yield pa.StructArray.from_arrays(fields, ["fingerprints", "shared_ends"])

    return compare_texts(_text_struct(text, *others))


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of the full text, treating null as the empty string."""
    return compare(text)["fingerprints"][0]


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of shingles that two texts share from their fingerprints.

    The result is 1 only for equal texts, and null if either fingerprint is null. A text shorter
    than ``SPAN`` has similarity 0 to any different text.
    """

    def extract_slots(fingerprint_col: Column | str) -> Column:
        return F.regexp_extract_all(
            F.right(fingerprint_col, F.lit(4 * SLOTS)), F.lit("...."), 0
        )

    def make_counts(filled: Column, matching: Column) -> Column:
        return F.struct(
            filled.cast("int").alias("filled"), matching.cast("int").alias("agreeing")
        )

    def compare_slots(a: Column, b: Column) -> Column:
        filled = F.least(a, b) != _EMPTY_SLOT
        return make_counts(filled, filled & (a == b))

    similarity = F.aggregate(
        F.zip_with(extract_slots(left), extract_slots(right), compare_slots),
        make_counts(F.lit(0), F.lit(0)),
        lambda acc, slot: make_counts(
            acc.filled + slot.filled, acc.agreeing + slot.agreeing
        ),
        lambda acc: 2 * acc.agreeing / (acc.filled + acc.agreeing + 1),
    )
    return F.when(F.concat(left) == F.concat(right), 1.0).otherwise(similarity)


def _apply_at_positions(
    func: Callable[..., np.ndarray], texts: Column, *int_cols: Column
) -> Column:
    """Apply ``func`` to a pair of texts at the positions given by the first two ``int_cols``.

    ``func`` receives each text's prefix hashes and position, the shorter of the two remaining
    lengths, and any further ``int_cols``. A null or out-of-bounds position has remaining length 0.
    """

    @F.arrow_udf("long")
    def apply_func(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = PolynomialHasher()
        for text_pairs, int_args in batches:
            values = np.array(
                [arg.fill_null(-1).to_numpy() for arg in int_args.flatten()], np.int64
            )
            results = np.zeros(len(text_pairs), np.int64)
            for chunk, (left, right) in _iter_prefix_hashes(
                text_pairs.flatten(), hasher
            ):
                lengths = np.array([left.lengths, right.lengths])
                positions = values[:2, chunk]
                starts = np.where(
                    positions < 0, lengths, np.minimum(positions, lengths)
                )
                max_len = (lengths - starts).min(axis=0)
                results[chunk] = func(
                    left, starts[0], right, starts[1], max_len, *values[2:, chunk]
                )
            yield pa.array(results)

    return apply_func(
        texts,
        F.struct(*(n.cast("long").alias(f"n{i}") for i, n in enumerate(int_cols))),
    )


def common_extension(
    left: Column | str, left_at: Column, right: Column | str, right_at: Column
) -> Column:
    """Return the length in code points of the longest common extension of two 0-based positions.

    The result is 0 if a text or position is null, or if a position is out of bounds.
    """
    return _apply_at_positions(
        _common_extension_length, _text_struct(left, right), left_at, right_at
    )


def spans_equal(
    left: Column | str,
    left_at: Column,
    right: Column | str,
    right_at: Column,
    size: Column,
) -> Column:
    """Check whether two spans of ``size`` code points are equal, using a single hash comparison.

    Spans of size 0 are always equal. Otherwise, the result is false if any argument is null or
    either span is out of bounds.
    """

    def hashes_match(
        left_hashes: PrefixHashes,
        left_start,
        right_hashes: PrefixHashes,
        right_start,
        max_len,
        span_len,
    ) -> np.ndarray:
        clipped_len = span_len.clip(0, max_len)
        matches = left_hashes.spans(left_start, clipped_len) == right_hashes.spans(
            right_start, clipped_len
        )
        return (clipped_len == span_len) & matches.all(axis=0)

    return (
        _apply_at_positions(
            hashes_match, _text_struct(left, right), left_at, right_at, size
        )
        > 0
    )


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next document in id order.

    The last document wraps around to the first. Null texts become empty strings, rows with the same
    id are ordered by text, and rows with a null id get an empty ``next_text``. Ids are
    range-partitioned by quantile, and the first document of each range is replicated to the
    previous range, so only one shuffle is needed.
    """
    configure_python_workers(docs.sparkSession)
    df = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    percentages = F.expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(num_ranges))})"
    )
    min_id, quantiles = df.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", percentages, 4 * num_ranges)
    ).first()
    range_starts = np.unique(np.array([min_id or 0, *(quantiles or [])], np.int64))

    @F.arrow_udf("own long, previous long")
    def assign_ranges(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(0).to_numpy()
        has_id = np.asarray(ids.is_valid())
        range_ids = np.searchsorted(range_starts, values, "right") - 1
        previous_range_ids = pa.array(
            (range_ids - 1) % len(range_starts),
            mask=~has_id | (range_starts[range_ids] != values),
        )
        fields = [pa.array(range_ids, mask=~has_id), previous_range_ids]
        return pa.StructArray.from_arrays(fields, ["own", "previous"])

    primary_range = F.coalesce(
        "at.own", -1 - F.pmod(F.xxhash64("text"), F.lit(num_ranges))
    )
    exploded_ranges = F.posexplode(
        F.array_compact(F.array(primary_range, "at.previous"))
    )
    window = Window.partitionBy("range").orderBy("borrowed", "doc_id", "text")
    next_text = F.when(F.col("range") >= 0, F.lead("text").over(window)).otherwise("")
    return (
        df.withColumn("at", assign_ranges("doc_id"))
        .select("doc_id", "text", exploded_ranges.alias("borrowed", "range"))
        .withColumn("next_text", next_text)
        .filter("borrowed = 0")
        .select("doc_id", "text", "next_text")
    )
