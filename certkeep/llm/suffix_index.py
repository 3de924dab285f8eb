"""An LSM-style index of sparse suffix arrays for finding candidate long duplicate substrings.

A full suffix index would be many times larger than the corpus. Instead, each window of
``min_bytes`` bytes selects one suffix that starts inside it, based only on its content (a
minimizer). Identical windows select the same suffix, so every duplicate of that length appears as
two sampled suffixes with a common prefix. A suffix's context is the span of the windows that
selected it.

Each suffix array is a table bucketed and sorted by a prefix of up to ``MAX_PREFIX_BYTES`` bytes.
Suffixes with the same prefix are aggregated into one row with their count, one location and their
minimum and maximum context hash, so frequent passages cannot skew a bucket. All arrays use the same
bucketing, so joining or merging them needs no shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    pack_ragged,
    run_start_mask,
    split_text_batches,
)
from certkeep.llm.staging import write_sorted_staging_table
from certkeep.operators.selection import union_all

MAX_PREFIX_BYTES = 32

_LOCATION_COLUMNS = ("doc", "version", "start")
_SUFFIX_SCHEMA = (
    "prefix binary, count long, context long, doc long, version long, start int, size int,"
    " stop int, beyond int"
)


def _select_minimizers(
    data: np.ndarray, window_size: int, prefix_bytes: int
) -> np.ndarray:
    """Return the lowest-hash position in each sliding window, taking the leftmost on ties."""
    ranks = sliding_uint64(data) << np.uint64(8 * max(8 - prefix_bytes, 0))
    ranks ^= ranks >> np.uint64(29)
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks.view("<u4")[::2] = np.arange(len(data), dtype=np.uint32)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    return ranks.astype(np.uint32)


def _sample_batch_suffixes(
    batch: pa.RecordBatch, min_bytes: int, lookahead_bytes: int
) -> pa.RecordBatch:
    data, bounds = flatten_bytes(batch["text"])
    prefix_bytes = min(MAX_PREFIX_BYTES, (min_bytes + 1) // 2)
    minimizers = _select_minimizers(data, min_bytes - prefix_bytes + 1, prefix_bytes)
    windows_end = bounds[1:] - min_bytes + 1
    split_points = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), bounds, windows_end]
        )
    )
    doc_index = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < windows_end[doc_index]
    doc_index = doc_index[in_bounds]
    start = split_points[:-1][in_bounds]
    stop = split_points[1:][in_bounds] + min_bytes - 1
    extra_bytes = np.minimum(lookahead_bytes, bounds[doc_index + 1] - stop)
    stop += extra_bytes
    view = memoryview(data)
    spans = zip(start.tolist(), stop.tolist())
    context_hashes = np.array(
        [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
    )

    # Periodic text repeats the same context many times, so collapse each run into a single row.
    run_starts = np.flatnonzero(run_start_mask(doc_index, context_hashes))
    run_lengths = np.diff(run_starts, append=len(doc_index))
    doc_offsets = bounds[doc_index[run_starts]]
    prefixes = data[minimizers[start[run_starts], None] + np.arange(prefix_bytes)]
    return pa.record_batch(
        {
            "prefix": pack_ragged(
                prefixes.ravel(), np.arange(len(run_starts) + 1) * prefix_bytes
            ),
            "count": run_lengths,
            "context": context_hashes[run_starts].view(np.int64),
            "doc": batch["doc"].take(doc_index[run_starts]),
            "version": batch["version"].take(doc_index[run_starts]),
            "start": (start[run_starts] - doc_offsets).astype(np.int32),
            "size": (stop - start)[run_starts].astype(np.int32),
            "stop": (stop[run_starts + run_lengths - 1] - doc_offsets).astype(np.int32),
            "beyond": extra_bytes[run_starts].astype(np.int32),
        }
    )


def sample_suffixes(
    docs_df: DataFrame, min_bytes: int, lookahead_bytes: int = 0
) -> DataFrame:
    """Sample the minimizer suffixes of texts keyed by ``doc`` and ``version``.

    Each row has the suffix's ``prefix`` and the hash of its ``context``, the ``size`` bytes from
    ``start``. A ``count`` above 1 means the context repeats contiguously until ``stop``. Contexts
    extend past their last window by ``lookahead_bytes``, or to the end of the text, so they can
    also be used to match windows that much longer. ``beyond`` holds the actual extension.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sample_batch_suffixes(batch, min_bytes, lookahead_bytes)
            for batch in split_text_batches(batches, 1 << 17)
        )

    eligible_df = docs_df.filter(F.octet_length("text") >= min_bytes)
    return eligible_df.select("doc", "version", "text").mapInArrow(
        sample_partition, _SUFFIX_SCHEMA
    )


def _aggregate_by_prefix(*dfs: DataFrame) -> DataFrame:
    """Return one row per prefix with its count, min and max context hash, and one location."""
    location_aggs = (F.first(name).alias(name) for name in (*_LOCATION_COLUMNS, "size"))
    context_aggs = (F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    combined_df = reduce(DataFrame.unionByName, dfs)
    return combined_df.groupBy("prefix").agg(
        F.sum("count").alias("count"), *context_aggs, *location_aggs
    )


def _match_length(contexts_match: Column) -> Column:
    return (
        F.when(contexts_match, F.col("size"))
        .otherwise(F.octet_length("prefix"))
        .alias("length")
    )


def _merge_join_level(batch_df: DataFrame, level_df: DataFrame) -> DataFrame:
    older_df = level_df.select(
        "prefix", F.struct(*_LOCATION_COLUMNS).alias("older"), "lowest", "highest"
    )
    joined_df = batch_df.hint("merge").join(
        older_df.toDF("prefix", "older", "low", "high"), "prefix"
    )
    contexts_match = F.least("lowest", "low") == F.greatest("highest", "high")
    return joined_df.select(
        "prefix", *_LOCATION_COLUMNS, _match_length(contexts_match), "older"
    )


class SuffixIndexLevel(NamedTuple):
    """A suffix array and the number of batches it covers, which is always a power of two."""

    batches: int
    array: DataFrame


class SuffixIndex:
    """A levelled index: ``n`` batches need about log2 ``n`` levels and rewrites per suffix."""

    def __init__(self, shards: int):
        self._shards = shards
        self._levels: list[SuffixIndexLevel] = []

    def levels(self) -> list[SuffixIndexLevel]:
        """Compact equal-sized levels and return all levels, largest first.

        Compaction is deferred until this call because the final batch does not need it.
        """
        levels = self._levels
        while len(levels) > 1 and levels[-2].batches == levels[-1].batches:
            merged_df = self._sorted(
                _aggregate_by_prefix(levels[-2].array, levels[-1].array)
            )
            levels[-2:] = [SuffixIndexLevel(2 * levels[-1].batches, merged_df)]
        return list(levels)

    def add(self, suffixes_df: DataFrame) -> DataFrame:
        """Index a batch and return its matches against each older level and within itself.

        A match has a location in the batch, a location in the level (``older``), and the ``length``
        over which all suffixes in both groups are equal. This is either the full context, which
        confirms a long match, or only the prefix, in which case individual pairs of suffixes may
        still be long matches.
        """
        context_bounds = dict.fromkeys(("lowest", "highest"), F.col("context"))
        batch_df = self._sorted(
            _aggregate_by_prefix(suffixes_df.withColumns(context_bounds))
        )
        level_matches = [
            _merge_join_level(batch_df, level.array) for level in self.levels()
        ]
        self._levels.append(SuffixIndexLevel(1, batch_df))
        length = _match_length(F.col("lowest") == F.col("highest"))
        return union_all(
            [
                batch_df.filter("count > 1").select(
                    "prefix", *_LOCATION_COLUMNS, length
                ),
                *level_matches,
            ]
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return write_sorted_staging_table(df, "prefix", self._shards)
