"""Detect and collapse periodic runs of words, such as the output of a generator stuck in a loop.

A run with period ``q`` that spans three periods contains a full aligned block of ``2**k <= q``
words, which recurs ``q`` words later. For each dyadic block, the pattern index is therefore queried
for occurrences in the adjacent window. These form an arithmetic progression, of which at most four
terms can be a period (Kociumaka et al., 2015). Each candidate is then extended in both directions.

Texts are processed independently, so there is no shuffle. A task needs about ``4 * log2(n)`` bytes
per word of its longest text. Words are compared exactly, never by hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    owners,
    run_start_mask,
    iter_text_chunks,
)
from certkeep.llm.pattern_index import PatternIndex
from certkeep.llm.words import to_word_array, split_words
from certkeep.llm.workers import configure_python_workers

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed binary"
)


def _find_run_candidates(
    index: PatternIndex, min_level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of block starts and candidate periods for runs through each block."""
    windows = []
    for level in range(min_level, index.levels):
        (starts, intervals), block_size = index.repeated_blocks(level), 1 << level
        windows.append(
            (starts, intervals, starts + block_size, starts + 2 * block_size)
        )
        if level == min_level:
            windows.append((starts, intervals, starts + 1, starts + block_size))
    start, intervals, window_start, end = map(np.concatenate, zip(*windows))
    end = np.minimum(end, index.size)

    first = index.next_occurrence(intervals, window_start)
    start, intervals, first, end = (
        arr[first < end] for arr in (start, intervals, first, end)
    )
    pairs = [(start, first)]
    second = index.next_occurrence(intervals, first + 1)
    start, first, second, end = (
        arr[second < end] for arr in (start, first, second, end)
    )
    pairs.append((start, second))

    # With more than two occurrences, the block and its occurrences each lie in a region whose
    # period is the progression's step. A longer period must align the regions' ends or starts.
    shifted = start + (second - first)
    end_aligned = (
        first
        + index.agreement_after(first, second)
        - index.agreement_after(start, shifted)
    )
    start_aligned = (
        first
        - index.agreement_before(first, second)
        + index.agreement_before(start, shifted)
    )
    for candidate in (end_aligned, start_aligned):
        in_range = (candidate > second) & (candidate < end)
        pairs.append((start[in_range], candidate[in_range]))
    start, occurrence = map(np.concatenate, zip(*pairs))
    return start, occurrence - start


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, lengths and smallest periods of all runs, sorted by start and period.

    The first and last symbols must be unique sentinels.
    """
    overlap = min_length - min_length // min_repeats
    min_level = ((overlap + 1) // 2).bit_length() - 1
    index = PatternIndex(symbols, min_level)
    if index.levels <= min_level:
        return np.zeros((3, 0), np.int64)
    block, period = _find_run_candidates(index, min_level)
    start = block - index.agreement_before(block, block + period)
    length = block + period + index.agreement_after(block, block + period) - start
    runs = np.stack([start, length, period])
    runs = runs[:, length >= np.maximum(min_length, min_repeats * period)]
    # For runs with the same start, the longer one has the larger period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0], runs[1])]


def _analyse_runs(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    words = split_words(texts)
    word_array = to_word_array(words)
    text_ids = owners(words.bounds)
    # Concatenate all texts into one sequence, with disjoint symbols and unique separators.
    positions = np.arange(len(word_array)) + text_ids + 1
    symbols = -1 - np.arange(len(word_array) + len(texts) + 1)
    symbols[positions] = (
        text_ids * len(word_array) + word_array.dictionary_encode().indices.to_numpy()
    )
    text_offsets = words.bounds + np.arange(len(texts) + 1) + 1
    start, length, period = find_maximal_runs(symbols, min_words, min_repeats)

    run_bounds = np.searchsorted(start, text_offsets)
    runs = pa.StructArray.from_arrays(
        [start - text_offsets[owners(run_bounds)], length, period], _RUN_FIELDS
    )
    repeat_starts, repeat_ends = (
        np.bincount(start + n, minlength=len(symbols)) for n in (period, length)
    )
    keep_mask = (np.cumsum(repeat_starts - repeat_ends) == 0)[positions]
    kept_words = pa.LargeListArray.from_arrays(
        sizes_to_bounds(keep_mask)[words.bounds], word_array.filter(keep_mask)
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
    fields = [pa.ListArray.from_arrays(run_bounds, runs), collapsed]
    return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])


def _run_analysis_column(min_words: int, min_repeats: int) -> Column:
    if min_words < 1 or min_repeats < 3:
        raise ValueError("min_words must be at least 1 and min_repeats at least 3")

    @F.arrow_udf(_RESULT_SCHEMA)
    def analyse(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts)
        return pa.concat_arrays(
            [_analyse_runs(chunk, min_words, min_repeats) for chunk in chunks]
        )

    return analyse("text")


def find_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns, replacing any existing columns with those names.

    A run is a maximal periodic sequence of words, described by its zero-based ``start``, ``length``
    and smallest ``period``. It spans at least ``min_words`` words and ``min_repeats`` periods. Runs
    may overlap or nest, and are sorted by start, then period. ``collapsed`` drops every word that
    falls after the first period of any run and joins the rest with single spaces.

    Texts are never truncated. A null or empty text has no runs and collapses to an empty string.
    Rows are processed independently and all are preserved, including duplicates. Empty input
    produces empty output.
    """
    configure_python_workers(docs.sparkSession)
    analysis = _run_analysis_column(min_words, min_repeats)
    return docs.withColumns(
        {"runs": analysis.runs, "collapsed": analysis.collapsed.cast("string")}
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Collapse each text that contains a run, leaving all other values unchanged, including nulls."""
    configure_python_workers(docs.sparkSession)
    analysis = _run_analysis_column(min_words, min_repeats)
    collapsed_text = F.when(
        F.size(analysis.runs) > 0, analysis.collapsed.cast("string")
    )
    return docs.withColumn("text", collapsed_text.otherwise(F.col("text")))


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
