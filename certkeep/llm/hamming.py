"""Exact top-k search in Hamming space by incremental multi-index hashing.

Each code is split into ``m`` segments, each indexed in its own hash table. The search probes the
tables round-robin, increasing the radius by one bit per round. A code not found after ``s`` probes
differs from the query in at least ``s`` bits, so a query terminates once its k-th smallest
verified distance is below ``s`` (Norouzi, Punjani and Fleet, 2012).

Rows are hash-partitioned into shards. Each task indexes its shard once and streams the queries
through it in batches, verifying each code at most once per query. The per-shard results are then
merged.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    chunk_slices,
    concat_ranges,
    run_start_mask,
)
from certkeep.llm.workers import configure_python_workers

_PROBE_BATCH_SIZE = 1 << 18
# Caps the per-batch mask that tracks which (query, code) pairs have been verified.
_MAX_MARKS_PER_BATCH = 1 << 27
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.int32()}
)


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as a binary code with one bit per coordinate, set if it is positive.

    Null and NaN coordinates are treated as zero, and the code is zero-padded to whole bytes.
    Returns null for a null vector.
    """

    def encode_hex_byte(offset: Column) -> Column:
        values = [F.nanvl(F.get(vector, offset + bit), F.lit(0.0)) for bit in range(8)]
        byte = sum(
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        )
        return F.lpad(F.hex(byte), 2, "0")

    offsets = F.when(
        F.size(vector) > 0, F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    )
    return F.unhex(F.array_join(F.transform(offsets, encode_hex_byte), ""))


class _SegmentTable:
    """Hash table for one bit segment, mapping each segment value to the codes that have it."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self._bits = bits
        keys = self.keys(codes)
        self.members = np.argsort(keys, kind="stable")
        self.bounds = sizes_to_bounds(np.bincount(keys, minlength=1 << len(bits)))
        self._weights = np.bitwise_count(np.arange(1 << len(bits)))

    def keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(codes), np.int64)
        for bit in self._bits.tolist():
            keys = keys << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def probe(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, code) indices whose segments differ in exactly ``radius`` bits."""
        flip_masks = np.flatnonzero(self._weights == radius)
        keys = self.keys(queries)
        for query_slice in chunk_slices(
            np.arange(len(keys) + 1) * len(flip_masks), _PROBE_BATCH_SIZE
        ):
            buckets = (keys[query_slice, None] ^ flip_masks).ravel()
            query_idx = np.repeat(
                np.arange(query_slice.start, query_slice.stop), len(flip_masks)
            )
            starts = self.bounds[buckets]
            sizes = self.bounds[buckets + 1] - starts
            for chunk in chunk_slices(sizes_to_bounds(sizes), _PROBE_BATCH_SIZE):
                code_idx = self.members[concat_ranges(starts[chunk], sizes[chunk])]
                yield np.repeat(query_idx[chunk], sizes[chunk]), code_idx


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


class MultiIndex:
    """Multi-index hash tables for one shard. Duplicate codes share a single entry."""

    def __init__(self, codes: np.ndarray):
        self._row_count = len(codes)
        words = _to_uint64_words(codes)
        self._rows = np.lexsort(words.T)
        self._bounds = np.append(
            np.flatnonzero(run_start_mask(*words[self._rows].T)), len(codes)
        )
        unique_codes = codes[self._rows[self._bounds[:-1]]]
        self._words = _to_uint64_words(unique_codes)
        self.verified = 0
        self._bit_count = 8 * codes.shape[1]
        segment_count = -(-self._bit_count // max(8, len(unique_codes).bit_length()))
        self._segments = [
            _SegmentTable(unique_codes, bits)
            for bits in np.array_split(np.arange(self._bit_count), segment_count)
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's ``k`` nearest rows; lower index on ties."""
        batch_size = max(1, _MAX_MARKS_PER_BATCH // len(self._words))
        batches = (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        )
        return np.divmod(
            np.concatenate([self._best(batch, k) for batch in batches]), self._row_count
        )

    def _best(self, queries: np.ndarray, k: int) -> np.ndarray:
        query_words = _to_uint64_words(queries)
        seen = np.zeros((len(queries), len(self._words)), bool)
        # Encode entries as distance * row count + row, so a single integer sorts by both.
        top_k = np.full(
            (len(queries), k), (self._bit_count + 1) * self._row_count
        ) + np.arange(k)
        active, probe_count = np.arange(len(queries)), 0
        while len(active):
            radius, segment_idx = divmod(probe_count, len(self._segments))
            for query_idx, code_idx in self._segments[segment_idx].probe(
                queries[active], radius
            ):
                is_new = ~seen[active[query_idx], code_idx]
                query_idx = active[query_idx[is_new]]
                code_idx = code_idx[is_new]
                seen[query_idx, code_idx] = True
                self.verified += len(code_idx)
                bit_diffs = np.bitwise_count(
                    query_words[query_idx] ^ self._words[code_idx]
                )
                self._keep_best(
                    top_k, query_idx, code_idx, bit_diffs.sum(axis=1, dtype=np.int64)
                )
            probe_count += 1
            active = active[top_k[active, -1] // self._row_count >= probe_count]
        return top_k

    def _keep_best(self, top_k, query_idx, code_idx, distances) -> None:
        k = top_k.shape[1]
        base_keys = distances * self._row_count
        is_candidate = base_keys < top_k[query_idx, -1]
        query_idx = query_idx[is_candidate]
        code_idx = code_idx[is_candidate]
        base_keys = base_keys[is_candidate]
        row_counts = np.minimum(self._bounds[code_idx + 1] - self._bounds[code_idx], k)
        entries = (
            np.repeat(base_keys, row_counts)
            + self._rows[concat_ranges(self._bounds[code_idx], row_counts)]
        )
        updated_queries = np.unique(query_idx)
        query_idx = np.concatenate(
            [np.repeat(query_idx, row_counts), np.repeat(updated_queries, k)]
        )
        entries = np.concatenate([entries, top_k[updated_queries].ravel()])
        order = np.lexsort((entries, query_idx))
        order = order[run_start_mask(query_idx[order], entries[order])]
        group_starts = np.searchsorted(query_idx[order], updated_queries)
        top_k[updated_queries] = entries[order][group_starts[:, None] + np.arange(k)]


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever ``width``, ``shard`` or ``is_query`` changes."""
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in ("width", "shard", "is_query")]
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(*keys)), len(batch)]
        ):
            yield (keys[0][start], keys[1][start]), batch[start:stop]


def _code_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(table["code"])[0].reshape(len(table), -1)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(_split_by_shard(batches), itemgetter(0)):
        row_batches, index = [], None
        for _, batch in shard_batches:
            if not batch["is_query"][0].as_py():
                row_batches.append(batch)
            elif row_batches:
                if index is None:
                    rows = pa.concat_batches(row_batches).sort_by("id")
                    index = MultiIndex(_code_matrix(rows))
                distances, row_idx = index.search(
                    _code_matrix(batch), min(k, len(rows))
                )
                query_ids = batch["id"].take(
                    np.repeat(np.arange(len(batch)), row_idx.shape[1])
                )
                columns = [
                    query_ids,
                    rows["id"].take(row_idx.ravel()),
                    distances.ravel(),
                ]
                yield pa.record_batch(columns, schema=_NEIGHBOUR_SCHEMA)


def find_nearest_codes(
    rows: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1 << 21
) -> DataFrame:
    """Find the ``k`` rows (``vec_id``, ``code``) nearest to each query (``query_id``, ``code``).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``distance``. Ties are broken by
    ascending id, and self-matches are included. Only codes of equal length are compared. Rows and
    queries with a null id, or a null or empty code, are dropped. Duplicate rows can occupy several
    ranks; queries with the same id share one ranking. Other columns are ignored, and the result is
    empty if either input is. ``shard_rows`` bounds memory use per task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_input(
        df: DataFrame, id_col: str, is_query: bool, shard: Column
    ) -> DataFrame:
        codes_df = df.select(F.col(id_col).cast("long").alias("id"), "code").dropna()
        codes_df = (codes_df.distinct() if is_query else codes_df).withColumn(
            "shard", shard
        )
        extra_cols = {"width": F.octet_length("code"), "is_query": F.lit(is_query)}
        return codes_df.withColumns(extra_cols).filter("width > 0")

    configure_python_workers(rows.sparkSession)
    # Use at least one task per core: the search dominates, so shuffle size understates the work.
    shard_count = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // shard_rows),
    )
    row_shard = F.pmod(F.hash("id"), F.lit(shard_count))
    all_shards = F.expr(f"explode(sequence(0, {shard_count - 1}))")
    candidates = (
        prepare_input(rows, "vec_id", False, row_shard)
        .unionByName(prepare_input(queries, "query_id", True, all_shards))
        .repartitionById(shard_count, "shard")
        .sortWithinPartitions("shard", "width", "is_query")
        .mapInArrow(
            partial(_search_shards, k=k), "query_id long, vec_id long, distance int"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
    return ranked.filter(F.col("rank") <= k)
