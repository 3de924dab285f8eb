"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

Each task tokenizes its own documents and packs them in bounded-size pools using bin completion.
Full sequences are final, so most tokens are never shuffled. Pieces of partially filled sequences
are repartitioned into new pools across tasks and packed a second time.
"""

import os
import sys
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    owners,
    pack_ragged,
    concat_ranges,
    split_text_batches,
    unpack_ragged,
)
from certkeep.llm.bin_completion import pack_by_bin_completion
from certkeep.llm.staging import write_staging_table
from certkeep.llm.tokens import ColumnTokenizer
from certkeep.llm.workers import configure_python_workers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_EFFORT = 20

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary,"
    " sequence_id long, offset long, full boolean"
)
_TEXT_BATCH_BYTES = 48 << 20
_SEQUENCE_BITS = 32

_PlacementFn = Callable[[pa.Table, int], pa.Table]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.Table:
    """Split documents into pieces of ``capacity`` tokens, with the remainder in the first piece."""
    lengths = np.diff(bounds)
    piece_counts = -(-lengths // capacity)
    doc_index = owners(sizes_to_bounds(piece_counts))
    piece_index = concat_ranges(0, piece_counts)
    stop = lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(stop - capacity, 0)
    pieces = pack_ragged(ids.astype("<u4"), sizes_to_bounds(stop - start))
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        stop - start,
        pieces,
    ]
    return pa.table(columns, _PIECE_COLUMNS)


def _place(
    pieces: pa.Table, first_sequence: int, capacity: int, effort: int | None
) -> pa.Table:
    """Assign each piece in a pool a sequence id and an offset within that sequence."""
    lengths = pieces["length"].to_numpy()
    max_steps = sys.maxsize if effort is None else effort * (500 + len(lengths))
    bins = pack_by_bin_completion(lengths.tolist(), capacity, max_steps)
    slot_lengths = np.concatenate(bins)
    bounds = sizes_to_bounds([len(items) for items in bins])
    sequence_index = owners(bounds)
    token_bounds = sizes_to_bounds(slot_lengths)
    slot_index = np.empty(len(lengths), np.int64)
    slot_index[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    placement = {
        "sequence_id": first_sequence + sequence_index,
        "offset": token_bounds[:-1] - token_bounds[bounds[sequence_index]],
        "full": np.diff(token_bounds[bounds])[sequence_index] == capacity,
    }
    columns = {name: pieces[name] for name in _PIECE_COLUMNS}
    return pa.table(
        columns | {name: values[slot_index] for name, values in placement.items()}
    )


def _iter_pools(tables: Iterator[pa.Table], pool_tokens: int) -> Iterator[pa.Table]:
    buffer, buffered_tokens = [], 0
    for table in tables:
        buffer.append(table)
        buffered_tokens += table["length"].to_numpy().sum()
        if buffered_tokens >= pool_tokens:
            yield pa.concat_tables(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _pack_within_tasks(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int,
    end_id: int,
    pool_tokens: int,
    place_fn: _PlacementFn,
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        tokenizer = None
        for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
            tokenizer = tokenizer or ColumnTokenizer(tokenizer_json)
            doc_ids = batch["doc_id"]
            for ids, bounds in tokenizer.encode(batch["text"]):
                terminated_ids = np.insert(ids, bounds[1:], end_id)
                pieces = _split_into_pieces(
                    doc_ids, terminated_ids, bounds + np.arange(len(bounds)), capacity
                )
                yield pieces.append_column(
                    "task", pa.repeat(batch["task"][0], len(pieces))
                )
                doc_ids = doc_ids[len(bounds) - 1 :]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_offset = 0
        for pool in _iter_pools(tokenize_batches(batches), pool_tokens):
            first_sequence = (pool["task"][0].as_py() << _SEQUENCE_BITS) + id_offset
            yield from place_fn(pool, first_sequence).to_batches(max_chunksize=1024)
            id_offset += len(pool)

    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("task")
    )
    return rows.mapInArrow(pack_partition, _PLACEMENT_SCHEMA)


def _pack_across_tasks(
    pieces: DataFrame, num_pools: int, first_pool: int, place_fn: _PlacementFn
) -> DataFrame:
    def pack_pool(pool: pa.Table) -> pa.Table:
        sorted_pool = pool.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        return place_fn(sorted_pool, pool["pool"][0].as_py() << _SEQUENCE_BITS)

    pool_id = first_pool + F.pmod(F.xxhash64("sequence_id"), F.lit(num_pools))
    return (
        pieces.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    pool_tokens: int = 1 << 23,
    effort: int | None = DEFAULT_EFFORT,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document,
    its ``length`` and ``ids``, and its ``sequence_id`` and ``offset``. Pieces within a sequence are
    contiguous. Only documents longer than ``capacity`` are split, with the remainder in the first
    piece. A null or empty text produces only the end token. Every row is packed, including rows
    with duplicate or null ids; pieces of equal length are interchangeable. Other columns are
    ignored, and empty input produces no pieces.

    ``ids`` holds little-endian unsigned 32-bit integers, the format that training code memory-maps;
    use ``token_ids`` to decode them into an array.

    ``tokenizer_file`` is read on the driver and defaults to ``DEFAULT_TOKENIZER`` in
    ``$TOKENIZER_DIR``. ``pool_tokens`` bounds memory use per task. The search in each pool runs for
    about ``effort`` steps per piece and returns the best packing found. With None, it runs until a
    packing is proven optimal, which can take exponential time.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text("utf-8")
    configure_python_workers(docs.sparkSession)
    place_fn = partial(_place, capacity=capacity, effort=effort)
    packed = write_staging_table(
        _pack_within_tasks(
            docs, tokenizer_json, capacity, end_id, pool_tokens, place_fn
        )
    )
    tokens_to_repack, max_sequence_id = packed.agg(
        F.sum(F.when(~F.col("full"), F.col("length"))), F.max("sequence_id")
    ).first()
    num_pools = 1 + (tokens_to_repack or 0) // pool_tokens
    first_pool = 1 + ((max_sequence_id or 0) >> _SEQUENCE_BITS)
    repacked = _pack_across_tasks(
        packed.filter("NOT full"), num_pools, first_pool, place_fn
    )
    return packed.filter("full").unionByName(repacked).drop("full")


def shuffle_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Randomize the order of packed sequences, which the search leaves ordered by piece size.

    Each ``sequence_id`` is replaced by its seeded hash, which is collision-free for 64-bit ids.
    Adds ``copy``, a zero-based index over the duplicate pieces of a document packed more than once.
    """
    shuffled = pieces.withColumn("sequence_id", F.xxhash64(F.lit(seed), "sequence_id"))
    copy_window = Window.partitionBy("doc_id", "piece").orderBy("sequence_id", "offset")
    numbered = shuffled.withColumn("copy", F.row_number().over(copy_window) - 1)
    return numbered.orderBy("sequence_id", "offset")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids``, ``offsets``."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def token_ids(ids: Column | str) -> Column:
    """Decode the binary ``ids`` of a piece or sequence into an integer array."""

    @F.arrow_udf("array<int>")
    def as_array(values: pa.Array) -> pa.Array:
        return to_list_array(*unpack_ragged(values, "<i4"))

    return as_array(ids)
