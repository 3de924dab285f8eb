"""Corpus-wide n-gram counts, joined back to the document blocks that contain each n-gram.

One row per token would make every join several times larger than the corpus. Instead, documents
are tokenized into blocks of a few megabytes. Each block sends one request entry per distinct
n-gram, with its local count, to the shard that owns that hash range. The shard sums the counts and
responds with only the totals, in request order. Frequent words therefore cause no skew, and no
count table is broadcast or collected. N-grams are identified by 64-bit hashes.

Each sender writes to at most ``FAN_OUT`` destinations. With more shards than that, intermediate
relays each merge the requests from a subset of blocks for a range of shards, so the message count
grows linearly with the input rather than quadratically.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    distinct_hashes,
    extend_hash,
    owners,
    pack_ragged,
    run_start_mask,
    split_text_batches,
    iter_text_chunks,
    unpack_ragged,
)
from certkeep.llm.staging import write_staging_table
from certkeep.llm.words import hash_lowercase_words
from certkeep.llm.workers import configure_python_workers

FAN_OUT = 4096

_END, _START = 0, 1
_BLOCK_BYTES = 6 << 20
_TOKENS_PER_SHARD = 3 << 19
_COUNTS_SCHEMA = "small binary, large binary"
_REQUEST_SCHEMA = f"shard int, block long, hashes binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"shard int, block long, distinct long, {_COUNTS_SCHEMA}"
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training binary, bounds binary, vocabulary binary, tokens binary,"
    " n_tokens long, train_tokens long, train_docs long"
)


class TrainingTotals(NamedTuple):
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    docs: int
    vocabulary: int


class TokenBlock:
    """A batch of documents as a flat token array, with an end token after each document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.training = unpack_ragged(row["training"], bool)[0]
        self.bounds = unpack_ragged(row["bounds"], np.int64)[0]
        self.owner = owners(self.bounds)
        self._vocabulary = unpack_ragged(row["vocabulary"], np.uint64)[0]
        byte_planes = unpack_ragged(row["tokens"], np.uint8)[0].reshape(4, -1)
        self._tokens = np.stack(byte_planes, axis=1).view("<i4").ravel()

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if n == 1:
            return self._vocabulary, self._tokens
        hashes = word_hashes = self._vocabulary[self._tokens]
        for _ in range(n - 1):
            hashes = extend_hash(self.before(hashes, _START), word_hashes)
        return distinct_hashes(hashes)

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        sorted_keys = np.sort(
            ngram_indices.astype(np.int64) << 32 | np.arange(len(ngram_indices))
        )
        positions = sorted_keys & 0xFFFFFFFF
        is_run_start = run_start_mask(sorted_keys >> 32, self.owner[positions])
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(ngram_indices))
        counts = np.empty_like(sorted_keys)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in split_text_batches(batches, _BLOCK_BYTES):
        chunks = [
            hash_lowercase_words(texts) for texts in iter_text_chunks(docs["text"])
        ]
        hashes = np.concatenate(
            [np.insert(words, bounds[1:], _END) for words, bounds in chunks]
        )
        lengths = np.concatenate([np.diff(bounds) + 1 for _, bounds in chunks])
        is_training = docs["training"].to_numpy(zero_copy_only=False)
        vocabulary, tokens = distinct_hashes(hashes)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "training": pack_ragged(is_training),
                "bounds": pack_ragged(sizes_to_bounds(lengths)),
                "vocabulary": pack_ragged(vocabulary),
                # Split into byte planes, low to high, so the mostly zero high bytes compress well.
                "tokens": pack_ragged(
                    tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.ravel()
                ),
                "n_tokens": [lengths.sum()],
                "train_tokens": [lengths[is_training].sum()],
                "train_docs": [is_training.sum()],
            }
        )


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Encode counts as single bytes, since most are small; 255 marks an overflow into ``large``."""
    large_indices = np.flatnonzero(counts >= 255)
    return {
        "small": pack_ragged(np.minimum(counts, 255).astype(np.uint8), bounds),
        "large": pack_ragged(
            counts[large_indices], np.searchsorted(large_indices, bounds)
        ),
    }


def _decode_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_ragged(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == 255] = unpack_ragged(rows["large"], np.int64)[0]
    return counts


def _build_requests(
    sender_id: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Table:
    """Range-partition sorted hashes and their counts into one request per non-empty shard."""
    shard_ids = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )
    bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
    header = {
        "shard": shard_ids[bounds[:-1]],
        "block": pa.repeat(sender_id, len(bounds) - 1),
    }
    return pa.table(
        header
        | {"hashes": pack_ragged(hashes, bounds)}
        | _encode_counts(counts, bounds)
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = TokenBlock(row)
        hashes, ngram_indices = block.ngrams(n)
        counts = np.bincount(
            ngram_indices[block.training[block.owner]], minlength=len(hashes)
        )
        yield from _build_requests(row["block"][0], hashes, counts, shards).to_batches()


def _merge_requests(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested hashes, their summed counts, and the inverse indices."""
    hashes, inverse = distinct_hashes(unpack_ragged(questions["hashes"], np.uint64)[0])
    return (
        hashes,
        np.bincount(inverse, _decode_counts(questions)).astype(np.int64),
        inverse,
    )


def _build_responses(questions: pa.Table, totals: np.ndarray, counted: int) -> pa.Table:
    """Split ``totals`` into one response per request; the first holds the distinct n-gram count."""
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = counted
    header = {
        "shard": questions["shard"],
        "block": questions["block"],
        "distinct": distinct_counts,
    }
    bounds = sizes_to_bounds(pc.binary_length(questions["hashes"]).to_numpy() // 8)
    return pa.table(header | _encode_counts(totals, bounds))


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    _, totals, inverse = _merge_requests(questions)
    return _build_responses(questions, totals[inverse], np.count_nonzero(totals))


def _route_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    totals = _decode_counts(answers.sort_by("shard"))[_merge_requests(questions)[2]]
    return _build_responses(questions, totals, answers["distinct"].to_numpy().sum())


def _resolve_requests(questions: DataFrame, num_ranges: int, shards: int) -> DataFrame:
    """Resolve requests split over ``num_ranges`` hash ranges, using at least ``shards`` shards."""
    if num_ranges >= shards:
        by_shard = questions.repartitionById(num_ranges, "shard").groupBy("shard")
        return by_shard.applyInArrow(_aggregate_requests, _RESPONSE_SCHEMA)
    relays_per_range = -(-shards // num_ranges)
    num_subranges = num_ranges * min(relays_per_range, FAN_OUT)
    relay_id = F.col("shard").cast("long") * relays_per_range + F.pmod(
        F.xxhash64("block"), F.lit(relays_per_range)
    )
    by_relay = write_staging_table(questions.withColumn("relay", relay_id)).groupBy(
        "relay"
    )
    forwarded_requests = by_relay.applyInArrow(
        lambda group: _build_requests(
            group["relay"][0], *_merge_requests(group)[:2], num_subranges
        ),
        _REQUEST_SCHEMA,
    )
    responses = write_staging_table(
        _resolve_requests(forwarded_requests, num_subranges, shards)
    )
    return by_relay.cogroup(responses.groupBy("block")).applyInArrow(
        _route_responses, _RESPONSE_SCHEMA
    )


def token_counts(
    block: TokenBlock, answers: pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-local index and training-set count of the n-gram ending at each token."""
    sorted_responses = answers.filter(answers["n"].to_numpy() == n).sort_by("shard")
    ngram_indices = block.ngrams(n)[1]
    return ngram_indices, _decode_counts(sorted_responses)[ngram_indices]


def count_ngrams(
    docs: DataFrame, training: Column, order: int
) -> tuple[DataFrame, DataFrame, TrainingTotals]:
    """Return all documents as token blocks, count responses per ``block``, and training totals."""
    configure_python_workers(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(training, F.lit(False)).alias("training"),
        "text",
    )
    blocks = rows.mapInArrow(_tokenize, _BLOCK_SCHEMA)
    blocks = write_staging_table(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    sums = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens"), F.sum("train_docs"))
    total_tokens, train_tokens, train_docs = sums.fillna(0).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, total_tokens // _TOKENS_PER_SHARD)

    def compute_responses(n: int) -> DataFrame:
        num_ranges = min(shards, FAN_OUT)
        requests = blocks.mapInArrow(
            lambda batches: _emit_count_requests(batches, n, num_ranges),
            _REQUEST_SCHEMA,
        )
        return write_staging_table(
            _resolve_requests(requests, num_ranges, shards).withColumn("n", F.lit(n))
        )

    responses = [compute_responses(n) for n in range(order, 0, -1)]
    vocabulary_size = responses[-1].agg(F.sum("distinct")).first()[0] or 0
    totals = TrainingTotals(train_tokens, train_docs, vocabulary_size)
    return blocks, reduce(DataFrame.unionByName, responses), totals
