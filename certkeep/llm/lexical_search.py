"""BM25 ranking of all documents for each query, using integer arithmetic.

A score is the inner product of a query's term weights and a document's impacts:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10**9 * tf // (1000 * tf + k1_tenths * m)
    m      = 100 - b_percent + b_percent * n * N // L

Here ``n`` is the document length in terms and ``L`` is the total length of all ``N`` documents with
at least one term. Integer arithmetic makes the ranking deterministic across machines and
partitionings.

Queries are sent to the tasks in blocks sized by bytes. For each block, one scan computes the term
frequencies of the block's vocabulary, and each task then searches its own partition using norm
buckets. Only partial counts and per-task top-k rows are shuffled, never texts or posting lists, so
neither frequent terms nor large groups of duplicates cause hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.llm.arrays import (
    sizes_to_bounds,
    owners,
    pack_ragged,
    chunk_slices,
    split_text_batches,
    unpack_ragged,
)
from certkeep.llm.norm_buckets import TopKProducts, Vectors
from certkeep.llm.staging import self_cleaning, write_staging_table
from certkeep.llm.words import to_word_array, split_terms
from certkeep.llm.workers import configure_python_workers
from certkeep.operators.selection import union_all
from certkeep.operators.skew import top_n_per_key

_TEXT_BATCH_BYTES = 4 << 20
_MAX_ENTRIES_PER_BATCH = 4 << 20


class _CorpusStats(NamedTuple):
    """Non-empty document count, total term count, and the document frequency of each query term."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        idf_ratio = (2.0 * self.documents + 2) / (2.0 * self.holders + 1)
        return np.floor(1000 * np.log(idf_ratio)).astype(np.int64)


@dataclass(frozen=True)
class _Bm25Saturation:
    k1_tenths: int
    b_percent: int

    def impacts(
        self, counts: Vectors, lengths: np.ndarray, stats: _CorpusStats
    ) -> Vectors:
        # Use Python integers because the product can overflow 64 bits before the division.
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * stats.documents) // stats.terms
        )
        length_norm = self.k1_tenths * (
            100 - self.b_percent + scaled_lengths.astype(np.int64)
        )
        tf = counts.values.astype(np.int64)
        return counts._replace(
            values=10**9 * tf // (1000 * tf + length_norm[owners(counts.bounds)])
        )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[Vectors, np.ndarray]:
    """Return each text's term frequencies over the vocabulary and its total length in terms."""
    terms = split_terms(texts)
    vocab_size = max(len(vocabulary), 1)
    term_ids = pc.index_in(to_word_array(terms), vocabulary).fill_null(-1).to_numpy()
    doc_term_keys, counts = np.unique_counts(
        (owners(terms.bounds) * vocab_size + term_ids)[term_ids >= 0]
    )
    bounds = np.searchsorted(doc_term_keys, np.arange(len(texts) + 1) * vocab_size)
    return Vectors(doc_term_keys % vocab_size, counts, bounds), np.diff(terms.bounds)


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _TEXT_BATCH_BYTES):
            (terms, counts, bounds), lengths = _count_terms(batch["text"], vocabulary)
            packed = (
                pack_ragged(values.astype(np.int32), bounds)
                for values in (terms, counts)
            )
            columns = [batch["doc_id"], pa.array(lengths), *packed]
            yield pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(
        count_partition, "doc_id long, length long, terms binary, counts binary"
    )


def _compute_corpus_stats(term_counts: DataFrame, vocab_size: int) -> _CorpusStats:
    """Sum one vector per partition: document count, term count, then each document frequency."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + vocab_size, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            sums[:2] += np.count_nonzero(lengths), lengths.sum()
            sums[2:] += np.bincount(
                unpack_ragged(batch["terms"], np.int32)[0], minlength=vocab_size
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "sum": sums[sums > 0]})

    partial_sums = term_counts.select("length", "terms").mapInArrow(
        aggregate_partition, "slot long, sum long"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros(2 + vocab_size, np.int64)
    sums[totals["slot"].to_numpy()] = totals["sum"].to_numpy()
    return _CorpusStats(int(sums[0]), int(sums[1]), sums[2:])


@self_cleaning
def _search_block(
    docs: DataFrame, items: pa.Table, k: int, saturation: _Bm25Saturation
) -> DataFrame:
    item_ids, texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    vocabulary = to_word_array(split_terms(texts)).unique()
    vocab_size = len(vocabulary)
    term_counts = write_staging_table(_term_counts(docs, vocabulary))
    stats = _compute_corpus_stats(term_counts, vocab_size)
    query_terms, _ = _count_terms(texts, vocabulary)
    queries = query_terms._replace(values=stats.weights()[query_terms.coordinates])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKProducts(queries, vocab_size, k)
        for batch in batches:
            for chunk in chunk_slices(
                unpack_ragged(batch["terms"], np.int32)[1], _MAX_ENTRIES_PER_BATCH
            ):
                ids, lengths, terms, counts = batch[chunk].columns
                term_freqs = Vectors(
                    unpack_ragged(terms, np.int32)[0], *unpack_ragged(counts, np.int32)
                )
                top_k.add(
                    ids.to_numpy(),
                    saturation.impacts(term_freqs, lengths.to_numpy(), stats),
                )
        if len(query_idx := owners(sizes_to_bounds([len(ids) for ids in top_k.ids]))):
            hits = {
                "doc_id": np.concatenate(top_k.ids),
                "score": np.concatenate(top_k.scores),
            }
            yield pa.record_batch(
                {"query": query_idx, "item_id": item_ids.take(query_idx), **hits}
            )

    candidates = term_counts.where("doc_id IS NOT NULL AND length(terms) > 0")
    partition_hits = candidates.mapInArrow(
        search_partition, "query long, item_id long, doc_id long, score long"
    )
    ranked = top_n_per_key(
        partition_hits, ["query"], [F.desc("score"), "doc_id"], k, rank="rank"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    k1_tenths: int = 20,
    b_percent: int = 50,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the top ``k`` documents with a positive ``score`` for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``, with ties broken by ascending
    id. Repeated query terms count once. Texts are never truncated; a null or empty text has no
    terms and never matches. Every row of ``docs`` counts as a document, including duplicates.
    Documents with a null id contribute to the corpus statistics but are not returned. Identical
    queries are deduplicated; distinct queries with a null or shared id are ranked separately. Other
    columns are ignored, and the result is empty if either input is.

    Queries are processed in blocks of about ``block_bytes``, each requiring one scan of ``docs``.
    """
    if min(k, block_bytes) < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "need k >= 1, block_bytes >= 1, k1_tenths >= 0 and 0 <= b_percent <= 100"
        )
    configure_python_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    # Estimate a query's size as its text plus the k result rows that each task keeps for it.
    (total_bytes,) = items.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16 * k)
    ).first()
    block_count = 1 + (total_bytes or 0) // block_bytes
    saturation = _Bm25Saturation(k1_tenths, b_percent)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count))
    return union_all(
        _search_block(docs, items.where(block_col == block_id).toArrow(), k, saturation)
        for block_id in range(block_count)
    )
