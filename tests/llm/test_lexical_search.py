"""Tests that compare ranked search with brute-force BM25 scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from certkeep.llm.arrays import sizes_to_bounds
from certkeep.llm.lexical_search import search_documents
from certkeep.llm.norm_buckets import TopKProducts, Vectors
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(
    docs: list[tuple], items: list[tuple], k: int, k1=20, b=50
) -> Counter:
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    results = Counter()

    def bm25_score(query_terms: set, counts: Counter) -> int:
        length_norm = k1 * (100 - b + b * counts.total() * num_docs // total_terms)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in query_terms & counts.keys()
        )

    for item_id, text in set(items):
        query_terms = set(extract_terms(text))
        scores = sorted(
            (-bm25_score(query_terms, counts), doc_id)
            for doc_id, counts in term_counts
            if doc_id is not None
        )
        results.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )
    return results


def to_sparse_vectors(dense: np.ndarray) -> Vectors:
    return Vectors(
        np.nonzero(dense)[1], dense[dense > 0], sizes_to_bounds((dense > 0).sum(axis=1))
    )


@pytest.fixture
def queries(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("largest", [2, 1000])
def test_pruning_skips_most_vectors_and_returns_exact_top_k(largest):
    rng = np.random.default_rng(largest)
    density = rng.random((6000, 1)) ** 3
    doc_vectors = rng.integers(1, largest, (6000, 40)) * (
        rng.random((6000, 40)) < density
    )
    query_vectors = rng.integers(1, largest, (30, 40)) * (rng.random((30, 40)) < 0.3)
    ids = rng.permutation(6000)
    top_k = TopKProducts(to_sparse_vectors(query_vectors), 40, 7)

    for batch in (slice(0, 5000), slice(5000, None)):
        top_k.add(ids[batch], to_sparse_vectors(doc_vectors[batch]))

    for query_index, products in enumerate(query_vectors @ doc_vectors.T):
        top_indices = np.lexsort((ids, -products))[:7]
        assert top_k.ids[query_index].tolist() == ids[top_indices].tolist()
        assert top_k.scores[query_index].tolist() == products[top_indices].tolist()
    assert top_k.rescored < 0.25 * len(doc_vectors) * len(query_vectors)


@pytest.mark.parametrize(
    "settings", [{}, {"block_bytes": 12_000}, {"k1_tenths": 12, "b_percent": 75}]
)
def test_rankings_match_brute_force(documents, queries, settings):
    docs = [(n, generate_text(n, 5 + n % 90)) for n in range(700)]
    docs += [(1000 - n, "Many copies, TIED_up 42") for n in range(40)]
    docs += [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    docs += [docs[3], (None, docs[4][1]), (2000, generate_text(9, 150_000) + " needle")]
    items = [(n, generate_text(n, 12)) for n in range(10)] + list(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    items += [
        items[0],
        (1, "tied 42 42"),
        (None, "Needle!"),
        (30, generate_text(5, 3000)),
        (31, "absent"),
    ]
    docs_df = documents([(*row, 0, "x") for row in docs], "score int, terms string")

    actual = search_documents(docs_df, queries(items), 5, **settings).collect()

    k1 = settings.get("k1_tenths", 20)
    b = settings.get("b_percent", 50)
    assert Counter(map(tuple, actual)) == reference_search(docs, items, 5, k1, b)


def test_term_in_every_document_scores_zero(documents, queries):
    docs = documents((n, "same") for n in range(600))
    assert search_documents(docs, queries([(1, "same")])).collect() == []


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_inputs_return_no_results(documents, queries, docs, items):
    result_df = search_documents(documents(docs), queries(items))
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )
