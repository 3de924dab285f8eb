import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from certkeep.llm.mixing import mix_sources, compute_sampling_rates, resample_documents


def make_corpus(documents, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        ((i, "nine char", name) for i, name in enumerate(sources)), "source string"
    )


def test_sampling_rates_match_target_source_proportions(documents):
    docs = make_corpus(documents, web=90, books=10)
    smoothed_rates = {
        row.source: row.rate for row in compute_sampling_rates(docs).collect()
    }
    assert smoothed_rates == pytest.approx({"web": 0.75 / 0.9, "books": 0.25 / 0.1})
    weighted_rates = compute_sampling_rates(
        docs, {"books": 3, "absent": 5}, epochs=2
    ).collect()
    assert sorted(weighted_rates) == [("books", 100, 1.0, 20.0), ("web", 900, 0.0, 0.0)]
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"web": -1})


def test_copy_counts_follow_poisson_distribution(spark, documents):
    docs = make_corpus(documents, low=8000, high=150, none=50, unrated=50)
    rates = [("low", 1.5), ("high", 900.0), ("none", 0.0)]
    rates_df = spark.createDataFrame(rates, ["source", "rate"])
    counts_df = (
        resample_documents(docs, rates_df)
        .groupBy("source", "doc_id")
        .agg(F.count("*"), F.sum("copy"))
    )
    copy_counts = {"low": [], "high": []}
    for source, _, count, copy_index_sum in counts_df.collect():
        assert copy_index_sum == sum(range(count))
        copy_counts[source].append(count)
    for count, observed in Counter(copy_counts["low"]).items():
        expected = 8000 * math.exp(-1.5) * 1.5**count / math.factorial(count)
        assert abs(observed - expected) < 4 * math.sqrt(expected) + 2
    assert np.mean(copy_counts["high"]) == pytest.approx(900, abs=10)
    assert np.std(copy_counts["high"]) == pytest.approx(30, abs=7)


def test_copy_count_is_poisson_quantile_of_document_hash(spark, documents):
    def poisson_quantile(probability: float, rate: float) -> int:
        pmf = (
            math.exp(n * math.log(rate) - rate - math.lgamma(n + 1))
            for n in range(9999)
        )
        return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)

    docs = make_corpus(documents, low=300, mid=60, high=9)
    rates = {"low": 0.4, "mid": 7.0, "high": 800.0}
    hashed_df = docs.select(
        "doc_id", "source", F.xxhash64(F.xxhash64(F.lit(5), "doc_id", "text"))
    )
    expected = {
        doc_id: poisson_quantile(h % 2**64 / 2**64, rates[source])
        for doc_id, source, h in hashed_df.collect()
    }

    resampled_df = resample_documents(
        docs, spark.createDataFrame(rates.items(), ["source", "rate"]), seed=5
    )

    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(expected)


def test_shuffle_order_depends_on_seed_not_partitioning(documents):
    docs = make_corpus(documents, web=200, books=100)
    mixed_df = mix_sources(docs)
    rows = mixed_df.collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key) != sorted(rows)
    assert (
        rows
        == mix_sources(docs.repartition(5)).collect()
        != mix_sources(docs, seed=1).collect()
    )


def test_handles_edge_case_rows_and_column_name_collisions(documents):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 300_000, "b"),
        *[(3, "twice", "c")] * 2,
    ]
    colliding_cols = {
        name: F.lit("mine") for name in ("rate", "doc", "size", "copy", "a.b")
    }
    docs = documents(rows, "source string").withColumns(colliding_cols)
    mixed_df = mix_sources(docs, exponent=1, epochs=12)
    assert mixed_df.columns == [
        *(c for c in docs.columns if c != "copy"),
        "copy",
        "shuffle_key",
    ]
    copy_counts = Counter(row[:4] for row in mixed_df.collect())
    assert (
        set(copy_counts) == {(*row, "mine") for row in rows}
        and copy_counts[*rows[-1], "mine"] % 2 == 0
    )
    assert mix_sources(docs.limit(0)).collect() == []
