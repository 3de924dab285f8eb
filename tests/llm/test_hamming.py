import numpy as np
import pytest
from pyspark.sql import functions as F

from certkeep.llm.hamming import MultiIndex, find_nearest_codes, sign_code

ROWS = "vec_id long, code binary"
QUERIES = "query_id long, code binary"


def make_clustered_codes(count: int, width: int) -> np.ndarray:
    """Generate binary codes: a third identical, a third with a few bits flipped, the rest random."""
    rng = np.random.default_rng(count)
    flip_probability = np.resize([0, 0.05, 0.5], count)[:, None]
    return np.packbits(rng.random((count, 8 * width)) < flip_probability, axis=1)


@pytest.mark.parametrize(
    "count, width, k", [(1, 1, 1), (40, 1, 40), (3000, 8, 10), (500, 19, 3)]
)
def test_index_has_full_recall_and_breaks_ties_by_row(count, width, k):
    codes = make_clustered_codes(count, width)
    queries = np.concatenate([codes[:30], ~codes[:3]])
    index = MultiIndex(codes)
    distances, rows = index.search(queries, k)
    assert index.verified <= len(queries) * len(np.unique(codes, axis=0))
    exact_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert (rows == np.argsort(exact_distances, axis=1, kind="stable")[:, :k]).all()
    assert (distances == np.sort(exact_distances, axis=1)[:, :k]).all()


def test_results_merged_across_shards_and_blocks_match_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    rows = [
        (7 * i - 50, code.tobytes())
        for i, code in enumerate(make_clustered_codes(300, 4))
    ]
    rows += [rows[5], (9000, b"\x01"), (9001, b"\x03")]
    invalid_rows = [(None, rows[0][1]), (9002, None), (9003, b"")]
    queries = [*rows[::20], rows[-1]]
    expected = []
    for query_id, query in queries:
        candidates = [(i, code) for i, code in rows if len(code) == len(query)]
        query_bits = int.from_bytes(query)
        nearest = sorted(
            ((int.from_bytes(code) ^ query_bits).bit_count(), i)
            for i, code in candidates
        )
        expected += [
            (query_id, rank, i, d) for rank, (d, i) in enumerate(nearest[:5], 1)
        ]
    result_df = find_nearest_codes(
        spark.createDataFrame(rows + invalid_rows, ROWS).withColumn(
            "shard", F.lit("clash")
        ),
        spark.createDataFrame(
            queries + queries[:1] + invalid_rows + [(1, b"no match")], QUERIES
        ),
        k=5,
        shard_rows=70,
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_empty_codes_or_queries_return_no_rows(spark):
    non_empty_df, empty_df = (
        spark.createDataFrame(rows, ROWS) for rows in ([(1, b"a")], [])
    )
    for codes_df, queries_df in ((non_empty_df, empty_df), (empty_df, non_empty_df)):
        assert (
            find_nearest_codes(codes_df, queries_df.toDF("query_id", "code")).collect()
            == []
        )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = vectors_df.select(sign_code("vector")).collect()
    assert [code for (code,) in codes] == [b"\x84\x80", None, None]
