"""Tests that jobs shuffle only the relevant rows when tables are too large to broadcast."""

import pytest

from certkeep import Store
from certkeep.operators import bitmaps
from certkeep.operators.numbering import join_range_partitioned
from certkeep.workflows import exams, expiry
from tests.samples import RUN, day, make_queue_item, make_request, review, row
from tests.shuffles import SHUFFLE_ROW_LIMIT, REFERENCED_REQUEST_COUNT, STORED_REQUESTS

ID = "training_request_id"
KEY_CASES = {
    "close": [*range(-70, 200, 3), 5, 5, None],
    "far apart": [-(2**63), -1, 63, 64, 2**63 - 1, None],
    "highest": [2**63 - 2, 2**63 - 1],
    "none": [None],
}


@pytest.mark.parametrize("name", KEY_CASES)
def test_bitmap_filters_match_semi_and_anti_joins(spark, configure, monkeypatch, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bitmaps, "_PAGE_WORDS", 2)
    ids = [*range(-99, 300), 5, None, -(2**63), 2**63 - 1]
    table_df, batch_df = (
        spark.createDataFrame(zip(keys), "id long").selectExpr(
            "id", f"string(id % {num_tags}) AS tag"
        )
        for keys, num_tags in ((ids, 2), (KEY_CASES[name], 3))
    )

    assert bitmaps.KeyBitmap(batch_df.select("id")).is_exact == (
        name in ("close", "highest")
    )
    for join_keys in (["id"], ["id", "tag"]):
        for operator, how in (
            (bitmaps.within, "left_semi"),
            (bitmaps.without, "left_anti"),
        ):
            actual_df = operator(table_df, batch_df, join_keys)
            expected_df = table_df.join(batch_df, join_keys, how)
            assert sorted(actual_df.collect(), key=repr) == sorted(
                expected_df.collect(), key=repr
            )


def test_bitmap_filter_matches_int_keys_against_long_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = spark.range(0, 1000, 500).selectExpr("int(id) AS id")
    assert sorted(bitmaps.within(spark.range(1000), batch_df, ["id"]).collect()) == [
        (0,),
        (500,),
    ]


def test_range_partitioned_joins_and_sort_share_one_shuffle(spark, plan_of):
    base_df, first_df, second_df = (
        spark.createDataFrame(
            [(key, n) for n, key in enumerate(keys)], f"id long, {name} long"
        )
        for name, keys in dict(
            a=[3, 1, 1, None, 2], b=[1, 1, None, 9], c=[1, 3]
        ).items()
    )

    joined_df = join_range_partitioned(base_df, "id", first_df, second_df).orderBy("id")

    assert plan_of(joined_df).count("Exchange") == 1
    actual_rows = joined_df.collect()
    expected_df = base_df.join(first_df, "id", "left").join(second_df, "id", "left")
    assert [r.id for r in actual_rows] == [None, 1, 1, 1, 1, 2, 3]
    assert sorted(actual_rows, key=repr) == sorted(expected_df.collect(), key=repr)


def test_recording_exam_results_shuffles_only_referenced_requests(
    spark, folder_with, output, shuffles
):
    results = [
        row("exam_results", n, n, request_status="Expired")
        for n in range(REFERENCED_REQUEST_COUNT)
    ]
    store = Store(
        spark, output, folder_with(requests=STORED_REQUESTS, exam_results=results)
    )
    tables = store.tables

    counts = store.commit(
        "record", exams.record_exam_results(tables, tables.exam_results, RUN)
    )

    assert counts == {"exams_recorded": REFERENCED_REQUEST_COUNT, "exams_refused": 0}
    assert max(shuffles) < SHUFFLE_ROW_LIMIT


def test_sweep_does_not_shuffle_already_queued_requests(tables_with, shuffles):
    expired = [
        make_request(request_id, 1, "A", "Expired", day(-9))
        for request_id in range(len(STORED_REQUESTS))
    ]
    queue = [
        make_queue_item(n, n)
        for n in (*range(REFERENCED_REQUEST_COUNT, len(expired)), 10**12)
    ]

    changes = expiry.sweep(tables_with(requests=expired, expiry_queue=queue), RUN)

    assert changes.counts == {"expired": 0, "queued": REFERENCED_REQUEST_COUNT}
    assert max(shuffles) < SHUFFLE_ROW_LIMIT
