"""Tests that streaming results match batch regardless of arrival order, micro-batching and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from certkeep.streaming import jobs
from tests.samples import RUN, make_queue_item, make_request, review, row, write_file

FEEDS_BY_JOB = {
    "stream_enrollments": ["enrollment_commands"],
    "stream_exam_results": ["exam_results"],
    "stream_reviews": ["review_commands"],
    "stream_reenrollment_followup": ["review_commands", "enrollment_commands"],
    "stream_expiry_warnings": ["expiry_queue"],
    "stream_department_stats": ["requests"],
    "stream_access_denials": ["access_attempts"],
    "stream_login_sessions": ["access_attempts"],
}
INVALID_OUTPUTS_BY_JOB = {
    "stream_enrollments": ("invalid_enrollment_commands", "screened_enrollments"),
    "stream_exam_results": ("invalid_exam_results", "screened_exam_results"),
}


def write_feed_file(folder: str, table: str, file_index: int, rows: list[dict]) -> None:
    write_file(
        Path(folder, f"{table}.parquet", f"{file_index:03d}.parquet"), table, rows
    )


def test_late_arriving_waiver_retracts_conflicting_waiver(spark, folder_with, output):
    folder = folder_with(
        requests=[
            make_request(1, 1, "A", "Expired"),
            make_request(2, 1, "A", "Expired"),
        ],
        expiry_queue=[make_queue_item(1, 1), make_queue_item(2, 2)],
        review_commands=[review(20, 2, "Waived")],
    )
    assert [
        r.queue_id for r in jobs.stream_reviews(spark, folder, output).collect()
    ] == [2]

    write_feed_file(folder, "review_commands", 1, [review(10, 1, "Waived")])

    assert [
        r.queue_id for r in jobs.stream_reviews(spark, folder, output).collect()
    ] == [1]


def test_late_arriving_attempt_merges_two_sessions(spark, folder_with, output):
    timestamps = [RUN.now + timedelta(minutes=30 * n) for n in range(3)]
    first, middle, last = (
        row("access_attempts", n, ts, "svc") for n, ts in enumerate(timestamps)
    )
    folder = folder_with(access_attempts=[first, last])
    assert jobs.stream_login_sessions(spark, folder, output).count() == 2

    write_feed_file(folder, "access_attempts", 1, [middle, last])

    sessions_df = jobs.stream_login_sessions(spark, folder, output)
    assert sessions_df.collect() == [("svc", timestamps[0], timestamps[2], 3, 0)]
