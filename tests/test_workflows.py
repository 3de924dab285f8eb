"""Tests for the persisted output and idempotency of workflow jobs."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from certkeep import Store
from certkeep.workflows import jobs
from tests.comparison import get_expected_rows
from tests.samples import (
    make_course,
    day,
    make_queue_item,
    read_tables,
    make_request,
    review,
    row,
    write_file,
)


def read_stored_rows(spark, output: str, table: str) -> list[dict]:
    df = Store(spark, output).read(table)
    return df.orderBy(df.columns).toArrow().to_pylist()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.enroll_employees, ["requests", "notifications", "error_log"]),
        (jobs.log_errors, ["error_log"]),
        (jobs.enroll_missing_required, ["requests"]),
        (jobs.record_exam_results, ["requests", "error_log", "refused_exam_results"]),
        (jobs.audit_status_changes, ["error_log"]),
        (jobs.expire_certifications, ["requests", "error_log"]),
        (jobs.enqueue_expired, ["expiry_queue"]),
        (jobs.catch_up_sweeps, ["requests", "expiry_queue", "error_log"]),
        (jobs.notify_expiry_queue, ["expiry_queue", "notifications"]),
        (jobs.apply_reviews, ["requests", "expiry_queue", "reviews", "error_log"]),
        (jobs.update_queue_statuses, ["expiry_queue", "error_log"]),
        (jobs.insert_missing_requirements, ["requirements"]),
        (jobs.backfill_request_departments, ["requests"]),
        (jobs.upsert_training_register, ["training_register"]),
    ],
)
def test_job_is_idempotent(spark, messy_folder, output, job, tables):
    job(spark, messy_folder, output)
    after_first_run = [read_stored_rows(spark, output, table) for table in tables]
    job(spark, messy_folder, output)

    assert all(after_first_run)
    assert after_first_run[0] != read_tables(messy_folder).get(tables[0])
    assert [
        read_stored_rows(spark, output, table) for table in tables
    ] == after_first_run


def test_expire_and_enqueue_respect_cutoff(spark, folder_with, output):
    expiry_dates = [day(-11), day(-10), None]
    folder = folder_with(
        requests=[
            make_request(n, n, "A", "Completed", expiry)
            for n, expiry in enumerate(expiry_dates)
        ]
    )
    jobs.expire_certifications(spark, folder, output, cutoff=day(-10))
    queue_df = jobs.enqueue_expired(spark, folder, output, cutoff=day(-10))

    statuses = [
        r["request_status"] for r in read_stored_rows(spark, output, "requests")
    ]
    assert statuses == ["Expired", "Completed", "Completed"]
    assert queue_df.select(
        "queue_id", "training_request_id", "days_overdue"
    ).collect() == [(1, 0, 1)]
    assert Store(spark, output).affected_counts("enqueue_expired") == {"queued": 1}


def test_waived_request_expires_again_but_is_not_requeued(spark, folder_with, output):
    folder = folder_with(
        requests=[make_request(1, 1, "A", "Expired", day(-10))],
        expiry_queue=[make_queue_item(1, 1, "Pending Review")],
        review_commands=[review(1, 1, "Waived")],
    )
    jobs.apply_reviews(spark, folder, output)

    assert jobs.expire_certifications(spark, folder, output).count() == 1
    queue_df = jobs.enqueue_expired(spark, folder, output)
    assert queue_df.select("queue_id", "queue_status").collect() == [(1, "Resolved")]


def test_catch_up_expires_only_requests_due_in_missed_sweeps(
    spark, messy_folder, output
):
    jobs.catch_up_sweeps(spark, messy_folder, output)

    def apply_expected_expiry(r: dict) -> dict:
        due_after = max(
            r["certification_expiry_date"] or date.max, r["created_date"].date()
        )
        should_expire = r["request_status"] == "Completed" and due_after < date(
            2024, 12, 31
        )
        return r | {"request_status": "Expired"} if should_expire else r

    input_requests = read_tables(messy_folder)["requests"]
    assert read_stored_rows(spark, output, "requests") == list(
        map(apply_expected_expiry, input_requests)
    )


def test_fill_expiry_derives_missing_date_from_course_validity(spark, folder_with):
    passing_result = row(
        "exam_results", 1, 1, date(2024, 8, 31), Decimal(70), None, "Completed"
    )
    folder = folder_with(
        courses=[make_course("A", 6)],
        requests=[make_request(1, 1, "A", "Pending")],
        exam_results=[passing_result],
    )
    recorded = jobs.record_exam_results(spark, folder, fill_expiry=True).first()
    assert recorded.certification_expiry_date == date(2025, 2, 28)


def test_queue_updates_change_only_statuses_and_log_rejections(
    spark, messy_folder, output
):
    jobs.update_queue_statuses(spark, messy_folder, output)

    expected_rows = get_expected_rows(
        "update_queue_statuses", messy_folder, "queue_id, queue_status, refused_count"
    )
    assert read_stored_rows(spark, output, "expiry_queue") == [
        original | {"queue_status": status}
        for original, (_, status, _) in zip(
            read_tables(messy_folder)["expiry_queue"], expected_rows
        )
    ]
    error_numbers = [
        entry["error_number"] for entry in read_stored_rows(spark, output, "error_log")
    ]
    assert error_numbers == [50010] * sum(
        refused_count for _, _, refused_count in expected_rows
    )


def test_backfill_updates_only_department_ids(spark, messy_folder, output):
    updated_df = jobs.backfill_request_departments(spark, messy_folder, output).where(
        "is_updated"
    )
    updates_by_id = {
        r.training_request_id: {"department_id": r.department_id}
        for r in updated_df.collect()
    }

    assert read_stored_rows(spark, output, "requests") == [
        r | updates_by_id.get(r["training_request_id"], {})
        for r in read_tables(messy_folder)["requests"]
    ]
    counts = Store(spark, output).affected_counts("backfill_request_departments")
    assert counts == {"updated": len(updates_by_id)}


def test_purge_persists_retained_requests_and_records_blocked_ones(
    spark, messy_folder, output
):
    purge_results = jobs.purge_requests(
        spark, messy_folder, output, keep_months=3
    ).collect()
    outcomes = {r.training_request_id: r.outcome for r in purge_results}

    assert set(outcomes.values()) == {"kept", "blocked", "deleted"}
    assert read_stored_rows(spark, output, "requests") == [
        r
        for r in read_tables(messy_folder)["requests"]
        if outcomes[r["training_request_id"]] != "deleted"
    ]
    blocked_ids = [
        r["training_request_id"]
        for r in read_stored_rows(spark, output, "blocked_requests")
    ]
    assert blocked_ids == sorted(
        request_id for request_id in outcomes if outcomes[request_id] == "blocked"
    )
    assert "expiry_queue" not in Store(spark, output)


def test_register_upserts_only_unprocessed_requests(spark, folder_with, output):
    folder = folder_with(
        requests=[make_request(1, 1, "A", "Pending", enrollment_date=day(-5))]
    )
    assert (
        jobs.upsert_training_register(spark, folder, output).first().change_type
        == "unchanged"
    )
    late_request = make_request(2, 1, "A", "Failed", enrollment_date=day(-50))
    write_file(
        Path(folder, "requests.parquet", "001.parquet"), "requests", [late_request]
    )

    register_df = jobs.upsert_training_register(spark, folder, output)

    assert register_df.collect() == [
        (1, "A", 1, day(-5), "Pending", None, 2, "updated")
    ]
