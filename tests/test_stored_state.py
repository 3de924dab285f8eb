"""Tests that jobs sharing an output directory never lose, skip or duplicate work."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from certkeep import StateConflict, Store
from certkeep.quality.jobs import load_with_quarantine
from certkeep.workflows import catalog, jobs, records
from tests.samples import (
    RUN,
    make_course,
    day,
    make_employee,
    make_queue_item,
    make_request,
    review,
    row,
    write_file,
)

# The special characters verify that input files are pinned by their real paths, not URL-encoded ones.
INPUT_DIR_NAME = "in put+50%"


@pytest.fixture
def office(folder_with, tmp_path) -> str:
    folder = folder_with(
        courses=[make_course("A"), make_course("B")],
        departments=[row("departments", 1, "Sales")],
        employees=[make_employee(1), make_employee(2)],
        department_history=[row("department_history", 2, 1, day(-99))],
        requirements=[row("requirements", 1, 1, "Z", True, RUN.now)],
        requests=[make_request(1, 1, "B", "Completed", day(-50))],
        enrollment_commands=[row("enrollment_commands", 1, 1, "A")],
        exam_results=[row("exam_results", 1, 2, request_status="Failed")],
    )
    (tmp_path / INPUT_DIR_NAME).symlink_to(folder)
    return str(tmp_path / INPUT_DIR_NAME)


def append_input_file(folder: str, table: str, *rows: dict) -> None:
    directory = Path(folder, f"{table}.parquet")
    write_file(
        directory / f"{len(list(directory.iterdir())):03d}.parquet", table, list(rows)
    )


def read_stored_column(spark, output: str, table: str, column: str) -> list:
    df = Store(spark, output).read(table)
    return [r[column] for r in df.orderBy(df.columns[0]).collect()]


def test_new_input_file_after_append_is_excluded_and_raises_conflict(
    spark, office, output
):
    jobs.enroll_employees(spark, office, output)
    append_input_file(office, "requests", make_request(2, 2, "B", "Pending"))

    assert read_stored_column(spark, output, "requests", "training_request_id") == [
        1,
        2,
    ]
    with pytest.raises(StateConflict):
        jobs.enroll_employees(spark, office, output)


def test_incremental_register_matches_full_rebuild_after_out_of_order_input(
    spark, office, output
):
    jobs.upsert_training_register(spark, office, output)
    for n, created_date in ((7, datetime(2099, 1, 1)), (5, datetime(2001, 1, 1))):
        append_input_file(
            office,
            "requests",
            make_request(n, n, "A", "Failed", created_date=created_date),
        )
        jobs.upsert_training_register(spark, office, output)
    jobs.sweep(spark, office, output)

    register_df = jobs.upsert_training_register(spark, office, output)

    entries = register_df.select(
        "training_request_id", "request_status", "change_type"
    ).collect()
    expected = [
        (1, "Expired", "updated"),
        (5, "Failed", "unchanged"),
        (7, "Failed", "unchanged"),
    ]
    assert sorted(entries) == expected


def test_sweep_expires_and_enqueues_in_one_commit_for_as_of_date(
    spark, folder_with, output
):
    states = [
        ("Completed", -11),
        ("Completed", -10),
        ("Failed", -12),
        ("Completed", -30),
    ]
    folder = folder_with(
        requests=[
            make_request(n, n, "A", status, day(days))
            for n, (status, days) in enumerate(states)
        ],
        expiry_queue=[make_queue_item(5, 3)],
    )
    result_df = jobs.sweep(spark, folder, output, as_of=day(-10))

    assert sorted(r[:6] for r in result_df.collect()) == [
        (0, "Completed", "Expired", 1, 6, 1),
        (2, "Failed", "Failed", None, 7, 2),
        (3, "Completed", "Expired", 2, None, None),
    ]
    store = Store(spark, output)
    assert store.version == 1
    assert store.affected_counts("expiry_sweep") == {"expired": 2, "queued": 2}
    assert jobs.sweep(spark, folder, output, as_of=day(-10)).isEmpty()


def test_failed_sweep_commits_only_one_error_log_entry(
    spark, office, output, monkeypatch
):
    def failing_audit_entry(login):
        return records.audit_entry(
            F.lit(True), F.raise_error("disk full").cast("string")
        )

    monkeypatch.setattr(records, "status_audit_entry", failing_audit_entry)
    with pytest.raises(Exception, match="disk full"):
        jobs.expiry_sweep(spark, office, output)

    store = Store(spark, output)
    (entry,) = store.read("error_log").collect()
    assert (entry.log_category, entry.error_procedure) == ("Error", "expiry_sweep")
    assert "disk full" in entry.error_message
    assert "requests" not in store and "expiry_queue" not in store


def test_loading_custom_rows_into_existing_catalog_is_idempotent(spark, office, output):
    courses_df = spark.createDataFrame(
        [
            ("A", "Again", 1),
            ("N", "Bad", 0),
            ("N", "New", 3),
            ("N", "Later", 0),
            (None, "", 1),
        ],
        "course_code string, course_name string, validity_months int",
    )
    requirements_df = spark.createDataFrame(
        [(1, "N"), (1, "N"), (2, "N"), (1, "Z"), (1, "Y")],
        ["department_id", "course_code"],
    )
    store = Store(spark, output, office)
    outcomes = []
    for _ in range(2):
        changes = catalog.load_catalog(store.tables, courses_df, requirements_df, RUN)
        store.commit("load_catalog", changes)
        outcomes.append([r.outcome for r in changes.details.collect()])

    assert [(o.count("inserted"), o.count("already_present")) for o in outcomes] == [
        (2, 4),
        (0, 7),
    ]
    assert sorted(store.read("courses").collect())[2:] == [
        ("N", "New", 3, False, RUN.now)
    ]
    assert sorted(store.read("requirements").collect())[1:] == [
        (2, 1, "N", True, RUN.now)
    ]
    assert read_stored_column(spark, output, "refused_courses", "rule") == [
        "missing_value",
        "validity_range",
    ]
    rules = sorted(read_stored_column(spark, output, "refused_requirements", "rule"))
    assert rules == ["course_not_loaded", "unknown_department"]
