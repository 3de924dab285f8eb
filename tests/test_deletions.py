"""Tests that deletes write small patches, leave no orphaned rows and never cause ID reuse."""

from datetime import date
from pathlib import Path

import pytest

from certkeep import Store
from certkeep.workflows import jobs
from tests.samples import (
    OLD_TIMESTAMP,
    make_course,
    make_employee,
    make_queue_item,
    make_request,
    row,
)

OLD_EXAM_DATE = date(2020, 6, 1)


@pytest.fixture
def folder(folder_with) -> str:
    """Input where request 2 has a queue item and request 9 (the max ID) is old enough to purge."""
    return folder_with(
        courses=[make_course("A", mandatory=True), make_course("B")],
        departments=[row("departments", 1, "Sales")],
        requirements=[row("requirements", 5, 1, "A", True, OLD_TIMESTAMP)],
        employees=[make_employee(1)],
        requests=[
            make_request(1, 1, "A", "Pending"),
            make_request(2, 1, "A", "Expired"),
            make_request(9, 1, "A", "Failed", exam_date=OLD_EXAM_DATE),
        ],
        expiry_queue=[make_queue_item(1, 2)],
        enrollment_commands=[row("enrollment_commands", 1, 1, "B")],
    )


@pytest.fixture
def store(spark, folder, output) -> Store:
    return Store(spark, output, folder)


def keys(store: Store, table: str, values: str):
    return store.spark.sql(
        f"SELECT explode(array({values})) AS {store.tables[table].columns[0]}"
    )


def ids(df) -> list:
    return sorted(r[0] for r in df.collect())


def test_purged_id_is_not_reused_after_compaction(spark, folder, output):
    jobs.purge_requests(spark, folder, output)
    Store(spark, output).compact("compact", ["requests"])

    assert ids(jobs.enroll_employees(spark, folder, output)) == [10]
    assert ids(Store(spark, output).tables.requests) == [1, 2, 10]


def test_purge_writes_only_deleted_keys(spark, folder_with, output):
    retained_requests = [
        make_request(request_id, request_id, "A", "Failed")
        for request_id in range(20_000)
    ]
    folder = folder_with(
        requests=[
            *retained_requests,
            make_request(-1, 1, "A", "Failed", exam_date=OLD_EXAM_DATE),
        ]
    )

    jobs.purge_requests(spark, folder, output)

    bytes_written = sum(
        path.stat().st_size for path in Path(output).glob("requests/*/*.parquet")
    )
    assert (
        bytes_written
        < Path(folder, "requests.parquet", "000.parquet").stat().st_size / 20
    )
    store = Store(spark, output)
    assert store.affected_counts("purge_requests") == {"deleted": 1}
    assert store.tables.requests.count() == len(retained_requests)


def test_removes_only_exact_duplicates_without_child_rows(spark, folder_with, output):
    requests = [make_request(request_id, 1, "A", "Expired") for request_id in (1, 2, 3)]
    requests.append(make_request(4, 1, "A", "Failed"))
    folder = folder_with(requests=requests, expiry_queue=[make_queue_item(1, 3)])

    outcomes = sorted(jobs.remove_duplicate_requests(spark, folder, output).collect())

    assert outcomes == [(2, 1, "deleted", 0), (3, 1, "blocked", 1), (4, 1, "kept", 0)]
    assert ids(Store(spark, output).tables.requests) == [1, 3, 4]
