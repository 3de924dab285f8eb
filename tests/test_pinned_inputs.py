"""Tests that committed tables are isolated from later changes to input files."""

import os
from pathlib import Path

import pytest

from certkeep import Store
from certkeep.workflows import jobs
from tests.samples import make_course, make_employee, make_request, row, write_file


@pytest.fixture
def folder(folder_with) -> str:
    return folder_with(
        courses=[make_course("A")],
        employees=[make_employee(1)],
        requests=[make_request(1, 1, "A", "Failed")],
        enrollment_commands=[row("enrollment_commands", 1, 1, "A")],
    )


def overwrite_request_ids(folder: str, *request_ids: int) -> None:
    """Rewrite the input requests with the given IDs. A single ID preserves the file size."""
    path = Path(folder, "requests.parquet", "000.parquet")
    original_stat = path.stat()
    write_file(
        path,
        "requests",
        [make_request(request_id, 1, "A", "Failed") for request_id in request_ids],
    )
    assert (path.stat().st_size == original_stat.st_size) == (len(request_ids) == 1)
    if len(request_ids) > 1:
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def ids(requests_df) -> list[int]:
    return sorted(r.training_request_id for r in requests_df.collect())


def test_last_id_of_pinned_files_is_computed_only_once(
    spark, folder, output, spark_jobs_of
):
    jobs.enroll_employees(spark, folder, output)
    tables = Store(spark, output).tables

    assert spark_jobs_of(lambda: tables.last_id("requests")) == 0
    assert tables.last_id("requests") == 2


def test_partitioned_input_preserves_partition_column(spark, folder, tmp_path, output):
    source_dir = tmp_path / "partitioned"
    source_dir.mkdir()
    for table_path in Path(folder).iterdir():
        if table_path.name == "requests.parquet":
            writer = spark.read.parquet(str(table_path)).write.partitionBy(
                "request_status"
            )
            writer.parquet(str(source_dir / table_path.name))
        else:
            (source_dir / table_path.name).symlink_to(table_path)

    jobs.enroll_employees(spark, str(source_dir), output)

    stored_rows = sorted(Store(spark, output).read("requests").collect())
    assert [r.request_status for r in stored_rows] == ["Failed", "Pending"]
