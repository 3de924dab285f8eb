"""Tests for report arguments, ordering and filters. Results are checked against SQL elsewhere."""

from datetime import date

import pytest

from certkeep import RuleViolation, Store, Tables
from certkeep.reports import departments, jobs
from certkeep.workflows.jobs import expire_certifications
from tests.samples import TODAY, make_course, day, make_employee, make_request


@pytest.fixture
def t(spark, messy_folder) -> Tables:
    return Tables.read(spark, messy_folder)


def test_invalid_arguments_are_rejected_and_logged(spark, messy_folder, output):
    with pytest.raises(RuleViolation, match="51101"):
        jobs.search_requests(spark, messy_folder, status="pending", output=output)
    with pytest.raises(RuleViolation, match="51301"):
        jobs.compliance_report(
            spark, messy_folder, from_date=date(2030, 1, 1), output=output
        )

    error_log_df = Store(spark, output).read("error_log").orderBy("error_log_id")
    assert error_log_df.select(
        "error_log_id", "error_number", "error_procedure"
    ).collect() == [
        (1, 51101, "search_requests"),
        (2, 51301, "compliance_report"),
    ]
    latest_error_df = jobs.newest_rows(
        spark, output, "error_log", 1, log_category="Error"
    )
    assert [r.error_number for r in latest_error_df.collect()] == [51301]


def test_department_reports_filter_by_department(t):
    stats = departments.department_stats(t, TODAY).collect()
    gaps = departments.count_department_gaps(t).collect()

    assert [r.department_name for r in stats] == sorted(
        r.department_name for r in stats
    )
    assert departments.department_stats(t, TODAY, 3).collect() == [stats[-1]]
    assert sorted(departments.count_department_gaps(t, "Sales").collect()) == sorted(
        r for r in gaps if r.department_name == "Sales"
    )


def test_find_eligible_employees_filters_by_course(t):
    active_requests_df = t.requests.where(
        "course_code = 'B' AND request_status IN ('Pending', 'Completed')"
    )
    active_employee_ids = {
        r.business_entity_id for r in t.employees.where("current_flag").collect()
    }
    expected_ids = active_employee_ids - {
        r.business_employee_id for r in active_requests_df.collect()
    }
    assert set(departments.eligible_employees(t, "B").collect()) == {
        ("B", n) for n in expected_ids
    }


def test_reports_on_output_folder_reflect_committed_changes(
    spark, messy_folder, output
):
    before = jobs.department_stats(spark, messy_folder).groupBy().sum().first()
    expire_certifications(spark, messy_folder, output)
    after = jobs.department_stats(spark, output).groupBy().sum().first()

    assert after["sum(total_enrollments)"] == before["sum(total_enrollments)"]
    assert after["sum(expired_count)"] > before["sum(expired_count)"]


def test_preview_skips_any_number_of_requests_with_unknown_employees(
    spark, folder_with
):
    orphaned_requests = [make_request(n, 99, "A", "Pending") for n in range(2000)]
    folder = folder_with(
        courses=[make_course("A")],
        employees=[make_employee(1)],
        requests=[*orphaned_requests, make_request(2000, 1, "A", "Pending")],
    )
    assert [r[0] for r in jobs.preview_training_summary(spark, folder).collect()] == [
        2000
    ]
