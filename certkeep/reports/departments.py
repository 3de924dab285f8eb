"""Reports on department training requirements and employee compliance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.access.scopes import Principal, scope_rows
from certkeep.domain import EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.functions.labels import compliance_status
from certkeep.operators import joins
from certkeep.operators.aggregates import gap_counts, request_statistics
from certkeep.operators.selection import apply_optional_filters, sort_report
from certkeep.sources.tables import Tables


def get_required_training_details(t: Tables) -> DataFrame:
    """Return required training with department and course names, dropping unmatched rows."""
    courses_df = t.courses.select("course_code", "course_name", "is_mandatory")
    required_df = joins.get_required_training(t).join(
        joins.get_department_names(t), "department_id"
    )
    return required_df.join(courses_df, "course_code")


def build_compliance_report(t: Tables, today: date, principal: Principal) -> DataFrame:
    """Return each employee's attempts at their department's required courses, with a status.

    There is one row per attempt, so an employee can be both Failed and Compliant in a course.
    Managers see only the department named in their login.
    """
    required_df = scope_rows(
        get_required_training_details(t), principal, "department_id"
    )
    status = compliance_status(
        F.col(REQUEST_ID), F.col("request_status"), F.col(EXPIRY), today
    )
    return joins.join_stored_attempts(required_df, t).select(
        "department_id",
        "department_name",
        "course_code",
        "course_name",
        "is_mandatory",
        "is_required",
        EMPLOYEE_ID,
        "first_name",
        "last_name",
        REQUEST_ID,
        "request_status",
        "exam_date",
        "score",
        EXPIRY,
        status.alias("compliance_status"),
    )


def department_stats(
    t: Tables, today: date, department_id: int | None = None
) -> DataFrame:
    """Aggregate request counts, mean score and valid certificates per department.

    Departments with no requests are included.
    """
    totals_df = t.requests.groupBy("department_id").agg(*request_statistics(today))
    stats_df = joins.join_all_departments(joins.get_department_names(t), totals_df)
    return sort_report(
        apply_optional_filters(stats_df, department_id=department_id), "department_name"
    )


def count_department_gaps(t: Tables, department_name: str | None = None) -> DataFrame:
    """Count current members' missing required enrollments, for each department that has any."""
    departments_df = apply_optional_filters(
        joins.get_department_names(t), department_name=department_name
    )
    requirements_df = t.requirements.join(departments_df, "department_id", "left_semi")
    required_df = joins.get_required_training(t.replacing(requirements=requirements_df))
    gaps_df = (
        joins.anti_join_stored_active(required_df, t)
        .groupBy("department_id")
        .agg(*gap_counts())
    )
    return departments_df.join(gaps_df, "department_id")


def eligible_employees(t: Tables, course_code: str | None = None) -> DataFrame:
    """Return active employees eligible for a course, or by default for each mandatory course."""
    employees_df = joins.get_active_employees(t).select(EMPLOYEE_ID)
    course_filter = (
        F.col("is_mandatory")
        if course_code is None
        else F.col("course_code") == course_code
    )
    courses_df = t.courses.where(course_filter)
    if t.keyed_requests is None:
        t = t.replacing(
            requests=t.requests.join(courses_df, "course_code", "left_semi")
        )
    candidates_df = joins.cross_join_courses(employees_df, courses_df)
    return joins.anti_join_stored_active(candidates_df, t).select(
        "course_code", EMPLOYEE_ID
    )
