"""Report jobs that run on a folder of Parquet tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.access.scopes import (
    ADMINISTRATOR,
    Principal,
    principal_of,
    sample_principals,
)
from certkeep.domain import EMPLOYEE_ID, OPEN_QUEUE_STATUSES, REQUEST_ID
from certkeep.operators import joins
from certkeep.operators.selection import (
    apply_optional_filters,
    get_latest_rows,
    union_all,
)
from certkeep.operators.skew import top_n_per_key
from certkeep.reports import callers, catalog, departments, lookups, requests
from certkeep.run import DEFAULT_RUN_DATE
from certkeep.sources.scratch import checkpoint
from certkeep.sources.store import Store, open_tables
from certkeep.sources.tables import Tables
from certkeep.workflows.failures import logs_failures

# Default enrollment date range for the compliance report.
REPORT_START_DATE = date(2020, 1, 1)
REPORT_END_DATE = date(2024, 12, 31)


def _run_report(
    spark: SparkSession,
    folder: str,
    output: str | None,
    build_report: Callable[[Tables], DataFrame],
) -> DataFrame:
    """Build a report DataFrame.

    With ``output``, include the changes committed there and evaluate the report eagerly, so that
    any failure is raised by this call.
    """
    if output is None:
        return build_report(open_tables(spark, folder))
    store = Store(spark, folder)
    return checkpoint(
        build_report((store if store.version else Store(spark, output, folder)).tables)
    )


def training_summary(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List every request with its employee, course, department, score class and health."""
    return requests.training_summary(open_tables(spark, folder), today)


def preview_training_summary(
    spark: SparkSession, folder: str, count: int = 10
) -> DataFrame:
    """Return up to ``count`` arbitrary rows of the training summary."""
    preview_df = requests.preview_training_summary(
        open_tables(spark, folder), DEFAULT_RUN_DATE, count
    )
    return preview_df.select(
        REQUEST_ID,
        EMPLOYEE_ID,
        "last_name",
        "course_code",
        "course_name",
        "request_status",
    )


def pending_certifications(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the requests that need an exam or a renewal, or soon will."""
    return requests.pending_certifications(open_tables(spark, folder), today)


def department_compliance(
    spark: SparkSession,
    folder: str,
    today: date = DEFAULT_RUN_DATE,
    login: str | None = None,
) -> DataFrame:
    """Report compliance with each department's required training, one row per attempt.

    With ``login``, return only the department it can access. Otherwise return all departments.
    """
    tables = open_tables(spark, folder)
    principal = ADMINISTRATOR if login is None else principal_of(tables, login)
    return departments.build_compliance_report(tables, today, principal)


def employee_self_service(
    spark: SparkSession, folder: str, login: str | None = None
) -> DataFrame:
    """List the training records visible to ``login``, or by default to each regular login."""
    tables = open_tables(spark, folder)
    if login is None:
        return requests.self_service_by_login(tables)
    records_df = requests.employee_self_service(tables, principal_of(tables, login))
    return records_df.select(F.lit(login).alias("login"), "*")


def caller_reports(
    spark: SparkSession,
    folder: str,
    login: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return both scoped reports for ``login``, or by default for one sample login of each type."""
    tables = open_tables(spark, folder)
    principals = (
        sample_principals(tables) if login is None else [principal_of(tables, login)]
    )
    anonymous = [Principal("")]
    return union_all(
        callers.build_caller_reports(tables, today, p) for p in principals or anonymous
    )


@logs_failures
def search_requests(
    spark: SparkSession,
    folder: str,
    status: str | None = "Pending",
    course_code: str | None = None,
    employee_id: int | None = None,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Search requests, newest first. An unknown status or a failure is logged in ``output``."""
    filters = (status, course_code, employee_id)
    return _run_report(
        spark, folder, output, lambda t: requests.search_requests(t, *filters)
    )


def find_request(spark: SparkSession, folder: str, request_id: int) -> DataFrame:
    """Look up a stored request by ID."""
    return lookups.requests_by_id(open_tables(spark, folder), request_id)


def find_requests_of(
    spark: SparkSession, folder: str, employee_id: int, active_in: str | None = None
) -> DataFrame:
    """Look up an employee's requests, optionally only the active ones for course ``active_in``."""
    tables = open_tables(spark, folder)
    if active_in is None:
        return lookups.requests_by_employee(tables, employee_id)
    return lookups.active_requests_by_pair(tables, (employee_id, active_in))


@logs_failures
def compliance_report(
    spark: SparkSession,
    folder: str,
    department_name: str | None = None,
    course_code: str | None = None,
    from_date: date | None = REPORT_START_DATE,
    to_date: date | None = REPORT_END_DATE,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Flag requests for compliance. A reversed date range or a failure is logged in ``output``."""
    filters = (department_name, course_code, from_date, to_date)
    return _run_report(
        spark, folder, output, lambda t: requests.compliance_report(t, today, *filters)
    )


@logs_failures
def department_stats(
    spark: SparkSession,
    folder: str,
    department_id: int | None = None,
    today: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Aggregate enrollment counts, valid certificates and mean score per department.

    Failures are logged in ``output``.
    """
    build_report = partial(
        departments.department_stats, today=today, department_id=department_id
    )
    return _run_report(spark, folder, output, build_report)


def department_gaps(
    spark: SparkSession, folder: str, department_name: str | None = None
) -> DataFrame:
    """Count missing required enrollments per department."""
    return departments.count_department_gaps(
        open_tables(spark, folder), department_name
    )


def eligible_employees(
    spark: SparkSession, folder: str, course_code: str | None = None
) -> DataFrame:
    """List employees eligible to enroll in a course, or by default in each mandatory course."""
    return departments.eligible_employees(open_tables(spark, folder), course_code)


def employee_training_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return training history for employees in the enrollment feed, and register the SQL lookup."""
    tables = open_tables(spark, folder)
    catalog.register_training_data(spark, tables)
    return requests.training_data_of(tables, tables.enrollment_commands)


def required_training(spark: SparkSession, folder: str) -> DataFrame:
    """Expand department requirements into one row per employee and required course."""
    required_df = joins.get_required_training(open_tables(spark, folder))
    return required_df.select(
        "requirement_id", "department_id", "course_code", EMPLOYEE_ID
    )


def current_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's current department from the department history."""
    current_df = joins.get_current_department(
        open_tables(spark, folder).department_history
    )
    return current_df.withColumnRenamed(EMPLOYEE_ID, "business_entity_id")


def recent_queue_items(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the latest queue items that are still open."""
    queue_df = open_tables(spark, folder).expiry_queue.select(
        "queue_id", REQUEST_ID, "course_code", "queue_status", "days_overdue"
    )
    return get_latest_rows(
        queue_df, "queue_id", count, F.col("queue_status").isin(*OPEN_QUEUE_STATUSES)
    )


def recent_items_per_employee(
    spark: SparkSession, folder: str, count: int = 3
) -> DataFrame:
    """Return each employee's latest queue items, regardless of status."""
    queue_df = open_tables(spark, folder).expiry_queue
    latest_df = top_n_per_key(
        queue_df, [EMPLOYEE_ID], [F.desc("queue_id")], count, rank="recency"
    )
    return latest_df.select(
        EMPLOYEE_ID, "recency", "queue_id", "course_code", "expiry_date", "queue_status"
    )


def newest_rows(
    spark: SparkSession,
    folder: str,
    table: str = "notifications",
    count: int = 10,
    employee_id: int | None = None,
    log_category: str | None = None,
) -> DataFrame:
    """Return the latest notifications, reviews or log entries in an output folder."""
    df = open_tables(spark, folder)[table]
    filtered_df = apply_optional_filters(
        df, business_employee_id=employee_id, log_category=log_category
    )
    return get_latest_rows(filtered_df, df.columns[0], count)
