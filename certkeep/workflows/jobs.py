"""Entry points that run individual workflows on a folder of Parquet tables.

Each job reads ``folder`` with any changes already in ``output`` applied, commits its own changes to
``output`` and returns the result. The input folder is never modified. If ``output`` is omitted,
changes go to a new folder under ``spark.checkpoint.dir``, making the job a dry run. A failed job
writes a single Error row to the error log in ``output`` and nothing else.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.functions.dates import effective_date
from certkeep.operators.mutations import with_defaults
from certkeep.operators.skew import skew_join
from certkeep.quality.write_rules import ALL_RULES, WriteRefused
from certkeep.run import DEFAULT_RUN_DATE, DEFAULT_LOGIN, Run, get_month_start_before
from certkeep.sources.changes import Changes
from certkeep.sources.schemas import COURSES
from certkeep.sources.scratch import tidy, workspace
from certkeep.sources.store import Store, open_tables
from certkeep.sources.tables import Tables, create_literal_table, get_table_path
from certkeep.workflows import (
    catalog,
    enrollment,
    exams,
    expiry,
    gaps,
    queue,
    register,
    reviews,
    upkeep,
    writes,
)
from certkeep.workflows.failures import failures_logged, logs_failures

_NOTIFICATION_COLUMNS = (EMPLOYEE_ID, "notification_type", "message_text", "sent_date")


@tidy
def validate_enrollments(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Tag each enrollment command with the first rule it violates, without modifying any table."""
    tables = open_tables(spark, folder)
    commands = tables.enrollment_commands.drop("submitted_at", "submitted_by")
    validated = enrollment.validate_enrollments(tables, commands, today)
    return validated.select("cmd_id", "rule", enrollment.DESK.rules.error_number())


@logs_failures
def enroll_employees(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Enroll employees from the command feed; return the new requests and their confirmations."""
    store = Store(spark, output, folder)
    tables = store.tables
    with workspace(spark):
        changes = enrollment.enroll_employees(
            tables, tables.enrollment_commands, Run.on(today)
        )
        store.commit("enroll_employees", changes)
    return changes.details.select(
        REQUEST_ID,
        "cmd_id",
        *EMPLOYEE_COURSE,
        "enrollment_date",
        "request_status",
        "department_id",
        "created_date",
        "notification_id",
        "message_text",
    )


@logs_failures
@tidy
def log_errors(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write rejected enrollment commands to the error log with sequential IDs."""
    store = Store(spark, output, folder)
    tables = store.tables
    commands = tables.enrollment_commands.drop("submitted_at", "submitted_by")
    validated = enrollment.validate_enrollments(tables, commands, today)
    changes = enrollment.log_errors(tables, validated, Run.on(today))
    store.commit("log_errors", changes)
    return changes.details.select(
        "error_log_id",
        "cmd_id",
        "error_number",
        "error_message",
        "error_procedure",
        "error_line",
        "log_category",
        "logged_date",
    )


@logs_failures
def enroll_missing_required(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Enroll all employees in their missing required courses; return the new requests."""
    store = Store(spark, output, folder)
    changes = enrollment.enroll_missing_required(store.tables, Run.on(today))
    store.commit("enroll_missing_required", changes)
    return changes.details


@tidy
def validate_exam_results(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Tag each exam result with the first rule it violates, without modifying any table."""
    tables = open_tables(spark, folder)
    results = tables.exam_results.drop("submitted_at", "submitted_by")
    validated = exams.validate_exam_results(tables, results, today)
    return validated.select("cmd_id", "rule", exams.DESK.rules.error_number())


@logs_failures
def record_exam_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
    fill_expiry: bool = False,
) -> DataFrame:
    """Merge exam results into the requests; return all requests with their applied result counts.

    With ``fill_expiry``, passing results without an expiry derive it from the course's validity.
    """
    store = Store(spark, output, folder)
    tables = store.tables
    results = (
        exams.fill_missing_expiry(tables, tables.exam_results)
        if fill_expiry
        else tables.exam_results
    )
    with workspace(spark):
        changes = exams.record_exam_results(tables, results, Run.on(today, login))
        store.commit("record_exam_results", changes)
    merged = store.read("requests").join(changes.details, REQUEST_ID, "left")
    return merged.fillna(0, "results_applied").select(
        REQUEST_ID,
        *EMPLOYEE_COURSE,
        "enrollment_date",
        *exams.RESULT_COLUMNS,
        "results_applied",
    )


def derive_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each result's submitted expiry with the one derived from the course's validity."""
    tables = open_tables(spark, folder)
    results = tables.exam_results.select(
        "cmd_id", REQUEST_ID, "exam_date", "score", EXPIRY
    ).distinct()
    return exams.with_derived_expiry(tables, results).selectExpr(
        "cmd_id",
        REQUEST_ID,
        "derived_expiry",
        f"{EXPIRY} AS sent_expiry",
        f"derived_expiry <=> {EXPIRY} AS agrees",
    )


@logs_failures
def audit_status_changes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Audit an unvalidated bulk update that sets each request's status from its latest result."""
    store = Store(spark, output, folder)
    tables = store.tables
    latest_results = exams.get_latest_results(tables.exam_results)
    changes = exams.audit_status_changes(
        tables, latest_results, Run.on(today), F.col("submitted_by")
    )
    store.commit("audit_status_changes", changes)
    return changes.details.select(
        "error_log_id", REQUEST_ID, "error_message", "log_category", "logged_date"
    )


@logs_failures
def expire_certifications(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
    cutoff: date | None = None,
) -> DataFrame:
    """Mark lapsed certifications as Expired; return them with their audit entries."""
    store = Store(spark, output, folder)
    changes = expiry.expire_certifications(store.tables, Run.on(today, login), cutoff)
    store.commit("expire_certifications", changes)
    return changes.details.select(
        REQUEST_ID,
        *EMPLOYEE_COURSE,
        EXPIRY,
        "request_status",
        "error_log_id",
        "log_category",
        "error_message",
    )


@logs_failures
def enqueue_expired(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    cutoff: date | None = None,
) -> DataFrame:
    """Enqueue lapsed certifications that have never been queued; return the full queue."""
    store = Store(spark, output, folder)
    store.commit(
        "enqueue_expired", expiry.enqueue_expired(store.tables, Run.on(today), cutoff)
    )
    return store.read("expiry_queue")


def sweep(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
    as_of: date | None = None,
) -> DataFrame:
    """Expire, audit and enqueue certifications that lapsed before ``as_of``, in a single commit.

    ``as_of`` defaults to ``today``. Returns the updated or enqueued requests. On failure, only an
    Error row is written to the log.
    """
    run = Run.on(today, login)
    with failures_logged(spark, output, "expiry_sweep", run):
        store = Store(spark, output, folder)
        changes = expiry.sweep(store.tables, run, as_of)
        store.commit("expiry_sweep", changes)
    queue_columns = ("queue_id", "days_overdue", "queue_status", "queued_date")
    return changes.details.select(
        REQUEST_ID, "old_status", "new_status", "error_log_id", *queue_columns
    )


@logs_failures
def expiry_sweep(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
    grace_months: int = 1,
) -> DataFrame:
    """Run ``sweep`` as of the start of an earlier month, giving recent expiries a grace period."""
    return sweep(
        spark, folder, output, today, login, get_month_start_before(today, grace_months)
    )


@logs_failures
def catch_up_sweeps(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
    weeks: int = 13,
) -> DataFrame:
    """Backfill missed weekly sweeps, the last one due yesterday; return the new queue items."""
    cutoffs = [today - timedelta(days=1, weeks=week) for week in range(weeks)]
    store = Store(spark, output, folder)
    changes = expiry.catch_up_sweeps(store.tables, Run.on(today, login), cutoffs)
    store.commit("catch_up_sweeps", changes)
    return changes.details.select(
        "queue_id", REQUEST_ID, "expiry_date", "days_overdue", "queued_date"
    )


@logs_failures
def notify_expiry_queue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Send an expiry warning for each queue item pending review; return the notifications."""
    store = Store(spark, output, folder)
    changes = expiry.notify_expiry_queue(store.tables, Run.on(today))
    store.commit("notify_expiry_queue", changes)
    return changes.details.select(
        "notification_id", "queue_id", *_NOTIFICATION_COLUMNS, "queue_status"
    )


@tidy
def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each review command with the first rule it violates, without modifying any table."""
    tables = open_tables(spark, folder)
    validated = reviews.validate_reviews(tables, tables.review_commands)
    return validated.select("cmd_id", "rule", reviews.DESK.rules.error_number())


@logs_failures
def apply_reviews(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
) -> DataFrame:
    """Apply the review decisions in the feed; return the successful ones."""
    store = Store(spark, output, folder)
    tables = store.tables
    with workspace(spark):
        changes = reviews.apply_reviews(
            tables, tables.review_commands, Run.on(today, login)
        )
        store.commit("apply_reviews", changes)
    return changes.details.select(
        "review_id",
        "cmd_id",
        "queue_id",
        REQUEST_ID,
        EMPLOYEE_ID,
        "review_decision",
        "reviewed_by",
        "old_status",
        "new_status",
        "notification_type",
        "message_text",
    )


@logs_failures
def update_queue_statuses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply direct status updates to the queue; return every item with its update outcomes."""
    store = Store(spark, output, folder)
    tables = store.tables
    changes = queue.update_queue_statuses(tables, tables.review_commands, Run.on(today))
    store.commit("update_queue_statuses", changes)
    return changes.details


@logs_failures
def notify_department_gaps(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    department_name: str | None = None,
) -> DataFrame:
    """Send a notification for each department whose employees are missing required enrollments."""
    store = Store(spark, output, folder)
    changes = gaps.notify_department_gaps(store.tables, Run.on(today), department_name)
    store.commit("notify_department_gaps", changes)
    return changes.details.select(
        "notification_id", "department_id", *_NOTIFICATION_COLUMNS
    )


@logs_failures
def insert_missing_requirements(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Add missing mandatory courses to each department's requirements; return all requirements."""
    store = Store(spark, output, folder)
    changes = upkeep.insert_missing_requirements(store.tables, Run.on(today))
    store.commit("insert_missing_requirements", changes)
    return store.read("requirements")


@logs_failures
@tidy
def load_catalog(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the folder's courses and requirements into the catalog in ``output``.

    A new output is initialized with an empty catalog and the folder's departments. Loads two
    batches, the mandatory courses and then all rows, and returns the second batch's row outcomes.
    """
    store = Store(spark, output)
    run = Run.on(today)
    source = Tables.read(spark, folder)
    names = ("courses", "requirements")
    if not store.can_read("courses"):
        tables = {name: source[name].limit(0) for name in names} | {
            "departments": source.departments
        }
        store.commit(
            "start_catalog", Changes(tables, waived=dict.fromkeys(names, ALL_RULES))
        )
    # Read without the declared schemas, which would turn omitted columns into nulls.
    courses, requirements = (
        spark.read.parquet(get_table_path(folder, name)) for name in names
    )
    mandatory = with_defaults(courses, COURSES, run.now).where("is_mandatory")
    for batch in ((mandatory, requirements.limit(0)), (courses, requirements)):
        changes = catalog.load_catalog(store.tables, *batch, run)
        store.commit("load_catalog", changes)
    return changes.details


@logs_failures
@tidy
def backfill_request_departments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill missing or unknown departments from history; return the candidate requests."""
    store = Store(spark, output, folder)
    changes = upkeep.backfill_request_departments(store.tables)
    store.commit("backfill_request_departments", changes)
    return changes.details


@logs_failures
def purge_requests(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    keep_months: int = 36,
) -> DataFrame:
    """Delete unreferenced closed requests past retention; return every request's outcome."""
    store = Store(spark, output, folder)
    with workspace(spark):
        changes = upkeep.purge_requests(
            store.tables, before=get_month_start_before(today, keep_months)
        )
        store.commit("purge_requests", changes)
    return changes.details.select(REQUEST_ID, "outcome", "child_count")


@logs_failures
@tidy
def remove_duplicate_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete unreferenced exact duplicates of a request; return every duplicate's outcome."""
    store = Store(spark, output, folder)
    changes = upkeep.remove_duplicate_requests(store.tables)
    store.commit("remove_duplicate_requests", changes)
    return changes.details.select(REQUEST_ID, "original_id", "outcome", "child_count")


@logs_failures
def upsert_training_register(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    recent_months: int = 3,
) -> DataFrame:
    """Initialize the register from older requests, upsert recently created ones, and return it.

    Subsequent calls with the same ``output`` are incremental and merge only changed entries.
    """
    store = Store(spark, output, folder)
    requests = store.read("requests")
    if register.REGISTER.name not in store:
        is_old = F.to_date("created_date") < get_month_start_before(
            today, recent_months
        )
        register.upsert_register(store, requests.where(is_old), is_baseline=True)
    register.upsert_register(store, requests)
    return register.read_register(store)


def _run_direct_write(
    write_fn: Callable[..., Changes], store: Store, table: str, rows: str, run: Run
) -> Changes:
    with failures_logged(
        store.spark, store.root, write_fn.__name__, run, unless=(WriteRefused,)
    ):
        changes = write_fn(store.tables, table, store.spark.read.parquet(rows), run)
        store.commit(write_fn.__name__, changes)
    return changes


@tidy
def insert_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    rows: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Atomically insert records from the Parquet path ``rows``; return them as stored."""
    store = Store(spark, output, folder)
    return _run_direct_write(
        writes.insert_rows, store, table, rows, Run.on(today)
    ).rows(table)


@tidy
def update_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    rows: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
) -> DataFrame:
    """Atomically update records by key from the Parquet path ``rows``; return the updated rows."""
    store = Store(spark, output, folder)
    return _run_direct_write(
        writes.update_rows, store, table, rows, Run.on(today, login)
    ).rows(table)


@tidy
def delete_rows(
    spark: SparkSession,
    folder: str,
    table: str,
    rows: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Atomically delete records by the keys at the Parquet path ``rows``; return deleted rows."""
    store = Store(spark, output, folder)
    return _run_direct_write(
        writes.delete_rows, store, table, rows, Run.on(today)
    ).details


@logs_failures
def constrained_writes(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    login: str = DEFAULT_LOGIN,
) -> DataFrame:
    """Write the three feeds directly to the tables, relying on constraints to reject invalid rows.

    Updates requests from their latest exam results, then inserts reviews and enrollments. A
    rejected write is retried without its invalid rows. Returns the row counts for each attempt.
    """
    store = Store(spark, output, folder)
    run = Run.on(today, login)
    tables = store.tables
    update = partial(writes.update_rows, run=run)
    insert = partial(writes.insert_rows, run=run, order_by=["cmd_id"])
    results = exams.get_latest_results(tables.exam_results).select(
        REQUEST_ID, *exams.RESULT_COLUMNS
    )
    review_commands = tables.review_commands.drop(
        "queue_status", "submitted_at", "submitted_by"
    ).distinct()
    decisions = skew_join(
        review_commands,
        tables.expiry_queue.select("queue_id", REQUEST_ID),
        ["queue_id"],
    )
    enrollments = tables.enrollment_commands.drop(
        "submitted_at", "submitted_by"
    ).distinct()
    date_columns = {"enrollment_date": effective_date(F.col("enrollment_date"), today)}
    write_specs = {
        "update_requests": ("requests", results, update),
        "insert_reviews": ("reviews", decisions, insert),
        "insert_requests": ("requests", enrollments.withColumns(date_columns), insert),
    }
    with workspace(spark):
        counts = [
            (name, attempt_number, *metric)
            for name, spec in write_specs.items()
            for attempt_number, attempt in enumerate(
                writes.write_what_is_sound(store, name, *spec), 1
            )
            for metric in attempt.measures().items()
        ]
    ddl = "write_name string, attempt int, measure string, row_count bigint"
    return create_literal_table(spark, counts, ddl)
