"""Data quality jobs over a folder of Parquet tables. With ``strict``, any violation raises."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, REQUEST_ID
from certkeep.operators.mutations import update_by_key
from certkeep.operators.selection import union_all
from certkeep.operators.skew import top_n_per_key
from certkeep.quality import change_sets, consistency, constraints, quarantine
from certkeep.quality.constraints import enforce_check
from certkeep.run import DEFAULT_RUN_DATE
from certkeep.sources import schemas
from certkeep.sources.pins import StateConflict
from certkeep.sources.scratch import tidy
from certkeep.sources.store import Store, open_tables
from certkeep.sources.tables import Tables, compute_fingerprint
from certkeep.workflows.exams import RESULT_COLUMNS, get_latest_results

_COMMAND_FEEDS = (
    schemas.ENROLLMENT_COMMANDS,
    schemas.EXAM_RESULTS,
    schemas.REVIEW_COMMANDS,
)
_CHECKED_SPECS = (*schemas.STORED_TABLES, *_COMMAND_FEEDS)
_KEYED_SPECS = tuple(spec for spec in _CHECKED_SPECS if spec.keyed)


def check_columns(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Find values that violate their column's nullability, length or range constraint."""
    tables = open_tables(spark, folder)
    violations_df = union_all(
        constraints.check_columns(tables[spec.name], spec) for spec in _KEYED_SPECS
    )
    return enforce_check(violations_df.distinct(), "check_columns", strict)


def check_row_rules(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find courses, requests, queue items and reviews that violate a row-level rule."""
    tables = open_tables(spark, folder)
    violations_df = union_all(
        constraints.check_row_rules(tables[spec.name], spec)
        for spec in _CHECKED_SPECS
        if spec.row_rules
    )
    return enforce_check(violations_df.distinct(), "check_row_rules", strict)


def check_unique_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find duplicate key values in the stored tables and command feeds."""
    tables = open_tables(spark, folder)
    violations_df = union_all(
        constraints.check_unique_keys(tables[spec.name], spec) for spec in _KEYED_SPECS
    )
    return enforce_check(violations_df, "check_unique_keys", strict)


def check_active_unique(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find active requests that share an employee and course with another active request."""
    violations_df = constraints.check_active_unique(open_tables(spark, folder).requests)
    return enforce_check(violations_df, "check_active_unique", strict)


def check_foreign_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Find rows that reference a nonexistent course, employee, department or request."""
    tables = open_tables(spark, folder)
    violations_df = union_all(
        constraints.check_foreign_keys(tables, spec)
        for spec in _CHECKED_SPECS
        if spec.foreign_keys
    )
    return enforce_check(violations_df, "check_foreign_keys", strict)


def data_quality_summary(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count violations of each column, row-level and key constraint in all persisted tables."""
    specs = (*schemas.STORED_TABLES, *schemas.JOB_TABLES)
    summary_df = constraints.summarize_constraints(open_tables(spark, folder), specs)
    return enforce_check(summary_df, "data_quality_summary", strict)


def validate_request_changes(
    spark: SparkSession,
    folder: str,
    today: date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Validate the bulk update that applies the latest exam result to each request."""
    tables = open_tables(spark, folder)
    updates_df = get_latest_results(tables.exam_results).select(
        REQUEST_ID, *RESULT_COLUMNS
    )
    changed_df = updates_df.join(
        tables.requests.select(REQUEST_ID, *EMPLOYEE_COURSE, "enrollment_date"),
        REQUEST_ID,
    )
    after_df = update_by_key(
        tables.requests, updates_df.select(REQUEST_ID, "request_status"), REQUEST_ID
    )
    violations_df = change_sets.validate_request_changes(changed_df, after_df, today)
    return enforce_check(violations_df, "validate_request_changes", strict)


def check_queue_transitions(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Validate the bulk update that applies the latest requested status to each queue item."""
    tables = open_tables(spark, folder)
    status_commands_df = tables.review_commands.where("queue_status IS NOT NULL")
    after_df = top_n_per_key(status_commands_df, ["queue_id"], [F.desc("cmd_id")])
    violations_df = change_sets.check_queue_transitions(
        tables.expiry_queue, after_df
    ).select("queue_id", "old_status", "new_status", "cmd_id", "error_number")
    return enforce_check(violations_df, "check_queue_transitions", strict)


def reconcile_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Find queue items whose denormalized values do not match their request or their own dates."""
    return consistency.reconcile_queue(open_tables(spark, folder))


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees whose department history has inconsistencies or gaps."""
    return consistency.check_history_intervals(open_tables(spark, folder))


def department_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize department history to at most one department per employee and day."""
    return consistency.build_department_timeline(
        open_tables(spark, folder).department_history
    )


@tidy
def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate requests that were re-entered under a new ID."""
    return consistency.find_duplicate_requests(open_tables(spark, folder).requests)


def load_with_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load requests and queue items into ``output``, quarantining invalid rows.

    Returns a per-row load report. Raises ``StateConflict`` if a workflow has already modified
    either table in ``output``, since reloading would overwrite its changes.
    """
    store = Store(spark, output, folder)
    for spec in quarantine.EXTRACT_SPECS:
        if spec.name in store and store.loaded_by(spec.name) is None:
            raise StateConflict(
                f"jobs have changed {spec.name} in {store.root}; use a new output"
            )
    input_tables = ("requests", "expiry_queue", "employees", "courses", "departments")
    store.commit_once(
        "load_with_quarantine",
        compute_fingerprint(spark, folder, input_tables),
        lambda: quarantine.load_with_quarantine(Tables.read(spark, folder)),
    )
    return quarantine.build_load_report(store)
