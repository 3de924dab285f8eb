"""Validate and record exam results and their corrections."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EXPIRY, REQUEST_ID, REQUEST_STATUSES
from certkeep.functions.dates import derive_expiry
from certkeep.functions.labels import is_active, is_valid_score
from certkeep.operators.bitmaps import prefilter_by_bitmap
from certkeep.operators.exclusivity import as_steps, blocked_steps
from certkeep.operators.joins import (
    join_before_after,
    prune_requests_by_request_owner,
    prune_requests_by_id,
)
from certkeep.operators.numbering import OrderedRows
from certkeep.operators.skew import skew_join, top_n_per_key
from certkeep.quality.write_rules import RELATIONAL_RULES
from certkeep.rules import EXAM_RESULT_RULES, is_accepted
from certkeep.run import Run
from certkeep.session import run_in_parallel
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import checkpoint, materialize
from certkeep.sources.tables import Tables
from certkeep.workflows import records
from certkeep.workflows.statuses import reject_blocked, filter_unblocked, with_outcomes

DESK = records.CommandRecorder(
    job="record_exam_results",
    rules=EXAM_RESULT_RULES,
    refused_table="refused_exam_results",
    measures=("exams_recorded", "exams_refused"),
)

# Request columns overwritten by an exam result. The status is never derived from the score.
RESULT_COLUMNS = ("exam_date", "score", EXPIRY, "request_status")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the result with the highest ``cmd_id`` for each request."""
    return top_n_per_key(results, [REQUEST_ID], [F.desc("cmd_id")])


def with_derived_expiry(tables: Tables, results: DataFrame) -> DataFrame:
    """Add ``derived_expiry`` for passing results, from the exam date and course validity period."""
    df = skew_join(
        results, tables.requests.select(REQUEST_ID, "course_code"), [REQUEST_ID]
    )
    df = skew_join(
        df, tables.courses.select("course_code", "validity_months"), ["course_code"]
    )
    derived_expiry = derive_expiry(
        F.col("exam_date"), F.col("score"), F.col("validity_months")
    )
    return df.select(*results.columns, derived_expiry.alias("derived_expiry"))


def fill_missing_expiry(tables: Tables, results: DataFrame) -> DataFrame:
    """Fill null expiry dates on passing results with the derived expiry."""
    filled_expiry = F.coalesce(EXPIRY, "derived_expiry")
    return (
        with_derived_expiry(tables, results)
        .withColumn(EXPIRY, filled_expiry)
        .drop("derived_expiry")
    )


def within_reach_of(tables: Tables, results: DataFrame) -> Tables:
    """Prune requests, keeping those the results reference and any that could conflict with them."""
    return tables.replacing(requests=prune_requests_by_request_owner(tables, results))


def prevalidate_exam_results(
    tables: Tables, results: DataFrame, today: date | Column
) -> DataFrame:
    """Deduplicate results and validate each against its own request only.

    Adds ``rule``, ``new_status`` and the request's employee, course and ``stored_status``.
    """
    requests = prefilter_by_bitmap(tables.requests, results, [REQUEST_ID]).selectExpr(
        REQUEST_ID,
        *EMPLOYEE_COURSE,
        "enrollment_date",
        "request_status AS stored_status"
    )
    joined_df = skew_join(results.distinct(), requests, [REQUEST_ID])
    new_columns = {
        "rule": exam_result_rule(today),
        "new_status": F.col("request_status"),
    }
    return joined_df.withColumns(new_columns).drop("enrollment_date")


def exam_result_rule(today: date | Column) -> Column:
    """Return the first violated rule. Expects ``enrollment_date``, null for unknown requests."""
    enrollment_date = F.col("enrollment_date")
    exam_date = F.col("exam_date")
    return EXAM_RESULT_RULES.verdict(
        missing_value=F.isnull(REQUEST_ID) | F.isnull("request_status"),
        unknown_request=enrollment_date.isNull(),
        future_enrollment=enrollment_date > today,
        exam_before_enrollment=exam_date < enrollment_date,
        score_range=~is_valid_score(F.col("score")),
        expiry_before_exam=F.col(EXPIRY) < exam_date,
        bad_status=~F.col("request_status").isin(*REQUEST_STATUSES),
    )


def _find_blocked_results(prevalidated_df: DataFrame, requests: DataFrame) -> DataFrame:
    steps = as_steps(
        prevalidated_df.where(is_accepted()), "cmd_id", is_active(F.col("new_status"))
    )
    return blocked_steps(steps, requests)


def validate_exam_results(tables: Tables, results: DataFrame, today: date) -> DataFrame:
    """Deduplicate results and add the first violated ``rule``, accounting for earlier results."""
    pruned_tables = within_reach_of(tables, results)
    prevalidated_df = materialize(
        prevalidate_exam_results(pruned_tables, results, today)
    )
    return reject_blocked(
        prevalidated_df, _find_blocked_results(prevalidated_df, pruned_tables.requests)
    )


def record_exam_results(tables: Tables, results: DataFrame, run: Run) -> Changes:
    """Merge valid results into their requests, audit status changes and log rejections.

    ``details`` holds the id and ``results_applied`` count of each updated request.
    """
    unprocessed_df = DESK.unhandled(tables, results)
    pruned_tables = within_reach_of(tables, unprocessed_df)
    prevalidated_df = materialize(
        prevalidate_exam_results(pruned_tables, unprocessed_df, run.today)
    )
    blocked_df = _find_blocked_results(prevalidated_df, pruned_tables.requests)
    applied_df = filter_unblocked(prevalidated_df, blocked_df)
    latest_per_request = applied_df.groupBy(REQUEST_ID).agg(
        F.max_by(F.struct(*RESULT_COLUMNS), "cmd_id").alias("last"),
        F.count("*").alias("results_applied"),
    )
    validated_rows, updates_df = run_in_parallel(
        results.sparkSession,
        lambda: OrderedRows.by(
            with_outcomes(prevalidated_df, blocked_df, applied_df), "cmd_id"
        ),
        lambda: checkpoint(latest_per_request),
    )
    target_df = prefilter_by_bitmap(pruned_tables.requests, updates_df, [REQUEST_ID])
    updated_requests = (
        target_df.drop(*RESULT_COLUMNS)
        .join(updates_df, REQUEST_ID)
        .select("*", "last.*")
    )
    merge = Merge(
        updated_requests.select(tables.requests.columns),
        [REQUEST_ID],
        columns=RESULT_COLUMNS,
    )
    request_changes = Changes(
        merge={"requests": merge},
        details=updates_df.drop("last"),
        waived={"requests": RELATIONAL_RULES},
        today=run.today,
    )
    audit_entry = records.status_audit_entry(F.col("submitted_by"))
    _, outcome_changes = DESK.answer(
        tables, validated_rows, results.columns, run, audit_entry
    )
    return request_changes | outcome_changes


def audit_status_changes(
    tables: Tables, after_df: DataFrame, run: Run, changed_by: Column | None = None
) -> Changes:
    """Append an audit entry for each request whose status in ``after_df`` differs from the store.

    ``after_df`` may contain only the updated rows. ``changed_by`` defaults to the run's login. If
    the rows include the ``cmd_id`` that set their status, already audited commands are skipped.
    """
    cmd_id_cols = ["cmd_id"] if "cmd_id" in after_df.columns else []
    if cmd_id_cols:
        audited = tables.error_log.where("error_procedure = 'audit_status_changes'")
        after_df = after_df.join(audited, cmd_id_cols, "left_anti")
    login = F.lit(run.login) if changed_by is None else changed_by
    joined_df = join_before_after(
        prune_requests_by_id(tables, after_df), after_df, REQUEST_ID, "request_status"
    )
    changed_df = joined_df.where(records.status_changed()).select(
        REQUEST_ID, *cmd_id_cols, "old_status", "new_status", login.alias("changed_by")
    )
    changed_rows = OrderedRows.by(changed_df, REQUEST_ID)
    audit_entry = records.status_audit_entry(F.col("changed_by"))
    log_df = records.build_log_rows(
        tables, changed_rows, "audit_status_changes", run, audit_entry
    )
    audited = Changes(counts={"audited": changed_rows.count()}, details=log_df)
    return records.write_log(log_df) | audited
