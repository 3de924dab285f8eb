"""Micro-batch processing of enrollment, exam result and review commands."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.operators.exclusivity import blocked_steps
from certkeep.operators.joins import prune_requests_by_employee
from certkeep.operators.skew import skew_semi_join, top_n_per_key
from certkeep.rules import is_accepted
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import materialize
from certkeep.sources.store import StateTable, Store
from certkeep.workflows import enrollment, exams, reviews

ACCEPTED_ENROLLMENTS = StateTable(
    "accepted_enrollments",
    f"{EMPLOYEE_ID} bigint, course_code string, cmd_id bigint, enrollment_date date, "
    "department_id bigint",
)
LATEST_EXAM_RESULTS = StateTable(
    "latest_exam_results",
    f"{REQUEST_ID} bigint, cmd_id bigint, exam_date date, score decimal(5,2), {EXPIRY} date, "
    "request_status string, status_changed boolean",
)
VALID_REVIEW_COMMANDS = StateTable(
    "sound_review_commands",
    f"queue_id bigint, {REQUEST_ID} bigint, cmd_id bigint, review_decision string, "
    f"reviewed_by string, {EMPLOYEE_ID} bigint, course_code string, rule string",
)
RESOLVED_ITEMS = StateTable(
    "resolved_items",
    f"queue_id bigint, {REQUEST_ID} bigint, cmd_id bigint, review_decision string, "
    "reviewed_by string",
)


def absorb_enrollments(store: Store, batch: DataFrame, today: date) -> Changes:
    """Upsert the valid command with the lowest ID for each employee and course."""
    tables = store.tables
    tables = tables.replacing(
        requests=skew_semi_join(
            prune_requests_by_employee(tables, batch), batch, EMPLOYEE_COURSE
        )
    )
    validated_df = materialize(enrollment.screen_enrollments(tables, batch, today))
    valid_df = validated_df.where(is_accepted()).selectExpr(
        *enrollment.ENROLLMENT_COLUMNS
    )
    earliest_df = top_n_per_key(valid_df, EMPLOYEE_COURSE, ["cmd_id"])
    upserts_df = _filter_upsert_rows(
        earliest_df, store.read(*ACCEPTED_ENROLLMENTS), EMPLOYEE_COURSE, "<"
    )
    rejected_df = enrollment.DESK.refused(validated_df, batch.columns)
    return Changes(
        merge={
            ACCEPTED_ENROLLMENTS.name: Merge(upserts_df, EMPLOYEE_COURSE),
            "invalid_enrollment_commands": Merge(rejected_df, ["cmd_id"]),
        }
    )


def absorb_exam_results(store: Store, batch: DataFrame, today: date) -> Changes:
    """Upsert the valid result with the highest ID for each request."""
    tables = exams.within_reach_of(store.tables, batch)
    tables = tables.replacing(
        requests=skew_semi_join(tables.requests, batch, [REQUEST_ID])
    )
    validated_df = materialize(exams.prevalidate_exam_results(tables, batch, today))
    latest_df = exams.get_latest_results(validated_df.where(is_accepted())).selectExpr(
        REQUEST_ID,
        "cmd_id",
        *exams.RESULT_COLUMNS,
        "request_status != stored_status AS status_changed",
    )
    upserts_df = _filter_upsert_rows(
        latest_df, store.read(*LATEST_EXAM_RESULTS), [REQUEST_ID], ">"
    )
    return Changes(
        merge={
            LATEST_EXAM_RESULTS.name: Merge(upserts_df, [REQUEST_ID]),
            "invalid_exam_results": Merge(
                exams.DESK.refused(validated_df, batch.columns), ["cmd_id"]
            ),
        }
    )


def _filter_upsert_rows(
    new_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], comparison_op: str
) -> DataFrame:
    """Return rows whose key is new or that satisfy ``cmd_id <comparison_op> stored_cmd_id``."""
    existing_df = skew_semi_join(stored_df, new_df, keys).selectExpr(
        *keys, "cmd_id AS stored_cmd_id"
    )
    return (
        new_df.join(existing_df, list(keys), "left")
        .where(f"stored_cmd_id IS NULL OR cmd_id {comparison_op} stored_cmd_id")
        .select(new_df.columns)
    )


def absorb_reviews(store: Store, batch: DataFrame) -> Changes:
    """Recompute review resolutions for each employee and course affected by the batch.

    A late command can change which command resolved an item, or block a waiver that had resolved
    another, so previous resolutions for those pairs are retracted unless they are still valid.
    """
    tables = reviews.within_reach_of(store.tables, batch)
    queue_items_df = skew_semi_join(tables.expiry_queue, batch, ["queue_id"])
    pruned_tables = tables.replacing(
        expiry_queue=queue_items_df,
        requests=skew_semi_join(tables.requests, queue_items_df, [REQUEST_ID]),
    )
    stored_df = store.read(*VALID_REVIEW_COMMANDS)
    valid_df = reviews.screen_reviews(pruned_tables, batch).where(is_accepted())
    new_df = materialize(valid_df.select(stored_df.columns))
    previous_df = skew_semi_join(stored_df, new_df, EMPLOYEE_COURSE)

    commands_df = materialize(new_df.unionByName(previous_df).distinct())
    blocked_df = blocked_steps(reviews.review_steps(commands_df), tables.requests)
    resolved_df = reviews.resolutions(commands_df, blocked_df).select(
        store.read(*RESOLVED_ITEMS).columns
    )
    return Changes(
        append={VALID_REVIEW_COMMANDS.name: new_df},
        merge={
            RESOLVED_ITEMS.name: Merge(resolved_df, ["queue_id"], retract=previous_df)
        },
    )
