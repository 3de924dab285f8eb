"""Bulk maintenance of the stored tables: loading, backfilling, purging and deduplication."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID, EXPIRED, FAILED, REQUEST_ID
from certkeep.operators import mutations
from certkeep.operators.joins import get_department_as_of, cross_join_courses
from certkeep.operators.skew import skew_join
from certkeep.quality.consistency import find_duplicate_requests
from certkeep.quality.write_rules import (
    ALL_RULES,
    DERIVED_ROW_RULES,
    STATUS_UPDATE_RULES,
)
from certkeep.run import Run
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.schemas import REQUESTS, REQUIREMENTS
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables


def insert_missing_requirements(tables: Tables, run: Run) -> Changes:
    """Insert a requirement for each department and mandatory course that does not have one."""
    expected = cross_join_courses(
        tables.departments.select("department_id"), tables.courses.where("is_mandatory")
    )
    keys = REQUIREMENTS.unique_keys["department_course"]
    missing = mutations.get_rows_to_insert(
        tables.requirements, expected, keys, tables.last_id("requirements")
    )
    inserts = mutations.conform_to_schema(missing, REQUIREMENTS, run.now)
    return Changes(
        append={"requirements": inserts}, waived={"requirements": DERIVED_ROW_RULES}
    )


def backfill_request_departments(tables: Tables) -> Changes:
    """Backfill missing or unknown departments with the employee's department as of enrollment.

    ``details`` lists every candidate request with ``old_department_id`` and ``is_updated``.
    """
    unmatched = tables.requests.join(
        tables.departments, "department_id", "left_anti"
    ).selectExpr(
        REQUEST_ID,
        EMPLOYEE_ID,
        "enrollment_date AS day",
        "department_id AS old_department_id",
    )
    history = tables.department_history.join(
        tables.departments, "department_id", "left_semi"
    )
    details = materialize(
        skew_join(
            unmatched, get_department_as_of(unmatched, history), [EMPLOYEE_ID, "day"]
        ).selectExpr(
            REQUEST_ID,
            "old_department_id",
            "coalesce(department_id, old_department_id) AS department_id",
            "department_id IS NOT NULL AS is_updated",
        )
    )
    updates = details.where("is_updated").select(REQUEST_ID, "department_id")
    updated = (
        tables.requests.drop("department_id")
        .join(updates, REQUEST_ID)
        .select(tables.requests.columns)
    )
    return Changes(
        merge={"requests": Merge(updated, [REQUEST_ID], columns=["department_id"])},
        counts={"updated": updates.count()},
        details=details,
        waived={"requests": STATUS_UPDATE_RULES | {"bad_status"}},
    )


def purge_requests(tables: Tables, before: date) -> Changes:
    """Delete unreferenced Failed and Expired requests with an exam date earlier than ``before``.

    ``details`` lists every request with its ``outcome`` and its queue item count (``child_count``).
    """
    is_purgeable = F.col("request_status").isin(FAILED, EXPIRED) & (
        F.col("exam_date") < before
    )
    outcomes = mutations.delete_where(
        tables, "requests", is_purgeable, counted="expiry_queue"
    )
    matches = materialize(outcomes.where(F.col("outcome") != mutations.KEPT))
    blocked = matches.where(F.col("outcome") == mutations.BLOCKED).select(
        REQUEST_ID, "child_count"
    )
    return _build_delete_patch(matches) | Changes(
        replace={"blocked_requests": blocked}, details=outcomes
    )


def remove_duplicate_requests(tables: Tables) -> Changes:
    """Delete exact duplicates of a request unless other rows reference them.

    A duplicate that differs from its original may hold the correct result, so it is ``kept`` for
    manual review. ``details`` lists every duplicate with its ``original_id``, its ``outcome`` and
    its count of queue items and reviews (``child_count``).
    """
    duplicates = find_duplicate_requests(tables.requests).select(
        REQUEST_ID, "original_id", "is_exact_copy"
    )
    candidate_tables = tables.replacing(
        requests=tables.requests.join(duplicates, REQUEST_ID)
    )
    outcomes = materialize(
        mutations.delete_where(candidate_tables, "requests", F.col("is_exact_copy"))
    )
    return _build_delete_patch(outcomes) | Changes(details=outcomes)


def _build_delete_patch(outcomes: DataFrame) -> Changes:
    """Build a patch that removes the requests ``delete_where`` marked as deleted."""
    deleted = outcomes.where(F.col("outcome") == mutations.DELETED).select(
        REQUESTS.columns
    )
    return Changes(
        merge={"requests": Merge.deleting(deleted, [REQUEST_ID])},
        counts={"deleted": deleted.count()},
        waived={"requests": ALL_RULES},
    )
