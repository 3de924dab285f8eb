"""Review queue analytics: backlog aging, overdue and superseded items, and reviewer activity."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import (
    DECISIONS,
    EMPLOYEE_COURSE,
    EMPLOYEE_ID,
    EXPIRY,
    OPEN_QUEUE_STATUSES,
    PENDING,
    RE_ENROLL,
    REQUEST_ID,
    TERMINATED,
    WAIVED,
)
from certkeep.functions.dates import days_overdue
from certkeep.functions.labels import is_active, is_compliant
from certkeep.functions.text import first_match, is_blank
from certkeep.operators.joins import filter_active_requests, get_current_members
from certkeep.operators.skew import skew_anti_join, skew_join, top_n_per_key
from certkeep.sources.tables import Tables

# Inclusive upper bounds of the age bands, in days. The final band is unbounded.
AGE_BANDS = (120, 180, 365)


def _open_items(tables: Tables) -> DataFrame:
    return tables.expiry_queue.where(F.col("queue_status").isin(*OPEN_QUEUE_STATUSES))


def queue_aging(tables: Tables, today: date) -> DataFrame:
    """Aggregate open queue items by request department, queue status and age band."""
    wait_days = F.datediff(F.lit(today), F.to_date("queued_date"))
    age_band = first_match(
        {f"to_{days}": wait_days <= days for days in AGE_BANDS}, f"over_{AGE_BANDS[-1]}"
    )
    return (
        _open_items(tables)
        .join(tables.requests.select(REQUEST_ID, "department_id"), REQUEST_ID, "left")
        .groupBy("department_id", "queue_status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct(EMPLOYEE_ID).alias("employee_count"),
            F.max(wait_days).alias("longest_wait"),
            F.avg(wait_days).alias("mean_wait"),
        )
    )


def most_overdue_per_department(tables: Tables, today: date, top_n: int) -> DataFrame:
    """Return each department's most overdue open items that have no pending or compliant request."""
    status = F.col("request_status")
    renewals_df = tables.requests.where(
        (status == PENDING) | is_compliant(status, F.col(EXPIRY), today)
    )
    order_cols = ["expiry_date", "queue_id"]
    # Only an employee's top N items can be in a department's top N, so prune before the join.
    unrenewed_df = skew_anti_join(_open_items(tables), renewals_df, EMPLOYEE_COURSE)
    candidates_df = top_n_per_key(unrenewed_df, [EMPLOYEE_ID], order_cols, top_n)
    department_items_df = candidates_df.join(get_current_members(tables), EMPLOYEE_ID)
    return top_n_per_key(
        department_items_df, ["department_id"], order_cols, top_n, rank="place"
    ).select(
        "department_id",
        "place",
        "queue_id",
        *EMPLOYEE_COURSE,
        "expiry_date",
        days_overdue(F.col("expiry_date"), F.lit(today)).alias("days_lapsed"),
    )


def superseded_queue_items(tables: Tables) -> DataFrame:
    """Return open items whose employee has since re-enrolled, so a waiver would be rejected.

    The active request must be newer than the item's request, by enrollment date and then ID. Items
    whose own request is still active are excluded; the next expiry sweep handles those first.
    """
    inactive_df = tables.requests.where(~is_active(F.col("request_status")))
    items_df = _open_items(tables).select(
        "queue_id", REQUEST_ID, "expiry_date", "queue_status"
    )
    lapsed_df = items_df.join(
        inactive_df.select(REQUEST_ID, *EMPLOYEE_COURSE, "enrollment_date"), REQUEST_ID
    )
    sort_key = F.struct("enrollment_date", REQUEST_ID)
    latest_active_df = (
        filter_active_requests(tables.requests)
        .groupBy(*EMPLOYEE_COURSE)
        .agg(F.max(sort_key).alias("newest"))
    )
    superseded_df = skew_join(
        lapsed_df, latest_active_df, EMPLOYEE_COURSE, "inner"
    ).where(F.col("newest") > sort_key)
    return superseded_df.select(
        "queue_id", REQUEST_ID, *EMPLOYEE_COURSE, "expiry_date", "queue_status"
    )


def reviewer_activity(tables: Tables) -> DataFrame:
    """Compute decision counts, waiver share and mean queue wait per normalized reviewer name."""
    decision = F.col("review_decision")
    commands_df = tables.review_commands.where(
        decision.isin(*DECISIONS) & ~is_blank(F.col("reviewed_by"))
    )
    normalized_reviewer = F.translate(
        F.trim("reviewed_by"), ascii_uppercase, ascii_lowercase
    )
    wait_days = F.datediff(F.to_date("submitted_at"), F.to_date("queued_date"))
    decisions_df = commands_df.select(
        "cmd_id", "queue_id", "review_decision", "reviewed_by", "submitted_at"
    )
    return (
        skew_join(decisions_df.distinct(), tables.expiry_queue, ["queue_id"], "inner")
        .groupBy(normalized_reviewer.alias("reviewer"))
        .agg(
            F.count_if(decision == RE_ENROLL).alias("reenroll_count"),
            F.count_if(decision == WAIVED).alias("waived_count"),
            F.count_if(decision == TERMINATED).alias("terminated_count"),
            F.count_distinct("queue_id").alias("item_count"),
            (F.count_if(decision == WAIVED) / F.count("*")).alias("waiver_share"),
            F.avg(wait_days).alias("mean_wait"),
        )
    )
