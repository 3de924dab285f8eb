"""Match Re-Enroll decisions to subsequent enrollment commands."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, RE_ENROLL
from certkeep.functions.dates import hour_start, seconds_between
from certkeep.operators.selection import union_all, prune_by_lower_bound
from certkeep.operators.skew import fill_nearest_non_null, skew_join, skew_semi_join
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import materialize
from certkeep.sources.store import StateTable, Store

FOLLOW_UP_WINDOW = timedelta(days=14)

EVENTS = StateTable(
    "reenrollment_events",
    f"{EMPLOYEE_ID} bigint, course_code string, submitted_at timestamp_ntz, "
    "review_cmd_id bigint, enrollment_cmd_id bigint",
)
FOLLOW_UPS = StateTable(
    "reenrollment_followups",
    f"review_cmd_id bigint, {EMPLOYEE_ID} bigint, course_code string, enrollment_cmd_id bigint, "
    "delay_seconds bigint",
)


def union_reenrollment_events(
    review_commands: DataFrame, enrollment_commands: DataFrame
) -> DataFrame:
    """Union timestamped Re-Enroll decisions and enrollment commands into one event stream."""
    decisions_df = review_commands.where(
        F.col("review_decision") == RE_ENROLL
    ).selectExpr("cmd_id AS review_cmd_id", "queue_id", "submitted_at")
    enrollments_df = enrollment_commands.selectExpr(
        "cmd_id AS enrollment_cmd_id", *EMPLOYEE_COURSE, "submitted_at"
    )
    return union_all([decisions_df.dropna(), enrollments_df.dropna()])


def match_follow_ups(events_df: DataFrame) -> DataFrame:
    """Match each decision to the first enrollment for its employee and course within the window.

    Events are aggregated to distinct timestamps and the next enrollment is backward-filled across
    them, which avoids a many-to-many join between decisions and enrollments.
    """
    event_key = [*EMPLOYEE_COURSE, "submitted_at"]
    timeline_df = events_df.groupBy(event_key).agg(
        F.min("enrollment_cmd_id").alias("cmd_id")
    )
    current_enrollment = F.when(
        F.isnotnull("cmd_id"), F.struct("submitted_at", "cmd_id")
    )
    hour = hour_start(F.col("submitted_at"))
    timeline_df = fill_nearest_non_null(
        timeline_df,
        EMPLOYEE_COURSE,
        "submitted_at",
        current_enrollment,
        "next",
        ahead=True,
        block=hour,
    )
    matched_df = timeline_df.select(
        *event_key, F.coalesce(current_enrollment, "next").alias("next")
    ).where(F.col("next.submitted_at") <= F.col("submitted_at") + FOLLOW_UP_WINDOW)
    decisions_df = events_df.where("review_cmd_id IS NOT NULL").distinct()
    return skew_join(decisions_df, matched_df, event_key).select(
        "review_cmd_id",
        *EMPLOYEE_COURSE,
        F.col("next.cmd_id").alias("enrollment_cmd_id"),
        seconds_between(F.col("submitted_at"), F.col("next.submitted_at")).alias(
            "delay_seconds"
        ),
    )


def absorb_follow_ups(store: Store, batch: DataFrame) -> Changes:
    """Recompute matches for recent decisions of each employee and course affected by the batch."""
    stored_df = store.read(*EVENTS)
    queue_items_df = store.read("expiry_queue").select("queue_id", *EMPLOYEE_COURSE)
    decisions_df = batch.drop(*EMPLOYEE_COURSE).join(queue_items_df, "queue_id")
    enrollments_df = batch.where("enrollment_cmd_id IS NOT NULL")
    new_df = materialize(
        union_all([decisions_df, enrollments_df]).select(stored_df.columns)
    )
    recent_df = prune_by_lower_bound(
        stored_df, "submitted_at", new_df, F.col("submitted_at") - FOLLOW_UP_WINDOW
    )
    events_df = new_df.unionByName(skew_semi_join(recent_df, new_df, EMPLOYEE_COURSE))
    return Changes(
        append={EVENTS.name: new_df},
        merge={FOLLOW_UPS.name: Merge(match_follow_ups(events_df), ["review_cmd_id"])},
    )
