"""Streaming jobs that read Parquet tables incrementally as new files arrive.

Each job stores its tables and checkpoint in ``output`` and returns its main output table.
Rerunning a job with the same ``output`` processes only new files.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from certkeep.domain import EMPLOYEE_ID
from certkeep.operators.aggregates import request_statistics
from certkeep.operators.joins import get_department_names
from certkeep.operators.numbering import assign_ids
from certkeep.run import DEFAULT_RUN_DATE, Run
from certkeep.sources.changes import Changes
from certkeep.sources.scratch import materialize
from certkeep.sources.store import Store
from certkeep.sources.tables import read_table_stream
from certkeep.streaming import access_log, commands, followups
from certkeep.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from certkeep.workflows.expiry import is_pending_review, with_expiry_warnings
from certkeep.workflows.failures import logs_failures
from certkeep.workflows.records import append_notifications


@logs_failures
def stream_enrollments(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update accepted enrollments, handling late and duplicate commands."""
    store = Store(spark, output, folder)
    stream_df = read_table_stream(
        spark, folder, "enrollment_commands", pace.files_per_batch
    )
    process_batch = partial(commands.absorb_enrollments, store, today=today)
    run_stream(store, "stream_enrollments", stream_df, process_batch, pace)
    return store.read(*commands.ACCEPTED_ENROLLMENTS)


@logs_failures
def stream_exam_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest valid result per request from out-of-order results and corrections."""
    store = Store(spark, output, folder)
    stream_df = read_table_stream(spark, folder, "exam_results", pace.files_per_batch)
    process_batch = partial(commands.absorb_exam_results, store, today=today)
    run_stream(store, "stream_exam_results", stream_df, process_batch, pace)
    return store.read(*commands.LATEST_EXAM_RESULTS)


@logs_failures
def stream_reviews(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Resolve queue items by applying decisions in submission order, not arrival order."""
    store = Store(spark, output, folder)
    stream_df = read_table_stream(
        spark, folder, "review_commands", pace.files_per_batch
    )
    run_stream(
        store,
        "stream_reviews",
        stream_df,
        partial(commands.absorb_reviews, store),
        pace,
    )
    return store.read(*commands.RESOLVED_ITEMS)


@logs_failures
def stream_reenrollment_followup(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track follow-up on Re-Enroll decisions, which do not create an enrollment themselves."""
    store = Store(spark, output, folder)
    stream_df = followups.union_reenrollment_events(
        read_table_stream(spark, folder, "review_commands", pace.files_per_batch),
        read_table_stream(spark, folder, "enrollment_commands", pace.files_per_batch),
    )
    run_stream(
        store,
        "stream_followups",
        stream_df,
        partial(followups.absorb_follow_ups, store),
        pace,
    )
    return store.read(*followups.FOLLOW_UPS)


@logs_failures
def stream_expiry_warnings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append one warning to the notification log for each item that enters the queue."""
    store = Store(spark, output, folder)

    def process_batch(batch_df: DataFrame) -> Changes:
        tables = store.tables
        numbered_df = assign_ids(
            batch_df,
            tables.notifications,
            "queue_id",
            after=tables.last_id("notifications"),
        )
        return append_notifications(with_expiry_warnings(numbered_df), Run.on(today))

    stream_df = read_table_stream(spark, folder, "expiry_queue", pace.files_per_batch)
    run_stream(
        store,
        "stream_expiry_warnings",
        stream_df.where(is_pending_review()),
        process_batch,
        pace,
    )
    return store.read("notifications").select(
        "queue_id", EMPLOYEE_ID, "notification_type", "message_text"
    )


@logs_failures
def stream_department_stats(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    today: date = DEFAULT_RUN_DATE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update department statistics as requests arrive.

    State is bounded to one row per known department, so this uses Spark's streaming aggregation.
    """
    store = Store(spark, output, folder)
    departments = get_department_names(store.tables)

    def aggregate_stats(requests: DataFrame) -> DataFrame:
        matched_df = requests.join(departments, "department_id", "left_semi")
        return matched_df.groupBy("department_id").agg(*request_statistics(today))

    def process_batch(stats_df: DataFrame) -> Changes:
        # Materialize first: a join may skip its input, but every state partition must be computed.
        enriched_df = departments.join(materialize(stats_df), "department_id")
        return Changes(replace={"live_department_stats": enriched_df})

    stream_df = read_table_stream(spark, folder, "requests", pace.files_per_batch)
    run_stream(
        store,
        "stream_department_stats",
        aggregate_stats(stream_df),
        process_batch,
        pace,
        "complete",
    )
    if "live_department_stats" not in store:
        store.commit(
            "stream_department_stats",
            process_batch(aggregate_stats(store.read("requests"))),
        )
    return store.read("live_department_stats")


@logs_failures
def stream_access_denials(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for each hour in which a login is denied access at least five times."""
    store = Store(spark, output, folder)
    stream_df = read_table_stream(
        spark, folder, "access_attempts", pace.files_per_batch
    )
    run_stream(
        store,
        "stream_denials",
        stream_df,
        partial(access_log.absorb_denials, store),
        pace,
    )
    return store.read(*access_log.DENIAL_ALERTS)


@logs_failures
def stream_login_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize the access log by login for the audit trail."""
    store = Store(spark, output, folder)
    stream_df = read_table_stream(
        spark, folder, "access_attempts", pace.files_per_batch
    )
    run_stream(
        store,
        "stream_sessions",
        stream_df,
        partial(access_log.absorb_sessions, store),
        pace,
    )
    return store.read(*access_log.SESSIONS)
