"""Expire certifications, queue them for review and generate expiry warnings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import (
    COMPLETED,
    EXPIRED,
    EXPIRY,
    EXPIRY_WARNING,
    FAILED,
    NOTIFIED,
    PENDING_REVIEW,
    REQUEST_ID,
)
from certkeep.functions.dates import days_overdue, iso_date
from certkeep.functions.text import render_message
from certkeep.operators.bitmaps import build_id_filter, is_broadcastable
from certkeep.operators.mutations import conform_to_schema, with_defaults
from certkeep.operators.numbering import OrderedRows
from certkeep.quality.write_rules import DERIVED_ROW_RULES
from certkeep.run import Run
from certkeep.sources.changes import Changes
from certkeep.sources.schemas import ERROR_LOG, EXPIRY_QUEUE, NOTIFICATIONS
from certkeep.sources.tables import Tables
from certkeep.workflows import records
from certkeep.workflows.queue import store_items
from certkeep.workflows.statuses import write_status_updates

# Failed requests past their expiry date are also queued, but their status stays Failed.
QUEUEABLE_STATUSES = (EXPIRED, COMPLETED, FAILED)


def expire_certifications(
    tables: Tables, run: Run, cutoff: date | None = None
) -> Changes:
    """Mark Completed requests that expired before ``cutoff`` (default: today) as Expired.

    ``details`` holds the updated requests with their audit entries.
    """
    to_expire = _get_expiry_candidates(tables, cutoff or run.today).where(
        _is_completed()
    )
    return _expire(tables, run, OrderedRows.by(to_expire, REQUEST_ID))


def enqueue_expired(tables: Tables, run: Run, cutoff: date | None = None) -> Changes:
    """Add requests that expired before ``cutoff`` to the review queue, unless previously queued."""
    to_enqueue = _get_expiry_candidates(tables, cutoff or run.today).join(
        _get_queued_request_ids(tables), REQUEST_ID, "left_anti"
    )
    return _enqueue(tables, run, OrderedRows.by(to_enqueue, REQUEST_ID))


def sweep(tables: Tables, run: Run, cutoff: date | None = None) -> Changes:
    """Expire and enqueue requests using a single scan and sort.

    ``details`` holds the requests affected by either step, with any audit entry and new queue item.
    """
    expiry_changes, queue_changes = _expire_and_enqueue(
        tables, run, _get_expiry_candidates(tables, cutoff or run.today)
    )
    audit_df = expiry_changes.details.select(REQUEST_ID, "error_log_id")
    details = audit_df.join(queue_changes.details, REQUEST_ID, "full").selectExpr(
        "*",
        f"nvl2(error_log_id, '{COMPLETED}', request_status) AS old_status",
        f"nvl2(error_log_id, '{EXPIRED}', request_status) AS new_status",
    )
    return expiry_changes | queue_changes | Changes(details=details)


def catch_up_sweeps(tables: Tables, run: Run, cutoffs: Sequence[date]) -> Changes:
    """Backfill missed sweeps in one pass, as if each had run at the start of its cutoff day.

    Each request is assigned to the earliest cutoff after both its creation and expiry dates.
    """
    if not cutoffs:
        raise ValueError("name at least one missed sweep")
    created_on = F.to_date("created_date")
    due_after = F.greatest(EXPIRY, created_on)
    swept_on = F.coalesce(
        *(F.when(due_after < day, F.lit(day)) for day in sorted(cutoffs))
    )
    candidates_df = _get_expiry_candidates(tables, max(cutoffs)).where(
        created_on < max(cutoffs)
    )
    date_columns = {"swept_on": swept_on, "queued_date": swept_on.cast("timestamp_ntz")}
    expiry_changes, queue_changes = _expire_and_enqueue(
        tables, run, candidates_df.withColumns(date_columns)
    )
    return expiry_changes | queue_changes


def _get_expiry_candidates(tables: Tables, cutoff: date) -> DataFrame:
    """Return requests eligible for a sweep, using simple filters that allow predicate pushdown."""
    is_due = (F.col(EXPIRY) < cutoff) & F.col("request_status").isin(
        *QUEUEABLE_STATUSES
    )
    return tables.requests.where(is_due).withColumn("swept_on", F.lit(cutoff))


def _is_completed() -> Column:
    return F.col("request_status") == COMPLETED


def _get_queued_request_ids(tables: Tables) -> DataFrame:
    return tables.expiry_queue.selectExpr(REQUEST_ID, "true AS is_queued").distinct()


def _with_queued_flag(tables: Tables, candidates_df: DataFrame) -> DataFrame:
    """Add ``is_queued``, which is null for requests that have never been queued."""
    if not is_broadcastable(tables.expiry_queue):
        # Ids above the highest request id cannot match and would only inflate the bitmap.
        items = tables.expiry_queue.where(
            F.col(REQUEST_ID) <= tables.last_id("requests")
        )
        if (is_queued := build_id_filter(items.select(REQUEST_ID))) is not None:
            return candidates_df.withColumn("is_queued", F.when(is_queued, True))
    return candidates_df.join(_get_queued_request_ids(tables), REQUEST_ID, "left")


def _expire_and_enqueue(
    tables: Tables, run: Run, candidates_df: DataFrame
) -> tuple[Changes, Changes]:
    is_new = F.isnull("is_queued")
    affected_df = _with_queued_flag(tables, candidates_df).where(
        _is_completed() | is_new
    )
    to_expire, to_enqueue = OrderedRows.by(affected_df, "swept_on", REQUEST_ID).split(
        _is_completed(), is_new
    )
    return _expire(tables, run, to_expire), _enqueue(tables, run, to_enqueue)


def _expire(tables: Tables, run: Run, to_expire: OrderedRows) -> Changes:
    expired_df = (
        to_expire.numbered(error_log_id=tables.last_id("error_log"))
        .withColumns({"old_status": F.lit(COMPLETED), "new_status": F.lit(EXPIRED)})
        .withColumn("entry", records.status_audit_entry(F.lit(run.login)))
        .select("*", "entry.*", F.lit("expire_certifications").alias("error_procedure"))
        .withColumn("request_status", F.lit(EXPIRED))
    )
    changes = write_status_updates(expired_df) | records.write_log(
        conform_to_schema(expired_df, ERROR_LOG, run.now)
    )
    return changes | Changes(counts={"expired": to_expire.count()}, details=expired_df)


def _enqueue(tables: Tables, run: Run, to_enqueue: OrderedRows) -> Changes:
    overdue_days = days_overdue(F.col(EXPIRY), F.col("swept_on"))
    items = to_enqueue.numbered(queue_id=tables.last_id("expiry_queue")).withColumns(
        {"expiry_date": F.col(EXPIRY), "days_overdue": overdue_days}
    )
    return Changes(
        append={"expiry_queue": conform_to_schema(items, EXPIRY_QUEUE, run.now)},
        counts={"queued": to_enqueue.count()},
        details=with_defaults(items, EXPIRY_QUEUE, run.now),
        waived={"expiry_queue": DERIVED_ROW_RULES},
    )


def is_pending_review() -> Column:
    return F.col("queue_status") == PENDING_REVIEW


def with_expiry_warnings(items: DataFrame) -> DataFrame:
    """Add a warning message to each queue item, using ``days_overdue`` as of enqueue time."""
    message = render_message(
        records.EXPIRED_TEMPLATE, expiry_date=iso_date(F.col("expiry_date"))
    )
    return records.with_message(items, EXPIRY_WARNING, message)


def notify_expiry_queue(tables: Tables, run: Run) -> Changes:
    """Create a warning for each Pending Review item, most overdue first, and mark it Notified.

    ``details`` holds the warnings with their queue items.
    """
    pending = OrderedRows.by(
        tables.expiry_queue.where(is_pending_review()),
        F.desc("days_overdue"),
        "queue_id",
    )
    warnings = with_expiry_warnings(
        pending.numbered(notification_id=tables.last_id("notifications"))
    )
    status_update = {"queue_status": F.lit(NOTIFIED)}
    queue_changes = store_items(pending.rows.withColumns(status_update)) | Changes(
        counts={"warned": pending.count()},
        details=with_defaults(warnings, NOTIFICATIONS, run.now).withColumns(
            status_update
        ),
    )
    return queue_changes | records.append_notifications(warnings, run)
