"""Helpers for recording notifications, audit entries, errors and rejected commands."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import AUDIT, ERROR
from certkeep.functions.text import render_message
from certkeep.operators.mutations import conform_to_schema
from certkeep.operators.numbering import OrderedRows
from certkeep.operators.selection import prune_by_lower_bound
from certkeep.quality.write_rules import DERIVED_ROW_RULES
from certkeep.rules import RuleSet, is_accepted
from certkeep.run import Run
from certkeep.sources.changes import Changes
from certkeep.sources.schemas import ERROR_LOG, NOTIFICATIONS
from certkeep.sources.tables import Tables

# Message templates for notifications and audit entries.
ENROLLED_TEMPLATE = "Enrolled in course {course_code} on {enrollment_date}. RequestID={training_request_id}"
EXPIRED_TEMPLATE = (
    "Certification for {course_code} expired on {expiry_date} ({days_overdue} days overdue). "
    "QueueID={queue_id}"
)
DECISION_TEMPLATE = "{headline} for course {course_code}. QueueID={queue_id}"
COMPLIANCE_GAPS_TEMPLATE = (
    "Department [{department_name}] has {missing_count} missing required training enrollment(s). "
    "Please review compliance."
)
STATUS_AUDIT_TEMPLATE = "TrainingRequestID={training_request_id} status changed from [{old}] to [{new}] by {login}"
REVIEW_AUDIT_TEMPLATE = "Review completed for QueueID={queue_id} Decision={review_decision} by {reviewed_by}"


def audit_entry(condition: Column, message: Column) -> Column:
    """Return an audit log entry with ``message`` where ``condition`` is true, otherwise null."""
    return F.when(condition, _build_log_entry(F.lit(None), message, AUDIT))


def error_entry(rules: RuleSet) -> Column:
    """Return an error log entry for each row whose ``rule`` column names a violated rule."""
    return F.when(
        ~is_accepted(),
        _build_log_entry(rules.error_number(), rules.error_message(), ERROR),
    )


def _build_log_entry(number: Column, message: Column, category: str) -> Column:
    return F.struct(
        number.cast("int").alias("error_number"),
        message.alias("error_message"),
        F.lit(category).alias("log_category"),
    )


def status_changed() -> Column:
    """Check whether ``old_status`` and ``new_status`` differ, treating null as an empty string."""
    return F.expr("coalesce(old_status, '') != coalesce(new_status, '')")


def status_audit_entry(login: Column) -> Column:
    """Return an audit log entry for each row where ``new_status`` differs from ``old_status``.

    If ``login`` is null, the change is logged with its request and command but a null message.
    """
    old, new = (
        F.coalesce(name, F.lit("NULL")) for name in ("old_status", "new_status")
    )
    message = render_message(STATUS_AUDIT_TEMPLATE, old=old, new=new, login=login)
    return audit_entry(status_changed(), message)


def build_log_rows(
    tables: Tables,
    events: OrderedRows,
    job: Column | str,
    run: Run,
    *entries: Column,
    tally: list[int] | None = None,
) -> DataFrame:
    """Build a log row per non-null entry of each event, with IDs continuing the log's sequence.

    Log columns already present in ``events``, such as ``cmd_id``, are preserved. Pass the entry
    counts per partition as ``tally`` to avoid recounting them.
    """
    shared_columns = [name for name in ERROR_LOG.columns if name in events.rows.columns]
    exploded = events.select(
        *shared_columns,
        F.lit(job).alias("error_procedure"),
        F.inline(F.array(*entries)),
    )
    log_rows = OrderedRows(exploded.rows.where("log_category IS NOT NULL"), tally)
    return conform_to_schema(
        log_rows.numbered(error_log_id=tables.last_id("error_log")), ERROR_LOG, run.now
    )


def with_message(rows: DataFrame, kind: Column | str, text: Column) -> DataFrame:
    """Add the ``notification_type`` and ``message_text`` columns."""
    return rows.withColumns({"notification_type": F.lit(kind), "message_text": text})


def append_notifications(notifications: DataFrame, run: Run) -> Changes:
    """Return changes that append to the notification log; IDs must already be assigned."""
    rows = conform_to_schema(notifications, NOTIFICATIONS, run.now)
    return Changes(
        append={"notifications": rows}, waived={"notifications": DERIVED_ROW_RULES}
    )


def write_log(entries: DataFrame) -> Changes:
    """Return changes that append to the error log; IDs must already be assigned."""
    return Changes(
        append={"error_log": entries}, waived={"error_log": DERIVED_ROW_RULES}
    )


@dataclass(frozen=True)
class CommandRecorder:
    """Records command outcomes for a job that consumes a command feed.

    ``measures`` holds the metric names for the accepted and rejected command counts.
    """

    job: str
    rules: RuleSet
    refused_table: str
    measures: tuple[str, str]

    def unhandled(self, tables: Tables, commands: DataFrame) -> DataFrame:
        """Return commands not yet processed, which makes redeliveries and reruns idempotent."""
        handled = tables.handled_commands.where(F.col("job") == self.job)
        handled = prune_by_lower_bound(handled, "cmd_id", commands, "cmd_id")
        return commands.join(handled, "cmd_id", "left_anti")

    def handled(self, validated: DataFrame) -> DataFrame:
        """Return the ``handled_commands`` rows that mark these commands as processed."""
        return validated.select("cmd_id", F.lit(self.job).alias("job"))

    def refused(self, validated: DataFrame, columns: list[str]) -> DataFrame:
        """Return the rejected commands as submitted, with the rule each one violated."""
        return validated.where(~is_accepted()).select(
            *columns, "rule", self.rules.error_number()
        )

    def answer(
        self,
        tables: Tables,
        validated: OrderedRows,
        columns: list[str],
        run: Run,
        *audits: Column,
    ) -> tuple[OrderedRows, Changes]:
        """Log an error per rejected command and ``audits`` per accepted one; mark all as processed.

        Returns the accepted commands and the changes. All counts are computed in a single pass.
        """
        entries = [
            error_entry(self.rules),
            *(F.when(is_accepted(), audit) for audit in audits),
        ]
        entry_count = sum(entry.isNotNull().cast("int") for entry in entries)
        accepted_counts, rejected_counts, log_counts = validated.tally(
            is_accepted(), ~is_accepted(), entry_count
        )
        log_changes = write_log(
            build_log_rows(tables, validated, self.job, run, *entries, tally=log_counts)
        )
        return OrderedRows(
            validated.rows.where(is_accepted()), accepted_counts
        ), log_changes | Changes(
            append={
                self.refused_table: self.refused(validated.rows, columns),
                "handled_commands": self.handled(validated.rows),
            },
            counts=dict(
                zip(self.measures, (sum(accepted_counts), sum(rejected_counts)))
            ),
        )
