"""Report labels and predicates derived from a request's status, score and expiry.

The reports intentionally differ in how they classify a Completed request with a null or past
expiry, so each has its own label. ``analytics.exams.status_label_matrix`` compares them.
"""

from datetime import date

from pyspark.sql import Column

from certkeep.domain import (
    ACTIVE_STATUSES,
    COMPLETED,
    CONDITIONAL_SCORE,
    EXPIRED,
    FAILED,
    MAX_SCORE,
    MIN_SCORE,
    NEXT_QUEUE_STATUS,
    PASS_SCORE,
    PENDING,
)
from certkeep.functions.dates import warning_horizon
from certkeep.functions.text import first_match, translate

# Minimum score for each score class, in descending order.
SCORE_CLASSES = {"Pass": PASS_SCORE, "Conditional": CONDITIONAL_SCORE}
LOWEST_CLASS = "Fail"
NOT_GRADED = "Not Graded"


def score_class(score: Column) -> Column:
    """Classify a score, rounded to two decimal places, as Pass, Conditional, Fail or Not Graded."""
    rounded_score = score.cast("decimal(5,2)")
    conditions = {
        label: rounded_score >= threshold for label, threshold in SCORE_CLASSES.items()
    }
    return first_match(
        {NOT_GRADED: score.isNull(), **conditions}, otherwise=LOWEST_CLASS
    )


def is_legal_transition(old_status: Column, new_status: Column) -> Column:
    """Check whether a queue status is unchanged or advances by exactly one step."""
    is_next_status = new_status.isNotNull() & translate(
        old_status, NEXT_QUEUE_STATUS
    ).eqNullSafe(new_status)
    return old_status.eqNullSafe(new_status) | is_next_status


def is_valid_score(score: Column) -> Column:
    return score.between(MIN_SCORE, MAX_SCORE)


def is_active(status: Column) -> Column:
    """Check whether a request is active, which blocks another for the same employee and course."""
    return status.isin(*ACTIVE_STATUSES)


def is_compliant(status: Column, expiry: Column, today: date) -> Column:
    """Check whether a request is Completed and its expiry is null or has not passed."""
    return (status == COMPLETED) & (expiry.isNull() | (expiry >= today))


def is_valid_certificate(status: Column, expiry: Column, today: date) -> Column:
    """Check for a Completed, unexpired request. Unlike ``is_compliant``, this requires an expiry."""
    return (status == COMPLETED) & (expiry >= today)


def certification_health(expiry: Column, today: date) -> Column:
    """Classify a certificate by time to expiry, regardless of request status."""
    return first_match(
        {
            "N/A": expiry.isNull(),
            "Expired": expiry < today,
            "Expiring Soon": expiry <= warning_horizon(today),
        },
        otherwise="Valid",
    )


def needs_action(status: Column, expiry: Column, today: date) -> Column:
    """Check whether a request is awaiting an exam or is due for renewal."""
    is_expiring = expiry.isNotNull() & (expiry <= warning_horizon(today))
    return status.isin(PENDING, EXPIRED) | ((status == COMPLETED) & is_expiring)


def action_needed(status: Column, expiry: Column, today: date) -> Column:
    """Return the label for the action that a request requires."""
    return first_match(
        {
            "Awaiting Exam": status == PENDING,
            "Renewal Required": status == EXPIRED,
            "Expiring Within 30 Days": expiry <= warning_horizon(today),
        },
        otherwise="Review Needed",
    )


def compliance_status(
    request_id: Column, status: Column, expiry: Column, today: date
) -> Column:
    """Return the manager report's label for a required course attempt or a missing enrollment."""
    return first_match(
        {
            "Missing Enrollment": request_id.isNull(),
            "Compliant": is_compliant(status, expiry, today),
            "Expired": status.isin(EXPIRED, COMPLETED),
            "Failed": status == FAILED,
            "In Progress": status == PENDING,
        },
        otherwise="Unknown",
    )


def compliance_flag(status: Column, expiry: Column, today: date) -> Column:
    """Return the audit report's label for a request, defaulting to Review for ambiguous cases."""
    return first_match(
        {
            "Compliant": is_valid_certificate(status, expiry, today),
            "In Progress": status == PENDING,
            "Non-Compliant": status.isin(EXPIRED, FAILED),
        },
        otherwise="Review",
    )
