"""Domain constants for training records: statuses, decisions, thresholds and shared column names."""

from itertools import pairwise
from typing import NamedTuple

EMPLOYEE_ID = "business_employee_id"
REQUEST_ID = "training_request_id"
EXPIRY = "certification_expiry_date"
EMPLOYEE_COURSE = (EMPLOYEE_ID, "course_code")

# Request statuses. An employee may have only one active request per course.
PENDING = "Pending"
COMPLETED = "Completed"
FAILED = "Failed"
EXPIRED = "Expired"
REQUEST_STATUSES = (PENDING, COMPLETED, FAILED, EXPIRED)
ACTIVE_STATUSES = (PENDING, COMPLETED)
CERTIFIED_STATUSES = (COMPLETED, EXPIRED)

# Queue statuses, in the only allowed transition order.
PENDING_REVIEW = "Pending Review"
NOTIFIED = "Notified"
RESOLVED = "Resolved"
QUEUE_STATUSES = (PENDING_REVIEW, NOTIFIED, RESOLVED)
OPEN_QUEUE_STATUSES = (PENDING_REVIEW, NOTIFIED)
NEXT_QUEUE_STATUS = dict(pairwise(QUEUE_STATUSES))

# Notification types.
EXPIRY_WARNING = "Expiry Warning"
FAILED_EXAM = "Failed Exam"
RE_ENROLL_NOTICE = "Re-Enroll"
ENROLLMENT_CONFIRMATION = "Enrollment Confirmation"
NOTIFICATION_TYPES = (
    EXPIRY_WARNING,
    FAILED_EXAM,
    RE_ENROLL_NOTICE,
    ENROLLMENT_CONFIRMATION,
)

# Log categories.
ERROR = "Error"
AUDIT = "Audit"
WARNING = "Warning"
LOG_CATEGORIES = (ERROR, AUDIT, WARNING)

# Score thresholds, and the number of days before expiry that a certificate counts as expiring.
MIN_SCORE = 0
CONDITIONAL_SCORE = 50
PASS_SCORE = 70
MAX_SCORE = 100
WARNING_DAYS = 30

# Valid range for department IDs in commands and login names.
DEPARTMENT_ID_RANGE = (-32768, 32767)


class DecisionOutcome(NamedTuple):
    """The request status and employee notification that result from a review decision."""

    request_status: str
    notification_type: str
    headline: str


# Review decisions and their outcomes.
RE_ENROLL = "Re-Enroll"
WAIVED = "Waived"
TERMINATED = "Terminated"
DECISIONS = {
    RE_ENROLL: DecisionOutcome(EXPIRED, RE_ENROLL_NOTICE, "Re-enrollment required"),
    WAIVED: DecisionOutcome(
        COMPLETED, EXPIRY_WARNING, "Certification requirement waived"
    ),
    TERMINATED: DecisionOutcome(FAILED, FAILED_EXAM, "Certification marked Terminated"),
}
