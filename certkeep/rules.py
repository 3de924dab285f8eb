"""Validation rules for commands and arguments, with their error numbers and messages."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from certkeep.functions.text import first_match, translate

ACCEPTED = "accepted"


class Rule(NamedTuple):
    """A validation rule. Rules that mirror a table constraint have no error number."""

    name: str
    number: int | None
    message: str


class RuleViolation(ValueError):
    """Raised when an argument, or a table validated in strict mode, violates ``rule``."""

    def __init__(self, rule: Rule):
        super().__init__(f"[{rule.number or rule.name}] {rule.message}")
        self.rule = rule


class RuleSet:
    """The validation rules for one type of change, in evaluation order."""

    def __init__(self, *rules: Rule):
        self._rules = {rule.name: rule for rule in rules}

    def __getitem__(self, name: str) -> Rule:
        return self._rules[name]

    def verdict(self, **violations: Column) -> Column:
        """Return the name of the first violated rule, or ``accepted``. Null conditions pass."""
        ordered_names = sorted(violations, key=list(self._rules).index)
        return first_match(
            {name: violations[name] for name in ordered_names}, otherwise=ACCEPTED
        )

    def error_number(self) -> Column:
        """Map the ``rule`` column to its error number."""
        numbers = {
            rule.name: rule.number for rule in self._rules.values() if rule.number
        }
        return translate(F.col("rule"), numbers).alias("error_number")

    def error_message(self) -> Column:
        """Map the ``rule`` column to its error message."""
        messages = {rule.name: rule.message for rule in self._rules.values()}
        return translate(F.col("rule"), messages).alias("error_message")


def is_accepted() -> Column:
    """Return a predicate matching rows whose ``rule`` column records no violation."""
    return F.col("rule") == ACCEPTED


# Error numbers and messages, as they appear in the error log.
FUTURE_ENROLLMENT = Rule(
    "future_enrollment", 50001, "EnrollmentDate cannot be in the future."
)
EXAM_BEFORE_ENROLLMENT = Rule(
    "exam_before_enrollment", 50002, "ExamDate cannot be earlier than EnrollmentDate."
)
SCORE_RANGE = Rule("score_range", 50003, "Score must be between 0 and 100.")
DUPLICATE_ACTIVE = Rule(
    "duplicate_active",
    50004,
    "Duplicate active enrollment for employee and course is not allowed.",
)
BAD_TRANSITION = Rule(
    "bad_transition",
    50010,
    "Invalid QueueStatus transition. Allowed: Pending Review -> Notified -> Resolved.",
)
UNKNOWN_STATUS = Rule(
    "bad_status",
    51101,
    "Invalid RequestStatus. Use Pending, Completed, Failed, or Expired.",
)
REVERSED_DATES = Rule("reversed_dates", 51301, "FromDate cannot be later than ToDate.")
UNKNOWN_REQUEST = Rule("unknown_request", None, "Unknown request.")

ENROLLMENT_RULES = RuleSet(
    Rule("missing_value", 51001, "BusinessEmployeeID and CourseCode are required."),
    Rule("inactive_employee", 51002, "Employee not found or is not active."),
    Rule("unknown_course", 51003, "CourseCode does not exist."),
    Rule("future_date", 51004, "EnrollmentDate cannot be in the future."),
    Rule(
        "already_active",
        51005,
        "Employee already has an active enrollment for this course.",
    ),
    Rule("unknown_department", None, "Unknown department."),
)
REVIEW_RULES = RuleSet(
    Rule(
        "missing_value", 51201, "QueueID, ReviewDecision, and ReviewedBy are required."
    ),
    Rule(
        "bad_decision",
        51202,
        "ReviewDecision must be Re-Enroll, Waived, or Terminated.",
    ),
    Rule("blank_reviewer", 51203, "ReviewedBy cannot be empty."),
    Rule("unknown_item", 51204, "QueueID not found."),
    Rule("already_resolved", 51205, "Queue item is already Resolved."),
    Rule("too_long", None, "ReviewedBy or ReviewNotes is too long."),
    UNKNOWN_REQUEST,
    DUPLICATE_ACTIVE._replace(number=None),
    BAD_TRANSITION,
)
EXAM_RESULT_RULES = RuleSet(
    Rule("missing_value", None, "TrainingRequestID and RequestStatus are required."),
    UNKNOWN_REQUEST,
    FUTURE_ENROLLMENT,
    EXAM_BEFORE_ENROLLMENT,
    SCORE_RANGE,
    Rule(
        "expiry_before_exam",
        None,
        "CertificationExpiryDate cannot be earlier than ExamDate.",
    ),
    UNKNOWN_STATUS._replace(number=None),
    DUPLICATE_ACTIVE,
)
REQUEST_CHANGE_RULES = RuleSet(
    FUTURE_ENROLLMENT, EXAM_BEFORE_ENROLLMENT, SCORE_RANGE, DUPLICATE_ACTIVE
)
QUEUE_UPDATE_RULES = RuleSet(BAD_TRANSITION)
