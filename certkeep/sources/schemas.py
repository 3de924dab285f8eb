"""Central definitions of every table's columns, defaults, keys and check constraints.

Parquet enforces none of these. Readers use the types, writers use the defaults, and the
``quality`` package uses the constraints to validate stored tables and every write.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from certkeep import domain
from certkeep.domain import EMPLOYEE_ID, EXPIRY, REQUEST_ID

# Sentinel default that resolves to the timestamp of the run writing the row.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points and ``bounds`` is inclusive."""

    name: str
    type: str
    nullable: bool = False
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    default: Any = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    The first column identifies rows in validation results and is unique if ``keyed`` is set.
    ``foreign_keys`` maps a column to its parent table. ``row_rules`` maps a violation name to the
    SQL condition that valid rows satisfy.
    """

    name: str
    fields: tuple[Field, ...]
    keyed: bool = True
    unique_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    row_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)


def _sql_in(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def _sql_not_blank(column: str) -> str:
    return f"trim({column}) <> ''"


# Length limits shared by several tables.
CODE_LENGTH = 10
STATUS_LENGTH = 20
DECISION_LENGTH = 30
REVIEWED_BY_LENGTH = 100
NOTES_LENGTH = 500
LOG_MESSAGE_LENGTH = 4000

_COURSE_CODE = Field("course_code", "string", max_length=CODE_LENGTH)
_CREATED_DATE = Field("created_date", "timestamp_ntz", default=NOW)
_EXAM_FIELDS = (
    Field("exam_date", "date", nullable=True),
    Field("score", "decimal(5,2)", nullable=True),
    Field(EXPIRY, "date", nullable=True),
)
_DECISION_FIELDS = (
    Field("review_decision", "string", max_length=DECISION_LENGTH),
    Field("review_notes", "string", nullable=True, max_length=NOTES_LENGTH),
    Field("reviewed_by", "string", max_length=REVIEWED_BY_LENGTH),
)
_DECISION_RULES = {
    "bad_decision": _sql_in("review_decision", domain.DECISIONS),
    "blank_reviewer": _sql_not_blank("reviewed_by"),
}
_SUBMISSION_FIELDS = (
    Field("submitted_at", "timestamp_ntz", nullable=True),
    Field("submitted_by", "string", nullable=True),
)

COURSES = TableSpec(
    "courses",
    (
        _COURSE_CODE,
        Field("course_name", "string", max_length=100),
        Field("validity_months", "int"),
        Field("is_mandatory", "boolean", default=False),
        _CREATED_DATE,
    ),
    row_rules={
        "validity_range": "validity_months > 0",
        "blank_code": _sql_not_blank("course_code"),
        "blank_name": _sql_not_blank("course_name"),
    },
)
DEPARTMENTS = TableSpec(
    "departments",
    (Field("department_id", "bigint"), Field("name", "string", max_length=50)),
)
REQUIREMENTS = TableSpec(
    "requirements",
    (
        Field("requirement_id", "bigint"),
        Field("department_id", "bigint"),
        _COURSE_CODE,
        Field("is_required", "boolean", default=True),
        _CREATED_DATE,
    ),
    unique_keys={"department_course": ("department_id", "course_code")},
    foreign_keys={"department_id": "departments", "course_code": "courses"},
)
EMPLOYEES = TableSpec(
    "employees",
    (
        Field("business_entity_id", "bigint"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("job_title", "string", max_length=50),
        Field("current_flag", "boolean"),
        Field("login", "string", nullable=True),
        Field("roles", "array<string>", nullable=True),
    ),
    unique_keys={"login": ("login",)},
)
DEPARTMENT_HISTORY = TableSpec(
    "department_history",
    (
        Field("business_entity_id", "bigint"),
        Field("department_id", "bigint"),
        Field("start_date", "date"),
        Field("end_date", "date", nullable=True),
    ),
    keyed=False,
    foreign_keys={"business_entity_id": "employees", "department_id": "departments"},
)
REQUESTS = TableSpec(
    "requests",
    (
        Field(REQUEST_ID, "bigint"),
        Field(EMPLOYEE_ID, "bigint"),
        _COURSE_CODE,
        Field("enrollment_date", "date"),
        *_EXAM_FIELDS,
        Field(
            "request_status", "string", max_length=STATUS_LENGTH, default=domain.PENDING
        ),
        Field("department_id", "bigint", nullable=True),
        _CREATED_DATE,
    ),
    foreign_keys={
        "course_code": "courses",
        EMPLOYEE_ID: "employees",
        "department_id": "departments",
    },
    row_rules={
        "bad_status": _sql_in("request_status", domain.REQUEST_STATUSES),
        "score_range": f"score BETWEEN {domain.MIN_SCORE} AND {domain.MAX_SCORE}",
        "exam_before_enrollment": "exam_date >= enrollment_date",
        "expiry_before_exam": f"{EXPIRY} >= exam_date",
    },
)
EXPIRY_QUEUE = TableSpec(
    "expiry_queue",
    (
        Field("queue_id", "bigint"),
        Field(REQUEST_ID, "bigint"),
        Field(EMPLOYEE_ID, "bigint"),
        _COURSE_CODE,
        Field("expiry_date", "date"),
        Field("days_overdue", "int"),
        Field(
            "queue_status",
            "string",
            max_length=STATUS_LENGTH,
            default=domain.PENDING_REVIEW,
        ),
        Field("queued_date", "timestamp_ntz", default=NOW),
    ),
    unique_keys={"request": (REQUEST_ID,)},
    foreign_keys={
        "course_code": "courses",
        EMPLOYEE_ID: "employees",
        REQUEST_ID: "requests",
    },
    row_rules={"bad_status": _sql_in("queue_status", domain.QUEUE_STATUSES)},
)
ROLE_GRANTS = TableSpec(
    "role_grants",
    (
        Field("grantee", "string"),
        Field("object_schema", "string"),
        Field("object_name", "string", nullable=True),
        Field("action", "string"),
        Field("effect", "string"),
    ),
    keyed=False,
)

ENROLLMENT_COMMANDS = TableSpec(
    "enrollment_commands",
    (
        Field("cmd_id", "bigint"),
        Field(EMPLOYEE_ID, "bigint"),
        _COURSE_CODE,
        Field("enrollment_date", "date", nullable=True),
        Field(
            "department_id", "bigint", nullable=True, bounds=domain.DEPARTMENT_ID_RANGE
        ),
        *_SUBMISSION_FIELDS,
    ),
)
EXAM_RESULTS = TableSpec(
    "exam_results",
    (
        Field("cmd_id", "bigint"),
        Field(REQUEST_ID, "bigint"),
        *_EXAM_FIELDS,
        Field("request_status", "string", max_length=STATUS_LENGTH),
        *_SUBMISSION_FIELDS,
    ),
)
REVIEW_COMMANDS = TableSpec(
    "review_commands",
    (
        Field("cmd_id", "bigint"),
        Field("queue_id", "bigint"),
        *_DECISION_FIELDS,
        Field("queue_status", "string", nullable=True, max_length=STATUS_LENGTH),
        *_SUBMISSION_FIELDS,
    ),
    row_rules=_DECISION_RULES,
)
ACCESS_ATTEMPTS = TableSpec(
    "access_attempts",
    (
        Field("attempt_id", "bigint"),
        Field("attempted_at", "timestamp_ntz", nullable=True),
        Field("login", "string", nullable=True),
        Field("object_schema", "string", nullable=True),
        Field("object_name", "string", nullable=True),
        Field("action", "string", nullable=True),
    ),
)

REVIEWS = TableSpec(
    "reviews",
    (
        Field("review_id", "bigint"),
        Field(REQUEST_ID, "bigint"),
        *_DECISION_FIELDS,
        Field("review_date", "timestamp_ntz", default=NOW),
        Field("queue_id", "bigint", nullable=True),
        Field("cmd_id", "bigint", nullable=True),
    ),
    foreign_keys={REQUEST_ID: "requests"},
    row_rules=_DECISION_RULES,
)
NOTIFICATIONS = TableSpec(
    "notifications",
    (
        Field("notification_id", "bigint"),
        Field(EMPLOYEE_ID, "bigint"),
        Field("notification_type", "string", max_length=50),
        Field("message_text", "string", max_length=500),
        Field("sent_date", "timestamp_ntz", default=NOW),
        Field(REQUEST_ID, "bigint", nullable=True),
        Field("queue_id", "bigint", nullable=True),
    ),
    foreign_keys={EMPLOYEE_ID: "employees"},
    row_rules={
        "bad_type": _sql_in("notification_type", domain.NOTIFICATION_TYPES),
        "blank_text": _sql_not_blank("message_text"),
    },
)
ERROR_LOG = TableSpec(
    "error_log",
    (
        Field("error_log_id", "bigint"),
        Field("error_number", "int", nullable=True),
        Field("error_message", "string", nullable=True, max_length=LOG_MESSAGE_LENGTH),
        Field("error_procedure", "string", nullable=True, max_length=200),
        Field("error_line", "int", nullable=True),
        Field("log_category", "string", max_length=30, default=domain.ERROR),
        Field("logged_date", "timestamp_ntz", default=NOW),
        Field("cmd_id", "bigint", nullable=True),
        Field(REQUEST_ID, "bigint", nullable=True),
    ),
    row_rules={"bad_category": _sql_in("log_category", domain.LOG_CATEGORIES)},
)
HANDLED_COMMANDS = TableSpec(
    "handled_commands",
    (Field("cmd_id", "bigint"), Field("job", "string")),
    keyed=False,
    unique_keys={"job_command": ("job", "cmd_id")},
)

STORED_TABLES = (
    COURSES,
    DEPARTMENTS,
    REQUIREMENTS,
    EMPLOYEES,
    DEPARTMENT_HISTORY,
    REQUESTS,
    EXPIRY_QUEUE,
)
FEEDS = (ENROLLMENT_COMMANDS, EXAM_RESULTS, REVIEW_COMMANDS, ACCESS_ATTEMPTS)
# These tables are not part of the input and are empty until a job writes them.
JOB_TABLES = (REVIEWS, NOTIFICATIONS, ERROR_LOG, HANDLED_COMMANDS)
# Tables validated on every write. Employee and department data is owned by upstream systems.
CONSTRAINED_TABLE_NAMES = tuple(
    spec.name
    for spec in (
        COURSES,
        REQUIREMENTS,
        REQUESTS,
        EXPIRY_QUEUE,
        REVIEWS,
        NOTIFICATIONS,
        ERROR_LOG,
    )
)

INPUT_SPECS = {spec.name: spec for spec in (*STORED_TABLES, ROLE_GRANTS, *FEEDS)}
TABLE_SPECS = INPUT_SPECS | {spec.name: spec for spec in JOB_TABLES}
