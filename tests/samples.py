"""Builders for small input tables. All people, logins and invalid values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from certkeep.run import Run
from certkeep.sources.schemas import INPUT_SPECS

TODAY = date(2025, 1, 1)
RUN = Run.on(TODAY, "svc_nightly")
OLD_TIMESTAMP = datetime(2020, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def row(table: str, *values, **overrides) -> dict:
    """Build a row from values in schema order and keyword overrides; other columns are null."""
    columns = INPUT_SPECS[table].columns
    return dict.fromkeys(columns) | dict(zip(columns, values)) | overrides


def make_course(code, months=12, mandatory=False) -> dict:
    return row("courses", code, f"Course {code}", months, mandatory, OLD_TIMESTAMP)


def make_employee(emp_id, employed=True, login=None, roles=None, job="Clerk") -> dict:
    return row(
        "employees",
        emp_id,
        f"First{emp_id}",
        f"Last{emp_id}",
        job,
        employed,
        login,
        roles,
    )


def make_request(req_id, emp_id, code, status, expiry=None, **overrides) -> dict:
    values = (
        req_id,
        emp_id,
        code,
        date(2023, 1, 1),
        None,
        None,
        expiry,
        status,
        None,
        OLD_TIMESTAMP,
    )
    return row("requests", *values, **overrides)


def make_queue_item(queue_id, req_id, status="Notified", emp_id=1, code="A") -> dict:
    return row(
        "expiry_queue", queue_id, req_id, emp_id, code, day(-10), 10, status, RUN.now
    )


def review(cmd_id, queue_id, decision, **overrides) -> dict:
    return row("review_commands", cmd_id, queue_id, decision, None, "Desk", **overrides)


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (f.name, _ARROW_TYPES[f.type]) for f in INPUT_SPECS[table].fields
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write each input table as a single-file Parquet directory; omitted tables are empty."""
    for table in INPUT_SPECS:
        write_file(
            directory / f"{table}.parquet" / "000.parquet", table, rows.get(table, [])
        )
    return str(directory)


def read_tables(directory: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{directory}/{name}.parquet").to_pylist()
        for name in INPUT_SPECS
    }


def generate_random_tables(
    seed: int, num_employees: int = 30, num_requests: int = 300
) -> dict[str, list[dict]]:
    """Generate random tables with frequent key collisions and business-rule boundary values."""
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def with_edge_cases(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def random_employee_id():
        return with_edge_cases(rng.randint(1, num_employees), 1, 1, 999)

    def random_queued_request_id():
        return with_edge_cases(
            rng.randint(1, num_requests // 2), 9999, num_requests + rng.randint(1, 8)
        )

    def random_course_code():
        return with_edge_cases(pick("A", "B", "C", "D"), "a", "A ", "", "Ünknown-code")

    def random_department_id():
        return with_edge_cases(rng.randint(1, 4), 5, 77, 40000)

    def random_date(spread_days):
        return day(
            pick(
                rng.randint(-spread_days, spread_days // 4),
                pick(-31, -1, 0, 1, 30, 31, 60, 90, 91),
            )
        )

    def random_score():
        candidates = (
            "0",
            "49.99",
            "50",
            "69.99",
            "70",
            "100",
            str(rng.randint(0, 10000) / 100),
        )
        return with_edge_cases(
            Decimal(pick(*candidates)), None, None, Decimal("-0.01"), Decimal("100.01")
        )

    def random_request_status():
        return with_edge_cases(
            pick("Pending", "Completed", "Completed", "Failed", "Expired", "Expired"),
            "",
        )

    def random_queue_status():
        default = pick(
            "Pending Review", "Pending Review", "Notified", "Notified", "Resolved"
        )
        return with_edge_cases(default, "On Hold", "Waiting for a second signature")

    def random_timestamp(lookback_days):
        minutes = rng.randrange(lookback_days * 24 * 4) * 15
        return RUN.now - timedelta(
            minutes=minutes + 15, microseconds=with_edge_cases(0, 1, 500_000)
        )

    def generate_feed(table, make_payload, count=num_requests):
        timestamps = sorted(random_timestamp(18) for _ in range(count))
        ids = sorted(rng.sample(range(1, 2**19), count))
        rows = [
            row(
                table,
                event_id,
                *make_payload(),
                with_edge_cases(timestamp, None),
                random_login(),
            )
            for event_id, timestamp in zip(ids, timestamps)
        ]
        rows += rng.sample(rows, count // 10)
        return rng.sample(rows, len(rows))

    def random_login():
        edge_cases = (
            "u_Mgr_",
            "u_Mgr_ +2 ",
            "u_Mgr_99999",
            "u_Emp_1\n",
            "u_Emp_x_Emp_2",
            "admin",
            None,
        )
        default = pick(
            f"u_Emp_{rng.randint(1, 9)}", f"u_Mgr_{rng.randint(1, 4)}", "svc"
        )
        return pick(
            default, default, pick(*edge_cases, "u_Emp_0000000003_old", "u_Emp_٣")
        )

    def random_operation():
        return (
            with_edge_cases("training", "staff"),
            pick("requests", "apply_reviews", "enroll_employees", None),
            pick("SELECT", "UPDATE", "EXECUTE"),
        )

    def random_date_range():
        start = day(-pick(0, 1, 31, 32, 100, 101, 365, 366, 730, 731))
        duration_days = pick(None, None, -1, 0, 29, 30, 68, 69, 264, 400)
        return start, (
            None if duration_days is None else start + timedelta(days=duration_days)
        )

    roles = ("employee", "employee", "manager", "clerk", "admin", None)
    attempts = [
        row(
            "access_attempts",
            n,
            with_edge_cases(random_timestamp(1), None),
            pick("svc", random_login()),
            *random_operation(),
        )
        for n in range(1, 3 * num_requests)
    ]
    history = [
        row(
            "department_history",
            random_employee_id(),
            random_department_id(),
            *random_date_range(),
        )
        for _ in range(num_employees * 3)
    ]
    return {
        "courses": [
            make_course("A", 12, True),
            make_course("B", 1),
            make_course("C", 6, True),
            make_course("D", 2**31 - 1),
            make_course("a", 0),
            make_course("", -6, True) | {"course_name": " "},
        ],
        "departments": [
            row("departments", department_id, name)
            for department_id, name in enumerate(
                ("Sales", "Sales", "Ärzte", "works ", "Empty" * 11), 1
            )
        ],
        "requirements": [
            row(
                "requirements",
                n,
                random_department_id(),
                random_course_code(),
                with_edge_cases(True, False),
                OLD_TIMESTAMP,
            )
            for n in range(1, 16)
        ],
        "employees": [
            make_employee(
                n,
                pick(*[True] * 6, False, None),
                random_login(),
                with_edge_cases(rng.sample(roles, 2), None),
            )
            | {
                "last_name": with_edge_cases(f"Last{n % 5}", None),
                "job_title": pick("Cook", "cook ", None),
            }
            for n in range(1, num_employees + 1)
        ]
        + [make_employee(num_employees + 1, False, "svc")],
        "department_history": [
            *history,
            *history[:5],
            row("department_history", num_employees + 1, 1, day(-90), day(-2)),
        ],
        "requests": [
            make_request(
                n,
                random_employee_id(),
                random_course_code(),
                random_request_status(),
                with_edge_cases(random_date(60), None),
            )
            | {
                "enrollment_date": with_edge_cases(
                    day(-pick(1, 31, 100, 365, 500, 730)), day(0), day(1)
                ),
                "exam_date": with_edge_cases(
                    day(-pick(0, 30, 100, 101, rng.randint(0, 700))), None
                ),
                "score": random_score(),
                "department_id": with_edge_cases(random_department_id(), None),
                "created_date": pick(
                    OLD_TIMESTAMP, random_timestamp(120), datetime(2024, 12, 31)
                ),
            }
            for n in range(1, num_requests + 1)
        ],
        "expiry_queue": [
            make_queue_item(
                n,
                random_queued_request_id(),
                random_queue_status(),
                random_employee_id(),
                random_course_code(),
            )
            | {
                "expiry_date": random_date(60),
                "days_overdue": rng.randint(-1, 12),
                "queued_date": RUN.now
                - timedelta(days=pick(-1, 120, 121, 180, 181, 365, 366)),
            }
            for n in range(1, num_requests // 2 + 1)
        ],
        "role_grants": [
            row("role_grants", pick(*roles[:-1], "svc"), *random_operation())
            | {"effect": pick("GRANT", "GRANT", "DENY")}
            for _ in range(25)
        ]
        + [row("role_grants", "clerk", "training", "courses", "SELECT", "REVOKE")],
        "enrollment_commands": generate_feed(
            "enrollment_commands",
            lambda: (
                with_edge_cases(random_employee_id(), None),
                with_edge_cases(random_course_code(), None),
                pick(None, day(-400), day(-400), random_date(20)),
                pick(None, random_department_id()),
            ),
        ),
        "exam_results": generate_feed(
            "exam_results",
            lambda: (
                with_edge_cases(
                    pick(
                        rng.randint(1, num_requests),
                        rng.randint(num_requests - 20, num_requests + 20),
                    ),
                    None,
                ),
                with_edge_cases(day(-pick(1, 31, 31, 100)), None),
                random_score(),
                with_edge_cases(random_date(25), None),
                with_edge_cases(random_request_status(), None),
            ),
            count=2 * num_requests,
        ),
        "review_commands": generate_feed(
            "review_commands",
            lambda: (
                with_edge_cases(rng.randint(1, num_requests * 3 // 4), None),
                with_edge_cases(
                    pick("Re-Enroll", "Waived", "Waived", "Terminated"), "waived", None
                ),
                with_edge_cases(None, "n" * 500, "n" * 501),
                with_edge_cases(
                    pick("Desk", " desk ", "É"), "  ", "\t", "𠮷" * 100, "r" * 101, None
                ),
                with_edge_cases(random_queue_status(), None),
            ),
            count=2 * num_requests,
        ),
        "access_attempts": rng.sample(attempts + attempts[:40], len(attempts) + 40),
    }
