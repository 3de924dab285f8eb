"""In-memory reference implementation of the workflows that processes rows sequentially."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import count

ACTIVE_STATUSES = ("Pending", "Completed")
DECISION_EFFECTS = {
    "Re-Enroll": ("Expired", "Re-Enroll", "Re-enrollment required"),
    "Waived": ("Completed", "Expiry Warning", "Certification requirement waived"),
    "Terminated": ("Failed", "Failed Exam", "Certification marked Terminated"),
}


def distinct(commands: list[dict]) -> list[dict]:
    return sorted(
        {c["cmd_id"]: c for c in commands}.values(), key=lambda c: c["cmd_id"]
    )


def before(a, b) -> bool:
    return a is not None and b is not None and a < b


class SerialReferenceModel:
    """In-memory table state with one method per workflow operation."""

    def __init__(self, tables: dict[str, list[dict]], now: datetime, login: str):
        self.tables = tables
        self.now = now
        self.login = login
        self.requests = {r["training_request_id"]: dict(r) for r in tables["requests"]}
        self.queue = {q["queue_id"]: dict(q) for q in tables["expiry_queue"]}
        self.request_ids = count(max(self.requests, default=0) + 1)
        self.queue_ids = count(max(self.queue, default=0) + 1)
        self.staff = {
            e["business_entity_id"] for e in tables["employees"] if e["current_flag"]
        }
        self.courses = {c["course_code"] for c in tables["courses"]}
        self.departments = {
            d["department_id"]: d["name"] for d in tables["departments"]
        }
        self.open_stays = defaultdict(list)
        self.attempts = defaultdict(list)
        for assignment in tables["department_history"]:
            if assignment["end_date"] is None:
                self.open_stays[assignment["business_entity_id"]].append(assignment)
        for request in self.requests.values():
            self.attempts[
                request["business_employee_id"], request["course_code"]
            ].append(request)
        self.notifications = []
        self.log = []
        self.reviews = []
        self.refused = defaultdict(dict)
        self.counts = Counter()

    def has_active(self, employee_id, course_code, exclude=None) -> bool:
        attempts = self.attempts[employee_id, course_code]
        return any(
            r["request_status"] in ACTIVE_STATUSES and r is not exclude
            for r in attempts
        )

    def has_rival(self, request) -> bool:
        return self.has_active(
            request["business_employee_id"], request["course_code"], request
        )

    def notify(self, employee_id, notification_type, text):
        self.notifications.append(
            (
                len(self.notifications) + 1,
                employee_id,
                notification_type,
                text,
                self.now,
            )
        )

    def write_log(self, category, number=None, text=None):
        self.log.append((len(self.log) + 1, category, number, text, self.now))

    def set_status(self, request, status, login):
        if status != request["request_status"]:
            text = (
                f"TrainingRequestID={request['training_request_id']} status changed from "
                f"[{request['request_status']}] to [{status}] by {login}"
            )
            self.write_log("Audit", text=None if login is None else text)
        request["request_status"] = status

    def handle(self, feed: str, command: dict):
        handler, accepted_key, rejected_key = {
            "enrollment_commands": (self.enroll, "enrolled", "enrollments_refused"),
            "exam_results": (self.record, "exams_recorded", "exams_refused"),
            "review_commands": (self.review, "reviewed", "reviews_refused"),
        }[feed]
        rejection = handler(command)
        self.counts[rejected_key if rejection else accepted_key] += 1
        if rejection:
            self.refused[feed][command["cmd_id"]] = rejection[0]
            self.write_log("Error", number=rejection[1])

    def enroll(self, command):
        employee_id = command["business_employee_id"]
        course_code = command["course_code"]
        enrollment_date = command["enrollment_date"] or self.now.date()
        department_id = command["department_id"]
        if department_id is None and self.open_stays[employee_id]:
            assignments = self.open_stays[employee_id]
            department_id = -max(
                (a["start_date"], -a["department_id"]) for a in assignments
            )[1]
        if employee_id is None or course_code is None:
            return "missing_value", 51001
        if employee_id not in self.staff:
            return "inactive_employee", 51002
        if course_code not in self.courses:
            return "unknown_course", 51003
        if enrollment_date > self.now.date():
            return "future_date", 51004
        if self.has_active(employee_id, course_code):
            return "already_active", 51005
        if department_id is not None and department_id not in self.departments:
            return "unknown_department", None
        request_id = next(self.request_ids)
        self.requests[request_id] = {
            "training_request_id": request_id,
            "business_employee_id": employee_id,
            "course_code": course_code,
            "enrollment_date": enrollment_date,
            "exam_date": None,
            "score": None,
            "certification_expiry_date": None,
            "request_status": "Pending",
            "department_id": department_id,
            "created_date": self.now,
        }
        self.attempts[employee_id, course_code].append(self.requests[request_id])
        text = f"Enrolled in course {course_code} on {enrollment_date}. RequestID={request_id}"
        self.notify(employee_id, "Enrollment Confirmation", text)
        return None

    def record(self, result):
        request = self.requests.get(result["training_request_id"])
        status = result["request_status"]
        if result["training_request_id"] is None or status is None:
            return "missing_value", None
        if request is None:
            return "unknown_request", None
        if request["enrollment_date"] > self.now.date():
            return "future_enrollment", 50001
        if before(result["exam_date"], request["enrollment_date"]):
            return "exam_before_enrollment", 50002
        if before(result["score"], 0) or before(100, result["score"]):
            return "score_range", 50003
        if before(result["certification_expiry_date"], result["exam_date"]):
            return "expiry_before_exam", None
        if status not in (*ACTIVE_STATUSES, "Failed", "Expired"):
            return "bad_status", None
        if status in ACTIVE_STATUSES and self.has_rival(request):
            return "duplicate_active", 50004
        request.update(
            {k: result[k] for k in ("exam_date", "score", "certification_expiry_date")}
        )
        self.set_status(request, status, result["submitted_by"])
        return None

    def review(self, command):
        queue_id, decision, reviewer = map(
            command.get, ("queue_id", "review_decision", "reviewed_by")
        )
        if None in (queue_id, decision, reviewer):
            return "missing_value", 51201
        if decision not in DECISION_EFFECTS:
            return "bad_decision", 51202
        if not reviewer.strip(" "):
            return "blank_reviewer", 51203
        if (item := self.queue.get(queue_id)) is None:
            return "unknown_item", 51204
        if item["queue_status"] == "Resolved":
            return "already_resolved", 51205
        if len(reviewer) > 100 or len(command["review_notes"] or "") > 500:
            return "too_long", None
        if (request := self.requests.get(item["training_request_id"])) is None:
            return "unknown_request", None
        if decision == "Waived" and self.has_rival(request):
            return "duplicate_active", None
        if item["queue_status"] not in ("Pending Review", "Notified"):
            return "bad_transition", 50010
        status, notification_type, message_prefix = DECISION_EFFECTS[decision]
        entry = (
            item["training_request_id"],
            decision,
            command["review_notes"],
            reviewer,
            self.now,
        )
        self.reviews.append((len(self.reviews) + 1, *entry))
        self.set_status(request, status, command["submitted_by"])
        text = f"{message_prefix} for course {item['course_code']}. QueueID={queue_id}"
        self.notify(item["business_employee_id"], notification_type, text)
        item["queue_status"] = "Resolved"
        text = (
            f"Review completed for QueueID={queue_id} Decision={decision} by {reviewer}"
        )
        self.write_log("Audit", text=text)
        return None

    def sweep(self):
        queued_request_ids = {
            item["training_request_id"] for item in self.queue.values()
        }
        for request_id, request in sorted(self.requests.items()):
            expiry = request["certification_expiry_date"]
            if not before(expiry, self.now.date()):
                continue
            if request["request_status"] == "Completed":
                self.set_status(request, "Expired", self.login)
                self.counts["expired"] += 1
            if (
                request["request_status"] in ("Expired", "Failed")
                and request_id not in queued_request_ids
            ):
                queue_id = next(self.queue_ids)
                self.queue[queue_id] = {
                    "queue_id": queue_id,
                    "training_request_id": request_id,
                    "business_employee_id": request["business_employee_id"],
                    "course_code": request["course_code"],
                    "expiry_date": expiry,
                    "days_overdue": (self.now.date() - expiry).days,
                    "queue_status": "Pending Review",
                    "queued_date": self.now,
                }
                self.counts["queued"] += 1

    def warn(self):
        for item in sorted(
            self.queue.values(), key=lambda q: (-q["days_overdue"], q["queue_id"])
        ):
            if item["queue_status"] == "Pending Review":
                text = (
                    f"Certification for {item['course_code']} expired on {item['expiry_date']} "
                    f"({item['days_overdue']} days overdue). QueueID={item['queue_id']}"
                )
                self.notify(item["business_employee_id"], "Expiry Warning", text)
                item["queue_status"] = "Notified"
                self.counts["warned"] += 1

    def report_gaps(self):
        gaps = defaultdict(list)
        for employee_id in self.staff:
            for assignment in self.open_stays[employee_id]:
                for requirement in self.tables["requirements"]:
                    is_same_department = (
                        requirement["department_id"] == assignment["department_id"]
                    )
                    applies = is_same_department and requirement["is_required"]
                    if applies and not self.has_active(
                        employee_id, requirement["course_code"]
                    ):
                        gaps[assignment["department_id"]].append(employee_id)
        for name, department_id in sorted(
            (name, d) for d, name in self.departments.items() if gaps[d]
        ):
            text = (
                f"Department [{name}] has {len(gaps[department_id])} missing required training "
                "enrollment(s). Please review compliance."
            )
            self.notify(min(gaps[department_id]), "Expiry Warning", text)
            self.counts["gap_notices"] += 1

    def run_day(self):
        for feed in ("enrollment_commands", "exam_results"):
            for command in distinct(self.tables[feed]):
                self.handle(feed, command)
        self.sweep()
        self.warn()
        for command in distinct(self.tables["review_commands"]):
            self.handle("review_commands", command)
        self.report_gaps()

    def replay(self) -> dict:
        """Replay commands in submission order with a nightly expiry sweep; return daily counts."""
        feeds = ("enrollment_commands", "exam_results", "review_commands")
        timestamps = {
            c["submitted_at"] for feed in feeds for c in self.tables[feed]
        } - {None}
        commands_by_date = defaultdict(list)
        for feed in feeds:
            submitted_at = min(timestamps)
            for command in distinct(self.tables[feed]):
                submitted_at = command["submitted_at"] or submitted_at
                commands_by_date[submitted_at.date()].append(
                    (submitted_at, feed, command["cmd_id"], command)
                )
        daily_counts, today = {}, min(timestamps).date()
        while today <= max(timestamps).date():
            daily_counts[today] = self.counts = Counter()
            for self.now, feed, _, command in sorted(commands_by_date[today]):
                self.handle(feed, command)
            today += timedelta(days=1)
            self.now = datetime.combine(today, time.min)
            self.sweep()
            self.warn()
        return daily_counts
