"""The training register: each employee's latest attempt per course, maintained by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import materialize, workspace
from certkeep.sources.store import StateTable, Store

STAGE = "upsert_training_register"
REGISTER = StateTable(
    "training_register",
    f"{EMPLOYEE_ID} bigint, course_code string, {REQUEST_ID} bigint, enrollment_date date, "
    f"request_status string, {EXPIRY} date, attempt_count bigint, change_type string, "
    "increment bigint",
)
_ENTRY_COLUMNS = (
    REQUEST_ID,
    "enrollment_date",
    "request_status",
    EXPIRY,
    "attempt_count",
)


def build_register_entries(requests: DataFrame) -> DataFrame:
    """Return the latest attempt and the attempt count for each employee and course.

    A late-arriving attempt is counted but does not replace a newer one.
    """
    # Structs compare field by field, so enrollment date and request ID pick the latest attempt.
    latest = F.max(F.struct("enrollment_date", REQUEST_ID, "request_status", EXPIRY))
    return (
        requests.groupBy(*EMPLOYEE_COURSE)
        .agg(latest.alias("latest"), F.count("*").alias("attempt_count"))
        .select(*EMPLOYEE_COURSE, "latest.*", "attempt_count")
    )


def compute_register_changes(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the changed entries, each tagged as ``inserted``, ``updated`` or ``deleted``.

    Compares values rather than timestamps, so late-arriving, misdated and modified requests are
    all detected.
    """
    old = register.select(*EMPLOYEE_COURSE, F.struct(*_ENTRY_COLUMNS).alias("old"))
    new = build_register_entries(requests).select(
        *EMPLOYEE_COURSE, F.struct(*_ENTRY_COLUMNS).alias("new")
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    return (
        new.join(old, list(EMPLOYEE_COURSE), "full")
        .where("NOT old <=> new")
        .select(
            *EMPLOYEE_COURSE,
            "new.*",
            change_type.otherwise("updated").alias("change_type"),
        )
    )


def upsert_register(
    store: Store, requests: DataFrame, is_baseline: bool = False
) -> None:
    """Merge only the changed entries, skipping the commit if the stored register is up to date.

    A baseline is the initial load that later runs compare against, so its rows count as unchanged.
    """
    with workspace(store.spark):
        changed = materialize(compute_register_changes(store.read(*REGISTER), requests))
        if REGISTER.name in store and changed.isEmpty():
            return
        next_version = store.version + 1
        is_deleted = F.col("change_type") == "deleted"
        upserts = changed.where(~is_deleted).withColumn(
            "increment", F.lit(next_version).cast("bigint")
        )
        if is_baseline:
            upserts = upserts.withColumn("change_type", F.lit("unchanged"))
        merge = Merge(upserts, EMPLOYEE_COURSE, retract=changed.where(is_deleted))
        store.commit(
            STAGE,
            Changes(merge={REGISTER.name: merge}, counts={"increment": next_version}),
        )


def read_register(store: Store) -> DataFrame:
    """Read the stored register, with each row's ``change_type`` for the latest increment."""
    in_latest_increment = (
        F.col("increment") == store.affected_counts(STAGE)["increment"]
    )
    change_type = F.when(in_latest_increment, F.col("change_type")).otherwise(
        "unchanged"
    )
    return (
        store.read(*REGISTER).withColumn("change_type", change_type).drop("increment")
    )
