"""Shared joins: requests to employees, members to requirements, and old rows to new rows."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import (
    EMPLOYEE_COURSE,
    EMPLOYEE_ID,
    EXPIRY,
    REQUEST_ID,
    REQUEST_STATUSES,
)
from certkeep.functions.labels import is_active
from certkeep.operators.bitmaps import prefilter_by_bitmap
from certkeep.operators.pruning import is_in_integers, build_key_filter, prune_by_key
from certkeep.operators.skew import (
    skew_anti_join,
    skew_join,
    skew_semi_join,
    top_n_per_key,
)
from certkeep.sources.tables import Tables

# Maximum total size of the course codes to broadcast.
_BROADCAST_THRESHOLD_BYTES = 8 << 20

RequestJoin = Callable[[DataFrame, DataFrame], DataFrame]


def rename_employee_key(df: DataFrame) -> DataFrame:
    """Rename the key of an employee or history table to match the training tables."""
    return df.withColumnRenamed("business_entity_id", EMPLOYEE_ID)


def get_active_employees(tables: Tables) -> DataFrame:
    """Return the current employees."""
    return rename_employee_key(tables.employees.where("current_flag"))


def get_department_names(tables: Tables) -> DataFrame:
    return tables.departments.withColumnRenamed("name", "department_name")


def get_open_memberships(history: DataFrame) -> DataFrame:
    """Return the history rows with no end date. An employee may have several."""
    return rename_employee_key(history.where("end_date IS NULL")).drop("end_date")


def get_current_department(history: DataFrame) -> DataFrame:
    """Return each employee's latest open membership, breaking ties by lowest department id."""
    latest_first = [F.desc("start_date"), F.asc("department_id")]
    return top_n_per_key(get_open_memberships(history), [EMPLOYEE_ID], latest_first)


def get_department_as_of(employee_days: DataFrame, history: DataFrame) -> DataFrame:
    """Return the point-in-time department for each distinct employee and ``day``.

    Overlapping memberships are resolved by latest start date, then lowest department id. Both sides
    are deduplicated by date before the join, so the fan-out per employee is bounded by the number
    of dates rather than rows. The start date is resolved first, then the department.
    """
    memberships = (
        rename_employee_key(history)
        .groupBy(EMPLOYEE_ID, "start_date", "department_id")
        .agg(F.max(F.coalesce("end_date", F.lit(date.max))).alias("end_date"))
    )
    intervals = memberships.groupBy(EMPLOYEE_ID, "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    latest_starts = (
        employee_days.select(EMPLOYEE_ID, "day")
        .distinct()
        .join(intervals, EMPLOYEE_ID)
        .where("day BETWEEN start_date AND end_date")
        .groupBy(EMPLOYEE_ID, "day")
        .agg(F.max("start_date").alias("start_date"))
    )
    return (
        latest_starts.join(memberships, [EMPLOYEE_ID, "start_date"])
        .where("day <= end_date")
        .groupBy(EMPLOYEE_ID, "day")
        .agg(F.min("department_id").alias("department_id"))
    )


def get_employee_details(tables: Tables) -> DataFrame:
    """Return the id, name and job title of all current and former employees, for reporting."""
    return rename_employee_key(tables.employees).select(
        EMPLOYEE_ID, "first_name", "last_name", "job_title"
    )


def prune_requests_by_employee(tables: Tables, batch: DataFrame) -> DataFrame:
    """Prune the requests to the employees in ``batch`` if the requests are stored by key."""
    return (
        tables.requests
        if tables.keyed_requests is None
        else prune_by_key(tables.requests, batch, EMPLOYEE_ID)
    )


def prune_requests_by_request_owner(tables: Tables, batch: DataFrame) -> DataFrame:
    """Prune the requests, if stored by key, to the employees who own the batch's request ids."""
    keyed_requests = tables.keyed_requests
    if (
        keyed_requests is None
        or (id_filter := build_key_filter(tables.requests, batch, REQUEST_ID)) is None
    ):
        return tables.requests
    owners = skew_semi_join(keyed_requests.owners.where(id_filter), batch, [REQUEST_ID])
    return prune_requests_by_employee(tables, owners.select(EMPLOYEE_ID).distinct())


def prune_requests_by_id(tables: Tables, batch: DataFrame) -> DataFrame:
    """Prefilter the requests by the request ids in ``batch``, ahead of a join with it."""
    return prefilter_by_bitmap(
        prune_requests_by_request_owner(tables, batch), batch, [REQUEST_ID]
    )


def join_by_employee(
    tables: Tables,
    rows: DataFrame,
    join_fn: RequestJoin,
    copartitioned_join_fn: RequestJoin | None = None,
) -> DataFrame:
    """Apply ``join_fn(rows, requests)``, which must only match rows with the same non-null employee.

    Requests stored by key are joined without shuffling them. Pass ``copartitioned_join_fn`` as a
    replacement if ``join_fn`` would force a shuffle. Only skewed employee keys, if any, fall back
    to the general join.
    """
    if (keyed_requests := tables.keyed_requests) is None:
        return join_fn(rows, tables.requests)
    is_hot_key = is_in_integers(EMPLOYEE_ID, keyed_requests.crowded)
    joined = (copartitioned_join_fn or join_fn)(
        rows.where(~is_hot_key), keyed_requests.clustered
    )
    if not keyed_requests.crowded:
        return joined
    return joined.unionByName(
        join_fn(rows.where(is_hot_key), tables.requests.where(is_hot_key))
    )


def _join_copartitioned_pairs(
    rows: DataFrame, bucketed_requests: DataFrame, how: str
) -> DataFrame:
    """Join on employee and course, using only the employee as the equi-join key.

    A second join key would make Spark shuffle both sides, so courses are matched with inequalities.
    """
    right = bucketed_requests.withColumnsRenamed(
        {EMPLOYEE_ID: "holder", "course_code": "held"}
    )
    join_condition = F.expr(
        f"{EMPLOYEE_ID} = holder AND course_code <= held AND course_code >= held"
    )
    return rows.join(right, join_condition, how).drop("holder", "held")


def join_request_details(
    tables: Tables, employees: DataFrame | None = None
) -> DataFrame:
    """Inner-join the requests with employee and course details.

    ``employees`` defaults to ``get_employee_details``. Pass a subset to filter the requests without
    a second join.
    """
    employees = get_employee_details(tables) if employees is None else employees
    # Join employees first to keep course names out of any shuffle that join causes.
    employee_requests = join_by_employee(
        tables, employees, lambda subset, requests: requests.join(subset, EMPLOYEE_ID)
    )
    return employee_requests.join(tables.courses.drop("created_date"), "course_code")


def join_department(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``department_name``, which is null for a null or unknown department."""
    return rows.join(get_department_names(tables), "department_id", "left")


def join_all_departments(departments: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join ``totals`` to the departments, filling missing counts with zero."""
    count_columns = [
        name
        for name, dtype in totals.dtypes
        if dtype == "bigint" and name != "department_id"
    ]
    return departments.join(totals, "department_id", "left").fillna(0, count_columns)


def get_required_training(tables: Tables) -> DataFrame:
    """Join each mandatory requirement to the active employees in its department.

    Duplicate requirement or history rows produce duplicates in the output. Use
    ``get_training_obligations`` for a deduplicated result.
    """
    employees = get_active_employees(tables).select(
        EMPLOYEE_ID, "first_name", "last_name"
    )
    members = (
        get_open_memberships(tables.department_history)
        .drop("start_date")
        .join(employees, EMPLOYEE_ID)
    )
    return members.join(
        tables.requirements.where("is_required").drop("created_date"), "department_id"
    )


def get_required_courses(tables: Tables) -> DataFrame:
    """Return the distinct (department, required course) pairs."""
    return (
        tables.requirements.where("is_required")
        .select("department_id", "course_code")
        .distinct()
    )


def get_current_members(tables: Tables) -> DataFrame:
    """Return the distinct (active employee, current department) pairs."""
    members = (
        get_open_memberships(tables.department_history)
        .select(EMPLOYEE_ID, "department_id")
        .distinct()
    )
    return members.join(get_active_employees(tables).select(EMPLOYEE_ID), EMPLOYEE_ID)


def get_training_obligations(tables: Tables) -> DataFrame:
    """Return the distinct (department, active employee, required course) combinations."""
    return get_current_members(tables).join(
        get_required_courses(tables), "department_id"
    )


def _select_attempts(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("request_status").isin(*REQUEST_STATUSES)).select(
        *EMPLOYEE_COURSE, REQUEST_ID, "request_status", "exam_date", "score", EXPIRY
    )


def join_stored_attempts(required: DataFrame, tables: Tables) -> DataFrame:
    """Apply ``join_attempts`` to the stored requests, using a co-partitioned join if possible."""

    def join_copartitioned(rows: DataFrame, bucketed_requests: DataFrame) -> DataFrame:
        return _join_copartitioned_pairs(
            rows, _select_attempts(bucketed_requests), "left"
        )

    return join_by_employee(tables, required, join_attempts, join_copartitioned)


def join_attempts(
    required: DataFrame, requests: DataFrame, part_size: int = 1 << 20
) -> DataFrame:
    """Left-join ``required`` to its attempts on employee and course, salting hot keys.

    Spark cannot split a hot key on the right side of a left join, so the attempts for such a key
    are salted and its ``required`` rows are replicated once per salt value. Detecting hot keys
    rescans three columns of the requests; everything else is scanned and shuffled once.
    """
    join_keys = list(EMPLOYEE_COURSE)
    attempts = _select_attempts(requests)
    salt_count_agg = F.ceil(F.count("*") / part_size).alias("parts")
    hot_keys = attempts.groupBy(join_keys).agg(salt_count_agg).where("parts > 1")
    num_salts = F.coalesce("parts", F.lit(1))
    salted = attempts.join(hot_keys, join_keys, "left").withColumn(
        "part", F.pmod(F.hash(REQUEST_ID), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        required.join(hot_keys, join_keys, "left")
        .withColumn("part", all_salts)
        .join(salted.drop("parts"), [*join_keys, "part"], "left")
        .where(F.isnull("parts") | F.isnotnull(REQUEST_ID))
        .drop("part", "parts")
    )


def filter_active_requests(requests: DataFrame) -> DataFrame:
    return requests.where(is_active(F.col("request_status")))


def semi_join_active(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that have an active request for the same employee and course.

    The employee ids are first pushed down to the requests scan, either as an IN list that prunes
    buckets and row groups or, for a larger batch, as a Bloom filter. Requests for other courses are
    also filtered out before the shuffle.
    """
    active_requests = filter_active_requests(prune_by_key(requests, rows, EMPLOYEE_ID))
    return skew_semi_join(
        rows,
        prefilter_by_bitmap(active_requests, rows, EMPLOYEE_COURSE),
        EMPLOYEE_COURSE,
    )


def anti_join_active(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that have no active request for the same employee and course."""
    return skew_anti_join(rows, filter_active_requests(requests), EMPLOYEE_COURSE)


def anti_join_stored_active(rows: DataFrame, tables: Tables) -> DataFrame:
    """Apply ``anti_join_active`` to the stored requests, using a co-partitioned join if possible."""

    def join_copartitioned(
        subset: DataFrame, bucketed_requests: DataFrame
    ) -> DataFrame:
        return _join_copartitioned_pairs(
            subset, filter_active_requests(bucketed_requests), "left_anti"
        )

    return join_by_employee(tables, rows, anti_join_active, join_copartitioned)


def find_duplicate_active_pairs(requests: DataFrame) -> DataFrame:
    """Return (employee, course) pairs with multiple active requests, with the count and lowest id.

    Aggregating avoids a self-join, whose output would be quadratic in the size of the largest group.
    """
    return (
        filter_active_requests(requests)
        .groupBy(*EMPLOYEE_COURSE)
        .agg(
            F.count("*").alias("active_count"),
            F.min(REQUEST_ID).alias("first_request_id"),
        )
        .where("active_count > 1")
    )


def find_conflicting_requests(changed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return active rows of ``changed``, a subset of ``requests``, with an active duplicate there."""
    return skew_join(
        filter_active_requests(changed),
        find_duplicate_active_pairs(requests),
        EMPLOYEE_COURSE,
        "inner",
    )


def join_before_after(
    before: DataFrame, after: DataFrame, key: str, status_column: str
) -> DataFrame:
    """Inner-join ``after`` to ``before`` on ``key``, returning each row's old and new status."""
    old_statuses = before.select(key, F.col(status_column).alias("old_status"))
    return after.withColumnRenamed(status_column, "new_status").join(old_statuses, key)


def cross_join_courses(rows: DataFrame, courses: DataFrame) -> DataFrame:
    """Cross-join ``rows`` with every ``course_code``.

    The Cartesian product is intentional. The codes are broadcast if their measured size is small;
    otherwise Spark pairs the partitions of both sides.
    """
    codes = courses.select("course_code")
    (size_bytes,) = codes.agg(F.sum(F.octet_length("course_code") + 24)).first()
    return rows.crossJoin(
        F.broadcast(codes) if (size_bytes or 0) <= _BROADCAST_THRESHOLD_BYTES else codes
    )
