"""Consistency checks beyond schema constraints: duplicates, denormalized values and history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.functions.dates import days_overdue
from certkeep.operators.joins import rename_employee_key, get_department_as_of
from certkeep.operators.selection import explode_findings
from certkeep.operators.skew import skew_join
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables


def find_duplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Return requests with the same employee, course and enrollment date as one with a lower ID.

    ``is_exact_copy`` is true when the outcome also matches, so the duplicate is safe to drop.
    """
    enrollment_keys = [*EMPLOYEE_COURSE, "enrollment_date"]
    outcome = F.struct("exam_date", "score", EXPIRY, "request_status")
    duplicate_keys_df = (
        requests_df.groupBy(enrollment_keys)
        .agg(F.min(REQUEST_ID).alias("original_id"), F.count("*").alias("entries"))
        .where("entries > 1")
    )
    matched_df = materialize(
        skew_join(requests_df, duplicate_keys_df, enrollment_keys, "inner")
    )
    is_original = F.col(REQUEST_ID) == F.col("original_id")
    originals_df = matched_df.where(is_original).select(
        "original_id", outcome.alias("original_outcome")
    )
    return skew_join(
        matched_df.where(~is_original), originals_df, ["original_id"], "inner"
    ).select(
        REQUEST_ID,
        "original_id",
        *enrollment_keys,
        (outcome == F.col("original_outcome")).alias("is_exact_copy"),
    )


def reconcile_queue(tables: Tables) -> DataFrame:
    """Return one row per mismatch between a queue item and its source request or its own dates."""
    requests_df = tables.requests.select(
        REQUEST_ID, F.struct(EMPLOYEE_ID, "course_code", EXPIRY).alias("request")
    )
    request = F.col("request")
    expiry = F.col("expiry_date")
    checks = {
        "unknown_request": request.isNull(),
        "employee_differs": request[EMPLOYEE_ID] != F.col(EMPLOYEE_ID),
        "course_differs": request["course_code"] != F.col("course_code"),
        "expiry_differs": request.isNotNull() & ~request[EXPIRY].eqNullSafe(expiry),
        "overdue_differs": F.col("days_overdue")
        != days_overdue(expiry, F.to_date("queued_date")),
    }
    items_df = tables.expiry_queue.join(requests_df, REQUEST_ID, "left")
    return explode_findings(items_df, "problem", checks).select(
        "queue_id", "problem", REQUEST_ID
    )


def check_history_intervals(tables: Tables) -> DataFrame:
    """Return one row per employee and type of inconsistency or gap in their department history.

    History is first aggregated to one row per employee and start date, so the size of each window
    partition is bounded by the number of calendar days.
    """
    is_reversed = F.expr("coalesce(end_date < start_date, false)")
    effective_end_date = F.coalesce("end_date", F.lit(date.max))
    intervals_by_start_df = (
        tables.department_history.distinct()
        .groupBy("business_entity_id", "start_date")
        .agg(
            F.some(is_reversed).alias("has_reversed"),
            F.count_if(~is_reversed).alias("stay_count"),
            F.count_if(F.isnull("end_date")).alias("open_count"),
            F.max(F.when(~is_reversed, effective_end_date)).alias("last_day"),
        )
    )
    employee_window = Window.partitionBy("business_entity_id").orderBy("start_date")
    max_prior_end = F.max("last_day").over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_prior_end = F.when(
        F.col("stay_count") > 0, F.datediff("start_date", max_prior_end)
    )
    history_summary_df = (
        intervals_by_start_df.withColumn("days_since_cover", days_since_prior_end)
        .groupBy("business_entity_id")
        .agg(
            F.some("has_reversed").alias("has_reversed"),
            F.expr("some(stay_count > 1 OR days_since_cover <= 0)").alias(
                "has_overlap"
            ),
            F.expr("some(days_since_cover > 1)").alias("has_gap"),
            F.sum("open_count").alias("open_count"),
        )
    )
    open_count = F.coalesce("open_count", F.lit(0))
    checks = {
        "reversed": F.col("has_reversed"),
        "overlap": F.col("has_overlap"),
        "gap": F.col("has_gap"),
        "several_open": open_count > 1,
        "no_open": F.col("current_flag") & (open_count == 0),
        "open_after_leaving": ~F.col("current_flag") & (open_count > 0),
    }
    employees_df = tables.employees.join(
        history_summary_df, "business_entity_id", "left"
    )
    return explode_findings(employees_df, "problem", checks).select(
        "business_entity_id", "problem"
    )


def build_department_timeline(history_df: DataFrame) -> DataFrame:
    """Normalize department history to at most one department per employee and day.

    When intervals overlap, the one that started later takes precedence, and the earlier one resumes
    afterward if it ends later. Adjacent intervals in the same department are merged. Gaps are
    preserved, and intervals that end before they start are ignored.
    """
    boundary_day = F.explode(F.array("start_date", F.date_add("end_date", 1))).alias(
        "day"
    )
    boundaries_df = (
        rename_employee_key(history_df)
        .select(EMPLOYEE_ID, boundary_day)
        .dropna()
        .distinct()
    )
    assignments_df = boundaries_df.join(
        get_department_as_of(boundaries_df, history_df), [EMPLOYEE_ID, "day"], "left"
    )
    employee_window = Window.partitionBy(EMPLOYEE_ID).orderBy("day")
    return (
        assignments_df.withColumn(
            "previous", F.lag("department_id").over(employee_window)
        )
        .where("department_id IS DISTINCT FROM previous")
        .select(
            F.col(EMPLOYEE_ID).alias("business_entity_id"),
            "department_id",
            F.col("day").alias("start_date"),
            F.date_sub(F.lead("day").over(employee_window), 1).alias("end_date"),
        )
        .where("department_id IS NOT NULL")
    )
