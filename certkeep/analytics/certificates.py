"""Certificate lifecycle analytics: historical lapses, expiry forecasts and renewals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certkeep.domain import CERTIFIED_STATUSES, EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY
from certkeep.functions.dates import month_number, month_start, warning_horizon
from certkeep.functions.labels import is_valid_certificate
from certkeep.operators.joins import get_active_employees, get_current_department
from certkeep.operators.skew import skew_join
from certkeep.sources.tables import Tables


def daily_certification_spans(requests_df: DataFrame) -> DataFrame:
    """Return the latest certificate expiry for each employee, course and exam date.

    Keeping one row per day bounds the size of any window partitioned by employee and course.
    """
    is_certificate = F.col("request_status").isin(*CERTIFIED_STATUSES)
    return (
        requests_df.where(is_certificate & (F.col(EXPIRY) >= F.col("exam_date")))
        .groupBy(*EMPLOYEE_COURSE, "exam_date")
        .agg(F.max(EXPIRY).alias(EXPIRY))
    )


def certification_lapses(requests_df: DataFrame, today: date) -> DataFrame:
    """Return the coverage gaps, up to ``today``, after an employee first certified in a course."""
    exam_window = Window.partitionBy(*EMPLOYEE_COURSE).orderBy("exam_date")
    day_before_next_exam = F.date_sub(F.lead("exam_date").over(exam_window), 1)
    lapses_df = daily_certification_spans(requests_df).select(
        *EMPLOYEE_COURSE,
        F.date_add(F.max(EXPIRY).over(exam_window), 1).alias("lapse_start"),
        F.least(day_before_next_exam, F.lit(today)).alias("lapse_end"),
    )
    return lapses_df.where("lapse_start <= lapse_end").withColumns(
        {
            "lapse_days": F.datediff("lapse_end", "lapse_start") + 1,
            "is_ongoing": F.col("lapse_end") == today,
        }
    )


def _valid_certificates(tables: Tables, today: date) -> DataFrame:
    is_valid = is_valid_certificate(F.col("request_status"), F.col(EXPIRY), today)
    return tables.requests.where(is_valid).select(*EMPLOYEE_COURSE, EXPIRY)


def expiry_forecast(
    tables: Tables, today: date, horizons: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Count active employees' certificates expiring per horizon, by current department and course."""
    expires_within = {
        days: F.col(EXPIRY) <= warning_horizon(today, days) for days in horizons
    }
    employees_df = get_active_employees(tables).join(
        get_current_department(tables.department_history), EMPLOYEE_ID, "left"
    )
    expiring_df = _valid_certificates(tables, today).where(
        expires_within[max(horizons)]
    )
    return (
        skew_join(expiring_df, employees_df, [EMPLOYEE_ID], "inner")
        .groupBy("department_id", "course_code")
        .agg(
            *(
                F.count_if(condition).alias(f"within_{days}")
                for days, condition in expires_within.items()
            ),
            F.min(EXPIRY).alias("first_expiry"),
        )
    )


def renewal_projection(tables: Tables, today: date, months: int) -> DataFrame:
    """Project renewal exams per course and month, assuming each certificate is renewed on expiry.

    A short month can shift a renewal's day but never its month. Holders are therefore aggregated
    by first renewal month, and only those counts are exploded at the course's validity interval.
    """
    last_month = month_number(F.lit(today)) + (months - 1)
    cohorts_df = (
        _valid_certificates(tables, today)
        .groupBy(*EMPLOYEE_COURSE)
        .agg(month_number(F.max(EXPIRY)).alias("first_month"))
        .where(F.col("first_month") <= last_month)
        .join(get_active_employees(tables).select(EMPLOYEE_ID), EMPLOYEE_ID)
        .groupBy("course_code", "first_month")
        .count()
    )
    renewal_months = F.sequence(
        "first_month", last_month, F.col("validity_months").cast("bigint")
    )
    return (
        cohorts_df.join(tables.courses.where("validity_months > 0"), "course_code")
        .withColumn("month", F.explode(renewal_months))
        .groupBy("course_code", month_start(F.col("month")).alias("renewal_month"))
        .agg(
            F.sum("count").alias("renewal_count"),
            F.expr("sum(if(month = first_month, count, 0))").alias(
                "first_renewal_count"
            ),
        )
    )


def renewal_timeliness(
    tables: Tables, today: date, horizons: Sequence[int]
) -> DataFrame:
    """Estimate the renewal rate of active employees' expired certificates per course and horizon.

    Uses the Kaplan-Meier estimator: certificates not yet renewed are right-censored at ``today``,
    so recent lapses do not bias the longer horizons downward. Both windows run over one row per
    day, which bounds their partition size.
    """
    employees_df = get_active_employees(tables).select(EMPLOYEE_ID)
    is_certificate = F.col("request_status").isin(*CERTIFIED_STATUSES)
    expiry_desc_window = Window.partitionBy(*EMPLOYEE_COURSE).orderBy(F.desc(EXPIRY))
    renewal_date = F.min("exam_date").over(
        expiry_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duration = F.greatest(
        F.datediff(F.coalesce("renewal", F.lit(today)), EXPIRY), F.lit(0)
    )
    at_risk_count = F.sum("ended").over(
        Window.partitionBy("course_code").orderBy(F.desc("duration"))
    )
    renewed_in_horizon = F.expr("if(duration <= horizon_days, renewed, 0)")
    has_valid_exam_date = (F.col("exam_date") <= today) & (
        F.col("exam_date") <= F.col(EXPIRY)
    )
    return (
        skew_join(
            tables.requests.where(is_certificate & has_valid_exam_date),
            employees_df,
            [EMPLOYEE_ID],
            "left_semi",
        )
        .groupBy(*EMPLOYEE_COURSE, EXPIRY)
        .agg(F.min("exam_date").alias("exam_date"))
        .withColumn("renewal", renewal_date)
        .where(F.col(EXPIRY) < today)
        .groupBy("course_code", duration.alias("duration"))
        .agg(F.count("*").alias("ended"), F.count("renewal").alias("renewed"))
        .withColumn("waiting", at_risk_count)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("course_code", "horizon_days")
        .agg(
            F.sum("ended").alias("case_count"),
            F.sum(renewed_in_horizon).alias("renewed_count"),
            (1 - F.product(1 - renewed_in_horizon / F.col("waiting"))).alias(
                "renewal_rate"
            ),
        )
    )
