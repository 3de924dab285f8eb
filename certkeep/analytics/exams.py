"""Exam outcome analytics and the enrollment-to-pass funnel."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EXPIRY, MAX_SCORE, PASS_SCORE, REQUEST_ID
from certkeep.functions import labels
from certkeep.operators.skew import skew_join


def graded_exams(requests_df: DataFrame) -> DataFrame:
    """Filter to requests with an exam date and a valid score, and add a ``passed`` flag."""
    exams_df = requests_df.where(
        F.isnotnull("exam_date") & labels.is_valid_score(F.col("score"))
    )
    return exams_df.withColumn("passed", F.col("score") >= PASS_SCORE)


def score_class_counts(requests_df: DataFrame) -> DataFrame:
    """Compute the request count, score range and share of each score class within a course."""
    class_counts_df = requests_df.groupBy(
        "course_code", labels.score_class(F.col("score")).alias("score_class")
    ).agg(
        F.count("*").alias("request_count"),
        F.min("score").alias("lowest_score"),
        F.max("score").alias("highest_score"),
    )
    course_total = F.sum("request_count").over(Window.partitionBy("course_code"))
    return class_counts_df.withColumn("share", F.col("request_count") / course_total)


def status_label_matrix(requests_df: DataFrame, today: date) -> DataFrame:
    """Count requests by combination of report labels, to reconcile totals across reports."""
    label_args = (F.col("request_status"), F.col(EXPIRY), today)
    return requests_df.groupBy(
        "request_status",
        labels.certification_health(F.col(EXPIRY), today).alias("certification_health"),
        labels.action_needed(*label_args).alias("action_needed"),
        labels.needs_action(*label_args).alias("needs_action"),
        labels.compliance_status(F.col(REQUEST_ID), *label_args).alias(
            "compliance_status"
        ),
        labels.compliance_flag(*label_args).alias("compliance_flag"),
    ).agg(F.count("*").alias("request_count"))


def attempts_to_pass(requests_df: DataFrame) -> DataFrame:
    """Compute the mean number of attempts and days to an employee's first pass, per course.

    Attempts are counted as the exams up to and including the first pass, which avoids a ranking
    window.
    """
    exams_df = graded_exams(requests_df).withColumn(
        "sitting", F.struct("exam_date", REQUEST_ID)
    )
    learners_df = exams_df.groupBy(*EMPLOYEE_COURSE).agg(
        F.min("sitting").alias("first_sitting"),
        F.expr("min(if(passed, sitting, NULL))").alias("first_pass"),
    )
    is_first_attempt = F.expr("sitting = first_sitting")
    is_first_pass = F.expr("sitting = first_pass")
    attempt_count = F.count_if(F.expr("sitting <= first_pass"))
    pass_count = F.count_if(is_first_pass)
    days_to_pass = F.when(
        is_first_pass, F.datediff("exam_date", "first_sitting.exam_date")
    )
    return (
        skew_join(exams_df, learners_df, EMPLOYEE_COURSE, "inner")
        .groupBy("course_code")
        .agg(
            F.count_if(is_first_attempt).alias("learner_count"),
            pass_count.alias("passed_count"),
            F.count_if(is_first_attempt & is_first_pass).alias("first_try_count"),
            F.try_divide(attempt_count, pass_count).alias("mean_attempts"),
            F.avg(days_to_pass).alias("mean_days"),
        )
    )


def enrollment_cohorts(requests_df: DataFrame) -> DataFrame:
    """Compute the enrollment, exam and pass funnel for each monthly cohort and course.

    The median is exact, and is computed from a histogram of wait days instead of the raw rows.
    """
    wait_days = F.datediff("exam_date", "enrollment_date")
    histogram_df = requests_df.groupBy(
        F.trunc("enrollment_date", "month").alias("cohort_month"),
        "course_code",
        F.when(wait_days >= 0, wait_days).alias("wait"),
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("score").between(PASS_SCORE, MAX_SCORE)).alias("passes"),
    )
    return histogram_df.groupBy("cohort_month", "course_code").agg(
        F.sum("requests").alias("enrolled_count"),
        F.expr("sum(if(wait IS NULL, 0, requests))").alias("examined_count"),
        F.expr("sum(if(wait <= 30, requests, 0))").alias("within_30_count"),
        F.expr("sum(if(wait IS NULL, 0, passes))").alias("passed_count"),
        F.percentile("wait", 0.5, F.col("requests")).alias("median_wait"),
    )
