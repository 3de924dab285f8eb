"""Analytics jobs that run on a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from certkeep.analytics import backlog, certificates, compliance, exams, sketches
from certkeep.reports.catalog import register_score_class
from certkeep.run import DEFAULT_RUN_DATE
from certkeep.sources.changes import Changes
from certkeep.sources.scratch import tidy
from certkeep.sources.store import Store, open_tables


def employee_scorecard(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize each active employee's compliance across all their required courses."""
    return compliance.employee_scorecard(open_tables(spark, folder), today)


def compliance_rollup(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute compliance rates by department and course, by department, by course and overall."""
    return compliance.compliance_rollup(open_tables(spark, folder), today)


def compliance_trend(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE, months: int = 24
) -> DataFrame:
    """Compute each department's historical month-end compliance rates."""
    return compliance.compliance_trend(open_tables(spark, folder), today, months)


@tidy
def transfer_training_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find required certifications that employees were missing when they changed department."""
    return compliance.transfer_training_gaps(open_tables(spark, folder))


def certification_lapses(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find gaps in certification coverage for each employee and course."""
    return certificates.certification_lapses(open_tables(spark, folder).requests, today)


def expiry_forecast(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the certificates that expire within 30, 60 and 90 days, by department and course."""
    return certificates.expiry_forecast(open_tables(spark, folder), today)


def renewal_projection(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE, months: int = 36
) -> DataFrame:
    """Project the number of renewal exams per course and month."""
    return certificates.renewal_projection(open_tables(spark, folder), today, months)


def renewal_timeliness(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate each course's renewal rate at 0, 30, 90, 180 and 365 days after expiry."""
    horizons = (0, 30, 90, 180, 365)
    return certificates.renewal_timeliness(open_tables(spark, folder), today, horizons)


def score_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each course's score class distribution and register the classifier for use in SQL."""
    register_score_class(spark)
    return exams.score_class_counts(open_tables(spark, folder).requests)


def status_label_matrix(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count requests by combination of report labels, to reconcile totals across reports."""
    return exams.status_label_matrix(open_tables(spark, folder).requests, today)


def attempts_to_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean number of attempts and days to the first pass, per course."""
    return exams.attempts_to_pass(open_tables(spark, folder).requests)


def enrollment_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the enrollment, exam and pass funnel for each monthly cohort and course."""
    return exams.enrollment_cohorts(open_tables(spark, folder).requests)


def queue_aging(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize the review backlog by department, status and age band."""
    return backlog.queue_aging(open_tables(spark, folder), today)


def most_overdue_per_department(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE, count: int = 10
) -> DataFrame:
    """List each department's most overdue certificates that have no pending or valid renewal."""
    return backlog.most_overdue_per_department(open_tables(spark, folder), today, count)


def superseded_queue_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find open queue items that can be closed because the employee has re-enrolled."""
    return backlog.superseded_queue_items(open_tables(spark, folder))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each reviewer's decisions and mean time to decision."""
    return backlog.reviewer_activity(open_tables(spark, folder))


def approx_trained_employees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch per department and year, then estimate distinct employees from them."""
    store = Store(spark, output, folder)
    sketches_df = sketches.enrollment_sketches(store.read("requests"))
    store.commit(
        "enrollment_sketches", Changes(replace={"enrollment_sketches": sketches_df})
    )
    return sketches.estimate_trained_employees(store.read("enrollment_sketches"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate exam score quantiles for each course."""
    return sketches.score_quantiles(open_tables(spark, folder).requests)


def approx_busiest_logins(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find the logins that account for a large share of the access log."""
    return sketches.find_frequent_logins(
        open_tables(spark, folder).access_attempts, share
    )
