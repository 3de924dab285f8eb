"""Jobs that train and apply the models on a folder of Parquet tables.

Jobs that take a ``cutoff`` train on the data before that date and score the rest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID
from certkeep.models import (
    access_anomalies,
    clusters,
    difficulty,
    exam_pass,
    recommendations,
    review_decision,
)
from certkeep.operators.selection import union_all
from certkeep.session import run_in_parallel
from certkeep.sources.scratch import tidy
from certkeep.sources.store import open_tables

REQUEST_CUTOFF = date(2024, 7, 1)
REVIEW_CUTOFF = date(2024, 12, 22)
DEFAULT_RECOMMENDATION_COUNT = 5
DEFAULT_CLUSTER_COUNT = 12


@tidy
def course_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each course's difficulty as the expected score of an average employee."""
    return difficulty.estimate_course_difficulty(open_tables(spark, folder).requests)


@tidy
def predict_exam_pass(
    spark: SparkSession, folder: str, cutoff: date = REQUEST_CUTOFF
) -> DataFrame:
    """Return the pass probability and actual outcome of each exam on or after the cutoff."""
    return exam_pass.predict_exam_pass(open_tables(spark, folder).requests, cutoff)


@tidy
def predict_review_decision(
    spark: SparkSession, folder: str, cutoff: date = REVIEW_CUTOFF
) -> DataFrame:
    """Return decision probabilities and the actual decision for reviews on or after the cutoff."""
    tables = open_tables(spark, folder)
    return review_decision.predict_review_decision(tables, cutoff).drop("usual_chance")


@tidy
def recommend_courses(
    spark: SparkSession,
    folder: str,
    cutoff: date = REQUEST_CUTOFF,
    count: int = DEFAULT_RECOMMENDATION_COUNT,
) -> DataFrame:
    """Recommend new courses to each employee by popularity among peers with the same job title."""
    return recommendations.recommend_courses(open_tables(spark, folder), cutoff, count)


@tidy
def cluster_training_profiles(
    spark: SparkSession, folder: str, count: int = DEFAULT_CLUSTER_COUNT
) -> DataFrame:
    """Cluster employees by the courses they take."""
    clustered = clusters.cluster_training_profiles(open_tables(spark, folder), count)
    return clustered.selectExpr(
        EMPLOYEE_ID, "bigint(size(courses)) AS course_count", "cluster_id"
    )


@tidy
def access_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank logins and days by their deviation from the role's baseline access pattern."""
    return access_anomalies.score_access_anomalies(open_tables(spark, folder))


@tidy
def model_quality(
    spark: SparkSession,
    folder: str,
    request_cutoff: date = REQUEST_CUTOFF,
    review_cutoff: date = REVIEW_CUTOFF,
) -> DataFrame:
    """Evaluate each model against a naive baseline to check whether it is worth keeping."""
    tables = open_tables(spark, folder)
    evaluators = {
        (
            "predict_exam_pass",
            "mean_squared_error",
        ): lambda: exam_pass.compute_brier_scores(
            exam_pass.predict_exam_pass(tables.requests, request_cutoff),
            tables.requests,
            request_cutoff,
        ),
        (
            "predict_review_decision",
            "mean_log_loss",
        ): lambda: review_decision.compute_log_losses(
            review_decision.predict_review_decision(tables, review_cutoff)
        ),
        (
            "recommend_courses",
            "hits",
        ): lambda: recommendations.count_recommendation_hits(
            tables, request_cutoff, DEFAULT_RECOMMENDATION_COUNT
        ),
        (
            "cluster_training_profiles",
            "squared_distance",
        ): lambda: clusters.compute_squared_distances(
            clusters.cluster_training_profiles(tables, DEFAULT_CLUSTER_COUNT)
        ),
    }
    metrics = union_all(
        result.select(F.lit(model).alias("model"), F.lit(metric).alias("measure"), "*")
        for (model, metric), result in zip(
            evaluators, run_in_parallel(spark, *evaluators.values())
        )
    )
    return metrics.withColumn("ratio", F.try_divide("model_value", "baseline_value"))
