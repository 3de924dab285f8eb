"""Validate a bulk update as a whole before it is written."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, REQUEST_ID
from certkeep.functions.labels import is_active, is_legal_transition, is_valid_score
from certkeep.operators.joins import find_duplicate_active_pairs, join_before_after
from certkeep.operators.skew import flag_matches
from certkeep.rules import BAD_TRANSITION, REQUEST_CHANGE_RULES, is_accepted


def validate_request_changes(
    changed_df: DataFrame, after_df: DataFrame, today: date
) -> DataFrame:
    """Return invalid inserted or updated requests, each with the first rule it violates.

    ``after_df`` is the full table with the rows of ``changed_df`` applied.
    """
    violated_rule = REQUEST_CHANGE_RULES.verdict(
        future_enrollment=F.col("enrollment_date") > today,
        exam_before_enrollment=F.col("exam_date") < F.col("enrollment_date"),
        score_range=~is_valid_score(F.col("score")),
        duplicate_active=is_active(F.col("request_status")) & F.col("is_conflicted"),
    )
    return (
        flag_matches(
            changed_df,
            find_duplicate_active_pairs(after_df),
            EMPLOYEE_COURSE,
            "is_conflicted",
        )
        .withColumn("rule", violated_rule)
        .where(~is_accepted())
        .select(REQUEST_ID, "rule", REQUEST_CHANGE_RULES.error_number())
    )


def check_queue_transitions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return queue items whose status skipped a step or moved backward. New items always pass."""
    return (
        join_before_after(before_df, after_df, "queue_id", "queue_status")
        .where(~is_legal_transition(F.col("old_status"), F.col("new_status")))
        .withColumn("error_number", F.lit(BAD_TRANSITION.number))
    )
