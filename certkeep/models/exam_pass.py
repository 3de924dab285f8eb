"""Predict exam pass probabilities so that at-risk employees can be offered support."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.analytics.exams import graded_exams
from certkeep.domain import EMPLOYEE_ID, PASS_SCORE, REQUEST_ID
from certkeep.models.difficulty import estimate_course_difficulty
from certkeep.operators.skew import skew_join
from certkeep.sources.scratch import materialize

# Prior weight, in exams, used to shrink an employee's ability estimate toward the average.
PRIOR_EXAMS = 2.0
# The logistic curve with this slope is within 0.01 of the standard normal CDF.
_PROBIT_TO_LOGIT_SCALE = 1.702
# Floor on the residual standard deviation. Prevents overconfident predictions on small samples.
_MIN_NOISE = 1.0


def predict_exam_pass(requests: DataFrame, cutoff: date) -> DataFrame:
    """Return the outcome and predicted pass probability of each exam on or after the cutoff.

    The model is trained on earlier exams. The expected score is the course's adjusted score plus
    the employee's ability plus a preparation time effect. The pass probability assumes normally
    distributed residuals.
    """
    exams = graded_exams(requests)
    is_train = F.col("exam_date") < cutoff
    course_scores = estimate_course_difficulty(exams.where(is_train)).select(
        "course_code", "adjusted_score"
    )
    exams = exams.join(course_scores, "course_code", "left").withColumn(
        "edge", F.col("score") - F.col("adjusted_score")
    )
    employee_stats = materialize(
        exams.where(is_train)
        .groupBy(EMPLOYEE_ID)
        .agg(F.sum("edge").alias("total_edge"), F.count("*").alias("exam_count"))
    )
    exams = skew_join(exams, employee_stats, [EMPLOYEE_ID])
    log_prep_days = F.log1p(
        F.greatest(F.datediff("exam_date", "enrollment_date"), F.lit(0))
    )

    # Use leave-one-out ability estimates to avoid underestimating the residual variance.
    leave_one_out_ability = _estimate_ability(
        F.col("total_edge") - F.col("edge"), F.col("exam_count") - 1
    )
    residual = F.col("edge") - leave_one_out_ability
    mean_score, slope, intercept, residual_stddev = (
        exams.where(is_train)
        .agg(
            F.avg(F.col("score").cast("double")),
            F.regr_slope(residual, log_prep_days),
            F.regr_intercept(residual, log_prep_days),
            F.stddev_pop(residual),
        )
        .first()
    )
    expected_score = (
        F.coalesce("adjusted_score", F.lit(mean_score), F.lit(PASS_SCORE))
        + _estimate_ability(F.col("total_edge"), F.col("exam_count"))
        + log_prep_days * (slope or 0.0)
        + (intercept or 0.0)
    )
    z_score = (expected_score - PASS_SCORE) / max(residual_stddev or 0.0, _MIN_NOISE)
    probability = F.round(1 / (1 + F.exp(-_PROBIT_TO_LOGIT_SCALE * z_score)), 6)
    return exams.where(~is_train).select(
        REQUEST_ID, "passed", probability.alias("pass_probability")
    )


def _estimate_ability(residual_sum: Column, exam_count: Column) -> Column:
    return F.coalesce(residual_sum / (exam_count + PRIOR_EXAMS), F.lit(0.0))


def compute_brier_scores(
    predictions: DataFrame, requests: DataFrame, cutoff: date
) -> DataFrame:
    """Compute the Brier score (MSE) of the model and of a historical pass rate baseline."""
    label = F.col("passed").cast("double")
    train_exams = graded_exams(requests).where(F.col("exam_date") < cutoff)
    (pass_rate,) = train_exams.agg(F.avg(label)).first()
    return predictions.agg(
        F.count("*").alias("case_count"),
        F.avg((F.col("pass_probability") - label) ** 2).alias("model_value"),
        F.avg((F.lit(pass_rate) - label) ** 2).alias("baseline_value"),
    )
