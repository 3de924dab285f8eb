"""Estimation of exam difficulty, controlling for the ability of the employees who took each exam.

The model is ``score = mean + employee effect + course effect``, fitted by ridge regression. Given
the course effects, each employee's optimal effect has a closed form. Substituting it leaves a
sparse linear system with one unknown per course, solved by the conjugate gradient method. Vectors
are DataFrames with one row per course, and only scalar aggregates are collected to the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID
from certkeep.functions.labels import is_valid_score
from certkeep.sources.buckets import materialize_bucketed
from certkeep.sources.scratch import materialize

# Regularization strength, in exams: the effect of an employee with this many is shrunk by half.
L2_PENALTY = 5.0
_TOLERANCE = 1e-11


def estimate_course_difficulty(
    requests_df: DataFrame, max_iterations: int = 500
) -> DataFrame:
    """Return each course's exam count, mean score and expected score for an average employee.

    Raises ``ArithmeticError`` if the fit does not converge.
    """
    # Aggregate to one row per employee and course, bucketed once for reuse in every iteration.
    exam_totals_df = materialize_bucketed(
        requests_df.where(is_valid_score(F.col("score")))
        .groupBy(*EMPLOYEE_COURSE)
        .agg(F.count("*").alias("exams"), F.sum("score").cast("double").alias("total")),
        EMPLOYEE_ID,
    )
    global_mean = exam_totals_df.agg(F.sum("total") / F.sum("exams")).first()[0] or 0.0
    employee_window = Window.partitionBy(EMPLOYEE_ID)
    exam_share = F.col("exams") / (F.sum("exams").over(employee_window) + L2_PENALTY)

    centered_total = F.col("total") - F.col("exams") * global_mean
    courses_df = materialize(
        exam_totals_df.withColumns(
            {
                "rest": centered_total
                - exam_share * F.sum(centered_total).over(employee_window),
                "share": exam_share,
            }
        )
        .groupBy("course_code")
        .agg(
            F.sum("exams").alias("exam_count"),
            (F.sum("total") / F.sum("exams")).alias("mean_score"),
            F.sum("rest").alias("residual"),
            (F.sum(F.expr("exams * (1 - share)")) + L2_PENALTY).alias("diagonal"),
        )
    )

    def matvec(vector_df: DataFrame) -> DataFrame:
        weighted_direction = F.col("exams") * F.col("direction")
        return (
            exam_totals_df.join(
                vector_df.select("course_code", "direction"), "course_code"
            )
            .withColumn(
                "rest",
                weighted_direction
                - exam_share * F.sum(weighted_direction).over(employee_window),
            )
            .groupBy("course_code")
            .agg((F.sum("rest") + L2_PENALTY * F.first("direction")).alias("image"))
        )

    solution_df = _solve_conjugate_gradient(courses_df, matvec, max_iterations)
    adjusted_score = (F.col("solution") + global_mean).alias("adjusted_score")
    return solution_df.select("course_code", "exam_count", "mean_score", adjusted_score)


def _solve_conjugate_gradient(
    system_df: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_iterations: int
) -> DataFrame:
    """Add a ``solution`` column for the right-hand side ``residual``, preconditioned by ``diagonal``.

    ``matvec`` multiplies the system matrix by ``direction`` and returns the product as ``image``.
    Each iteration materializes one table and collects all its inner products during that write.
    """
    state_df = system_df.selectExpr(
        "*", "0D AS solution", "residual / diagonal AS direction"
    )
    terms = (
        "residual * residual / diagonal",
        "residual * image / diagonal",
        "image * image / diagonal",
        "direction * image",
    )
    convergence_threshold = None
    for _ in range(max_iterations):
        observation = Observation()
        inner_products = (
            F.expr(f"coalesce(sum({term}), 0D)").alias(term) for term in terms
        )
        state_df = materialize(
            state_df.join(matvec(state_df), "course_code").observe(
                observation, *inner_products
            )
        )
        residual_norm_sq, cross_term, matvec_norm_sq, curvature = (
            observation.get[term] for term in terms
        )
        convergence_threshold = (
            residual_norm_sq * _TOLERANCE**2
            if convergence_threshold is None
            else convergence_threshold
        )
        if residual_norm_sq <= convergence_threshold:
            return state_df
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq
        ) / residual_norm_sq
        residual = F.col("residual") - alpha * F.col("image")
        state_df = state_df.withColumns(
            {
                "solution": F.col("solution") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal") + beta * F.col("direction"),
            }
        ).drop("image")
    raise ArithmeticError(
        f"the course effects did not converge in {max_iterations} iterations"
    )
