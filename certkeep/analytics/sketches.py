"""Sketch-based approximate aggregations: single pass, low memory and no shuffle of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID
from certkeep.functions.labels import is_valid_score
from certkeep.operators.aggregates import grain

# 2 ** 14 HyperLogLog registers take 8 KB and have a standard error of about 0.8 percent.
SKETCH_BITS = 14
# The maximum rank error of a quantile is the number of scores divided by this value.
QUANTILE_ACCURACY = 1000
# Counters per frequent-items sketch. Keeps the count error below 0.01 percent of its input rows.
MAX_TRACKED_LOGINS = 40_000
# Number of partitions to sketch the log in, so that no single task merges all partial sketches.
LOG_PARTITIONS = 256
# Logins returned per partition. Any omitted login has at most 0.02 percent of the partition's rows.
TOP_LOGINS_PER_PARTITION = 5000


def enrollment_sketches(requests_df: DataFrame) -> DataFrame:
    """Build a request count and a mergeable HLL sketch of employee IDs per department and year."""
    year = F.year("enrollment_date").alias("enrollment_year")
    return requests_df.groupBy("department_id", year).agg(
        F.count("*").alias("request_count"),
        F.hll_sketch_agg(EMPLOYEE_ID, SKETCH_BITS).alias("employee_sketch"),
    )


def estimate_trained_employees(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct employees by department, year, both and overall."""
    totals_df = sketches_df.cube("department_id", "enrollment_year").agg(
        grain({"department_id": "department", "enrollment_year": "year"}),
        F.sum("request_count").alias("request_count"),
        F.hll_sketch_estimate(F.hll_union_agg("employee_sketch")).alias(
            "employee_estimate"
        ),
    )
    return totals_df.select(
        "grain",
        "department_id",
        "enrollment_year",
        "request_count",
        "employee_estimate",
    )


def score_quantiles(requests_df: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each course's valid scores."""
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        requests_df.where(is_valid_score(F.col("score")))
        .groupBy("course_code")
        .agg(F.count("*").alias("exam_count"), quantiles.alias("q"))
        .selectExpr(
            "course_code", "exam_count", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def find_frequent_logins(attempts_df: DataFrame, min_share: float) -> DataFrame:
    """Return every login with at least ``min_share`` of attempts, and none below 0.8 times that.

    The threshold is the midpoint of these two bounds, so the margin on each side exceeds the
    sketch's maximum error.
    """
    if not 0.004 <= min_share <= 1:
        raise ValueError(
            f"the sketch can only tell shares from 0.004 to 1 apart, not {min_share}"
        )
    logins_df = attempts_df.select("login").dropna()
    by_partition = logins_df.withColumn(
        "part", F.spark_partition_id() % LOG_PARTITIONS
    ).groupBy("part")
    top_logins = F.expr(
        f"approx_top_k(login, {TOP_LOGINS_PER_PARTITION}, {MAX_TRACKED_LOGINS})"
    )
    return (
        by_partition.agg(top_logins.alias("leaders"))
        .select(F.inline("leaders"))
        .groupBy(F.col("item").alias("login"))
        .agg(F.sum("count").alias("attempt_estimate"))
        .withColumn("total_attempts", logins_df.agg(F.count("*")).scalar())
        .where(F.col("attempt_estimate") >= 0.9 * min_share * F.col("total_attempts"))
    )
