"""Course recommendations based on popularity among employees with the same job title."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID
from certkeep.models.limits import collect_courses
from certkeep.operators.joins import get_active_employees
from certkeep.operators.numbering import literal_array
from certkeep.operators.skew import flag_matches, skew_join
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables


def build_course_profiles(tables: Tables) -> DataFrame:
    """Return the job title and ``courses`` of active employees with requests for known courses."""
    return (
        tables.requests.join(tables.courses, "course_code", "left_semi")
        .groupBy(EMPLOYEE_ID)
        .agg(F.collect_set("course_code").alias("courses"))
        .join(
            get_active_employees(tables).select(EMPLOYEE_ID, "job_title"), EMPLOYEE_ID
        )
    )


def recommend_courses(
    tables: Tables, cutoff: date, top_n: int, peer_group: Column | None = None
) -> DataFrame:
    """Recommend their peers' most popular new courses to employees who enrolled before the cutoff.

    Peers are grouped by job title unless ``peer_group`` is given. If a group yields too few
    candidates, the list is padded with the most popular courses company-wide. Courses are ranked
    once per group, which avoids comparing employees pairwise or scoring each against the catalog.
    """
    peer_group = F.lower(F.trim("job_title")) if peer_group is None else peer_group
    train_tables = tables.replacing(
        requests=tables.requests.where(F.col("enrollment_date") < cutoff)
    )
    profiles = materialize(
        build_course_profiles(train_tables).withColumn("peer_group", peer_group)
    )
    peer_counts = (
        profiles.select("peer_group", F.explode("courses").alias("course_code"))
        .groupBy("peer_group", "course_code")
        .agg(F.count("*").alias("peers"))
    )
    global_counts = peer_counts.groupBy("course_code").agg(
        F.sum("peers").alias("everyone")
    )
    catalog = tables.courses.select("course_code").join(
        global_counts, "course_code", "left"
    )
    global_ranking = collect_courses(catalog.orderBy(F.desc("everyone"), "course_code"))

    sort_key = F.struct(-F.col("peers"), -F.col("everyone"), "course_code")
    peer_rankings = (
        skew_join(peer_counts, global_counts, ["course_code"])
        .groupBy("peer_group")
        .agg(F.sort_array(F.collect_list(sort_key))["course_code"].alias("ranking"))
    )
    # Each ranking only needs enough entries to leave top_n after excluding courses already taken.
    candidate_limit = F.size("courses") + top_n
    candidates = F.concat(
        F.slice(F.coalesce("ranking", F.array()), 1, candidate_limit),
        F.slice(
            literal_array([row.course_code for row in global_ranking], "string"),
            1,
            candidate_limit,
        ),
    )
    recommendations = F.slice(F.array_except(candidates, "courses"), 1, top_n)
    return (
        skew_join(profiles, peer_rankings, ["peer_group"])
        .select(EMPLOYEE_ID, F.posexplode(recommendations))
        .selectExpr(EMPLOYEE_ID, "pos + 1 AS place", "col AS course_code")
    )


def count_recommendation_hits(tables: Tables, cutoff: date, top_n: int) -> DataFrame:
    """Count recommendations taken on or after the cutoff, versus a global popularity baseline."""
    test_requests = tables.requests.where(F.col("enrollment_date") >= cutoff)
    model_recs = recommend_courses(tables, cutoff, top_n).withColumn(
        "is_model", F.lit(True)
    )
    baseline_recs = recommend_courses(tables, cutoff, top_n, F.lit("")).withColumn(
        "is_model", F.lit(False)
    )
    enrollments = test_requests.select(*EMPLOYEE_COURSE).distinct()
    return flag_matches(
        model_recs.union(baseline_recs), enrollments, EMPLOYEE_COURSE, "is_hit"
    ).selectExpr(
        "count_if(is_model) AS case_count",
        "double(count_if(is_hit AND is_model)) AS model_value",
        "double(count_if(is_hit AND NOT is_model)) AS baseline_value",
    )
