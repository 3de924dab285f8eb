"""Clustering of employees by courses taken, to find curricula shared across departments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_ID
from certkeep.models.limits import collect_courses
from certkeep.models.recommendations import build_course_profiles
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

KMEANS_ITERATIONS = 10
SEED = 7


def cluster_training_profiles(tables: Tables, num_clusters: int) -> DataFrame:
    """Assign each profile a ``cluster_id`` using k-means on sparse vectors of courses taken."""
    profiles_df = materialize(
        build_course_profiles(tables).select(EMPLOYEE_ID, "courses")
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_id", F.lit(0))
    course_codes = sorted(
        code for (code,) in collect_courses(tables.courses.select("course_code"))
    )
    features_df = CountVectorizerModel.from_vocabulary(
        course_codes, "courses", "features"
    ).transform(profiles_df)
    # The row solver suits sparse vectors and handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters,
        maxIter=KMEANS_ITERATIONS,
        seed=SEED,
        solver="row",
        predictionCol="cluster_id",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def compute_squared_distances(clustered_df: DataFrame) -> DataFrame:
    """Sum the profiles' squared distances to their cluster centroid and to the global mean.

    A course taken by k of n employees contributes ``k - k * k / n``, so only counts are needed.
    """

    def add_global_cluster(df: DataFrame) -> DataFrame:
        return df.withColumn("cluster_id", F.explode(F.array("cluster_id", F.lit(-1))))

    cluster_sizes_df = (
        add_global_cluster(clustered_df)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n"))
    )
    course_counts_df = (
        add_global_cluster(
            clustered_df.select("cluster_id", F.explode("courses").alias("course_code"))
        )
        .groupBy("cluster_id", "course_code")
        .agg(F.count("*").cast("double").alias("k"))
    )
    return course_counts_df.join(cluster_sizes_df, "cluster_id").selectExpr(
        "coalesce(max(n), 0) AS case_count",
        "sum(if(cluster_id >= 0, k - k * k / n, 0)) AS model_value",
        "sum(if(cluster_id < 0, k - k * k / n, 0)) AS baseline_value",
    )
