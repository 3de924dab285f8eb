"""Access log analysis for identifying permissions that could be revoked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.access.permissions import OPERATION, with_grantees
from certkeep.operators.selection import union_all
from certkeep.operators.skew import skew_join
from certkeep.sources.tables import Tables


def grant_usage(tables: Tables) -> DataFrame:
    """Count the attempts and logins matching each distinct rule, ignoring rule precedence."""
    rules_df = tables.role_grants.distinct()
    usage_df = (
        tables.access_attempts.dropna(subset=["login", *OPERATION])
        .distinct()
        .groupBy("login", *OPERATION)
        .agg(
            F.count("*").alias("attempts"), F.max("attempted_at").alias("attempted_at")
        )
        .withColumnRenamed("object_name", "object_used")
    )
    matched_df = (
        with_grantees(tables, usage_df)
        .withColumn("grantee", F.explode("grantees"))
        .join(rules_df, ["grantee", "object_schema", "action"])
        .where("object_name IS NULL OR object_name = object_used")
    )
    # Union with all rules so that unused ones still appear with zero counts.
    return (
        union_all([matched_df, rules_df])
        .groupBy(*rules_df.columns)
        .agg(
            F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempt_count"),
            F.count_distinct("login").alias("login_count"),
            F.max("attempted_at").alias("last_attempt_at"),
        )
    )


def leaver_access(tables: Tables) -> DataFrame:
    """Return logins that were used after all of their associated employees had left."""
    end_dates_df = tables.department_history.groupBy("business_entity_id").agg(
        F.max("end_date").alias("last_day")
    )
    inactive_logins_df = (
        tables.employees.join(end_dates_df, "business_entity_id", "left")
        .groupBy("login")
        .agg(
            F.expr("every(current_flag IS FALSE AND last_day IS NOT NULL)").alias(
                "is_retired"
            ),
            F.max("last_day").alias("left_on"),
        )
        .where("is_retired")
    )
    attempts_df = tables.access_attempts.select("attempt_id", "login", "attempted_at")
    return (
        skew_join(attempts_df, inactive_logins_df, ["login"], "inner")
        .where(F.to_date("attempted_at") > F.col("left_on"))
        .distinct()
        .groupBy("login", "left_on")
        .agg(
            F.count("*").alias("attempt_count"),
            F.min("attempted_at").alias("first_attempt_at"),
            F.max("attempted_at").alias("last_attempt_at"),
        )
    )
