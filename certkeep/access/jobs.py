"""Access control jobs that run on a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from certkeep.access import permissions, scopes, usage, visibility
from certkeep.run import DEFAULT_RUN_DATE
from certkeep.sources.store import open_tables


def login_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the department or employee that each login name is scoped to."""
    return scopes.login_scope(scopes.known_logins(open_tables(spark, folder)))


def self_service_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training records visible to each login, including administrators."""
    return visibility.self_service_row_counts(open_tables(spark, folder))


def manager_compliance_views(
    spark: SparkSession, folder: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize the department compliance rows visible to each manager or administrator."""
    return visibility.manager_compliance_views(open_tables(spark, folder), today)


def effective_permissions(spark: SparkSession, folder: str) -> DataFrame:
    """Expand roles and schema-level rules into effective permissions for each login."""
    return permissions.effective_permissions(open_tables(spark, folder))


def audit_access(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every attempt in the access log as allowed, denied or lacking a grant."""
    tables = open_tables(spark, folder)
    audited_df = permissions.audit_access(
        tables, tables.access_attempts.drop("attempted_at").distinct()
    )
    return audited_df.select("attempt_id", "login", "verdict", "allowed")


def authorize_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each enrollment, exam result and review was submitted by an authorized login."""
    return permissions.authorize_commands(open_tables(spark, folder))


def grant_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute usage statistics for each grant and deny rule."""
    return usage.grant_usage(open_tables(spark, folder))


def leaver_access(spark: SparkSession, folder: str) -> DataFrame:
    """Find logins of former employees that were used after their last day."""
    return usage.leaver_access(open_tables(spark, folder))
