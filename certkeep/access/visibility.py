"""Visible row counts per login for reports with row-level access scopes.

Each report is aggregated once per scope before being joined to the logins, which avoids a row
fan-out for administrators.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.access.scopes import staff_logins
from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, EXPIRY, REQUEST_STATUSES
from certkeep.functions.labels import is_compliant
from certkeep.functions.text import first_match
from certkeep.operators.joins import rename_employee_key
from certkeep.operators.skew import skew_join
from certkeep.reports.departments import get_required_training_details
from certkeep.sources.tables import Tables


def self_service_row_counts(tables: Tables) -> DataFrame:
    """Return each staff login's scope and its counts of visible records and employees."""
    counts_df = (
        tables.requests.join(tables.courses, "course_code", "left_semi")
        .groupBy(EMPLOYEE_ID)
        .agg(F.count("*").alias("visible_rows"), F.lit(1).alias("visible_employees"))
        .join(rename_employee_key(tables.employees).select(EMPLOYEE_ID), EMPLOYEE_ID)
    )
    scope = first_match(
        {"all": F.col("is_admin"), "own": F.isnotnull(EMPLOYEE_ID)}, "none"
    )
    totals_df = _join_scope_totals(
        staff_logins(tables).withColumn("scope", scope), counts_df, EMPLOYEE_ID
    )
    return totals_df.select("login", "scope", "visible_rows", "visible_employees")


def manager_compliance_views(tables: Tables, today: date) -> DataFrame:
    """Count the visible, missing and compliant report rows for each manager or administrator."""
    status = F.col("request_status")
    attempts_df = (
        tables.requests.where(status.isin(*REQUEST_STATUSES))
        .groupBy(*EMPLOYEE_COURSE)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_compliant(status, F.col(EXPIRY), today)).alias(
                "compliant_rows"
            ),
        )
    )
    counts_df = skew_join(
        get_required_training_details(tables), attempts_df, EMPLOYEE_COURSE
    ).selectExpr(
        "department_id",
        "coalesce(attempts, 1) AS visible_rows",
        "if(attempts IS NULL, 1, 0) AS missing_rows",
        "compliant_rows",
    )
    totals_df = _join_scope_totals(
        staff_logins(tables).where("is_admin OR is_manager"), counts_df, "department_id"
    )
    return totals_df.select("login", "visible_rows", "missing_rows", "compliant_rows")


def _join_scope_totals(
    logins_df: DataFrame, metrics_df: DataFrame, scope_col: str
) -> DataFrame:
    """Join each login to the metric totals for its scope, or the grand totals for administrators."""
    metric_cols = [name for name in metrics_df.columns if name != scope_col]
    totals_df = metrics_df.rollup(scope_col).agg(
        (F.grouping(scope_col) == 1).alias("is_admin"),
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    normalized_key = {
        scope_col: F.when(F.col("is_admin"), 0).otherwise(F.col(scope_col))
    }
    joined_df = skew_join(
        logins_df.withColumns(normalized_key),
        totals_df.withColumns(normalized_key),
        ["is_admin", scope_col],
    )
    return joined_df.fillna(0, metric_cols)
