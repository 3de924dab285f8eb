"""The two access-scoped reports, combined for a single login."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.access.scopes import Principal
from certkeep.domain import EMPLOYEE_ID, EXPIRY, REQUEST_ID
from certkeep.reports.departments import build_compliance_report
from certkeep.reports.requests import employee_self_service
from certkeep.sources.tables import Tables

_SHARED_COLUMNS = (
    "department_id",
    EMPLOYEE_ID,
    "first_name",
    "last_name",
    "course_code",
    "course_name",
    REQUEST_ID,
    "request_status",
    "exam_date",
    "score",
    EXPIRY,
)


def build_caller_reports(
    tables: Tables, today: date, principal: Principal
) -> DataFrame:
    """Union the principal's rows from both reports, keeping the shared columns and a label."""

    def project_view(view_name: str, view_df: DataFrame, label_col: str) -> DataFrame:
        source_cols = (
            F.lit(principal.login).alias("login"),
            F.lit(view_name).alias("view_name"),
        )
        return view_df.select(
            *source_cols, *_SHARED_COLUMNS, F.col(label_col).alias("label")
        )

    compliance_df = build_compliance_report(tables, today, principal)
    self_service_df = employee_self_service(tables, principal)
    return project_view(
        "department_compliance", compliance_df, "compliance_status"
    ).union(project_view("employee_self_service", self_service_df, "score_class"))
