"""Build the compliance audit reports and summarize their results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.access.scopes import ADMINISTRATOR, Principal, scope_rows
from certkeep.operators.joins import get_department_names
from certkeep.operators.selection import apply_optional_filters, union_all
from certkeep.reports.departments import (
    build_compliance_report,
    count_department_gaps,
    department_stats,
)
from certkeep.reports.requests import compliance_report
from certkeep.run import Run
from certkeep.sources.changes import Changes
from certkeep.sources.store import Store
from certkeep.sources.tables import Tables

_FLAG_COUNT_COLUMNS = {
    "Compliant": "compliant_count",
    "In Progress": "in_progress_count",
    "Non-Compliant": "non_compliant_count",
    "Review": "review_count",
}


def plan_compliance_audit(
    tables: Tables,
    run: Run,
    department_name: str | None = None,
    course_code: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> Changes:
    """Plan the writes for the compliance report, department stats, manager view and gap counts.

    The department filter applies to all four outputs, the course filter to the report and the
    view, and the date range to the report only.
    """
    report_df = compliance_report(
        tables, run.today, department_name, course_code, from_date, to_date
    )
    stats_df = apply_optional_filters(
        department_stats(tables, run.today), department_name=department_name
    )
    manager_view_df = apply_optional_filters(
        build_compliance_report(tables, run.today, ADMINISTRATOR),
        department_name=department_name,
        course_code=course_code,
    )
    return Changes(
        replace={
            "compliance_report": report_df,
            "department_stats": stats_df,
            # Rebalance so small departments get one file and large ones are split across several.
            "manager_view": manager_view_df.hint("rebalance", "department_id"),
            "department_gaps": count_department_gaps(tables, department_name),
        },
        partition_by={"manager_view": "department_id"},
    )


def read_manager_view(store: Store, principal: Principal) -> DataFrame:
    """Read a manager's rows from the latest audit, scanning only their department's partition."""
    return scope_rows(store.read("manager_view"), principal, "department_id")


def read_audit_summary(store: Store, department_name: str | None = None) -> DataFrame:
    """Return the latest audit's compliance flag and gap counts per department.

    Requests without a department are grouped under a null ``department_id``.
    """
    departments_df = apply_optional_filters(
        get_department_names(store.tables), department_name=department_name
    )
    flags_df = store.read("compliance_report").select(
        "department_id", "compliance_flag"
    )
    totals_df = (
        union_all(
            [
                flags_df,
                store.read("department_gaps"),
                departments_df.select("department_id"),
            ]
        )
        .groupBy("department_id")
        .agg(
            *(
                F.count_if(F.col("compliance_flag") == flag).alias(column)
                for flag, column in _FLAG_COUNT_COLUMNS.items()
            ),
            F.coalesce(F.sum("missing_count"), F.lit(0)).alias("missing_count"),
        )
    )
    return totals_df.join(departments_df, "department_id", "left").select(
        "department_id",
        "department_name",
        *_FLAG_COUNT_COLUMNS.values(),
        "missing_count",
    )
