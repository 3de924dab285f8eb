"""Load extracts, quarantining invalid rows so that constraints hold and no data is lost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, REQUEST_ID
from certkeep.functions.labels import is_active
from certkeep.functions.text import first_match
from certkeep.operators.selection import union_all
from certkeep.operators.skew import skew_join
from certkeep.quality.constraints import build_row_checks, join_parent_tables
from certkeep.sources.changes import Changes
from certkeep.sources.schemas import EXPIRY_QUEUE, REQUESTS, TableSpec
from certkeep.sources.scratch import materialize
from certkeep.sources.store import Store
from certkeep.sources.tables import Tables

EXTRACT_SPECS = (REQUESTS, EXPIRY_QUEUE)

# Maps each foreign key column to the rule reported when its parent row is missing.
_ORPHAN_RULES: Mapping[str, str] = {
    "course_code": "unknown_course",
    EMPLOYEE_ID: "unknown_employee",
    "department_id": "unknown_department",
    REQUEST_ID: "request_not_loaded",
}


def get_quarantine_table_name(spec: TableSpec) -> str:
    return f"quarantined_{spec.name}"


def load_with_quarantine(tables: Tables) -> Changes:
    """Split requests and queue items into valid and quarantined rows.

    Each quarantined row records the first rule it violates. Quarantining a request cascades to its
    queue items, so the loaded tables have no orphans.
    """
    is_active_request = is_active(F.col("request_status"))
    rejected_requests_df = _find_rejected_rows(
        tables, REQUESTS, "duplicate_active", EMPLOYEE_COURSE, among=is_active_request
    )
    request_outputs = _split_valid_and_quarantined(
        tables, REQUESTS, rejected_requests_df
    )
    loaded_tables = tables.replacing(requests=request_outputs["requests"])
    rejected_items_df = _find_rejected_rows(
        loaded_tables,
        EXPIRY_QUEUE,
        "duplicate_request",
        [REQUEST_ID],
        among=F.lit(True),
    )
    queue_outputs = _split_valid_and_quarantined(
        tables, EXPIRY_QUEUE, rejected_items_df
    )
    return Changes(
        replace=request_outputs | queue_outputs, loaded_by="load_with_quarantine"
    )


def _split_valid_and_quarantined(
    tables: Tables, spec: TableSpec, rejected_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        spec.name: tables[spec.name].join(rejected_df, spec.id_column, "left_anti"),
        get_quarantine_table_name(spec): tables[spec.name].join(
            rejected_df, spec.id_column
        ),
    }


def _find_rejected_rows(
    tables: Tables,
    spec: TableSpec,
    duplicate_rule: str,
    keys: Sequence[str],
    among: Column,
) -> DataFrame:
    """Return the ID of each invalid row with the first rule it violates.

    Row-level rules are checked first, then foreign keys. The remaining rows that match ``among``
    are deduplicated on ``keys``: the lowest ID is kept and the rest violate ``duplicate_rule``.
    """
    joined_df, orphan_checks = join_parent_tables(tables, spec)
    checks = build_row_checks(spec) | {
        _ORPHAN_RULES[column]: check for column, check in orphan_checks.items()
    }
    flagged_df = materialize(
        joined_df.select(
            spec.id_column,
            *keys,
            first_match(checks).alias("rule"),
            among.alias("among"),
        )
    )
    candidates_df = flagged_df.where("rule IS NULL AND among")
    duplicate_keys_df = (
        candidates_df.groupBy(*keys)
        .agg(F.min(spec.id_column).alias("first_id"), F.count("*").alias("row_count"))
        .where("row_count > 1")
    )
    duplicates_df = skew_join(candidates_df, duplicate_keys_df, keys, "inner").where(
        f"{spec.id_column} > first_id"
    )
    rejected_dfs = [
        flagged_df.where("rule IS NOT NULL"),
        duplicates_df.withColumn("rule", F.lit(duplicate_rule)),
    ]
    return materialize(union_all(rejected_dfs).select(spec.id_column, "rule"))


def build_load_report(store: Store) -> DataFrame:
    """Return the load outcome of each extracted row; ``rule`` is null unless it was quarantined."""
    return union_all(
        df.selectExpr(
            f"'{spec.name}' AS table_name", f"{spec.id_column} AS row_id", rule_expr
        )
        for spec in EXTRACT_SPECS
        for df, rule_expr in (
            (store.read(spec.name), "CAST(NULL AS string) AS rule"),
            (store.read(get_quarantine_table_name(spec)), "rule"),
        )
    )
