"""Checks for the column, row-level and key constraints declared in ``sources.schemas``."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, REQUEST_ID
from certkeep.functions.text import translate
from certkeep.operators.bitmaps import is_broadcastable
from certkeep.operators.joins import find_conflicting_requests
from certkeep.operators.selection import explode_findings, union_all
from certkeep.operators.skew import flag_matches
from certkeep.rules import Rule, RuleViolation
from certkeep.sources.schemas import TABLE_SPECS, Field, TableSpec
from certkeep.sources.tables import Tables

# Approximate limit on the distinct keys that one task aggregates, and therefore holds in memory.
KEYS_PER_TASK = 1 << 20


def enforce_check(
    violations_df: DataFrame, check_name: str, strict: bool = True
) -> DataFrame:
    """Return a check's violations, or in strict mode raise ``RuleViolation`` on the first one."""
    first_row = violations_df.first() if strict else None
    if first_row is not None:
        violation = first_row.asDict()
        raise RuleViolation(
            Rule(
                check_name,
                violation.get("error_number"),
                f"{check_name} found {violation}",
            )
        )
    return violations_df


def _row_identifier_columns(spec: TableSpec) -> list[Column]:
    key = F.col(spec.id_column).cast("string")
    return [F.lit(spec.name).alias("table_name"), key.alias("row_key")]


def _build_column_checks(field: Field) -> dict[str, Column]:
    checks = {}
    if not field.nullable:
        checks["not_null"] = F.isnull(field.name)
    if field.max_length is not None:
        checks["too_long"] = F.length(field.name) > field.max_length
    if field.bounds is not None:
        checks["out_of_range"] = ~F.col(field.name).between(*field.bounds)
    return checks


def _build_table_column_checks(spec: TableSpec) -> dict[str, Column]:
    return {
        f"{field.name} {rule}": condition
        for field in spec.fields
        for rule, condition in _build_column_checks(field).items()
    }


def check_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per violation of a column's nullability, length or range constraint."""
    return explode_findings(rows, "fault", _build_table_column_checks(spec)).select(
        *_row_identifier_columns(spec),
        F.substring_index("fault", " ", 1).alias("column_name"),
        F.substring_index("fault", " ", -1).alias("rule"),
    )


def build_row_checks(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level rule to its violation condition. A rule that evaluates to null passes."""
    return {
        name: F.expr(f"NOT ({condition})") for name, condition in spec.row_rules.items()
    }


def check_row_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per violation of a row-level rule."""
    return explode_findings(rows, "rule", build_row_checks(spec)).select(
        *_row_identifier_columns(spec), "rule"
    )


def _count_keys(keys_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct key with its row ``count``.

    Nearly all keys are unique, so a task holds about as many keys in memory as it reads. Spark
    would size tasks by compressed bytes, so the partition count is set explicitly. Pre-aggregating
    by input partition avoids sending all rows of a hot key to a single task.
    """
    columns = keys_df.columns
    if num_partitions == 1:
        return keys_df.groupBy(*columns).count()
    salted_df = keys_df.withColumn("_source", F.spark_partition_id())
    partial_counts_df = (
        salted_df.repartition(num_partitions, *salted_df.columns)
        .groupBy(*salted_df.columns)
        .count()
    )
    return (
        partial_counts_df.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(F.sum("count").alias("count"))
    )


def check_unique_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate primary and unique key values. Keys containing a null are skipped."""
    primary_key = {"primary": (spec.id_column,)} if spec.keyed else {}
    key_structs = [
        F.struct(
            F.lit(key_name).alias("key_name"),
            F.array(*(F.col(name).cast("string") for name in columns)).alias("parts"),
        )
        for key_name, columns in {**primary_key, **spec.unique_keys}.items()
    ]
    num_partitions = (
        1
        if is_broadcastable(rows)
        else rows.count() * len(key_structs) // KEYS_PER_TASK + 1
    )
    return (
        _count_keys(rows.select(F.inline(F.array(*key_structs))), num_partitions)
        .where("count > 1 AND parts = array_compact(parts)")
        .select(
            F.lit(spec.name).alias("table_name"),
            "key_name",
            F.concat_ws("|", "parts").alias("key_value"),
            F.col("count").alias("row_count"),
        )
    )


def check_active_unique(requests: DataFrame) -> DataFrame:
    """Return active requests that share an employee and course with another active request."""
    return find_conflicting_requests(requests, requests).select(
        REQUEST_ID, *EMPLOYEE_COURSE, "active_count", "first_request_id"
    )


def join_parent_tables(
    tables: Tables, spec: TableSpec
) -> tuple[DataFrame, dict[str, Column]]:
    """Join a table to its parents; return the result and an orphan condition per foreign key."""
    df, orphan_checks = tables[spec.name], {}
    for column, parent in spec.foreign_keys.items():
        parent_keys_df = tables[parent].select(
            F.col(TABLE_SPECS[parent].id_column).alias(column)
        )
        df = flag_matches(df, parent_keys_df, [column], f"in_{parent}")
        orphan_checks[column] = F.isnotnull(column) & ~F.col(f"in_{parent}")
    return df, orphan_checks


def check_foreign_keys(tables: Tables, spec: TableSpec) -> DataFrame:
    """Return one row per foreign key violation. Null foreign keys pass."""
    joined_df, orphan_checks = join_parent_tables(tables, spec)
    column = F.col("column_name")
    key_values = {name: F.col(name).cast("string") for name in orphan_checks}
    return explode_findings(joined_df, "column_name", orphan_checks).select(
        *_row_identifier_columns(spec),
        column,
        translate(column, spec.foreign_keys).alias("parent_table"),
        translate(column, key_values).alias("missing_value"),
    )


def summarize_constraints(tables: Tables, specs: Iterable[TableSpec]) -> DataFrame:
    """Count violations per table and constraint. Tables without violations produce no rows.

    Each table is scanned once for column, row-level and foreign key checks, and once for
    uniqueness checks.
    """

    def iter_violations(spec: TableSpec) -> Iterator[DataFrame]:
        joined_df, orphan_checks = join_parent_tables(tables, spec)
        checks = _build_table_column_checks(spec) | {
            f"{name} orphan": check for name, check in orphan_checks.items()
        }
        yield explode_findings(
            joined_df, "fault", checks | build_row_checks(spec)
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            "split_part(fault, ' ', -1) AS rule",
            "nullif(split_part(fault, ' ', -2), '') AS subject",
        )
        if spec.keyed or spec.unique_keys:
            duplicates_df = check_unique_keys(tables[spec.name], spec)
            yield duplicates_df.selectExpr(
                "table_name", "'repeated_key' AS rule", "key_name AS subject"
            )

    violations_df = union_all(chain.from_iterable(map(iter_violations, specs)))
    return violations_df.groupBy("table_name", "rule", "subject").agg(
        F.count("*").alias("finding_count")
    )
