"""Write-time constraints, implemented as per-row flags that are counted during the write.

Only written rows are validated, against the post-write state of the table, so existing invalid rows
are left as is. Row-level rules apply to the entire written row; ``not_null``, ``too_long``,
``unknown_parent`` and ``duplicate_key`` apply only to the values being set. ``has_children`` blocks
deleting a row that is still referenced. Single-row rules need no extra scan. ``RELATIONAL_RULES``
add joins, so a workflow that has already run the same checks waives them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.domain import ACTIVE_STATUSES, EMPLOYEE_COURSE
from certkeep.functions.labels import is_legal_transition
from certkeep.operators.bitmaps import (
    build_id_filter,
    is_broadcastable,
    prefilter_by_bitmap,
)
from certkeep.operators.joins import prune_requests_by_id, prune_requests_by_employee
from certkeep.operators.mutations import find_child_references
from certkeep.operators.skew import flag_matches, skew_join, skew_semi_join
from certkeep.rules import BAD_TRANSITION, DUPLICATE_ACTIVE, FUTURE_ENROLLMENT
from certkeep.sources.changes import Changes
from certkeep.sources.schemas import (
    CONSTRAINED_TABLE_NAMES,
    EXPIRY_QUEUE,
    REQUESTS,
    TABLE_SPECS,
    TableSpec,
)
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

NOT_NULL = "not_null"
TOO_LONG = "too_long"
UNKNOWN_PARENT = "unknown_parent"
DUPLICATE_KEY = "duplicate_key"
HAS_CHILDREN = "has_children"

RELATIONAL_RULES = frozenset(
    {
        UNKNOWN_PARENT,
        HAS_CHILDREN,
        DUPLICATE_KEY,
        DUPLICATE_ACTIVE.name,
        BAD_TRANSITION.name,
    }
)
# Rules waived for rows that copy or embed stored values, which may already be invalid.
DERIVED_ROW_RULES = RELATIONAL_RULES | {TOO_LONG}
# Rules waived when a workflow updates only a request's status, regardless of its dates and score.
STATUS_UPDATE_RULES = RELATIONAL_RULES | {
    *REQUESTS.row_rules,
    FUTURE_ENROLLMENT.name,
} - {"bad_status"}
ALL_RULES = DERIVED_ROW_RULES.union(
    STATUS_UPDATE_RULES, [NOT_NULL], *(spec.row_rules for spec in TABLE_SPECS.values())
)


class WriteRefused(ValueError):
    """Raised when a write contains rows that violate rules. No table is modified.

    ``counts`` maps each rule to its number of violations. ``rows`` holds the invalid rows, with a
    ``broken_rules`` column.
    """

    def __init__(self, table: str, counts: Mapping[str, int], rows: DataFrame):
        super().__init__(
            f"the write to {table} was refused; rows per broken rule: {counts}"
        )
        self.table = table
        self.counts = counts
        self.rows = rows


class ValidatedRows(NamedTuple):
    """Rows to write, with a comma-separated ``broken_rules`` column if any ``rules`` apply."""

    rows: DataFrame
    rules: Sequence[str] = ()

    def tallies(self) -> list[Column]:
        """Return one aggregate expression per rule that counts the rows violating it."""
        return [
            F.expr(f"count_if(find_in_set('{rule}', broken_rules) > 0) AS {rule}")
            for rule in self.rules
        ]

    def require_sound(
        self, table: str, observed_counts: Mapping[str, int], output_path: str
    ) -> None:
        if counts := {
            rule: observed_counts[rule] for rule in self.rules if observed_counts[rule]
        }:
            written_df = self.rows.sparkSession.read.schema(self.rows.schema).parquet(
                output_path
            )
            invalid_df = written_df.where("broken_rules != ''").drop("is_retracted")
            violations_df = invalid_df.withColumn(
                "broken_rules", F.split("broken_rules", ",")
            )
            raise WriteRefused(table, counts, violations_df)


def validate_write(tables: Tables, table_name: str, changes: Changes) -> ValidatedRows:
    """Return the rows that ``changes`` writes to a table, flagged with the rules they violate."""
    df = changes.rows(table_name)
    waived_rules = changes.waived.get(table_name, ())
    if table_name not in CONSTRAINED_TABLE_NAMES or changes.loaded_by:
        return ValidatedRows(df)
    if HAS_CHILDREN not in waived_rules:
        _require_no_new_orphans(tables, table_name, changes)
    validator = _WriteValidator(tables, TABLE_SPECS[table_name], changes)
    checks = {
        rule: build_check()
        for rule, build_check in validator.tests().items()
        if rule not in waived_rules
    }
    if not checks:
        return ValidatedRows(df)
    flags_sql = ", ".join(
        f"if({check}, '{rule}', NULL)" for rule, check in checks.items()
    )
    broken_rules_sql = (
        f"if({validator.is_written()}, concat_ws(',', {flags_sql}), '') AS broken_rules"
    )
    return ValidatedRows(
        validator.rows.selectExpr(*df.columns, broken_rules_sql), list(checks)
    )


def _require_no_new_orphans(tables: Tables, table_name: str, changes: Changes) -> None:
    """Raise ``WriteRefused`` if the write would delete rows that are still referenced.

    Deleted rows are not part of the write, so they are counted up front. Child tables are checked
    in their post-commit state, including any inserts and deletes from the same commit.
    """
    key = TABLE_SPECS[table_name].id_column
    merge = changes.merge.get(table_name)
    if table_name not in changes.replace and (merge is None or merge.retract is None):
        return
    post_commit_tables = Tables(lambda name: changes.applied_to(name, tables[name]))
    replaced_df = tables[table_name]
    children_df = find_child_references(post_commit_tables, table_name)
    if merge is not None:
        if key in merge.key:
            replaced_df = _get_pruned_table(tables, table_name, merge.retract)
            children_df = skew_semi_join(children_df, merge.retract, [key])
        replaced_df = skew_semi_join(replaced_df, merge.retract, merge.key)
    deleted_df = replaced_df.join(
        changes.rows(table_name).select(key), key, "left_anti"
    )
    referenced_df = skew_semi_join(deleted_df, children_df, [key]).select(
        TABLE_SPECS[table_name].columns
    )
    if count := referenced_df.count():
        violations_df = referenced_df.withColumn("broken_rules", F.lit([HAS_CHILDREN]))
        raise WriteRefused(table_name, {HAS_CHILDREN: count}, violations_df)


def _get_pruned_table(
    tables: Tables, table_name: str, batch_df: DataFrame
) -> DataFrame:
    """Return a table, pruned by the batch's IDs if it is the requests table."""
    return (
        prune_requests_by_id(tables, batch_df)
        if table_name == REQUESTS.name
        else tables[table_name]
    )


def _sql_or(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def _sql_not(condition: str) -> str:
    return f"NOT ({condition})"


class _WriteValidator:
    """Builds the checks for the rows written to one table.

    Each check joins the data it needs onto ``rows`` and returns its violation condition as SQL.
    """

    def __init__(self, tables: Tables, spec: TableSpec, changes: Changes):
        self._t = tables
        self._spec = spec
        self._changes = changes
        self._given = self.rows = changes.rows(spec.name)
        self._inserts = spec.name in changes.append
        self._replaces = spec.name in changes.replace
        merge = changes.merge.get(spec.name)
        self._columns = spec.columns if self._inserts else merge and merge.columns

    def tests(self) -> dict[str, Callable[[], str]]:
        fields = self._spec.fields
        today = self._changes.today
        null_checks = {f.name: f"{f.name} IS NULL" for f in fields if not f.nullable}
        length_checks = {
            f.name: f"length({f.name}) > {f.max_length}" for f in fields if f.max_length
        }
        check_builders = {
            NOT_NULL: partial(self._any_set, null_checks),
            TOO_LONG: partial(self._any_set, length_checks),
            **{
                rule: partial(_sql_not, condition)
                for rule, condition in self._spec.row_rules.items()
            },
            UNKNOWN_PARENT: self._lacks_parent,
            DUPLICATE_KEY: self._repeats_key,
        }
        if self._spec is REQUESTS:
            check_builders[DUPLICATE_ACTIVE.name] = self._has_rival
        if self._spec is REQUESTS and today is not None:
            check_builders[FUTURE_ENROLLMENT.name] = (
                lambda: f"enrollment_date > DATE '{today}'"
            )
        if self._spec is EXPIRY_QUEUE and not self._inserts:
            check_builders[BAD_TRANSITION.name] = self._skips_a_status
        return check_builders

    def is_written(self) -> str:
        """Return a SQL predicate for the rows to validate: only new or changed on an overwrite."""
        return (
            _sql_or(map(self._sets, self._spec.columns)) if self._replaces else "true"
        )

    def _sets(self, column: str) -> str:
        if self._columns is not None:
            return str(column in self._columns)
        self._join_stored()
        return f"(stored IS NULL OR NOT {column} <=> stored.{column})"

    def _any_set(self, checks: Mapping[str, str]) -> str:
        return _sql_or(
            f"{self._sets(column)} AND {check}" for column, check in checks.items()
        )

    def _may_set(self, *columns: str) -> bool:
        return self._columns is None or any(
            column in self._columns for column in columns
        )

    def _stored(self, table_name: str) -> DataFrame:
        return _get_pruned_table(self._t, table_name, self._given)

    def _join_stored(self) -> None:
        if "stored" not in self.rows.columns:
            key = self._spec.id_column
            stored_df = self._stored(self._spec.name).selectExpr(
                key, "struct(*) AS stored"
            )
            self.rows = skew_join(self.rows, stored_df, [key])

    def _lacks_parent(self) -> str:
        orphan_checks = {}
        for column, parent in self._spec.foreign_keys.items():
            if self._may_set(column):
                parent_keys_df = self._keys_afterwards(parent).toDF(column)
                if (
                    is_broadcastable(self._given)
                    or (parent_exists := build_id_filter(parent_keys_df)) is None
                ):
                    self.rows = flag_matches(
                        self.rows, parent_keys_df, [column], f"in_{parent}"
                    )
                else:
                    self.rows = self.rows.withColumn(f"in_{parent}", parent_exists)
                orphan_checks[column] = f"{column} IS NOT NULL AND NOT in_{parent}"
        return self._any_set(orphan_checks)

    def _keys_afterwards(self, table_name: str) -> DataFrame:
        key = TABLE_SPECS[table_name].id_column
        changes = self._changes
        if table_name in changes.replace:
            return changes.rows(table_name).select(key).distinct()
        stored_keys_df = self._stored(table_name).select(key)
        if table_name not in changes.table_names:
            return stored_keys_df
        return stored_keys_df.union(changes.rows(table_name).select(key)).distinct()

    def _repeats_key(self) -> str:
        spec = self._spec
        # An update replaces the stored row with the same ID, so only inserts can collide with it.
        stored_df = self._stored(spec.name) if self._inserts else None
        checks = [self._is_shared([spec.id_column], stored_df)]
        for key_columns in spec.unique_keys.values():
            if self._may_set(*key_columns):
                is_duplicate = self._is_shared(key_columns, self._t[spec.name])
                checks.append(
                    f"{_sql_or(map(self._sets, key_columns))} AND {is_duplicate}"
                )
        return _sql_or(checks)

    def _has_rival(self) -> str:
        stored_df = prune_requests_by_employee(self._t, self._given)
        return self._is_shared(
            EMPLOYEE_COURSE, stored_df, f"request_status IN {ACTIVE_STATUSES}"
        )

    def _is_shared(
        self,
        key_columns: Sequence[str],
        stored_df: DataFrame | None,
        filter_sql: str = "true",
    ) -> str:
        """Return a SQL predicate for rows whose key would be duplicated after the write.

        Keys are aggregated before the join, so a hot key is reduced to a single row.
        """
        keys_df = self._given.where(filter_sql).select(*key_columns)
        flag_col = "shares_" + "_".join(key_columns)
        if stored_df is not None and not self._replaces:
            existing_df = skew_semi_join(
                prefilter_by_bitmap(stored_df.where(filter_sql), keys_df, key_columns),
                keys_df,
                key_columns,
            )
            if not self._inserts:
                existing_df = existing_df.join(
                    self._given, self._spec.id_column, "left_anti"
                )
            keys_df = keys_df.unionByName(existing_df.select(*key_columns))
        duplicate_keys_df = keys_df.groupBy(*key_columns).count().where("count > 1")
        if not is_broadcastable(self._given):
            # Duplicate keys are usually few. Materializing tells Spark their size, so it can
            # broadcast them instead of shuffling the written rows.
            duplicate_keys_df = materialize(duplicate_keys_df)
        self.rows = flag_matches(self.rows, duplicate_keys_df, key_columns, flag_col)
        return f"({filter_sql} AND {flag_col})"

    def _skips_a_status(self) -> str:
        self._join_stored()
        is_legal = is_legal_transition(
            F.col("stored.queue_status"), F.col("queue_status")
        )
        self.rows = self.rows.withColumn("is_legal", is_legal)
        return "stored IS NOT NULL AND NOT is_legal"
