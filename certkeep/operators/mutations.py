"""Inserts, updates and deletes as DataFrame transformations that return the table's new state."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.functions.dates import timestamp_ntz_literal
from certkeep.functions.text import first_match
from certkeep.operators.numbering import assign_ids
from certkeep.operators.selection import union_all
from certkeep.operators.skew import skew_anti_join, top_n_per_key
from certkeep.sources.schemas import NOW, TABLE_SPECS, Field, TableSpec
from certkeep.sources.tables import Tables

KEPT = "kept"
BLOCKED = "blocked"
DELETED = "deleted"


def with_defaults(rows: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Add missing table columns with their default values. Explicit nulls are preserved."""

    def get_default(field: Field) -> Column:
        return (
            timestamp_ntz_literal(now)
            if field.default is NOW
            else F.lit(field.default).cast(field.type)
        )

    existing_columns = set(rows.columns)
    defaults = {
        field.name: get_default(field)
        for field in spec.fields
        if field.name not in existing_columns
    }
    return rows.withColumns(defaults)


def conform_to_schema(rows: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Select and cast ``rows`` to the table's schema, filling missing columns with defaults."""
    casts = (
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in spec.fields
    )
    return with_defaults(rows, spec, now).selectExpr(*casts)


def append_rows(
    table: DataFrame, rows: DataFrame, spec: TableSpec, now: datetime
) -> DataFrame:
    """Append ``rows`` to the table, filling missing columns with defaults."""
    return table.unionByName(conform_to_schema(rows, spec, now))


def insert_if_absent(
    table: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    spec: TableSpec,
    now: datetime,
) -> DataFrame:
    """Insert one row for each key not already in the table, making repeated loads idempotent.

    If ``rows`` has no id column, the next sequential ids are assigned in key order.
    """
    return append_rows(table, get_rows_to_insert(table, rows, keys), spec, now)


def get_rows_to_insert(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], after: int | None = None
) -> DataFrame:
    """Return the rows ``insert_if_absent`` would add. New ids follow ``after`` (default: max id)."""
    new_rows = top_n_per_key(skew_anti_join(rows, table, keys), keys, rows.columns)
    has_ids = table.columns[0] in new_rows.columns
    return new_rows if has_ids else assign_ids(new_rows, table, *keys, after=after)


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set ``values`` (literals or columns) on the rows that match ``condition``."""
    return table.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_by_key(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the values in ``updates`` (one row per key), including nulls."""
    update_columns = [name for name in updates.columns if name != key]
    joined = table.join(
        updates.select(key, F.struct(*update_columns).alias("_new")), key, "left"
    )
    values = {name: F.col(f"_new.{name}") for name in update_columns}
    return update_where(joined, F.isnotnull("_new"), values).selectExpr(*table.columns)


def find_child_references(tables: Tables, table_name: str) -> DataFrame:
    """Return the referenced key and ``child_table`` for each foreign key reference to a table."""
    key = TABLE_SPECS[table_name].id_column
    references = [
        tables[child.name].selectExpr(
            f"{column} AS {key}", f"'{child.name}' AS child_table"
        )
        for child in TABLE_SPECS.values()
        for column, parent in child.foreign_keys.items()
        if parent == table_name
    ]
    return union_all(
        references or [tables[table_name].selectExpr(key, "'' AS child_table").limit(0)]
    )


def delete_where(
    tables: Tables, table_name: str, condition: Column, counted: str | None = None
) -> DataFrame:
    """Return every row of a table with its ``child_count`` and the ``outcome`` of the delete.

    Deletes do not cascade, so a row that matches ``condition`` but is still referenced is
    ``blocked``. Other matching rows are ``deleted`` and the rest are ``kept``. If ``counted`` names
    a child table, ``child_count`` includes only its rows, but any reference still blocks the delete.
    """
    key = TABLE_SPECS[table_name].id_column
    is_counted = F.lit(True) if counted is None else F.col("child_table") == counted
    child_counts = (
        find_child_references(tables, table_name)
        .groupBy(key)
        .agg(F.count_if(is_counted).alias("n"))
    )
    outcome = first_match(
        {BLOCKED: condition & F.isnotnull("n"), DELETED: condition}, KEPT
    )
    return (
        tables[table_name]
        .join(child_counts, key, "left")
        .select(
            *tables[table_name].columns,
            outcome.alias("outcome"),
            F.coalesce("n", F.lit(0)).alias("child_count"),
        )
    )
