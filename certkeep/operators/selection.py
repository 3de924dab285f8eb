"""DataFrame helpers for filtering, sorting and unioning."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter for each keyword argument, skipping ``None`` values.

    Values are passed as literals, so they are never parsed as SQL.
    """
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def filter_date_range(
    df: DataFrame, column: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter to dates between ``start`` and ``end`` inclusive; a ``None`` bound is ignored."""
    if start is not None:
        df = df.where(F.col(column) >= start)
    if end is not None:
        df = df.where(F.col(column) <= end)
    return df


def prune_by_lower_bound(
    history_df: DataFrame, column: str, batch_df: DataFrame, bound_col: Column | str
) -> DataFrame:
    """Filter ``history_df`` to rows where ``column`` is at least the batch's minimum ``bound_col``.

    IDs and timestamps increase across batches, so this predicate lets the scan skip older files.
    """
    return history_df.where(F.col(column) >= batch_df.agg(F.min(bound_col)).scalar())


def sort_report(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort a report for display; prefix a key with ``-`` for descending order.

    Nulls sort as the lowest value, and strings sort by code point.
    """
    return df.orderBy(
        *(F.desc(key[1:]) if key[0] == "-" else F.asc(key) for key in sort_keys)
    )


def get_latest_rows(
    df: DataFrame, id_column: str, n: int, condition: Column | None = None
) -> DataFrame:
    """Return the ``n`` matching rows with the highest IDs, newest first."""
    filtered_df = df if condition is None else df.where(condition)
    return filtered_df.orderBy(F.desc(id_column)).limit(n)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return up to ``n`` arbitrary rows; the selection is non-deterministic."""
    return df.limit(n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(
    left_df: DataFrame, right_df: DataFrame, *columns: str
) -> DataFrame:
    """Return the values of ``columns`` that appear in exactly one of the two DataFrames.

    Each input must be unique on ``columns``.
    """
    return (
        union_all([left_df, right_df])
        .groupBy(*columns)
        .count()
        .where("count = 1")
        .drop("count")
    )


def explode_findings(
    df: DataFrame, output_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit one row per input row and matching condition, with its name in ``output_col``.

    All conditions are evaluated in one scan, and rows that match none are dropped before exploding.
    """
    matched_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        df.where(reduce(or_, conditions.values()))
        .withColumn(output_col, F.explode(matched_names))
        .where(F.col(output_col).isNotNull())
    )
