"""Assign sequential ids in a given sort order without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.operators.selection import union_all
from certkeep.sources.scratch import checkpoint

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


class OrderedRows:
    """A globally sorted, checkpointed DataFrame in which each row has a stable position.

    A row's index is its offset within its partition plus the sizes of all preceding partitions;
    only those sizes are collected to the driver. Ids appear in message text, so the checkpoint
    keeps them deterministic across task retries. Filters and projections preserve the order, so one
    sort can be reused for several id sequences.
    """

    def __init__(self, rows: DataFrame, partition_sizes: list[int] | None = None):
        self.rows = rows
        self._known_sizes = partition_sizes

    @classmethod
    def by(cls, rows: DataFrame, *order_by: Column | str) -> OrderedRows:
        """Sort and checkpoint ``rows``. The sort key must be unique, which also prevents skew."""
        return cls(checkpoint(rows.orderBy(*order_by)))

    def where(self, condition: Column | str) -> OrderedRows:
        return OrderedRows(self.rows.where(condition))

    def select(self, *columns: Column | str) -> OrderedRows:
        """Apply a row-wise projection. Generators such as ``explode`` are safe; windows are not."""
        return OrderedRows(self.rows.select(*columns))

    def tally(self, *weights: Column) -> list[list[int]]:
        """Return the per-partition sums of each numeric or boolean column, in a single pass."""
        sum_exprs = (
            F.coalesce(F.sum(weight.cast("bigint")), F.lit(0)) for weight in weights
        )
        rows = self.rows.groupBy(F.spark_partition_id()).agg(*sum_exprs).collect()
        sums = [[0] * (1 + max((row[0] for row in rows), default=-1)) for _ in weights]
        for partition_id, *values in rows:
            for partition_sums, value in zip(sums, values):
                partition_sums[partition_id] = value
        return sums

    def split(self, *conditions: Column) -> list[OrderedRows]:
        """Return one subset per condition, computing all partition sizes in a single pass."""
        subset_sizes = self.tally(*conditions)
        return [
            OrderedRows(self.rows.where(condition), sizes)
            for condition, sizes in zip(conditions, subset_sizes)
        ]

    def count(self) -> int:
        return sum(self._partition_sizes)

    def numbered(self, **last_ids: int) -> DataFrame:
        """Add one sequential id column per keyword argument, starting after the given id."""
        partition_offsets = literal_array(
            list(accumulate(self._partition_sizes, initial=0)), "bigint"
        )
        row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        id_columns = {
            name: F.col("_index") + (max_id + 1) for name, max_id in last_ids.items()
        }
        indexed = self.rows.withColumn(
            "_index", F.get(partition_offsets, F.spark_partition_id()) + row_offset
        )
        return indexed.withColumns(id_columns).drop("_index")

    @cached_property
    def _partition_sizes(self) -> list[int]:
        return (
            self.tally(F.lit(1))[0] if self._known_sizes is None else self._known_sizes
        )


def join_range_partitioned(rows: DataFrame, key: str, *lookups: DataFrame) -> DataFrame:
    """Left-join each of ``lookups`` on a non-skewed key, range-partitioning the result by that key.

    A single shuffle covers all of the joins and a subsequent sort by the key.
    """
    struct_columns = [f"_note_{i}" for i in range(len(lookups))]
    packed_lookups = (
        lookup.dropna(subset=[key]).select(
            key, F.struct(*lookup.drop(key).columns).alias(name)
        )
        for name, lookup in zip(struct_columns, lookups)
    )
    joined = (
        union_all([rows.withColumn("_is_row", F.lit(True)), *packed_lookups])
        .repartitionByRange(key)
        .withColumns(
            {
                name: F.collect_list(name).over(Window.partitionBy(key))
                for name in struct_columns
            }
        )
        .where("_is_row")
    )
    for name in struct_columns:
        joined = joined.select("*", F.inline_outer(name))
    return joined.drop("_is_row", *struct_columns)


def literal_array(values: Sequence[float | str], element_type: str) -> Column:
    """Build an array as a single literal; ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def last_id(table: DataFrame) -> int:
    """Return the maximum value of the table's first column, or 0 if the table is empty."""
    return table.agg(F.max(table.columns[0])).first()[0] or 0


def assign_ids(
    rows: DataFrame,
    existing: DataFrame,
    *order_by: Column | str,
    after: int | None = None,
) -> DataFrame:
    """Assign gapless ids starting at ``after + 1``, by default after the max id in ``existing``."""
    after = last_id(existing) if after is None else after
    return OrderedRows.by(rows, *order_by).numbered(**{existing.columns[0]: after})
