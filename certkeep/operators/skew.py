"""Joins, top-N and ordered window operations that stay parallel on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.sources.scratch import checkpoint


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits skewed partitions
    across tasks. The split only applies when both sides come directly from a shuffle and nothing
    downstream relies on the join's output partitioning, so an adjacent aggregation or join on the
    same keys disables it. Hiding the partitioning from the planner keeps the split available, at
    the cost of one extra shuffle of the smaller side.
    """
    return _clear_key_partitioning(
        df.join(_clear_key_partitioning(lookup_df, keys), list(keys), how), keys
    )


def _clear_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap ``keys`` in a no-op expression so the planner loses track of their partitioning."""
    return df.selectExpr(
        *(
            f"greatest({name}, {name}) AS {name}" if name in keys else name
            for name in df.columns
        )
    )


def skew_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Both sides may be skewed."""
    return skew_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def skew_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Both sides may be skewed."""
    return skew_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``lookup_df``.

    ``lookup_df`` must be unique on ``keys``.
    """
    joined_df = skew_join(df, lookup_df.selectExpr(*keys, f"true AS {flag_col}"), keys)
    return joined_df.withColumn(flag_col, F.isnotnull(flag_col))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank`` if given.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank or "_place", row_number).where(
        F.col(rank or "_place") <= n
    )
    return top_df if rank else top_df.drop("_place")


def assign_range_blocks(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition rows into blocks of similar size and add the partition ID as ``_block``.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*sort_columns).withColumn(
        "_block", F.spark_partition_id()
    )


def fill_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    into: str,
    *,
    ahead: bool = False,
    block: Column | None = None,
) -> DataFrame:
    """Add column ``into`` with the nearest non-null ``value`` from the key's preceding rows.

    With ``ahead``, use the following rows instead. ``position`` must be unique within a key.

    A plain window would sort all rows of a key in one task. Instead, one window runs within blocks
    of positions, and a second window over one row per block carries values across blocks. By
    default, blocks are equal-sized ranges regardless of how positions are distributed. Passing
    ``block``, which must be non-decreasing in ``position``, skips the pass that computes them.
    """
    sort_fn, boundary_agg = (
        (F.desc_nulls_first, F.min_by) if ahead else (F.asc, F.max_by)
    )

    def last_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_fn(order_col))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last("_value", ignorenulls=True).over(preceding_window)

    block_keys = [*keys, "_block"]
    values_df = df.withColumn("_value", value)
    if block is None:
        blocks_df = checkpoint(assign_range_blocks(values_df, *keys, position))
    else:
        blocks_df = values_df.withColumn("_block", block)
    # A block's carry-over value is added as an extra first row, the only one with a null position.
    carry_over_df = (
        blocks_df.groupBy(block_keys)
        .agg(
            boundary_agg(
                "_value", F.when(F.isnotnull("_value"), F.col(position))
            ).alias("_value")
        )
        .select(*block_keys, last_non_null(keys, "_block").alias("_value"))
        .where("_value IS NOT NULL")
    )
    return (
        blocks_df.unionByName(carry_over_df, allowMissingColumns=True)
        .withColumn(into, last_non_null(block_keys, position))
        .where(F.isnotnull(position))
        .drop("_block", "_value")
    )
