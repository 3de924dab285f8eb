"""Build filters from a batch's keys to prune a table before it is shuffled."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.sources.scratch import checkpoint

# Larger batches touch so many files that an IN list would skip few of them.
MAX_IN_LIST_KEYS = 4096
# Below this size, shuffling the table is faster than building a Bloom filter.
LARGE_TABLE_BYTES = 1 << 30

# Four keys per word gives a false positive rate of about 1%. The filter is capped at 16 MB.
_BLOOM_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 1 << 21


def is_in_integers(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate over integers; ``isin`` would make one JVM call per value."""
    in_list = ", ".join(f"{value:d}L" for value in sorted(set(values)))
    return F.expr(f"{column} IN ({in_list})") if in_list else F.lit(False)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate used for join planning, without reading any data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def build_key_filter(table: DataFrame, batch: DataFrame, key: str) -> Column | None:
    """Build a predicate matching each integer ``key`` in ``batch``, or None if not worth the cost.

    A small batch produces an IN list, so the scan can skip partitions, buckets and row groups. A
    larger batch produces a Bloom filter, which drops rows as they are read but allows false
    positives.
    """
    key_rows = batch.select(key).limit(MAX_IN_LIST_KEYS + 1).collect()
    if len(key_rows) <= MAX_IN_LIST_KEYS:
        return is_in_integers(
            key, (value for (value,) in key_rows if value is not None)
        )
    if estimate_size_bytes(table) < LARGE_TABLE_BYTES:
        return None
    num_words = (
        1 + batch.agg(F.approx_count_distinct(key)).first()[0] // _BLOOM_KEYS_PER_WORD
    )
    return (
        _build_bloom_filter(batch, key, num_words)
        if num_words <= _MAX_BLOOM_WORDS
        else None
    )


def prune_by_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune ``table`` to a superset of the rows whose ``key`` is in ``batch``, possibly all rows.

    Callers must still join on the key, so the batch size only affects how much data is read.
    """
    condition = build_key_filter(table, batch, key)
    return table if condition is None else table.where(condition)


def _build_bloom_filter(batch: DataFrame, key: str, num_words: int) -> Column:
    """Build a blocked Bloom filter predicate in which each key sets three bits of one word.

    Spark only injects its own runtime Bloom filter for very small batches.
    """
    hash_expr = f"xxhash64(bigint({key}))"
    word_index = F.expr(f"int(pmod({hash_expr}, {num_words}))")
    mask = F.expr(
        " | ".join(
            f"(1L << int({hash_expr} >> {shift} & 63))" for shift in (46, 52, 58)
        )
    )
    zero_words = batch.sparkSession.range(num_words).selectExpr("int(id)", "0L")
    words = (
        batch.select(word_index.alias("word"), mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).bits)
    )
    return F.get(checkpoint(words).scalar(), word_index).bitwiseAND(mask) == mask
