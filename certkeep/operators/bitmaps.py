"""Bitmap key filters for joins in which neither side is small enough to broadcast.

Such a join shuffles the entire table even if only some of its rows match. A bitmap of the other
side's keys filters the rows during the scan instead. The bitmap's size is bounded: dense ids get
one bit each, and all other keys are hashed. Hashing allows false positives, so a join is still
needed for an exact result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.operators.pruning import estimate_size_bytes
from certkeep.operators.skew import skew_semi_join
from certkeep.sources.scratch import checkpoint

# Cap bitmaps at 32 MB because they are serialized with the tasks that use them.
MAX_BITS = 1 << 28
_MAX_BITS_PER_ID = 64
# Gives a false positive rate of about 1 in 16.
_BITS_PER_HASH = 16
_PAGE_WORDS = 1 << 12


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would broadcast ``rows`` in a join, avoiding a shuffle."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class KeyBitmap:
    """Membership filter over the rows of ``keys``. It has no false positives if ``is_exact``."""

    def __init__(self, keys: DataFrame):
        self._keys = keys.dropna()
        first_key = F.col(keys.columns[0])
        count, min_key, max_key = self._keys.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).first()
        has_bigint_ids = count > 0 and [dtype for _, dtype in keys.dtypes] == ["bigint"]
        self.is_exact = has_bigint_ids and max_key - min_key < min(
            count * _MAX_BITS_PER_ID, MAX_BITS
        )
        if self.is_exact:
            self._bits = max_key - min_key + 1
            self._place = F.when(
                first_key.between(min_key, max_key), first_key - min_key
            )
        else:
            self._bits = min(count * _BITS_PER_HASH + 1, MAX_BITS)
            self._place = F.pmod(F.xxhash64(*keys.columns), self._bits)

    def may_hold(self) -> Column:
        """Build the bitmap and return a non-null membership predicate on the same column names."""
        word_index = F.shiftright(self._place, 6).cast("int")
        bit_index = (self._place % 64).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        zero_words = self._keys.sparkSession.range(self._bits // 64 + 1).selectExpr(
            "int(id)", "0L"
        )
        words = (
            self._keys.select(word_index.alias("word"), mask.alias("bits"))
            .union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.expr(f"word div {_PAGE_WORDS} AS page"))
            .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list(struct(page, words))).words) AS words"
                )
            )
        )
        return F.bit_get(
            F.get(checkpoint(words).scalar(), word_index), bit_index
        ).eqNullSafe(1)


def _build_key_bitmap(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> KeyBitmap | None:
    if is_broadcastable(table):
        return None
    batch_keys = batch.select(*keys)
    # Key types must match because equal values of different types hash differently.
    return (
        KeyBitmap(batch_keys)
        if batch_keys.dtypes == table.select(*keys).dtypes
        else None
    )


def prefilter_by_bitmap(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` to the keys in ``batch``. Callers must join to drop false positives."""
    bitmap = _build_key_bitmap(table, batch, keys)
    return table if bitmap is None else table.where(bitmap.may_hold())


def within(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``table`` with ``batch`` on ``keys``, skipping the join if the bitmap is exact."""
    if (bitmap := _build_key_bitmap(table, batch, keys)) is None:
        return skew_semi_join(table, batch, keys)
    candidates = table.where(bitmap.may_hold()).select(
        *keys, *table.drop(*keys).columns
    )
    return candidates if bitmap.is_exact else skew_semi_join(candidates, batch, keys)


def build_id_filter(ids: DataFrame) -> Column | None:
    """Return an exact predicate for ``ids``, or None if a join is cheaper or needed for accuracy."""
    if is_broadcastable(ids):
        return None
    bitmap = KeyBitmap(ids)
    return bitmap.may_hold() if bitmap.is_exact else None


def without(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join tables with matching key types, shuffling only rows the bitmap cannot resolve."""
    if is_broadcastable(others):
        return rows.join(others, list(keys), "left_anti").select(rows.columns)
    bitmap = KeyBitmap(others.select(*keys))
    may_match = bitmap.may_hold()
    unmatched = rows.where(~may_match)
    if bitmap.is_exact:
        return unmatched
    return unmatched.unionByName(
        rows.where(may_match).join(others, list(keys), "left_anti")
    )
