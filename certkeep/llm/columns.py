"""Column expressions that several corpus operators share."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(folds: int) -> Column:
    """True for one in ``folds`` documents, by a checksum of the id that any tool can repeat."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """A number in [0, 1) that depends on the values alone, so a retried task draws the same."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def with_struct_fields(
    rows: DataFrame, record: Column, names: Iterable[str]
) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names."""
    return rows.withColumns({name: record[name] for name in names})


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def prefix_columns(rows: DataFrame) -> list[Column]:
    """All columns as ``own_<name>``, where they cannot clash with an operator's working columns."""
    return [_quoted_col(name).alias(f"own_{name}") for name in rows.columns]


def restore_columns(rows: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """The columns that were set aside, under their first names."""
    names = (name for name in rows.columns if name.lower() not in without)
    return [_quoted_col(f"own_{name}").alias(name) for name in names]
