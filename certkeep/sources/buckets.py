"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each call registers a temporary table.
Dropping the table keeps the files, and existing query plans retain the bucketing metadata.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from certkeep.sources.scratch import new_scratch_path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"certkeep_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    num_buckets: int,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write one file per bucket, bucketed by the first of ``sort_cols`` and sorted by all of them."""
    writer = (
        df.repartition(num_buckets, sort_cols[0])
        .write.bucketBy(num_buckets, sort_cols[0])
        .sortBy(*sort_cols)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **(options or {}))


def read_buckets(
    spark: SparkSession, path: str, ddl: str, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of ``write_buckets``. Filters on ``key`` benefit from bucket pruning."""
    bucket_spec = f"USING parquet CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) {bucket_spec} LOCATION :path",
            {"path": path},
        )
        df = spark.table(table_name)
    # Drop the table qualifier: only unqualified columns keep their partitioning through a union.
    return df.toDF(*df.columns)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so later steps can reuse it without a shuffle."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_buckets(df, path, [key], num_buckets)
    return read_buckets(spark, path, df.schema.toNullable().toDDL(), key, num_buckets)
