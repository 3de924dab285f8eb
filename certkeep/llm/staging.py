"""Staging tables for the corpus operators, written to the scratch directory all executors share."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from certkeep.sources.scratch import new_scratch_path, workspace

# A single row can be several megabytes, so the writer checks page sizes from the first row on.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_STAGING_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins reuse the order of sorted buckets instead of sorting them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _use_staging_conf(spark: SparkSession) -> Iterator[None]:
    previous_conf = {key: spark.conf.get(key) for key in _STAGING_WRITE_CONF}
    for key, value in _STAGING_WRITE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def write_staging_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with _use_staging_conf(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_sorted_staging_table(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed and sorted by ``key``, so joins and merges on it avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"certkeep_{uuid4().hex}"
    writer = df.write.format("parquet").options(
        path=new_scratch_path(spark), **_PARQUET_OPTIONS
    )
    with _use_staging_conf(spark):
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry: the files remain, and the returned plan keeps the bucketing.
        spark.sql(f"DROP TABLE {table_name}")


def self_cleaning(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and delete its intermediate staging tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = new_scratch_path(df.sparkSession)
        with workspace(df.sparkSession):
            return write_staging_table(operator(df, *args, **kwargs), result_path)

    return wrapper
