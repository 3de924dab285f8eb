"""Bucketed storage layout for the requests table, optimized for key lookups.

``by_employee`` is bucketed and sorted by employee, with small row groups and Bloom filters. An
employee lookup opens one file and reads one row group, and reports join on employee without
shuffling the requests. ``by_id`` is an index from request ID to employee, sorted by request ID.

An employee with more rows than the target bucket size would cause a straggler task in every such
join. These few skewed keys are listed in ``crowded``. Their rows are stored in unbucketed files
and use a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, REQUEST_ID
from certkeep.operators.pruning import is_in_integers
from certkeep.session import run_in_parallel
from certkeep.sources.buckets import read_buckets, write_buckets
from certkeep.sources.schemas import REQUESTS

ROWS_PER_BUCKET = 1 << 22
ROWS_PER_ROW_GROUP = 1 << 17


class BucketedRequests(NamedTuple):
    """The current requests, read from the bucketed layout.

    ``clustered`` is partitioned by employee and excludes the skewed employees in ``crowded``.
    ``owners`` maps every request ID to its employee and may include stale entries.
    """

    clustered: DataFrame
    crowded: Sequence[int]
    owners: DataFrame


class BucketedFiles(NamedTuple):
    """Location and metadata of the layout. ``crowded`` has fewer than ``buckets`` skewed keys."""

    path: str
    buckets: int
    crowded: Sequence[int]

    @classmethod
    def write(cls, requests_df: DataFrame, path: str) -> tuple[BucketedFiles, int]:
        """Write the requests, deriving the bucket count from the row count.

        Return the layout and the maximum request ID.
        """
        spark = requests_df.sparkSession
        counts_df = requests_df.groupBy(EMPLOYEE_ID).agg(
            F.count("*").alias("rows"), F.max(REQUEST_ID).alias("last_id")
        )
        stats = counts_df.agg(F.sum("rows"), F.max("rows"), F.max("last_id")).first()
        total_rows, max_key_rows, max_id = (value or 0 for value in stats)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = min(
            max(
                total_rows // ROWS_PER_BUCKET + 1, spark.sparkContext.defaultParallelism
            ),
            max_buckets,
        )
        skew_threshold = max(ROWS_PER_BUCKET, total_rows // num_buckets)
        skewed_keys = (
            counts_df.where(F.col("rows") > skew_threshold).collect()
            if max_key_rows > skew_threshold
            else []
        )
        files = cls(path, num_buckets, sorted(row[EMPLOYEE_ID] for row in skewed_keys))
        writers = (files._write_buckets, files._write_crowded, files._write_owners)
        run_in_parallel(spark, *(partial(write, requests_df) for write in writers))
        return files, max_id

    def _write_buckets(self, requests_df: DataFrame) -> None:
        non_skewed_df = requests_df.where(~is_in_integers(EMPLOYEE_ID, self.crowded))
        path = self._by_employee
        sort_cols = (*EMPLOYEE_COURSE, REQUEST_ID)
        write_buckets(
            non_skewed_df,
            path,
            sort_cols,
            self.buckets,
            get_data_skipping_options(EMPLOYEE_ID),
        )

    def _write_crowded(self, requests_df: DataFrame) -> None:
        if self.crowded:
            skewed_df = requests_df.where(is_in_integers(EMPLOYEE_ID, self.crowded))
            skewed_df.orderBy(REQUEST_ID).write.parquet(f"{self.path}/crowded")

    def _write_owners(self, requests_df: DataFrame) -> None:
        index_df = requests_df.select(REQUEST_ID, EMPLOYEE_ID).orderBy(REQUEST_ID)
        index_df.write.options(**get_data_skipping_options(REQUEST_ID)).parquet(
            f"{self.path}/by_id"
        )

    @property
    def _by_employee(self) -> str:
        return f"{self.path}/by_employee"

    def read_buckets(self, spark: SparkSession) -> DataFrame:
        return read_buckets(
            spark, self._by_employee, REQUESTS.ddl, EMPLOYEE_ID, self.buckets
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows as originally written, including those of skewed employees."""
        df = self.read_buckets(spark)
        reader = spark.read.schema(REQUESTS.ddl)
        return (
            df.unionByName(reader.parquet(f"{self.path}/crowded"))
            if self.crowded
            else df
        )

    def read_owners(self, spark: SparkSession, *incremental_paths: str) -> DataFrame:
        """Read request and employee ID pairs from the index and from any later writes."""
        reader = spark.read.schema(f"{REQUEST_ID} bigint, {EMPLOYEE_ID} bigint")
        return reader.parquet(f"{self.path}/by_id", *incremental_paths)


def get_data_skipping_options(key: str) -> dict[str, str]:
    """Return Parquet writer options that enable row group skipping for filters on ``key``."""
    return {
        "parquet.block.row.count.limit": str(ROWS_PER_ROW_GROUP),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(1 << 18),
        f"parquet.bloom.filter.candidates.number#{key}": "9",
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{key}": "false",
    }
