"""Tests for physical plan properties that only matter at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from certkeep import Tables
from certkeep.operators.skew import assign_range_blocks, skew_join, top_n_per_key
from certkeep.reports import departments
from tests.samples import TODAY, day

# These jobs inherently require a cross join with the course catalog.
CROSS_JOIN_JOBS = ("eligible_employees", "insert_missing_requirements")


def count_table_scans(plans: str) -> Counter:
    return Counter(re.findall(r"FileScan .*/(\w+)\.parquet\]", plans))


def test_sparse_ids_are_balanced_across_range_blocks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 8000 << 40, 1 << 40, 4)
    block_sizes = [
        size
        for _, size in assign_range_blocks(df, "id").groupBy("_block").count().collect()
    ]
    assert len(block_sizes) == 8 and max(block_sizes) < 1500


def test_department_stats_prunes_unused_columns(spark, messy_folder, plan_of):
    stats_df = departments.department_stats(Tables.read(spark, messy_folder), TODAY)
    plan = plan_of(stats_df, "formatted")
    assert (
        "score:" in plan and "course_code" not in plan and "enrollment_date" not in plan
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "hash(id) AS n"
    )
    min_per_key_df = df.groupBy("key").agg(F.min("n").alias("lowest"))

    def get_executed_plan(joined_df) -> str:
        counts_df = joined_df.groupBy("key").agg(
            F.expr("count_if(n > lowest) AS above")
        )
        hot_keys_df = counts_df.where("above > 0")
        assert hot_keys_df.collect() == [(0, 49_999)]
        return plan_of(hot_keys_df)

    assert "skew=true" in get_executed_plan(skew_join(df, min_per_key_df, ["key"]))
    assert "skew=true" not in get_executed_plan(df.join(min_per_key_df, "key", "left"))


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(0, 9, 1, 3).withColumn("key", F.col("id") % 2)
    top_n_df = top_n_per_key(df, ["key"], ["id"], 3)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(top_n_df)
    )
