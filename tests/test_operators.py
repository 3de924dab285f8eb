"""Tests for the shared DataFrame operators."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from certkeep.operators import joins, mutations
from certkeep.operators.numbering import OrderedRows, assign_ids
from certkeep.operators.skew import fill_nearest_non_null
from certkeep.sources.schemas import COURSES, REQUIREMENTS
from certkeep.sources.tables import Tables
from tests.samples import OLD_TIMESTAMP, RUN, make_course, make_request, row


@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_ids_follows_sort_order_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(2000).selectExpr(
        "id AS n", "if(id % 3 = 0, 5, id % 11) AS overdue"
    )
    existing_df = spark.range(41).toDF("new_id")

    numbered_rows = assign_ids(
        df.repartition(partitions), existing_df, F.desc("overdue"), "n"
    ).collect()

    sorted_rows = sorted(numbered_rows, key=lambda r: (-r.overdue, r.n))
    assert [r.new_id for r in sorted_rows] == list(range(41, 2041))


def test_ordered_rows_are_numbered_in_order_after_filter_and_explode(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ordered = OrderedRows.by(spark.range(100).repartition(5), F.desc("id"))
    exploded = ordered.where("id < 10 OR id > 95").select(
        "id", F.explode(F.lit([0, 1]))
    )

    numbered_rows = exploded.numbered(first=0, second=100).orderBy("first").collect()

    ids = [99, 98, 97, 96, *range(9, -1, -1)]
    assert exploded.count() == 28
    assert numbered_rows == [(ids[n // 2], n % 2, n + 1, n + 101) for n in range(28)]


@pytest.mark.parametrize("ahead", [False, True])
def test_fill_nearest_non_null_matches_window_function(spark, ahead):
    rng = random.Random(3)
    values = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.choice([None] * 9 + [n]))
        for n in rng.sample(range(-(2**21), 2**21), 600)
    ]
    df = spark.createDataFrame(values, "key string, n bigint, value bigint")
    window = Window.partitionBy("key").orderBy(F.desc("n") if ahead else "n")
    expected = F.last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    filled_df = fill_nearest_non_null(
        df, ["key"], "n", F.col("value"), "nearest", ahead=ahead
    )

    assert filled_df.select("n", "nearest").sort("n").collect() == sorted(
        df.select("n", expected).collect()
    )


def test_insert_if_absent_applies_defaults_and_is_idempotent(spark, tables_with):
    courses_df = tables_with(courses=[make_course("A")]).courses
    incoming_df = spark.createDataFrame(
        [("A", "Other", 1), ("B", "New", 6), ("B", "New", 6)], COURSES.columns[:3]
    )

    first_load_df = mutations.insert_if_absent(
        courses_df, incoming_df, ["course_code"], COURSES, RUN.now
    )
    second_load_df = mutations.insert_if_absent(
        first_load_df, incoming_df, ["course_code"], COURSES, RUN.now
    )

    assert sorted(second_load_df.collect()) == [
        ("A", "Course A", 12, False, OLD_TIMESTAMP),
        ("B", "New", 6, False, RUN.now),
    ]


def test_explicit_null_is_not_replaced_by_default(spark):
    df = spark.range(1).selectExpr(
        "id AS requirement_id", "boolean(NULL) AS is_required"
    )
    assert mutations.conform_to_schema(df, REQUIREMENTS, RUN.now).first() == (
        0,
        None,
        None,
        None,
        RUN.now,
    )


def test_update_by_key_writes_nulls_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], ["id", "name", "note"]
    )
    updates_df = spark.createDataFrame([(2, None), (3, "c")], "id int, name string")
    updated_df = mutations.update_by_key(target_df, updates_df, "id").orderBy("id")
    assert updated_df.collect() == [(1, "a", "x"), (2, None, "y")]


def test_delete_is_blocked_by_child_rows_in_any_table(tables_with):
    tables = tables_with(
        courses=[make_course(code) for code in "ABCD"],
        requests=[make_request(1, 1, "A", "Failed"), make_request(2, 1, "D", "Failed")],
        requirements=[
            row("requirements", n, 1, "AB"[n], True, OLD_TIMESTAMP) for n in range(2)
        ],
    )
    course_outcomes_df = mutations.delete_where(
        tables, "courses", F.col("course_code") != "D"
    )
    assert sorted(
        course_outcomes_df.select("course_code", "outcome", "child_count").collect()
    ) == [
        ("A", "blocked", 2),
        ("B", "blocked", 1),
        ("C", "deleted", 0),
        ("D", "kept", 1),
    ]
    requirement_outcomes_df = mutations.delete_where(
        tables, "requirements", F.lit(True)
    )
    assert {r.outcome for r in requirement_outcomes_df.collect()} == {"deleted"}


def test_salted_attempts_join_matches_unsalted_join(spark, messy_folder):
    tables = Tables.read(spark, messy_folder)
    required_df = joins.get_required_training(tables)
    unsalted_df, salted_df = (
        joins.join_attempts(required_df, tables.requests, size) for size in (10_000, 2)
    )
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())
