"""Tests that requests stored by key return the same rows with less I/O and no shuffle."""

import re

import pyarrow.parquet as pq
import pytest
from certkeep.operators import joins, pruning
from certkeep.reports import departments
from certkeep.sources import keyed
from tests.samples import make_request, review

# Employee IDs are even, so odd IDs fall within a row group's min/max range but match no rows.
MANY_REQUESTS = [
    make_request(request_id, 2 * (request_id % 4000), "A", "Failed")
    for request_id in range(40_000)
]


def collect_plan_nodes(plan) -> list:
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in collect_plan_nodes(children.apply(i))
        ),
    ]


def get_operators_above_bucketed_scan(df) -> list[str]:
    """Return the operator names from the bucketed scan up to the join with other tables."""
    plan = df._jdf.queryExecution().executedPlan()
    path = [
        node for node in collect_plan_nodes(plan) if "/by_employee" in node.toString()
    ][::-1]
    join_index = next(
        i for i, node in enumerate(path) if "business_entity_id" in node.toString()
    )
    assert plan.toString().count("/by_employee") == 1
    return [node.nodeName() for node in path[: join_index + 1]]


def count_result_and_scanned_rows(df) -> tuple[int, int]:
    """Return the result row count and the number of rows scanned from the stored requests."""
    rows = df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    scans = (
        n
        for n in collect_plan_nodes(plan)
        if n.nodeName()[:4] == "Scan" and "/requests/" in n.toString()
    )
    return len(rows), sum(
        scan.metrics().apply("numOutputRows").value() for scan in scans
    )


def have_same_rows(left_df, right_df) -> bool:
    return sorted(left_df.collect(), key=repr) == sorted(right_df.collect(), key=repr)


@pytest.fixture
def plain_plans(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "900",
        }
    )


def test_large_batch_prunes_large_table_with_bloom_filter(spark, monkeypatch, plan_of):
    table_df = spark.range(-500_000, 500_000)
    batch_df = spark.range(-500_000, 500_000, 100)
    assert pruning.prune_by_key(table_df, batch_df, "id") is table_df

    monkeypatch.setattr(pruning, "LARGE_TABLE_BYTES", 1 << 20)
    pruned_df = pruning.prune_by_key(table_df, batch_df.selectExpr("int(id)"), "id")

    matched_count, total_count = pruned_df.selectExpr(
        "count_if(id % 100 = 0)", "count(*)"
    ).first()
    assert matched_count == 10_000 and total_count < 25_000
    assert "Join" not in plan_of(pruned_df)
