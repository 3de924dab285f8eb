"""Tests for strict mode, quarantining and output table constraints."""

import pytest

from certkeep import RuleViolation, Store
from certkeep.operators.mutations import conform_to_schema
from certkeep.quality import constraints, jobs
from certkeep.sources import schemas
from tests.samples import RUN, read_tables

STRICT_CHECKS = [
    jobs.check_columns,
    jobs.check_row_rules,
    jobs.check_unique_keys,
    jobs.check_active_unique,
    jobs.check_foreign_keys,
    jobs.validate_request_changes,
    jobs.check_queue_transitions,
]


@pytest.mark.parametrize("check", STRICT_CHECKS)
def test_strict_mode_fails_on_any_violation(spark, messy_folder, empty_folder, check):
    assert check(spark, empty_folder, strict=True).isEmpty()
    with pytest.raises(RuleViolation, match=check.__name__):
        check(spark, messy_folder, strict=True)


def test_load_with_quarantine_satisfies_constraints_without_losing_rows(
    spark, messy_folder, output
):
    jobs.load_with_quarantine(spark, messy_folder, output)
    jobs.load_with_quarantine(spark, messy_folder, output)

    store = Store(spark, output, messy_folder)
    tables = store.tables
    assert store.version == 1
    assert constraints.check_active_unique(tables.requests).isEmpty()
    for spec in (schemas.REQUESTS, schemas.EXPIRY_QUEUE):
        assert constraints.check_row_rules(tables[spec.name], spec).isEmpty()
        assert constraints.check_unique_keys(tables[spec.name], spec).isEmpty()
        assert constraints.check_foreign_keys(tables, spec).isEmpty()
        combined_df = tables[spec.name].unionByName(
            store.read(f"quarantined_{spec.name}").drop("rule")
        )
        input_rows = read_tables(messy_folder)[spec.name]
        assert combined_df.sort(spec.id_column).toArrow().to_pylist() == input_rows


@pytest.mark.parametrize(
    ("spec", "values", "faults"),
    [
        (
            schemas.REVIEWS,
            ["'Maybe' AS review_decision", "' ' AS reviewed_by"],
            {"bad_decision", "blank_reviewer", "not_null"},
        ),
        (
            schemas.NOTIFICATIONS,
            [
                "1 business_employee_id",
                "'Hello' notification_type",
                "space(501) message_text",
            ],
            {"bad_type", "blank_text", "too_long"},
        ),
        (schemas.ERROR_LOG, ["'Debug' AS log_category"], {"bad_category"}),
    ],
)
def test_output_table_constraint_violations_are_detected(spark, spec, values, faults):
    df = conform_to_schema(
        spark.range(1).selectExpr(f"id AS {spec.id_column}", *values), spec, RUN.now
    )
    checks = (constraints.check_row_rules, constraints.check_columns)
    assert {
        violation.rule for check in checks for violation in check(df, spec).collect()
    } == faults


def test_unique_key_check_limits_keys_per_task(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(constraints, "KEYS_PER_TASK", 100)
    id_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 10 THEN NULL ELSE least(id, 997) END"
    )
    df = spark.range(0, 1000, 1, 4).selectExpr(f"{id_expr} AS training_request_id")

    duplicates_df = constraints.check_unique_keys(df, schemas.REQUESTS)

    assert sorted(r[1:] for r in duplicates_df.collect()) == [
        ("primary", "0", 500),
        ("primary", "997", 2),
    ]
    assert duplicates_df.rdd.getNumPartitions() == 11
