"""Compliance metrics by employee, department, course and month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certkeep.analytics.certificates import daily_certification_spans
from certkeep.domain import (
    CERTIFIED_STATUSES,
    EMPLOYEE_COURSE,
    EMPLOYEE_ID,
    EXPIRY,
    FAILED,
    PENDING,
)
from certkeep.functions.dates import month_number, month_start
from certkeep.functions.labels import is_compliant
from certkeep.functions.text import first_match
from certkeep.operators import joins
from certkeep.operators.aggregates import grain
from certkeep.operators.selection import union_all
from certkeep.operators.skew import fill_nearest_non_null, flag_matches
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

# Number of months packed into one bigint bitmask. Longer trends use multiple masks.
_MONTHS_PER_MASK = 62


def employee_scorecard(tables: Tables, today: date) -> DataFrame:
    """Count each active employee's required courses by the best state across all attempts."""
    status = F.col("request_status")
    compliant = is_compliant(status, F.col(EXPIRY), today)
    state_conditions = {
        "compliant": compliant,
        "in_progress": status == PENDING,
        "expired": status.isin(*CERTIFIED_STATUSES),
        "failed": status == FAILED,
    }
    course_states_df = tables.requests.groupBy(*EMPLOYEE_COURSE).agg(
        first_match(
            {state: F.some(condition) for state, condition in state_conditions.items()}
        ).alias("state"),
        F.min(F.when(compliant, F.col(EXPIRY))).alias("next_expiry"),
    )
    state = F.coalesce("state", F.lit("missing"))
    count_exprs = {
        "required_count": F.count("*"),
        **{
            f"{name}_count": F.count_if(state == name)
            for name in (*state_conditions, "missing")
        },
    }
    scorecards_df = (
        joins.get_training_obligations(tables)
        .select(*EMPLOYEE_COURSE)
        .distinct()
        .join(course_states_df, list(EMPLOYEE_COURSE), "left")
        .groupBy(EMPLOYEE_ID)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("next_expiry").alias("next_expiry"),
        )
    )
    return (
        joins.get_active_employees(tables)
        .join(scorecards_df, EMPLOYEE_ID, "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            EMPLOYEE_ID,
            *count_exprs,
            "compliant_count = required_count AS fully_compliant",
            "next_expiry",
        )
    )


def compliance_rollup(tables: Tables, today: date) -> DataFrame:
    """Compute compliance rates by department and course, by department, by course and overall.

    Each grain is pre-aggregated per employee, which avoids distinct counts in the final aggregation.
    """
    compliant_df = tables.requests.where(
        is_compliant(F.col("request_status"), F.col(EXPIRY), today)
    )
    compliant_keys_df = compliant_df.select(*EMPLOYEE_COURSE).distinct()
    obligations_df = flag_matches(
        joins.get_training_obligations(tables),
        compliant_keys_df,
        EMPLOYEE_COURSE,
        "is_met",
    )
    group_cols = ["department_id", "course_code"]
    grouping_sets = [
        [*columns, EMPLOYEE_ID]
        for columns in (group_cols, group_cols[:1], group_cols[1:], [])
    ]
    per_employee_df = obligations_df.groupingSets(
        grouping_sets, *group_cols, EMPLOYEE_ID
    ).agg(
        grain({"department_id": "department", "course_code": "course"}),
        F.count("*").alias("owed"),
        F.count_if("is_met").alias("met"),
    )
    return per_employee_df.groupBy("grain", *group_cols).agg(
        F.sum("owed").alias("obligation_count"),
        F.sum("met").alias("met_count"),
        F.count("*").alias("employee_count"),
        F.count_if(F.col("met") < F.col("owed")).alias("employees_behind"),
        (F.sum("met") / F.sum("owed")).alias("compliance_rate"),
    )


def compliance_trend(tables: Tables, today: date, months: int) -> DataFrame:
    """Compute each department's compliance rate at the last ``months`` month ends before ``today``.

    Memberships and certificates are encoded as bitmasks of the month ends they cover, so they are
    aggregated and joined once instead of once per month. Months are exploded only for the final
    aggregation.
    """
    if months < 1:
        raise ValueError(f"a trend covers at least one month, not {months}")
    first_month = month_number(F.lit(today)) - months
    offsets = F.explode(F.lit(list(range(0, months, _MONTHS_PER_MASK))))
    mask_start = first_month + F.col("offset")
    mask_months = F.least(months - F.col("offset"), F.lit(_MONTHS_PER_MASK))

    def build_prefix_mask(date_col: Column) -> Column:
        num_bits = F.greatest(
            F.least(month_number(date_col) - mask_start, mask_months), F.lit(0)
        )
        return (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), num_bits.cast("int"))
            - 1
        )

    def aggregate_coverage_mask(start_col: str, end_date: Column) -> Column:
        end_mask = build_prefix_mask(F.date_add(end_date, 1))
        return F.bit_or(
            end_mask.bitwiseAND(F.bitwise_not(build_prefix_mask(F.col(start_col))))
        )

    membership_masks_df = (
        joins.rename_employee_key(tables.department_history)
        .withColumn("offset", offsets)
        .groupBy(EMPLOYEE_ID, "department_id", "offset")
        .agg(
            aggregate_coverage_mask(
                "start_date", F.coalesce("end_date", F.lit(today))
            ).alias("owed")
        )
        .where("owed != 0")
    )
    certificate_masks_df = (
        tables.requests.where(F.col("request_status").isin(*CERTIFIED_STATUSES))
        .where(
            (F.col("exam_date") < today) & (F.col(EXPIRY) >= month_start(first_month))
        )
        .withColumn("offset", offsets)
        .groupBy(*EMPLOYEE_COURSE, "offset")
        .agg(aggregate_coverage_mask("exam_date", F.col(EXPIRY)).alias("held"))
    )
    return (
        membership_masks_df.join(joins.get_required_courses(tables), "department_id")
        .join(certificate_masks_df, [*EMPLOYEE_COURSE, "offset"], "left")
        .withColumn("month", F.explode(F.sequence(F.lit(0), mask_months - 1)))
        .where("bit_get(owed, month) = 1")
        .groupBy("offset", "month", "department_id")
        .agg(
            F.count("*").alias("obligation_count"),
            F.expr("count_if(bit_get(held, month) = 1)").alias("met_count"),
        )
        .select(
            F.last_day(month_start(mask_start + F.col("month"))).alias("month_end"),
            "department_id",
            "obligation_count",
            "met_count",
            F.expr("met_count / obligation_count AS compliance_rate"),
        )
    )


def department_transfers(history_df: DataFrame) -> DataFrame:
    """Return department changes, with the previous department in ``from_department_id``."""
    assignments_df = joins.rename_employee_key(history_df)
    starts_df = assignments_df.select(
        EMPLOYEE_ID, "start_date", "department_id"
    ).distinct()
    with_previous_df = fill_nearest_non_null(
        starts_df.withColumn("start", F.struct("start_date", "department_id")),
        [EMPLOYEE_ID],
        position="start",
        value=F.col("department_id"),
        into="from_department_id",
        block=F.trunc("start_date", "month"),
    )
    return with_previous_df.where("from_department_id != department_id").drop("start")


def transfer_training_gaps(tables: Tables) -> DataFrame:
    """Return required certifications missing at each transfer, and when they were next earned.

    Transfers and certificates are unioned into one timeline per employee and course, with at most
    two rows per day, to avoid a many-to-many join between them.
    """
    join_keys = [*EMPLOYEE_COURSE, "start_date"]
    transfers_df = materialize(department_transfers(tables.department_history))
    requirements_df = transfers_df.join(
        joins.get_required_courses(tables), "department_id"
    )
    spans_df = daily_certification_spans(tables.requests).withColumn(
        "start_date", F.col("exam_date")
    )
    timeline_df = union_all([requirements_df.select(join_keys).distinct(), spans_df])

    base_window = Window.partitionBy(*EMPLOYEE_COURSE)
    lookback_window = base_window.orderBy("start_date")
    lookahead_window = base_window.orderBy(F.desc("start_date"))
    gaps_df = (
        timeline_df.withColumns(
            {
                "covered_to": F.max(EXPIRY).over(lookback_window),
                "certified_on": F.min("exam_date").over(lookahead_window),
            }
        )
        .where("covered_to IS NULL OR covered_to < start_date")
        .select(*join_keys, "certified_on")
    )
    return requirements_df.join(gaps_df, join_keys).selectExpr(
        f"{EMPLOYEE_ID} AS business_entity_id",
        "start_date",
        "department_id",
        "course_code",
        "from_department_id",
        "certified_on",
        "datediff(certified_on, start_date) AS days_to_certify",
    )
