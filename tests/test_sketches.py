"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from certkeep import Store
from certkeep.analytics import jobs, sketches


@pytest.fixture(params=["large", "messy"])
def folder(request, data_dir, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_dir / "sf0.1")


def read_columns(folder: str, table: str, *columns: str) -> zip:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return zip(*(arrow_table[column].to_pylist() for column in columns))


def test_distinct_employee_estimates_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    columns = ("business_employee_id", "department_id", "enrollment_date")
    for employee_id, department_id, enrollment_date in read_columns(
        folder, "requests", *columns
    ):
        groups["department_year", department_id, enrollment_date.year].append(
            employee_id
        )
        groups["department", department_id, None].append(employee_id)
        groups["year", None, enrollment_date.year].append(employee_id)
        groups["total", None, None].append(employee_id)

    rows = jobs.approx_trained_employees(spark, folder).collect()

    assert Counter(r[:4] for r in rows) == Counter(
        (*k, len(ids)) for k, ids in groups.items()
    )
    for r in rows:
        assert r.employee_estimate == pytest.approx(
            len(set(groups[r[:3]])), rel=0.05, abs=2
        )


def test_merging_stored_sketches_does_not_double_count_employees(
    spark, messy_folder, output
):
    estimates_df = jobs.approx_trained_employees(spark, messy_folder, output)
    baseline = estimates_df.where("grain = 'total'").first()
    sketches_df = Store(spark, output).read("enrollment_sketches")
    merged = (
        sketches.estimate_trained_employees(sketches_df.union(sketches_df))
        .where("grain = 'total'")
        .first()
    )
    assert merged[3:] == (2 * baseline.request_count, baseline.employee_estimate)


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, folder):
    scores = defaultdict(list)
    for code, score in read_columns(folder, "requests", "course_code", "score"):
        if score is not None and 0 <= score <= 100:
            scores[code].append(score)

    rows = jobs.approx_score_quantiles(spark, folder).collect()

    assert sorted(r[:2] for r in rows) == sorted(
        (code, len(s)) for code, s in scores.items()
    )
    for code, count, *quantiles in rows:
        sorted_scores = sorted(scores[code])
        tolerance = 0.01 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(sorted_scores, value) + 1
            max_rank = bisect_right(sorted_scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_busiest_logins_include_frequent_and_exclude_infrequent_logins(spark, folder):
    counts = Counter(
        login for (login,) in read_columns(folder, "access_attempts", "login")
    )
    del counts[None]
    total = counts.total()

    rows = jobs.approx_busiest_logins(spark, folder).collect()

    assert {r.login for r in rows} >= {
        login for login, n in counts.items() if n >= 0.005 * total
    }
    for login, estimate, total_attempts in rows:
        assert counts[login] >= 0.004 * total
        assert abs(estimate - counts[login]) <= 0.001 * total
        assert total_attempts == total


def test_frequency_threshold_holds_when_cardinality_exceeds_sketch_capacity(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    login_expr = "CASE WHEN id % 200 = 0 THEN 'busy' WHEN id % 251 = 1 THEN 'quiet' ELSE string(id) END"
    attempts_df = spark.range(0, 600_000, 1, 3).selectExpr(f"{login_expr} AS login")

    frequent_logins = sketches.find_frequent_logins(attempts_df, 0.005).collect()

    assert frequent_logins == [("busy", pytest.approx(3000, abs=600), 600_000)]
