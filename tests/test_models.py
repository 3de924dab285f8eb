"""Tests for the models against closed-form solutions and held-out data."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from certkeep import Tables
from certkeep.models import (
    difficulty,
    exam_pass,
    jobs,
    recommendations,
    review_decision,
)
from certkeep.models.jobs import REQUEST_CUTOFF, REVIEW_CUTOFF
from certkeep.operators.mutations import update_where
from tests.samples import make_course, make_employee, read_tables, make_request, row


@pytest.fixture(scope="module")
def sample(sample_folder) -> dict[str, list[dict]]:
    return read_tables(sample_folder)


@pytest.fixture(scope="module")
def reported_ratios(spark, sample_folder) -> dict[str, float]:
    return dict(
        jobs.model_quality(spark, sample_folder).select("model", "ratio").collect()
    )


def filter_valid_scores(requests: list[dict]) -> list[dict]:
    return [r for r in requests if r["score"] is not None and 0 <= r["score"] <= 100]


def get_courses_by_employee(
    tables: dict, predicate=lambda request: True
) -> dict[int, set[str]]:
    active_employee_ids = {
        e["business_entity_id"] for e in tables["employees"] if e["current_flag"]
    }
    course_codes = {c["course_code"] for c in tables["courses"]}
    courses_by_employee = defaultdict(set)
    for r in filter(predicate, tables["requests"]):
        if (
            r["business_employee_id"] in active_employee_ids
            and r["course_code"] in course_codes
        ):
            courses_by_employee[r["business_employee_id"]].add(r["course_code"])
    return courses_by_employee


def test_course_difficulty_raises_when_fit_does_not_converge(spark, messy_folder):
    with pytest.raises(ArithmeticError, match="did not converge"):
        difficulty.estimate_course_difficulty(
            Tables.read(spark, messy_folder).requests, max_iterations=1
        )


def test_course_difficulty_matches_closed_form_ridge_solution(spark, messy_folder):
    exams = filter_valid_scores(read_tables(messy_folder)["requests"])
    levels = list(
        {r[key] for r in exams for key in ("business_employee_id", "course_code")}
    )
    design = np.array(
        [
            [level in (r["business_employee_id"], r["course_code"]) for level in levels]
            for r in exams
        ]
    ).astype(float)
    scores = np.array([float(r["score"]) for r in exams])
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (scores - scores.mean())
    )

    requests_df = Tables.read(spark, messy_folder).requests
    estimates = difficulty.estimate_course_difficulty(requests_df).collect()

    assert {r.course_code: r.exam_count for r in estimates} == Counter(
        r["course_code"] for r in exams
    )
    for code, _, mean_score, adjusted_score in estimates:
        level_index = levels.index(code)
        assert mean_score == pytest.approx(
            scores[design[:, level_index] == 1].mean(), abs=1e-9
        )
        assert adjusted_score == pytest.approx(
            scores.mean() + effects[level_index], abs=1e-9
        )


def test_exam_pass_model_beats_base_rate_baseline(
    spark, sample_folder, sample, reported_ratios
):
    exams = [r for r in filter_valid_scores(sample["requests"]) if r["exam_date"]]
    base_rate = np.mean(
        [r["score"] >= 70 for r in exams if r["exam_date"] < REQUEST_CUTOFF]
    )

    rows = jobs.predict_exam_pass(spark, sample_folder).collect()

    assert sorted(r[:2] for r in rows) == sorted(
        (r["training_request_id"], r["score"] >= 70)
        for r in exams
        if r["exam_date"] >= REQUEST_CUTOFF
    )
    assert all(0 <= r.pass_probability <= 1 for r in rows)
    squared_error = sum((r.pass_probability - r.passed) ** 2 for r in rows)
    ratio = squared_error / sum((base_rate - r.passed) ** 2 for r in rows)
    assert ratio <= 0.92
    assert reported_ratios["predict_exam_pass"] == pytest.approx(ratio)


def test_exam_pass_model_has_no_label_leakage(spark, messy_folder):
    requests_df = Tables.read(spark, messy_folder).requests
    perturbed_df = update_where(
        requests_df,
        F.col("exam_date") >= REQUEST_CUTOFF,
        {"score": 100 - F.col("score"), "request_status": "Failed"},
    )
    original_predictions, perturbed_predictions = (
        dict(exam_pass.predict_exam_pass(df, REQUEST_CUTOFF).drop("passed").collect())
        for df in (requests_df, perturbed_df)
    )
    assert original_predictions == pytest.approx(perturbed_predictions)


def test_review_decision_model_beats_class_prior_baseline(
    spark, sample_folder, sample, reported_ratios
):
    decisions = list(review_decision.PROBABILITY_COLUMNS)
    queue_ids = {q["queue_id"] for q in sample["expiry_queue"]}
    train_labels, test_labels = {}, {}
    for c in sample["review_commands"]:
        if (
            c["queue_id"] in queue_ids
            and c["submitted_at"]
            and c["review_decision"] in decisions
        ):
            split = (
                train_labels
                if c["submitted_at"].date() < REVIEW_CUTOFF
                else test_labels
            )
            split[c["cmd_id"]] = c["review_decision"]
    priors = {
        decision: n / len(train_labels)
        for decision, n in Counter(train_labels.values()).items()
    }

    rows = jobs.predict_review_decision(spark, sample_folder).collect()

    assert sorted(r[:2] for r in rows) == sorted(test_labels.items())
    assert all(
        min(r[2:]) > 0 and sum(r[2:]) == pytest.approx(1, abs=1e-9) for r in rows
    )
    log_likelihood = sum(
        np.log(r[2 + decisions.index(r.review_decision)]) for r in rows
    )
    ratio = log_likelihood / sum(np.log(priors[r.review_decision]) for r in rows)
    assert ratio <= 0.93
    assert reported_ratios["predict_review_decision"] == pytest.approx(ratio)


def test_review_decision_model_has_no_label_leakage(spark, messy_folder):
    tables = Tables.read(spark, messy_folder)
    is_held_out = F.to_date("submitted_at") >= REVIEW_CUTOFF
    label_updates = {
        "review_decision": F.regexp_replace("review_decision", "Waived", "Terminated")
    }
    perturbed_tables = tables.replacing(
        review_commands=update_where(tables.review_commands, is_held_out, label_updates)
    )
    original_df, perturbed_df = (
        review_decision.predict_review_decision(inputs, REVIEW_CUTOFF).select(
            "cmd_id", "p_waived"
        )
        for inputs in (tables, perturbed_tables)
    )
    assert sorted(original_df.collect()) == sorted(perturbed_df.collect())


def test_recommendations_beat_popularity_baseline(
    spark, sample_folder, sample, reported_ratios
):
    train_courses = get_courses_by_employee(
        sample, lambda r: r["enrollment_date"] < REQUEST_CUTOFF
    )
    test_courses = get_courses_by_employee(
        sample, lambda r: r["enrollment_date"] >= REQUEST_CUTOFF
    )
    enrollee_counts = Counter(
        code for codes in train_courses.values() for code in codes
    )
    popular_courses = sorted(
        enrollee_counts, key=lambda code: (-enrollee_counts[code], code)
    )
    ranks_by_employee = defaultdict(dict)

    for employee_id, rank, code in jobs.recommend_courses(
        spark, sample_folder
    ).collect():
        ranks_by_employee[employee_id][code] = rank

    assert ranks_by_employee.keys() == train_courses.keys()
    hits = baseline_hits = 0
    for employee_id, ranks in ranks_by_employee.items():
        assert (
            sorted(ranks.values()) == [1, 2, 3, 4, 5]
            and not train_courses[employee_id] & ranks.keys()
        )
        hits += len(test_courses[employee_id] & ranks.keys())
        baseline_hits += len(
            test_courses[employee_id]
            & set(
                [c for c in popular_courses if c not in train_courses[employee_id]][:5]
            )
        )
    assert hits >= 1.15 * baseline_hits
    assert reported_ratios["recommend_courses"] == pytest.approx(hits / baseline_hits)


def test_recommendations_fall_back_to_catalog_until_exhausted(tables_with):
    enrollments = [
        (1, "C"),
        (2, "C"),
        (2, "D"),
        (3, "B"),
        (4, "B"),
        *((5, code) for code in "ABCD"),
    ]
    tables = tables_with(
        courses=[make_course(code) for code in "ABCD"],
        employees=[
            make_employee(n, job="Cook" if n < 3 else None) for n in range(1, 7)
        ],
        requests=[
            make_request(n, employee_id, code, "Failed")
            for n, (employee_id, code) in enumerate(enrollments)
        ]
        + [make_request(99, 6, "A", "Pending", enrollment_date=REQUEST_CUTOFF)],
    )
    codes_by_employee = defaultdict(str)
    recommendations_df = recommendations.recommend_courses(tables, REQUEST_CUTOFF, 5)
    for employee_id, _, code in sorted(recommendations_df.collect()):
        codes_by_employee[employee_id] += code
    assert codes_by_employee == {1: "DBA", 2: "BA", 3: "CDA", 4: "CDA"}


def test_within_cluster_variance_is_below_total_variance(
    spark, sample_folder, sample, reported_ratios
):
    courses_by_employee = get_courses_by_employee(sample)
    codes = [c["course_code"] for c in sample["courses"]]

    rows = jobs.cluster_training_profiles(spark, sample_folder).collect()

    assert sorted(r[:2] for r in rows) == sorted(
        (n, len(courses)) for n, courses in courses_by_employee.items()
    )
    profiles = np.array(
        [[code in courses_by_employee[r[0]] for code in codes] for r in rows],
        dtype=float,
    )
    cluster_ids = np.array([r.cluster_id for r in rows])
    assert set(cluster_ids) <= set(range(12))
    assignments = {(frozenset(courses_by_employee[r[0]]), r.cluster_id) for r in rows}
    assert len(assignments) == len(dict(assignments))
    clusters = [profiles[cluster_ids == cluster_id] for cluster_id in set(cluster_ids)]
    within_cluster_sse = sum(
        cluster.var(axis=0).sum() * len(cluster) for cluster in clusters
    )
    ratio = within_cluster_sse / (profiles.var(axis=0).sum() * len(rows))
    assert ratio <= 0.88
    assert reported_ratios["cluster_training_profiles"] == pytest.approx(ratio)


def test_identical_profiles_form_single_cluster(spark, folder_with):
    folder = folder_with(
        courses=[make_course("A")],
        employees=[make_employee(1), make_employee(2)],
        requests=[make_request(n, n, "A", "Pending") for n in (1, 2)],
    )
    assert sorted(jobs.cluster_training_profiles(spark, folder).collect()) == [
        (1, 1, 0),
        (2, 1, 0),
    ]


def test_off_hours_probing_ranks_above_high_volume_service_account(spark, folder_with):
    # The logins and access attempts are synthetic.
    def make_attempts(login, start, count, object_name="requests", action="SELECT"):
        timestamps = (start + timedelta(seconds=n) for n in range(count))
        return [
            (timestamp, login, "training", object_name, action)
            for timestamp in timestamps
        ]

    attempts = make_attempts("u3", datetime(2024, 11, 10, 3), 25, "error_log", "DELETE")
    for day_of_month in range(4, 9):
        attempts += make_attempts("svc", datetime(2024, 11, day_of_month, 2), 200)
        for employee_id in range(10):
            attempts += make_attempts(
                f"u{employee_id}",
                datetime(2024, 11, day_of_month, 10),
                2 + employee_id % 3,
            )
    folder = folder_with(
        employees=[make_employee(n, login=f"u{n}", roles=["clerk"]) for n in range(10)],
        role_grants=[
            row("role_grants", grantee, "training", "requests", "SELECT", "GRANT")
            for grantee in ("clerk", "svc")
        ],
        access_attempts=[
            row("access_attempts", n, *attempt) for n, attempt in enumerate(attempts)
        ]
        * 2,
    )

    ranked = sorted(jobs.access_anomaly_scores(spark, folder).collect())

    assert [r.place for r in ranked] == list(range(1, 57))
    assert (ranked[0].login, ranked[0].day.day, ranked[0].role) == ("u3", 10, "clerk")
    assert ranked[0].attempt_count == ranked[0].refused_count == 25
    assert ranked[0].anomaly_score > 5 * ranked[1].anomaly_score
