"""Boundary-value tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from certkeep.functions import dates, labels, text
from tests.samples import TODAY, day

GRADES_BY_SCORE = {
    None: "Not Graded",
    "-0.01": "Fail",
    "49.99": "Fail",
    "50": "Conditional",
    "69.99": "Conditional",
    "69.995": "Pass",
    "70": "Pass",
    "100.01": "Pass",
}


@pytest.fixture
def evaluate(spark):
    return lambda columns: list(spark.range(1).select(*columns).first())


def test_score_classes(evaluate):
    scores = (F.lit(score).cast("decimal(6,3)") for score in GRADES_BY_SCORE)
    assert evaluate(map(labels.score_class, scores)) == list(GRADES_BY_SCORE.values())


@pytest.mark.parametrize(
    ("expiry", "expected"),
    [
        (None, ["N/A", False, "Review Needed", "Compliant", "Review"]),
        (day(-1), ["Expired", True, "Expiring Within 30 Days", "Expired", "Review"]),
        (
            day(0),
            [
                "Expiring Soon",
                True,
                "Expiring Within 30 Days",
                "Compliant",
                "Compliant",
            ],
        ),
        (
            day(30),
            [
                "Expiring Soon",
                True,
                "Expiring Within 30 Days",
                "Compliant",
                "Compliant",
            ],
        ),
        (day(31), ["Valid", False, "Review Needed", "Compliant", "Compliant"]),
    ],
)
def test_report_labels_for_completed_request(evaluate, expiry, expected):
    label_args = (F.lit("Completed"), F.lit(expiry).cast("date"), TODAY)
    columns = [
        labels.certification_health(*label_args[1:]),
        labels.needs_action(*label_args),
        labels.action_needed(*label_args),
        labels.compliance_status(F.lit(1), *label_args),
        labels.compliance_flag(*label_args),
    ]
    assert evaluate(columns) == expected


@pytest.mark.parametrize(
    ("exam", "score", "months", "expected"),
    [
        (date(2024, 1, 31), "70", 1, date(2024, 2, 29)),
        (date(2023, 2, 28), "70", 1, date(2023, 3, 28)),
        (date(9999, 11, 30), "99", 1, date(9999, 12, 30)),
        (date(9999, 12, 1), "99", 1, None),
        (date(2024, 1, 1), "99", 2**31 - 1, None),
        (date(2024, 1, 1), "99", 0, None),
        (date(2024, 1, 1), "69.99", 12, None),
    ],
)
def test_derived_expiry(evaluate, exam, score, months, expected):
    expiry = dates.derive_expiry(F.lit(exam), F.lit(Decimal(score)), F.lit(months))
    assert evaluate([expiry]) == [expected]


def test_is_blank_matches_only_empty_or_space_only_strings(evaluate):
    values = (F.lit(value).cast("string") for value in ("", "  ", "\t", " a ", None))
    assert evaluate(map(text.is_blank, values)) == [True, True, False, False, None]


def test_render_message_propagates_nulls(evaluate):
    complete_message = text.render_message(
        "#{id} on {when}", when=dates.iso_date(F.lit(TODAY))
    )
    null_message = text.render_message("#{id} by {who}", who=F.lit(None))
    assert evaluate([complete_message, null_message]) == ["#0 on 2025-01-01", None]


def test_ntz_timestamps_ignore_daylight_saving(evaluate, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    in_dst_gap = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30))
    before_dst_gap = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30, 0, 1))
    columns = [
        dates.hour_start(in_dst_gap),
        dates.seconds_between(before_dst_gap, in_dst_gap),
    ]
    assert evaluate(columns) == [datetime(2024, 3, 10, 2), 3599]
