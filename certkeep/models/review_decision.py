"""Predict review decisions for expired certificates so that the queue can be triaged in advance."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import EMPLOYEE_COURSE, EMPLOYEE_ID, RE_ENROLL, TERMINATED, WAIVED
from certkeep.functions.text import translate
from certkeep.operators import joins
from certkeep.operators.numbering import literal_array
from certkeep.operators.skew import flag_matches, skew_join
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

PROBABILITY_COLUMNS = {
    RE_ENROLL: "p_reenroll",
    WAIVED: "p_waived",
    TERMINATED: "p_terminated",
}
LAPSE_BAND_DAYS = 270
NUM_LAPSE_BANDS = 5
# Number of distinct values per feature, ordered from most to least predictive.
FEATURE_CARDINALITIES = {
    "has_left": 2,
    "is_required": 2,
    "is_mandatory": 2,
    "lapse_band": NUM_LAPSE_BANDS,
}
# Prior weight, in cases, used to smooth a tree node's distribution toward its parent's.
PRIOR_CASES = 30.0


def build_review_cases(tables: Tables) -> DataFrame:
    """Build features for distinct commands with a timestamp, valid decision and known queue item."""
    commands = tables.review_commands.where(
        F.col("review_decision").isin(*PROBABILITY_COLUMNS)
        & F.isnotnull("submitted_at")
    ).select("cmd_id", "queue_id", "review_decision", "submitted_at")
    employees = joins.rename_employee_key(tables.employees).select(
        EMPLOYEE_ID, "current_flag"
    )
    required = (
        joins.get_training_obligations(tables).select(*EMPLOYEE_COURSE).distinct()
    )

    cases = skew_join(commands.distinct(), tables.expiry_queue, ["queue_id"], "inner")
    cases = skew_join(cases, employees, [EMPLOYEE_ID])
    cases = flag_matches(
        cases, tables.courses.where("is_mandatory"), ["course_code"], "is_mandatory"
    )
    cases = flag_matches(cases, required, EMPLOYEE_COURSE, "is_required")
    lapse_band = F.floor(
        F.datediff(F.to_date("submitted_at"), "expiry_date") / LAPSE_BAND_DAYS
    )
    cases = cases.withColumns(
        {
            "has_left": F.expr("current_flag IS FALSE"),
            "lapse_band": F.least(
                F.greatest(lapse_band, F.lit(0)), F.lit(NUM_LAPSE_BANDS - 1)
            ),
        }
    )
    features = (f"int({feature}) AS {feature}" for feature in FEATURE_CARDINALITIES)
    return cases.selectExpr("cmd_id", "review_decision", "submitted_at", *features)


def _compute_smoothed_probabilities(
    counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Convert counts (one axis per feature) to probabilities, smoothing nodes toward their parent."""
    class_counts = counts.reshape(-1, len(prior)).sum(axis=0)
    probabilities = (class_counts + PRIOR_CASES * prior) / (
        class_counts.sum() + PRIOR_CASES
    )
    if counts.ndim == 1:
        return probabilities
    return np.stack(
        [_compute_smoothed_probabilities(branch, probabilities) for branch in counts]
    )


def predict_review_decision(tables: Tables, cutoff: date) -> DataFrame:
    """Predict decision probabilities for cases on or after the cutoff, training on earlier cases.

    The model is a fixed tree over the features, so it is fitted from one small contingency table,
    and rare or unseen feature combinations still get reasonable probabilities. ``usual_chance`` is
    the base rate of the actual decision and serves as the baseline.
    """
    cases = materialize(build_review_cases(tables))
    is_train = F.to_date("submitted_at") < cutoff
    label_to_index = {label: index for index, label in enumerate(PROBABILITY_COLUMNS)}
    label_index = translate(F.col("review_decision"), label_to_index)
    counts = np.zeros((*FEATURE_CARDINALITIES.values(), len(PROBABILITY_COLUMNS)))
    for *cell, count in (
        cases.where(is_train)
        .groupBy(*FEATURE_CARDINALITIES, label_index)
        .count()
        .collect()
    ):
        counts[tuple(cell)] = count

    model = _compute_smoothed_probabilities(
        counts, prior=np.full(len(PROBABILITY_COLUMNS), 1 / len(PROBABILITY_COLUMNS))
    )
    leaf_index = F.lit(0)
    for feature, cardinality in FEATURE_CARDINALITIES.items():
        leaf_index = leaf_index * cardinality + F.col(feature)
    probabilities = (
        literal_array(model[..., i].ravel().tolist(), "double")[leaf_index].alias(
            column
        )
        for i, column in enumerate(PROBABILITY_COLUMNS.values())
    )
    base_rates = counts.reshape(-1, len(PROBABILITY_COLUMNS)).sum(axis=0) / max(
        counts.sum(), 1
    )
    baseline_probability = literal_array(base_rates.tolist(), "double")[
        label_index
    ].alias("usual_chance")
    return cases.where(~is_train).select(
        "cmd_id", "review_decision", *probabilities, baseline_probability
    )


def compute_log_losses(predictions: DataFrame) -> DataFrame:
    """Compute the mean log loss of the model and of a baseline that predicts the base rates."""
    probabilities = {
        label: F.col(column) for label, column in PROBABILITY_COLUMNS.items()
    }
    return predictions.agg(
        F.count("*").alias("case_count"),
        F.avg(-F.log(translate(F.col("review_decision"), probabilities))).alias(
            "model_value"
        ),
        F.avg(-F.log("usual_chance")).alias("baseline_value"),
    )
