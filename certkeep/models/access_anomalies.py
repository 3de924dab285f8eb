"""Detection of days when a login's activity was anomalous for its role, for security review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certkeep.access.permissions import OPERATION, audit_access, with_grantees
from certkeep.functions.text import first_match
from certkeep.operators.numbering import OrderedRows
from certkeep.operators.skew import skew_join
from certkeep.sources.scratch import materialize
from certkeep.sources.tables import Tables

NO_ROLE = "(none)"
_RARITY_SIGNAL_COLUMNS = {"rare_operation": "operation", "unusual_hour": "time_slot"}
SIGNALS = (*_RARITY_SIGNAL_COLUMNS, "volume", "refusals")
# Added to each signal's variance, so tiny deviations in a low-variance role do not score highly.
_VARIANCE_FLOOR = 0.25


def score_access_anomalies(tables: Tables) -> DataFrame:
    """Rank each login and day by how far its activity exceeds the baseline for the login's role.

    Four signals are computed per day: the rarity within the role of the rarest operation and of the
    rarest time slot, the attempt count and the denied count. Each is standardized within the role.
    The score is the L2 norm of the positive z-scores, and ``main_signal`` names the largest.
    """
    activity_df = materialize(_aggregate_activity(tables))
    with_rarity_df = activity_df
    for signal, feature_col in _RARITY_SIGNAL_COLUMNS.items():
        with_rarity_df = skew_join(
            with_rarity_df,
            materialize(_compute_rarity_scores(activity_df, feature_col, signal)),
            ["role", feature_col],
        )
    daily_df = materialize(
        with_rarity_df.groupBy("role", "login", "day")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.sum("refused").alias("refused_count"),
            *(F.max(signal).alias(signal) for signal in _RARITY_SIGNAL_COLUMNS),
        )
        .withColumns(
            {"volume": F.log("attempt_count"), "refusals": F.log1p("refused_count")}
        )
    )
    role_stats_df = daily_df.groupBy("role").agg(
        *(F.avg(signal).alias(f"{signal}_mean") for signal in SIGNALS),
        *(F.var_pop(signal).alias(f"{signal}_variance") for signal in SIGNALS),
    )
    standardized_df = skew_join(
        daily_df, materialize(role_stats_df), ["role"]
    ).withColumns({signal: _positive_z_score(signal) for signal in SIGNALS})
    max_z_score = F.greatest(*SIGNALS)
    scored_df = standardized_df.select(
        "login",
        "day",
        "role",
        "attempt_count",
        "refused_count",
        F.round(F.sqrt(sum(F.col(signal) ** 2 for signal in SIGNALS)), 6).alias(
            "anomaly_score"
        ),
        first_match(
            {s: (F.col(s) == max_z_score) & (max_z_score > 0) for s in SIGNALS}
        ).alias("main_signal"),
    )
    ranked_df = OrderedRows.by(
        scored_df, F.desc("anomaly_score"), "login", "day"
    ).numbered(place=0)
    return ranked_df.select("place", *scored_df.columns)


def _aggregate_activity(tables: Tables) -> DataFrame:
    """Count total and denied attempts per login, day, operation and time slot.

    Time slots are three-hour buckets, with weekdays and weekends kept separate.
    """
    attempts_df = tables.access_attempts.dropna(
        subset=["login", "attempted_at"]
    ).distinct()
    day = F.to_date("attempted_at")
    time_slot = F.floor(F.hour("attempted_at") / 3) + F.when(
        F.weekday(day) >= 5, 8
    ).otherwise(0)
    group_keys = ("login", day.alias("day"), time_slot.alias("time_slot"))
    attempt_counts_df = attempts_df.groupBy(*group_keys, *OPERATION).count()
    roles = F.sort_array(F.array_remove("grantees", F.col("login")))
    return with_grantees(tables, audit_access(tables, attempt_counts_df)).select(
        F.when(F.size(roles) == 0, NO_ROLE)
        .otherwise(F.array_join(roles, "+"))
        .alias("role"),
        "login",
        "day",
        "time_slot",
        F.concat_ws(" ", *OPERATION).alias("operation"),
        F.col("count").alias("attempts"),
        F.expr("if(allowed, 0, count)").alias("refused"),
    )


def _compute_rarity_scores(
    activity_df: DataFrame, feature_col: str, output_col: str
) -> DataFrame:
    """Score how rare each value of ``feature_col`` is within each role's activity.

    Repeats within a time slot count once, so a burst of attempts cannot make itself look normal.
    The surprisal is log-damped, so one unusual hour alone does not outrank a series of denials.
    """
    counts_df = activity_df.groupBy("role", feature_col).count()
    totals_df = counts_df.groupBy("role").agg(F.sum("count").alias("total"))
    rarity = F.log1p(F.log(F.col("total") / F.col("count")))
    return skew_join(counts_df, totals_df, ["role"]).select(
        "role", feature_col, rarity.alias(output_col)
    )


def _positive_z_score(signal: str) -> Column:
    deviation = F.col(signal) - F.col(f"{signal}_mean")
    return F.greatest(
        deviation / F.sqrt(F.col(f"{signal}_variance") + _VARIANCE_FLOOR), F.lit(0.0)
    )
