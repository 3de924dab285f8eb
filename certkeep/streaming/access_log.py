"""Micro-batch processing of access attempts into denial alerts and login sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certkeep.access.permissions import audit_access
from certkeep.functions.dates import hour_start
from certkeep.operators.selection import prune_by_lower_bound
from certkeep.operators.skew import skew_join, skew_semi_join
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.scratch import materialize
from certkeep.sources.store import StateTable, Store

DENIAL_ALERT_THRESHOLD = 5
SESSION_GAP = timedelta(minutes=30)
WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE")

_HOURLY_DDL = (
    "login string, hour_start timestamp_ntz, attempt_count bigint, refused_count bigint"
)
HOURLY_ATTEMPTS = StateTable("hourly_attempts", _HOURLY_DDL)
DENIAL_ALERTS = StateTable("denial_alerts", _HOURLY_DDL)
SESSIONS = StateTable(
    "login_sessions",
    "login string, session_start timestamp_ntz, session_end timestamp_ntz, attempt_count bigint, "
    "write_count bigint",
)


def _deduplicate_login_attempts(
    store: Store, batch: DataFrame, dedup_table: str
) -> tuple[DataFrame, Changes]:
    """Return unprocessed attempts with a login and timestamp, and the changes recording their IDs."""
    attempts_df = batch.dropna(subset=["login", "attempted_at"])
    processed_df = store.read(dedup_table, "attempt_id bigint")
    processed_df = prune_by_lower_bound(
        processed_df, "attempt_id", attempts_df, "attempt_id"
    )
    new_df = materialize(
        attempts_df.distinct().join(processed_df, "attempt_id", "left_anti")
    )
    return new_df, Changes(append={dedup_table: new_df.select("attempt_id")})


def absorb_denials(store: Store, batch: DataFrame) -> Changes:
    """Update each login's hourly counts and alert on hours that reach the denial threshold."""
    attempts_df, dedup_changes = _deduplicate_login_attempts(
        store, batch, "attempts_in_hourly_counts"
    )
    key = ["login", "hour_start"]
    increments_df = materialize(
        audit_access(store.tables, attempts_df)
        .groupBy("login", hour_start(F.col("attempted_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("attempt_count"),
            F.count_if(~F.col("allowed")).alias("refused_count"),
        )
    )
    recent_df = prune_by_lower_bound(
        store.read(*HOURLY_ATTEMPTS), "hour_start", increments_df, "hour_start"
    )
    totals_df = (
        increments_df.unionByName(skew_semi_join(recent_df, increments_df, key))
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in ("attempt_count", "refused_count")))
    )
    alerts_df = totals_df.where(F.col("refused_count") >= DENIAL_ALERT_THRESHOLD)
    return dedup_changes | Changes(
        merge={
            HOURLY_ATTEMPTS.name: Merge(totals_df, key),
            DENIAL_ALERTS.name: Merge(alerts_df, key),
        }
    )


def absorb_sessions(store: Store, batch: DataFrame) -> Changes:
    """Create, extend or merge sessions, retracting those superseded because of a late attempt."""
    attempts_df, dedup_changes = _deduplicate_login_attempts(
        store, batch, "attempts_in_sessions"
    )
    lower_bound = F.col("attempted_at") - SESSION_GAP
    recent_df = prune_by_lower_bound(
        store.read(*SESSIONS), "session_end", attempts_df, lower_bound
    )
    login_bounds_df = attempts_df.groupBy("login").agg(
        F.min(lower_bound).alias("reach")
    )
    affected_df = skew_join(recent_df, login_bounds_df, ["login"], "inner").where(
        "session_end >= reach"
    )
    reopened_df = affected_df.drop("reach")
    sessions_df = merge_sessions(
        build_partial_sessions(attempts_df).unionByName(reopened_df)
    )
    merge = Merge(sessions_df, ["login", "session_start"], retract=reopened_df)
    return dedup_changes | Changes(merge={SESSIONS.name: merge})


def build_partial_sessions(attempts_df: DataFrame) -> DataFrame:
    """Pre-aggregate attempts into one partial session per login and half hour.

    No gap within a half hour can exceed ``SESSION_GAP``. Regardless of skew, this leaves at most
    48 rows per login per day for ``merge_sessions`` to sort.
    """
    attempted_at = F.col("attempted_at")
    return (
        attempts_df.groupBy(
            "login", hour_start(attempted_at), F.minute(attempted_at) < 30
        )
        .agg(
            F.min(attempted_at).alias("session_start"),
            F.max(attempted_at).alias("session_end"),
            F.count("*").alias("attempt_count"),
            F.count_if(F.col("action").isin(*WRITE_ACTIONS)).alias("write_count"),
        )
        .select("login", "session_start", "session_end", "attempt_count", "write_count")
    )


def merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each login's partial sessions that overlap or are at most ``SESSION_GAP`` apart."""
    login_window = Window.partitionBy("login").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        login_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_pause", F.col("session_start") > max_previous_end + SESSION_GAP
        )
        .withColumn("session", F.count_if("after_pause").over(login_window))
        .groupBy("login", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("attempt_count").alias("attempt_count"),
            F.sum("write_count").alias("write_count"),
        )
        .drop("session")
    )
