"""Shared logic for exam results and reviews, both ordered commands that set request statuses.

``blocked`` is the result of ``operators.exclusivity.blocked_steps`` over the command IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certkeep.domain import REQUEST_ID
from certkeep.operators.mutations import update_by_key, update_where
from certkeep.operators.numbering import join_range_partitioned
from certkeep.operators.skew import fill_nearest_non_null
from certkeep.quality.write_rules import STATUS_UPDATE_RULES
from certkeep.rules import DUPLICATE_ACTIVE, is_accepted
from certkeep.sources.changes import Changes, Merge
from certkeep.sources.schemas import REQUESTS


def write_status_updates(requests: DataFrame) -> Changes:
    """Return a merge of these requests, which must differ from the stored rows only in status."""
    merge = Merge(
        requests.select(REQUESTS.columns), [REQUEST_ID], columns=["request_status"]
    )
    return Changes(merge={"requests": merge}, waived={"requests": STATUS_UPDATE_RULES})


def filter_unblocked(prevalidated: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the valid commands that do not conflict with another active request."""
    return prevalidated.where(is_accepted()).join(
        blocked.toDF("cmd_id"), "cmd_id", "left_anti"
    )


def reject_blocked(prevalidated: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return all commands, marking as rejected those that would activate a second request."""
    rejections = blocked.toDF("cmd_id").withColumn("rule", F.lit(DUPLICATE_ACTIVE.name))
    return update_by_key(prevalidated, rejections, "cmd_id")


def with_old_status(
    validated: DataFrame, applied: DataFrame, *annotations: DataFrame
) -> DataFrame:
    """Add ``old_status``: the status set by the previous ``applied`` command, or the stored one.

    Any ``annotations`` are joined on ``cmd_id`` in the same shuffle, which a later sort by
    ``cmd_id`` can reuse.
    """
    changes = applied.select(REQUEST_ID, "cmd_id", "new_status")
    lagged = fill_nearest_non_null(
        changes, [REQUEST_ID], "cmd_id", F.col("new_status"), "old_status"
    )
    joined = join_range_partitioned(
        validated,
        "cmd_id",
        lagged.select("cmd_id", "old_status").dropna(),
        *annotations
    )
    return joined.withColumn("old_status", F.coalesce("old_status", "stored_status"))


def with_outcomes(
    prevalidated: DataFrame,
    blocked: DataFrame,
    applied: DataFrame,
    *annotations: DataFrame
) -> DataFrame:
    """Combine ``reject_blocked`` and ``with_old_status``, shuffling the commands only once."""
    blocked_flags = blocked.toDF("cmd_id").withColumn("is_blocked", F.lit(True))
    joined = with_old_status(prevalidated, applied, blocked_flags, *annotations)
    validated = update_where(
        joined, F.col("is_blocked"), {"rule": DUPLICATE_ACTIVE.name}
    )
    return validated.drop("is_blocked")
