"""Every job logs its own failure and passes it on.

A job's changes become visible in one commit, so one that fails has changed nothing, and the next
sound call does its whole work.
"""

import inspect
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certkeep.operators.mutations import conform_to_schema
from certkeep.rules import RuleViolation
from certkeep.run import DEFAULT_RUN_DATE, Run
from certkeep.sources.schemas import ERROR_LOG, LOG_MESSAGE_LENGTH
from certkeep.sources.store import Store
from certkeep.workflows.records import write_log

log = logging.getLogger(__name__)


@contextmanager
def failures_logged(
    spark: SparkSession,
    output: str | None,
    job: str,
    run: Run,
    unless: tuple[type[Exception], ...] = (),
) -> Iterator[None]:
    """Write an exception raised inside as one Error row to the log in ``output``; pass it on.

    The exception is given a note that says so, and jobs further out leave it at that. Without an
    ``output`` there is no log. If the log cannot be written, the first failure is still the one
    that the caller gets.
    """
    try:
        yield
    except Exception as failure:
        try:
            if output is not None and not isinstance(failure, unless):
                _log_failure_once(Store(spark, output), job, run, failure)
        except Exception:
            log.exception(
                "the failure of %s could not be written to the error log", job
            )
        raise


def logs_failures(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job log its failures in its ``output``, under its name and with its ``today``."""
    signature = inspect.signature(job)

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        given = signature.bind(spark, *args, **kwargs).arguments
        today = given.get("today", DEFAULT_RUN_DATE)
        with failures_logged(spark, given.get("output"), job.__name__, Run.on(today)):
            return job(spark, *args, **kwargs)

    return run


def _log_failure_once(store: Store, job: str, run: Run, failure: Exception) -> None:
    note = f"This failure is in the error log of {store.root}."
    if note in getattr(failure, "__notes__", ()):
        return
    if isinstance(failure, RuleViolation):
        number = failure.rule.number
        message = failure.rule.message
    else:
        number, message = None, _format_failure(failure)
    entry = store.spark.range(0, 1, 1, 1).select(
        F.lit(store.tables.last_id("error_log") + 1).alias("error_log_id"),
        F.lit(number).alias("error_number"),
        F.lit(message[:LOG_MESSAGE_LENGTH]).alias("error_message"),
        F.lit(job).alias("error_procedure"),
    )
    store.commit("log_failure", write_log(conform_to_schema(entry, ERROR_LOG, run.now)))
    failure.add_note(note)


def _format_failure(failure: Exception) -> str:
    """What went wrong and what caused that, without the stack frames of the JVM in between."""
    lines = f"{type(failure).__name__}: {failure}".splitlines()
    return "\n".join(
        line for line in lines if not line.lstrip("\t").startswith(("at ", "... "))
    )
