"""Write a stream to a store with exactly-once semantics per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from certkeep.sources.changes import Changes
from certkeep.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a file stream.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and returns, and the next run resumes from the checkpoint.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Changes],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Commit the result of ``process_batch`` for each micro-batch, checkpointing in the store.

    After a crash, Spark replays the last batch, which is skipped if already committed. Batches in
    complete mode are always written: the write is idempotent, and their state must be computed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_mode == "complete":
            store.commit(name, process_batch(batch_df))
        else:
            store.commit_once(
                name, f"batch {batch_id}", lambda: process_batch(batch_df)
            )

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
