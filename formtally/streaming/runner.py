"""Write a stream to stored tables with exactly-once semantics for each micro-batch.

Jobs keep their state in those tables instead of Spark's state store. Data can arrive arbitrarily late, so no
watermark could expire that state, and per-key state would send all rows of a hot key to a single task. Each
micro-batch reads and rewrites only the key ranges it touches.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame

from formtally.runtime import scratch_scope
from formtally.sources.store import ConcurrentWriteError, Transaction
from formtally.sources.tables import stream_table
from formtally.workspace import Workspace

ApplyBatch = Callable[[DataFrame, Transaction], None]


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    ``files_per_batch`` limits the input files per micro-batch. With an ``interval`` such as '1 minute', the job
    polls for new files until its query is stopped; without one, it processes all available input and exits.
    """

    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, workspace: Workspace, table: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            workspace.spark, workspace.data_dir, table, self.files_per_batch
        )


AVAILABLE_NOW = Pace()


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    apply_batch: ApplyBatch,
    options: Pace,
) -> None:
    """Call ``apply_batch`` on each micro-batch within a transaction on the workspace's tables.

    Every action on a micro-batch recomputes all its columns, so ``apply_batch`` should materialize data it reuses.
    The batch ID is committed with the tables. If the job stops between that commit and Spark's checkpoint commit,
    the replayed batch is detected and skipped. Each batch sees earlier commits from other jobs and is retried on
    a concurrent write conflict.
    """
    store = workspace.tables

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        while batch_id > store.marks.get(name, -1):
            with suppress(ConcurrentWriteError), scratch_scope(), store.transaction(
                marks={name: batch_id}
            ) as txn:
                apply_batch(batch_df, txn)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{workspace.warehouse}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
