"""Helpers to start a streaming query with exactly-once writes and wait for its result."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tranchebook.sinks.output import JobOutput


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Block until the query terminates, then read the table."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    stream_df: DataFrame,
    output: JobOutput,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    every: str | None = None,
) -> LiveTable:
    """Start a query that calls ``write_batch`` with each micro-batch's changed rows and batch ID.

    Progress and state are checkpointed in the job's output directory, so a restart resumes from
    there. Spark may replay the last batch with the same ID after a restart, so ``write_batch``
    must be idempotent and overwrite any previous output for that ID.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise, it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", output.writable_path("checkpoint"))
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )
    return LiveTable(query, read_result)
