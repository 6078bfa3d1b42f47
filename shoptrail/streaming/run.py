"""Start, monitor and resume the queries of a streaming job."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.sources.incremental import IncrementalTable, Transform

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class StreamRun:
    """Output and trigger settings for a streaming job. Reuse the same values to resume the job.

    Attributes:
        destination: Root directory for the job's tables.
        restart: Checkpoint directory for offsets and state. Defaults to ``_restart`` under the
            destination.
        interval_seconds: Processing-time trigger interval for a long-running job. By default, the
            job processes all available data and returns.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    destination: str
    restart: str | None = None
    interval_seconds: int | None = None
    files_per_batch: int | None = None

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.destination}/{table_name}"

    def appender(
        self, df: DataFrame, table_name: str, file_format: str = "parquet"
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to a table exactly once via Spark's file sink."""
        return df.writeStream.format(file_format).option("path", self.path(table_name))

    def execute(self, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently until all terminate. If one fails, stop them all."""
        checkpoint_root = self.restart or self.path("_restart")
        if self.interval_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{self.interval_seconds} seconds"}
        with ExitStack() as cleanup:
            active_queries = []
            for name, writer in writers.items():
                query = writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                cleanup.callback(query.stop)
                active_queries.append(query)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]


def foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new or updated rows and the batch ID.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent. Spark cannot
    prune columns that the handler doesn't use, so drop any expensive unused ones from ``df``.
    """
    return df.writeStream.outputMode("update").foreachBatch(handler)


def merge_into_table(
    df: DataFrame, table: IncrementalTable, transform: Transform | None = None
) -> DataStreamWriter:
    """Merge each batch's new or updated rows into ``table``, after an optional ``transform``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() == batch_id:
            # This batch is already committed, but must still be evaluated to advance any state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(batch_id, transform(batch_df) if transform else batch_df)

    return foreach_batch(df, merge_batch)
