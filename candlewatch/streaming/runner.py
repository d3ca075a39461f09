"""Helpers for running a streaming query from its checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlewatch.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a file stream.

    Attributes:
        every: a trigger interval such as ``"1 hour"``, which keeps the stream running until stopped. If unset,
            the stream processes all available files and then terminates.
        files_per_batch: the maximum number of files per micro-batch, to split a large backlog across batches.
    """

    every: str | None = None
    files_per_batch: int | None = None


CATCH_UP = StreamOptions()


def run_stream(
    tables: Warehouse,
    name: str,
    df: DataFrame,
    handle_batch: BatchHandler,
    pace: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Stream ``df`` to ``handle_batch``, which must be idempotent because a restart may replay the last batch."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=tables.output_path(f"{name}_checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
