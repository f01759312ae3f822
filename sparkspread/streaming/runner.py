"""Runner for streaming queries that write micro-batches to warehouse tables."""

import logging
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparkspread.jobs.status import Counts
from sparkspread.sinks.scratch import cached
from sparkspread.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Loads a lookup table. Called for each micro-batch because the table can change while the stream runs.
Lookup = Callable[[], DataFrame]


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], Counts],
    every: str | None,
    cache_batches: bool = True,
) -> StreamingQuery:
    """Start a query that processes each micro-batch of `stream_df`, resuming from the checkpoint for `name`.

    The query stops after processing all available data, unless `every` sets a trigger interval such
    as '5 minutes'. After a failure, the incomplete batch is replayed in full. Batches are cached
    because they are read several times; disable `cache_batches` when rereading is just as cheap.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if cache_batches else nullcontext():
            counts = process_batch(batch_df)
        _log.info("Stream %s applied batch %d: %s", name, batch_id, counts)

    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", warehouse.path(f"streams/{name}")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
