"""Sinks and query management shared by all streaming jobs.

Jobs take an optional trigger ``interval``. Without one they process all available data and return; with one,
such as ``"30 seconds"``, they run a micro-batch at that interval until they are stopped or fail.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.sources.files import Folder
from kerbflow.sources.versioned import BatchId

log = logging.getLogger(__name__)

_POLL_INTERVAL_S = 0.2


def _create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Create a writer that checkpoints to ``checkpoint_dir`` and uses that path as its query name in logs and metrics."""
    return stream_df.writeStream.queryName(urlparse(checkpoint_dir).path).option(
        "checkpointLocation", checkpoint_dir
    )


def parquet_sink(
    stream_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Create a writer that appends a stream to a Parquet dataset with exactly-once semantics."""
    writer = (
        _create_checkpointed_writer(stream_df, checkpoint_dir)
        .format("parquet")
        .option("path", path)
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def batch_sink(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, BatchId], object],
) -> DataStreamWriter:
    """Create a writer that calls ``batch_handler`` on each micro-batch. The last one may be replayed after a crash."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # Batch numbers restart with a new checkpoint, so qualify them with the query id from its metadata.
        query_id = json.loads(
            Folder(batch_df.sparkSession, checkpoint_dir).read_text("metadata")
        )["id"]
        batch_handler(batch_df, BatchId(query_id, batch_number))

    return _create_checkpointed_writer(stream_df, checkpoint_dir).foreachBatch(
        process_batch
    )


def run_streams(
    writers: Iterable[DataStreamWriter], interval: str | None = None
) -> None:
    """Run streaming queries concurrently until all terminate. The first failure stops the rest and is raised."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries, last_logged_batch = queries, {}
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
            if log.isEnabledFor(logging.INFO):
                _log_progress(queries, last_logged_batch)
    finally:
        for query in queries:
            query.stop()


def _log_progress(
    queries: Sequence[StreamingQuery], last_logged_batch: dict[str, int]
) -> None:
    """Log each query's new non-empty batches and update ``last_logged_batch`` in place."""
    for query in queries:
        last_progress = query.lastProgress
        if (
            last_progress
            and last_progress.numInputRows
            and last_progress.batchId > last_logged_batch.get(query.id, -1)
        ):
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_logged_batch.get(
                    query.id, -1
                ):
                    last_logged_batch[query.id] = progress.batchId
                    log.info(
                        "%s: batch %d read %d rows",
                        query.name,
                        progress.batchId,
                        progress.numInputRows,
                    )
