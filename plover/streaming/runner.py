"""Running streaming queries with checkpointed, idempotent sinks.

Every sink here writes a micro-batch into its own partition folder
``batch_id=<n>`` with overwrite semantics.  A batch that is retried after a
failure -- Spark replays the same batch id with the same input from its
checkpoint -- overwrites exactly the files it wrote before, so a restart
neither loses nor repeats rows.  Readers see a table partitioned by batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plover.sources.files import read_stored

BatchFn = Callable[[DataFrame, int], None]


def batch_partition_writer(path: str, partition_by: list[str] | None = None,
                           fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A writer of one micro-batch into ``path/batch_id=<n>``, replacing a previous attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{path}/batch_id={batch_id}")
    return write


def start_foreach_batch(stream: DataFrame, fn: BatchFn, checkpoint: str,
                        output_mode: str = "append", available_now: bool = True,
                        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``fn`` called once per micro-batch.

    ``available_now`` processes everything present and stops (a catch-up or
    scheduled run); otherwise the query keeps running on ``processing_time``.
    """
    writer = (stream.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish, and fail on error or after ``timeout_s``, if given."""
    finished = query.awaitTermination(timeout_s)
    if timeout_s is not None and not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by :func:`batch_partition_writer`, without the batch column.

    Returns no rows of ``schema`` when no batch has been written yet.
    """
    return read_stored(spark, path, schema)
