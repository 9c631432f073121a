"""Structured Streaming helpers: draining runs and exactly-once batch sinks."""

from plover.streaming.runner import (batch_partition_writer, drain, read_batches,
                                     start_foreach_batch)

__all__ = ["batch_partition_writer", "drain", "read_batches", "start_foreach_batch"]
