"""plover: batch and streaming data jobs on Apache Spark.

The package is organised by layer:

* ``functions`` -- ``Column -> Column`` building blocks (tokenizers, JSON field
  text, row keys, value parsers).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms (deduplication,
  failsafe loading, late-data panes, wide-column cell operations, images).
* ``sources`` / ``sinks`` -- readers and writers at the edges of a job.
* ``streaming`` -- helpers that run a transform as a Structured Streaming
  query with checkpointed, exactly-once sinks.
* ``plans`` -- the end-to-end jobs and reports, each taking a
  ``SparkSession`` and the folder that holds the input tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
