"""Message topics backed by folders of Parquet files.

A topic is a folder in which producers append files in the message schema;
a subscription is a streaming query over that folder whose checkpoint records
what it has consumed.  Brokers with a Spark connector can replace the folder
source without changing the transforms downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
])


def table_stream(spark: SparkSession, folder: str, schema: T.StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` with a declared schema.

    ``file_glob`` restricts the files read (for a folder shared by several
    tables); ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def message_stream(spark: SparkSession, topic_dir: str, file_glob: str | None = None,
                   extra_fields: list[T.StructField] | None = None) -> DataFrame:
    """Unbounded payloads of a topic, without attributes."""
    return message_stream_attrs(spark, topic_dir, file_glob, extra_fields).drop("attributes")


def message_stream_attrs(spark: SparkSession, topic_dir: str, file_glob: str | None = None,
                         extra_fields: list[T.StructField] | None = None) -> DataFrame:
    """Payloads of a topic with their string attributes.

    ``extra_fields`` declares columns that the delivery adds to the message
    schema, such as the time a message reached the job.
    """
    schema = T.StructType(MESSAGE_SCHEMA.fields + list(extra_fields or []))
    return table_stream(spark, topic_dir, schema, file_glob)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def named_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<tables_dir>/<name>.parquet``, stored as one file or as a folder.

    A folder is streamed directly (new part files become new micro-batches);
    a single file is picked out of the shared folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return table_stream(spark, path, schema, None, max_files_per_trigger)
    return table_stream(spark, tables_dir, schema, f"{name}.parquet", max_files_per_trigger)
