"""Thumbnails of uploaded images named by storage notifications.

A notification names ``bucketId`` and ``objectId``; its object is the stored
file with exactly that bucket and name.  Each finished-upload notice gives one
row named ``'thumbnail -' + objectId`` with status ``ok``, ``missing_attribute``,
``missing_object`` or ``corrupt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.images import thumbnail_column
from plover.sources.files import read_table

FINALIZE = "OBJECT_FINALIZE"
THUMBNAIL_PREFIX = "thumbnail -"


def object_notification(attributes: Column | str) -> list[Column]:
    """``bucket``, ``object`` and output ``name`` read from notification attributes."""
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    obj = F.try_element_at(attrs, F.lit("objectId"))
    return [F.try_element_at(attrs, F.lit("bucketId")).alias("bucket"), obj.alias("object"),
            F.concat(F.lit(THUMBNAIL_PREFIX), obj).alias("name")]


def finalized_notices(notices: DataFrame) -> DataFrame:
    """One row per finished-upload message id: (message_id, bucket, object, name)."""
    finals = notices.where(F.try_element_at("attributes", F.lit("eventType")) == FINALIZE)
    return finals.select("message_id", *object_notification("attributes")).distinct()


def object_fetch(notices: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach to each notice the content of the object it names (NULL when none).

    Names are matched first, without any content; the newest generation wins when a
    name was uploaded more than once.  Content is then fetched for the matched objects only.
    """
    names = objects.select(F.col("bucket").alias("_b"), F.col("name").alias("_n"), "generation", "object_id")
    matched = (notices.join(names, (F.col("bucket") == F.col("_b")) & (F.col("object") == F.col("_n")), "left")
               .groupBy(*notices.columns).agg(F.max_by("object_id", "generation").alias("_object")))
    content = objects.select(F.col("object_id").alias("_id"), "content")
    wanted = content.join(matched.select("_object").distinct(), F.col("_id") == F.col("_object"), "left_semi")
    return matched.join(wanted, F.col("_object") == F.col("_id"), "left").drop("_object", "_id")


def thumbnail_rows(notices: DataFrame, objects: DataFrame, width: int = 300, height: int = 300) -> DataFrame:
    fetched = object_fetch(notices, objects)
    missing_attr = F.col("bucket").isNull() | F.col("object").isNull()
    made = fetched.withColumn("_t", F.when(~missing_attr & F.col("content").isNotNull(),
                                           thumbnail_column("content", width, height)))
    status = (F.when(missing_attr, F.lit("missing_attribute"))
              .when(F.col("content").isNull(), F.lit("missing_object"))
              .otherwise(F.col("_t.status")))
    return made.select("message_id", "name", status.alias("status"), F.col("_t.width").alias("width"),
                       F.col("_t.height").alias("height"), F.col("_t.n_channels").alias("n_channels"),
                       F.col("_t.data").alias("data"))


def thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 300 x 300 thumbnail, or an error row, per finished-upload notice."""
    notices = finalized_notices(read_table(spark, tables_dir, "upload_notices"))
    return thumbnail_rows(notices, read_table(spark, tables_dir, "stored_objects"))


def thumbnails_job(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Store the thumbnails under their names in ``output_dir`` (Parquet, by status)."""
    rows = thumbnails(spark, tables_dir)
    rows.write.mode("overwrite").partitionBy("status").parquet(output_dir)
    return spark.read.parquet(output_dir)
