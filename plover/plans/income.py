"""Income classification: distributed training, evaluation and batch scoring.

The label is ``income_bracket`` with surrounding spaces and one trailing dot
removed; ``>50K`` is positive.  Features are every other column except the
row id and split: text values trimmed (``?`` is a category of its own),
one-hot encoded, beside the numeric columns.  The model is an MLlib pipeline
ending in logistic regression, saved to a folder for batch scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plover.functions.json import is_json_object_text, strict_json
from plover.operators.counting import global_row_number
from plover.session import configure_json, new_run_dir
from plover.sources.files import read_stored, read_table
from plover.sources.messages import table_stream
from plover.streaming.runner import batch_partition_writer, drain, read_batches, start_foreach_batch

NUMERIC_FEATURES = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL_FEATURES = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
                        "gender", "native_region"]
POSITIVE = ">50K"
NEGATIVE = "<=50K"


def prepare(rows: DataFrame) -> DataFrame:
    """Trimmed categorical values and, when the label column is present, a 0/1 ``label``."""
    out = rows.select("*", *[F.trim(F.col(c)).alias(f"_{c}") for c in CATEGORICAL_FEATURES])
    for c in CATEGORICAL_FEATURES:
        out = out.drop(c).withColumnRenamed(f"_{c}", c)
    if "income_bracket" in rows.columns:
        label = F.regexp_replace(F.trim("income_bracket"), r"\.$", "")
        out = out.withColumn("label", (label == POSITIVE).cast("double"))
    return out


def income_pipeline(max_iter: int = 100, reg_param: float = 0.001) -> Pipeline:
    """Indexing, one-hot encoding, assembling, scaling and logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    stages = [StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
              OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
              VectorAssembler(inputCols=[*NUMERIC_FEATURES, *encoded], outputCol="raw_features",
                              handleInvalid="keep"),
              StandardScaler(inputCol="raw_features", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                                 regParam=reg_param)]
    return Pipeline(stages=stages)


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("p_positive", vector_to_array("probability")[1])


def train_and_evaluate(rows: DataFrame, model_dir: str, pipeline: Pipeline | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit on the train split, save the model to ``model_dir``, evaluate on eval."""
    data = prepare(rows)
    train = data.where(F.col("split") == "train")
    evaluation = data.where(F.col("split") == "eval")
    model = (pipeline or income_pipeline()).fit(train)
    model.write().overwrite().save(model_dir)
    scored = positive_probability(model.transform(evaluation)).persist()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    correct = ((F.col("p_positive") >= 0.5).cast("double") == F.col("label")).cast("double")
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"),
                       F.avg("label").alias("pos")).first()
    n_train = train.count()
    scored.unpersist()
    spark = rows.sparkSession
    baseline = max(stats["pos"], 1 - stats["pos"]) if stats["n"] else None
    metrics = spark.createDataFrame(
        [(n_train, stats["n"], baseline, stats["accuracy"], auc)],
        "train_rows bigint, eval_rows bigint, baseline_accuracy double, accuracy double, auc double")
    return model, metrics


def train_income_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on census train rows, save the model, and report eval metrics (one row)."""
    run = new_run_dir(spark, "income_model")
    _, metrics = train_and_evaluate(read_table(spark, tables_dir, "census_rows"), f"{run}/model")
    return metrics


def parse_instances(requests: DataFrame) -> DataFrame:
    """Validate and type JSON instances: adds ``status`` and one column per feature.

    An instance is valid when it is a strict JSON object holding every feature,
    the numeric ones as JSON integers and the rest as strings.
    """
    doc = F.when(is_json_object_text("instance"), strict_json("instance"))
    df = requests.withColumn("_doc", doc)
    valid = F.col("_doc").isNotNull()
    cols = []
    for c in NUMERIC_FEATURES:
        v = F.try_variant_get("_doc", f"$.{c}", "variant")
        valid = valid & F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        cols.append(F.try_variant_get("_doc", f"$.{c}", "bigint").alias(c))
    for c in CATEGORICAL_FEATURES:
        v = F.try_variant_get("_doc", f"$.{c}", "variant")
        valid = valid & (F.schema_of_variant(v) == "STRING")
        cols.append(F.try_variant_get("_doc", f"$.{c}", "string").alias(c))
    valid = F.coalesce(valid, F.lit(False))
    return df.select("request_id", F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"), *cols)


def predictions(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One row per JSON instance: (request_id, status, label, probability); the last two are NULL if it is invalid."""
    scored = positive_probability(model.transform(prepare(parse_instances(requests))))
    scored = scored.select("request_id", "status", F.when(F.col("status") == "ok", F.col("p_positive")).alias("probability"))
    label = F.when(F.col("probability") >= 0.5, F.lit(POSITIVE)).when(F.col("probability").isNotNull(), F.lit(NEGATIVE))
    return scored.select("request_id", "status", label.alias("label"), "probability")


def batch_predict(model_dir: str, requests: DataFrame) -> DataFrame:
    """Score JSON instances with a saved model: (request_id, status, label, probability)."""
    configure_json(requests.sparkSession)
    return predictions(PipelineModel.load(model_dir), requests)


DEPLOYMENTS_SCHEMA = "version string, deployed_at timestamp"

REQUEST_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("instance", T.StringType())])

SCORED_SCHEMA = "request_id bigint, version string, status string, label string, probability double"


def version_dir(model_dir: str, version: str) -> str:
    """Where ``version`` of the model at ``model_dir`` is saved."""
    return f"{model_dir}/versions/{version}"


def deploy(spark: SparkSession, model_dir: str, version: str) -> None:
    """Let running scoring jobs use the saved ``version`` from their next batch on."""
    now = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("deployed_at"))
    now.coalesce(1).write.mode("append").parquet(f"{model_dir}/deployments")


def deployed_version(spark: SparkSession, model_dir: str) -> str:
    """The version deployed last."""
    version = read_stored(spark, f"{model_dir}/deployments", DEPLOYMENTS_SCHEMA).agg(F.max_by("version", "deployed_at")).first()[0]
    if version is None:
        raise ValueError(f"no version of {model_dir} is deployed")
    return version


def start_scoring(spark: SparkSession, model_dir: str, requests_dir: str, output_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a stream that scores requests with the deployed version of a saved model and appends the predictions.

    Every batch is scored by a single version.  If it has to be repeated after a stop, the
    new attempt replaces all that the first one wrote.
    """
    configure_json(spark)
    write = batch_partition_writer(output_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = deployed_version(spark, model_dir)
        scored = predictions(PipelineModel.load(version_dir(model_dir, version)), batch)
        write(scored.withColumn("version", F.lit(version)), batch_id)

    return start_foreach_batch(table_stream(spark, requests_dir, REQUEST_SCHEMA), sink, checkpoint, available_now=available_now)


def model_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score requests as they arrive, the second half of them after a new model version was deployed."""
    run, census = new_run_dir(spark, "model_rollout"), read_table(spark, tables_dir, "census_rows")
    model, topic = f"{run}/income", f"{run}/requests"
    for version, settings in [("v1", {}), ("v2", {"reg_param": 0.003})]:
        train_and_evaluate(census, version_dir(model, version), income_pipeline(**settings))
    requests = global_row_number(read_table(spark, tables_dir, "predict_requests"), [F.col("request_id")], "_place")
    first = F.col("_place") <= requests.count() // 2
    for version, part in [("v1", first), ("v2", ~first)]:
        deploy(spark, model, version)
        requests.where(part).select("request_id", "instance").write.mode("append").parquet(topic)
        drain(start_scoring(spark, model, topic, f"{run}/predictions", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/predictions", SCORED_SCHEMA)


def score_requests_job(spark: SparkSession, model_dir: str, requests_path: str, output_dir: str) -> DataFrame:
    """Score a file of JSON instances (``request_id``, ``instance``) and write the predictions."""
    predictions = batch_predict(model_dir, spark.read.parquet(requests_path))
    predictions.write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the classifier on ``census_rows`` and score ``predict_requests`` with it."""
    run = new_run_dir(spark, "income_scoring")
    train_and_evaluate(read_table(spark, tables_dir, "census_rows"), f"{run}/model")
    return batch_predict(f"{run}/model", read_table(spark, tables_dir, "predict_requests"))
