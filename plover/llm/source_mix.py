"""Mixing a corpus from its sources in chosen proportions.

Each source gets a target in words.  A target beyond the source's own size means
that documents repeat: every document first gets the whole copies that are certain,
and Pareto order sampling picks those that get one more.  It ranks documents by

    (u / (1 - u)) / (p / (1 - p))

with ``u`` a random number fixed by the document and ``p`` its inclusion
probability, and takes them from the lowest rank on until the words that remain are
used up.  So the size of the sample is fixed although probabilities differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plover.llm.text import word_count
from plover.session import new_run_dir
from plover.sources.files import read_table

#: Ranks are first summed in this many steps a source; only the step that holds the limit is sorted.
RANK_STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Target words per source, from a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn, over and over.
    Together they get ``share`` times all words, none more than ``most`` times its own;
    what a full source can't take goes to the others by weight.  In order of size per
    weight the full sources come first, so running sums give the level at which the
    others stand.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                        (turn % len(weights) + 1).cast("int")))
                .withColumn("_cap", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levels = weighted.withColumn("_level", level).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("weight"))
    rest = F.max(F.when(~F.col("_full"), F.col("_level"))).over(Window.partitionBy())
    return levels.select("source", "source_size",
                         F.when(F.col("_full"), F.col("_cap")).otherwise(rest * F.col("weight")).alias("target"))


def sized_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` with ``size`` in words and ``draw``, a random number that ``doc_id`` and ``seed`` fix."""
    draw = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.withColumns({"size": word_count(F.col("text")), "draw": draw})


def _rank(chance: Column) -> Column:
    """Pareto rank between 0 and 1: q / (1 + q) for odds q, so that it can be counted in even steps.

    The odds of an extra copy grow with the length of short texts, so fragments are
    repeated less.  Documents without words have no rank.
    """
    u = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) / (chance / (1 - chance) * F.col("size") / (F.col("size") + 50.0))
    return F.when((F.col("size") > 0) & (chance > 0), odds / (1 + odds))


def plan_mix(sized: DataFrame, weights: list[float], share: float, most: float, work_dir: str) -> DataFrame:
    """What :func:`apply_mix` needs to know of each source, one row per source.

    ``sized`` needs ``source, size, draw``; see :func:`source_targets` for the rest.
    ``whole`` copies are certain, ``chance`` is that of one more, and ``last_rank`` and
    ``last_draw`` tell the last document that gets it.

    The small tables are written to ``work_dir``: their size is then known, and Spark
    broadcasts them if it is below its threshold.
    """
    spark = sized.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir.rstrip('/')}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir.rstrip('/')}/{name}")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
                     .withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.col("whole"))
                     .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                     .withColumnRenamed("source", "of"), "targets")
    ranked = (sized.select("source", "size", "draw").join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("rank", _rank(F.col("chance"))).where("rank IS NOT NULL")
              .withColumn("step", F.least(F.floor(F.col("rank") * RANK_STEPS), F.lit(RANK_STEPS - 1))))
    before = Window.partitionBy("of").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    limits = stored(ranked.groupBy("of", "step").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                    .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
                    .where("before < rest AND before + words >= rest")
                    .select(F.col("of").alias("_of"), F.col("step").alias("_step"), "before"), "limits")
    upto = Window.partitionBy("of").orderBy("rank", "draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (ranked.join(limits, F.col("of").eqNullSafe(F.col("_of")) & (F.col("step") == F.col("_step")))
             .withColumn("sum", F.col("before") + F.sum("size").over(upto))
             .groupBy("of", "step").agg(F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("rest"), F.struct("rank", "draw"))).alias("last"))
             .select(F.col("of").alias("_of"), F.coalesce("last.rank", F.col("step") / RANK_STEPS).alias("last_rank"),
                     F.coalesce("last.draw", F.lit(-1 << 63)).alias("last_draw")))
    return stored(targets.join(taken, F.col("of").eqNullSafe(F.col("_of")), "left")
                  .select("of", "source_size", "target", "whole", "chance",
                          F.coalesce("last_rank", F.lit(0.0)).alias("last_rank"), F.coalesce("last_draw", F.lit(0)).alias("last_draw")), "plan")


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted) to each row of ``sized``."""
    joined = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("_rank", _rank(F.col("chance")))
    extra = (F.col("_rank") < F.col("last_rank")) | ((F.col("_rank") == F.col("last_rank")) & (F.col("draw") <= F.col("last_draw")))
    return (joined.withColumn("copies", F.col("whole") + F.coalesce(extra.cast("long"), F.lit(0)))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("of", "whole", "chance", "last_rank", "last_draw", "_rank", "draw"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float, work_dir: str, seed: int = 17) -> DataFrame:
    """Repeat or leave out rows of ``docs`` so that its sources get their targets; the columns stay as they are.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  A null text has size 0, and null
    is a source like any other.  Documents without words get only the certain copies.
    Rows with the same id share their luck.  The same input and ``seed`` give the same mix.
    """
    named = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")  # other columns may have any name
    sized = sized_documents(named, seed)
    mixed = apply_mix(sized, plan_mix(sized, weights, share, most, work_dir))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to 150% of their words, sources weighing 3, 1 and 2 in turn.

    Word counts are written once, as several passes need them.
    """
    work_dir = new_run_dir(spark, "mix")
    sized_documents(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "size", "draw").write.parquet(f"{work_dir}/sizes")
    sized = spark.read.parquet(f"{work_dir}/sizes")
    mix = apply_mix(sized, plan_mix(sized, [3, 1, 2], 1.5, 2.0, work_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
