"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes the documents that the stage before it kept and returns those it keeps,
with the same columns; the last returns the shards.  ``run`` writes each result to the
shared folder before the next stage reads it, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlkit.llm import decontamination, mixing, queries, simhash, tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; texts without letters go."""
    # other columns travel as one, so none of them can clash with the prediction's
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("_rest")
    found = queries.predict_languages(docs.select("text", rest), docs)
    return found.where("lang_pred <> 'und'").select("text", "_rest.*").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the smallest doc_id, of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as the schedule takes it, rounded to whole documents."""
    sizes, pieces = mixing.mix(docs)
    times = sizes.join(pieces.groupBy("row_id").agg(F.sum("words").alias("taken")), "row_id").groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"))
    times = times.where("_times > 0").select(F.col("doc_id").alias("_id"), "_times")
    mixed = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the mix."""
    return queries.shard_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.kept(stage(spark, docs, sf_dir))
    return docs
