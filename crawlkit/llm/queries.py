"""Reports over a folder of tables, one for each operator: every row of the table, in a fixed set of columns."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crawlkit.llm import credentials, decontamination, language, licenses, main_text as pages_text, mixing, repeats, sharding, simhash, tables, toxicity, vectors
from crawlkit.session import new_output_dir

SHARDS = 8


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def _bucket(n: int) -> Column:
    """A fixed split of the documents, by the checksum of doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(0))


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document, with places of the plain licence names."""
    found = licenses.scan_licenses(_documents(spark, base_dir))
    base = F.filter("matches", lambda m: m["base"])
    names = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m["start"])).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"), "matches")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    documents = _documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(_bucket(3) != 1)
    restorer = toxicity.Restorer(toxicity.letter_counts(documents))
    marks, base = toxicity.learn_words(documents, labels, restorer)
    return toxicity.score(documents, restorer, marks, base).select(
        "doc_id", (_bucket(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of near-equal vectors within each label."""
    return vectors.near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def text_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, base_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely credentials in every document, from a ledger with one entry for each distinct text.

    Set ``spark.crawlkit.credentialLedger`` to a shared folder to keep the ledger, so that later
    runs scan only new texts.  Without it each run starts a new one and scans every text.
    """
    versions = _documents(spark, base_dir).select(F.col("doc_id").alias("path_id"), "text")
    found = credentials.scan_with_ledger(versions, spark.conf.get("spark.crawlkit.credentialLedger", None) or new_output_dir(spark, "credential-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    plain = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select(
        F.col("path_id").alias("doc_id"), *map(count, ("assign", "access", "hex")),
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = pages_text.extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


@functools.cache
def _pieces() -> list[str]:
    return language.read_pieces()


def predict_languages(documents: DataFrame, learn: DataFrame) -> DataFrame:
    """``documents`` with the language predicted from the pieces counted in ``learn``."""
    langs, table = language.train(learn, _pieces())
    return language.identify(documents, langs, table, _pieces())


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from learning."""
    documents = _documents(spark, base_dir)
    found = predict_languages(documents.select("doc_id", "text"), documents.where(_bucket(5) != 0))
    return found.select("doc_id", (_bucket(5) == 0).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    documents, pieces = mixing.mix(_documents(spark, base_dir))
    taken = pieces.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def shard_documents(documents: DataFrame) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("grown_shard", sharding.choose_shard(F.col("doc_id"), sharding.even_tree(SHARDS + 1)))
    return sharding.assign_shards(tables.kept(rows), "doc_id", sharding.even_tree(SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(_documents(spark, base_dir))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.find_leaks(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that every document loses because its passages of 200 bytes occur more than once."""
    found = repeats.remove_repeats(_documents(spark, base_dir).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
