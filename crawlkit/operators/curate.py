"""Deduplication, keyed merge (upsert), merge metrics, duplicates and Z-order layout.

Ordering rule for "newest fetch wins": ``fetched_at``, ``content_hash``, ``url``,
``record_id``, all descending with nulls lowest.  ``max`` over a struct whose
leading fields are those columns implements exactly that order (Spark orders
structs field by field with nulls first), and as an aggregate it combines
map-side before the shuffle, so a key with many fetches never gathers its rows
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit import schemas
from crawlkit.functions.text import sha256_hex
from crawlkit.functions.urls import key_host, reject_reason, url_key
from crawlkit.session import shared_base

NEWEST_FIRST = ["fetched_at", "content_hash", "url", "record_id"]

ACTIONS = ["inserted", "updated", "refreshed", "stale", "retained"]


def distinct_records(crawl: DataFrame, parallelism: int | None = None) -> DataFrame:
    """One row per ``record_id`` (redelivered copies are identical rows)."""
    if parallelism:
        crawl = crawl.repartition(parallelism, "record_id")
    return crawl.dropDuplicates(["record_id"])


def keyed_records(crawl: DataFrame) -> DataFrame:
    """Crawl rows with a usable URL, keyed, with host and ``content_hash`` added; copies stay.

    Columns follow the curated table: ``url_key`` first, the crawl columns,
    then ``host`` and ``content_hash``.  Merges take these rows as they are:
    copies of a record are equal, so keeping the best row per key removes them
    and page bodies are shuffled once.
    """
    rows = crawl.filter(reject_reason(F.col("url")).isNull())
    keyed = rows.withColumn("url_key", url_key(F.col("url")))
    keyed = keyed.withColumn("host", key_host(F.col("url_key"))).withColumn(
        "content_hash", sha256_hex(F.col("body"))
    )
    return keyed.select(*schemas.CURATED_COLUMNS)


def accepted_records(crawl: DataFrame) -> DataFrame:
    """:func:`keyed_records` with one row per ``record_id``.

    Copies go after hashing, so jobs that need only the hash never shuffle a body.
    """
    return distinct_records(keyed_records(crawl))


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[str] = NEWEST_FIRST,
              count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row that is largest by ``order`` (all descending, nulls lowest).

    Whole rows are chosen, never column by column, so a newer row with a null
    column cannot revive an older value.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    aggs = [F.max(F.struct(*order, *rest)).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[f"_best.{c}" for c in order], *[f"_best.{c}" for c in rest]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols).select(*[c for c in df.columns], *([count_as] if count_as else []))


def deduplicate(df: DataFrame, keys: Sequence[str] = ("url_key",), order: Sequence[str] = NEWEST_FIRST) -> DataFrame:
    """One row per key, newest fetch first; rows with a null key are rejected."""
    keys = list(keys)
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return keep_best(df.filter(cond), keys, order)


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("url_key",)) -> DataFrame:
    """Merge ``incoming`` into ``existing`` on ``keys``; returns whole kept rows plus ``action``.

    Both sides are deduplicated first (newest wins).  ``inserted``: new key;
    ``retained``: no incoming row; ``stale``: incoming not later than existing
    (existing kept); ``updated``: later with a different ``content_hash``;
    ``refreshed``: later with the same hash (null-safe).  Replaying a batch
    yields only ``stale`` and ``retained``.

    The two aggregations leave both sides hash-partitioned on the key, so the
    full outer join adds no further exchange.
    """
    keys = list(keys)
    cols = [c for c in existing.columns]
    ex = deduplicate(existing.select(*cols), keys)
    inc = deduplicate(incoming.select(*cols), keys)
    value_cols = [c for c in cols if c not in keys]
    e = ex.select(*keys, F.struct(*value_cols).alias("_e"))
    i = inc.select(*keys, F.struct(*value_cols).alias("_i"))
    j = e.join(i, keys, "full_outer")
    action = (
        F.when(F.col("_e").isNull(), F.lit("inserted"))
        .when(F.col("_i").isNull(), F.lit("retained"))
        .when(F.col("_i.fetched_at") <= F.col("_e.fetched_at"), F.lit("stale"))
        .when(~F.col("_i.content_hash").eqNullSafe(F.col("_e.content_hash")), F.lit("updated"))
        .otherwise(F.lit("refreshed"))
    )
    j = j.withColumn("action", action)
    kept = F.when(F.col("action").isin("inserted", "updated", "refreshed"), F.col("_i")).otherwise(F.col("_e"))
    return j.select(*keys, kept.alias("_k"), "action").select(
        *keys, *[F.col(f"_k.{c}").alias(c) for c in value_cols], "action"
    ).select(*cols, "action")


def merge_metrics(merged: DataFrame, by: Sequence[str] = ("host",)) -> DataFrame:
    """Rows per merge action and grouping columns: ``(*by, action, n)``."""
    return merged.groupBy(*by, "action").agg(F.count(F.lit(1)).alias("n"))


def content_duplicates(dedup: DataFrame) -> DataFrame:
    """Keys whose newest content equals another key's, with the keeper (smallest key) of each group.

    Only group-level aggregates (min key and size) travel through the shuffle;
    members are matched back with a join, so a hash shared by millions of keys
    never becomes one array.
    """
    rows = dedup.filter(F.col("content_hash").isNotNull()).select("url_key", "content_hash")
    groups = rows.groupBy("content_hash").agg(
        F.min("url_key").alias("kept_url_key"), F.count(F.lit(1)).alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return rows.join(groups, "content_hash").filter(F.col("url_key") != F.col("kept_url_key")).select(
        "url_key", "content_hash", "kept_url_key", "group_size"
    )


def dense_rank_global(df: DataFrame, col: str, rank_col: str) -> DataFrame:
    """Distinct values of ``col`` with their 0-based dense rank, without a single-partition window.

    Values are range-partitioned and sorted; each partition numbers its rows
    locally, and a tiny per-partition count table turns local numbers into
    global ranks.  The sorted values are checkpointed so the numbering is
    computed once.
    """
    spark = df.sparkSession
    shared_base(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    vals = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    ordered = vals.repartitionByRange(n, "_v").sortWithinPartitions("_v")
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    ranked = ordered.join(F.broadcast(offsets), "_pid").select(
        F.col("_v").alias(col), (F.col("_off") + F.col("_local")).alias(rank_col)
    )
    return ranked


def interleave_bits(a: str, b: str, bits: int = 31) -> F.Column:
    """Z-value of two non-negative ranks: bit i of ``b`` to bit 2i, bit i of ``a`` to bit 2i+1."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.col(b).bitwiseAND(F.shiftleft(F.lit(1).cast("long"), i)), i))
        z = z.bitwiseOR(F.shiftleft(F.col(a).bitwiseAND(F.shiftleft(F.lit(1).cast("long"), i)), i + 1))
    return z


def zorder(df: DataFrame, host_col: str = "host", time_col: str = "fetched_at") -> DataFrame:
    """Add ``host_rank``, ``hour_rank`` (0-based dense ranks) and their interleaved ``z``."""
    hours = df.withColumn("_hour", F.date_trunc("hour", F.col(time_col)))
    host_ranks = dense_rank_global(hours, host_col, "host_rank")
    hour_ranks = dense_rank_global(hours, "_hour", "hour_rank")
    out = hours.join(host_ranks, host_col, "left").join(hour_ranks, "_hour", "left")
    out = out.withColumn("z", interleave_bits("host_rank", "hour_rank"))
    return out.drop("_hour")


def write_zordered(df: DataFrame, path: str, n_files: int) -> None:
    """Write rows in ascending ``z``; each file holds one contiguous ``z`` range."""
    df.repartitionByRange(n_files, "z").sortWithinPartitions("z").write.mode("errorifexists").parquet(path)
