"""Tables that operators keep in the shared folder while they run, and bounded ways to number rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, functions as F

from crawlkit.session import shared_base


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor costs only the tasks that read the table, and
    later steps see the same rows however often they run.
    """
    path = f"{shared_base(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, for use in higher-order functions."""
    return F.transform(F.array(value), body)[0]


def with_offset(df: DataFrame, keys: list[str], order: list, size: str | Column, name: str,
                rows_per_bucket: int = 5_000) -> DataFrame:
    """Adds ``name``: the sum of ``size`` over the rows before this one in its group of ``keys``.

    ``order`` decides the order and must hold a hash that spreads the rows: its first
    column's range is cut into buckets, each bucket is summed on its own and starts where
    the buckets before it end.  No task sees more of a group than a bucket, so a group may
    hold any share of the table.
    """
    size = F.col(size) if isinstance(size, str) else size
    buckets = max(1, -(-df.count() // rows_per_bucket))
    spread = df.withColumn("_bucket", F.floor((order[0].cast("double") / 2.0**64 + 0.5) * buckets)).withColumn("_size", size)
    group = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys] + [F.col(k).isNull() for k in keys]
    spread = spread.withColumn("_group", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(group)]))
    sums = spread.groupBy("_group", "_bucket").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_group", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_group", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        spread.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
        .join(starts, ["_group", "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_group", "_bucket", "_size", "_inside", "_start")
    )
