"""Profiling nested JSON feeds: flatten to dotted paths, then describe the numeric leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlkit.functions import parsers
from crawlkit.operators.extract import with_parsed_columns
from crawlkit.session import shared_base

_FLAT_DDL = "leaves array<struct<item:int,path:string,json_type:string,value:string>>"


def _flatten(body: str | None) -> tuple:
    return (parsers.flatten_array_items(body),)


def flatten_json(df: DataFrame, col: str = "body", keys: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Long form of the object elements of JSON-array bodies: ``*keys, item, path, json_type, value``.

    Nested objects are followed with dotted paths (keys holding dots are kept
    as they are); arrays are leaves rendered as compact JSON; numbers keep the
    text they were written with.  Invalid or non-array bodies give no rows.
    """
    parsed = with_parsed_columns(df.select(*keys, col), [col], _FLAT_DDL, _flatten)
    return parsed.select(*keys, F.explode("leaves").alias("l")).select(*keys, "l.*")


def flatten_struct(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns become flat columns named by their dotted path; arrays and maps stay whole.

    This is the wide form for feeds with a fixed schema; the projection is
    plain column access, so Spark prunes nested fields at the scan.
    """
    cols = []

    def walk(prefix: list[str], typ: StructType) -> None:
        for field in typ.fields:
            path = [*prefix, field.name]
            if isinstance(field.dataType, StructType):
                walk(path, field.dataType)
            else:
                ref = F.col("`" + path[0].replace("`", "``") + "`")
                for name in path[1:]:
                    ref = ref.getField(name)
                cols.append(ref.alias(sep.join(path)))

    walk([], df.schema)
    return df.select(*cols)


def describe_numeric(values: DataFrame, by: str = "path", value: str = "v") -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max per group.

    Moments come from one partial aggregation.  Quartiles are exact: equal
    values are counted first, the distinct ones are range-partitioned by group
    and value, and running counts within each partition plus the counts of the
    partitions before it give every value its ranks.  A group that holds most
    rows is so spread over many tasks.
    """
    spark = values.sparkSession
    shared_base(spark)
    vals = values.filter(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("_v"))
    stats = vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("count"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"), F.max("_v").alias("max"))
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    pieces = vals.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(n, by, "_v")
    # written once, so both uses see the same partitions
    pieces = pieces.withColumn("_piece", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.groupBy(by, "_piece").agg(F.sum("_n").alias("_rows")).select(
        by, "_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    running = F.sum("_n").over(Window.partitionBy(by, "_piece").orderBy("_v"))
    ranked = pieces.withColumn("_end", running).join(offsets, [by, "_piece"]).join(stats.select(by, "count"), by)
    ranked = ranked.withColumn("_end", F.col("_end") + F.col("_offset"))
    at = lambda rank: (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end"))
    pos = {k: (F.col("count") - 1) * F.lit(p) for k, p in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items()}
    picks = ranked.groupBy(by).agg(*[
        F.max(F.when(at(edge(p)), F.col("_v"))).alias(f"_{k}_{end}")
        for k, p in pos.items() for end, edge in (("lo", F.floor), ("hi", F.ceil))])
    out = stats.join(picks, by)
    for k, p in pos.items():
        lo, hi = F.col(f"_{k}_lo"), F.col(f"_{k}_hi")
        out = out.withColumn(k, lo + (hi - lo) * (p - F.floor(p)))
    std = F.when(F.col("count") > 1, F.col("std"))
    return out.select(by, F.col("count").cast("long"), "mean", std.alias("std"), "min", "q25", "q50", "q75", "max")


def schema_history(responses: DataFrame) -> DataFrame:
    """Paths of each feed by round, with their share, types and change since the feed's previous round.

    ``responses(feed, round_id, body)`` holds JSON arrays; rounds without any object are skipped.
    Only counts of paths meet in a feed, never its items.
    """
    ddl = "items bigint, leaves array<struct<item:int,path:string,json_type:string>>"
    parsed = with_parsed_columns(responses.select("feed", "round_id", "body"), ["body"], ddl, parsers.flatten_feed).drop("body")
    # one row for each path of a response
    per_path = F.transform(F.array_distinct("leaves.path"), lambda p: F.struct(
        p.alias("path"), F.size(F.array_distinct(F.transform(F.filter("leaves", lambda x: x["path"] == p), lambda x: x["item"]))).alias("n"),
        F.array_distinct(F.transform(F.filter("leaves", lambda x: x["path"] == p), lambda x: x["json_type"])).alias("types")))
    counted = parsed.where("items > 0").select("feed", "round_id", "items", per_path.alias("paths"))
    path = F.concat(F.array(F.struct(F.lit(None).cast("string").alias("path"), F.col("items").cast("int").alias("n"), F.array().cast("array<string>").alias("types"))), "paths")
    sums = counted.select("feed", "round_id", F.explode(path).alias("p")).groupBy("feed", "round_id", "p.path").agg(
        F.sum("p.n").alias("items"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("p.types")))).alias("types"))
    totals = sums.where("path is null").select("feed", "round_id", F.col("items").alias("total"))
    order = Window.partitionBy("feed").orderBy("round_id")
    rounds = totals.withColumn("previous", F.lag("round_id").over(order)).withColumn("next", F.lead("round_id").over(order))
    paths = sums.where("path is not null")
    now = paths.select("feed", "round_id", "path", "items", F.array_join("types", ",").alias("types"))
    before = paths.join(rounds, ["feed", "round_id"]).where("next is not null").select(
        "feed", F.col("next").alias("round_id"), "path", F.array_join("types", ",").alias("old"))
    both = now.join(before, ["feed", "round_id", "path"], "full").join(rounds, ["feed", "round_id"])
    change = (F.when(F.col("previous").isNull(), F.lit(None)).when(F.col("old").isNull(), "new").when(F.col("types").isNull(), "lost")
              .when(F.col("old") != F.col("types"), "changed").otherwise("same"))
    items = F.coalesce("items", F.lit(0)).cast("long")
    return both.select("feed", "round_id", "path", items.alias("items"), (items / F.col("total")).alias("share"),
                       F.coalesce("types", F.lit("")).alias("types"), change.alias("change"))
