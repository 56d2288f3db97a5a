"""Scheduled deletion of temporary crawl data: which objects are due, and what is still there.

Nothing here deletes anything; the jobs list and audit object listings.  The
scheduled folders are a short parameter list, so they are broadcast and
matched by prefix against the (large) listing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def distinct_objects(objects: DataFrame) -> DataFrame:
    """One row per (listed_at, path); repeated rows are copies."""
    return objects.dropDuplicates(["listed_at", "path"])


def folder_table(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The scheduled folders as a small DataFrame."""
    return spark.createDataFrame([(f,) for f in folders], "folder string")


def listing_time(objects: DataFrame, instant: dt.datetime, latest_before: bool) -> dt.datetime | None:
    """``listed_at`` of the latest listing not after ``instant`` (or the earliest at or after it).

    This is one scalar aggregate over the listing times; the chosen time then
    becomes a literal filter that Spark pushes into the scan.
    """
    times = objects.select("listed_at")
    if latest_before:
        row = times.filter(F.col("listed_at") <= F.lit(instant)).agg(F.max("listed_at")).first()
    else:
        row = times.filter(F.col("listed_at") >= F.lit(instant)).agg(F.min("listed_at")).first()
    return row[0] if row is not None else None


def listing_at(objects: DataFrame, instant: dt.datetime, latest_before: bool) -> DataFrame:
    """The distinct objects of the listing chosen by :func:`listing_time` (empty when there is none)."""
    when = listing_time(objects, instant, latest_before)
    if when is None:
        return objects.limit(0)
    return distinct_objects(objects.filter(F.col("listed_at") == F.lit(when)))


def under_folders(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Objects whose path starts with a scheduled folder (exact, case-sensitive prefix)."""
    return listing.join(F.broadcast(folders), F.col("path").startswith(F.col("folder")))


def select_expired(objects: DataFrame, folders: DataFrame, scheduled_at: dt.datetime, delay_s: int,
                   as_of: dt.datetime) -> DataFrame:
    """Objects due for deletion: ``path, folder, size_bytes, due_at`` (none before the deadline)."""
    due_at = scheduled_at + dt.timedelta(seconds=delay_s)
    if as_of < due_at:
        return objects.limit(0).select("path", F.lit(None).cast("string").alias("folder"), "size_bytes",
                                       F.lit(due_at).alias("due_at"), "last_modified")
    listing = listing_at(objects, due_at, latest_before=True)
    due = under_folders(listing, folders)
    return due.select("path", "folder", "size_bytes", F.lit(due_at).alias("due_at"), "last_modified")


def verify_deletion(objects: DataFrame, folders: DataFrame, scheduled_at: dt.datetime,
                    check_delay_s: int) -> DataFrame:
    """Per folder, objects still present in the first listing after the check delay; clean folders report 0."""
    check_at = scheduled_at + dt.timedelta(seconds=check_delay_s)
    when = listing_time(objects, check_at, latest_before=False)
    if when is None:
        return folders.limit(0).select("folder", F.lit(None).cast("timestamp").alias("listed_at"),
                                       F.lit(0).cast("long").alias("remaining"),
                                       F.lit(0).cast("long").alias("remaining_bytes"), F.lit(True).alias("clean"))
    listing = distinct_objects(objects.filter(F.col("listed_at") == F.lit(when)))
    present = under_folders(listing, folders).groupBy("folder").agg(
        F.count(F.lit(1)).alias("remaining"), F.sum("size_bytes").alias("remaining_bytes"))
    out = folders.withColumn("listed_at", F.lit(when)).join(present, "folder", "left")
    remaining = F.coalesce("remaining", F.lit(0)).cast("long")
    return out.select("folder", "listed_at", remaining.alias("remaining"),
                      F.coalesce("remaining_bytes", F.lit(0)).cast("long").alias("remaining_bytes"),
                      (remaining == 0).alias("clean"))


def deletion_audit(objects: DataFrame, folders: DataFrame, scheduled_at: dt.datetime, delay_s: int,
                   check_delay_s: int, as_of: dt.datetime) -> DataFrame:
    """Per folder: objects due, their bytes, deleted, failed to delete, and rewritten after scheduling."""
    due = select_expired(objects, folders, scheduled_at, delay_s, as_of)
    check_at = scheduled_at + dt.timedelta(seconds=check_delay_s)
    check = under_folders(listing_at(objects, check_at, latest_before=False), folders).select(
        "folder", "path", F.col("last_modified").alias("_check_modified"))
    joined = due.join(check.drop("folder"), "path", "left")
    per_due = joined.groupBy("folder").agg(
        F.count(F.lit(1)).alias("due"), F.sum("size_bytes").alias("due_bytes"),
        F.count_if(F.col("_check_modified").isNull()).alias("deleted"),
        F.count_if(F.col("_check_modified") == F.col("last_modified")).alias("failed"))
    rewritten = check.filter(F.col("_check_modified") > F.lit(scheduled_at)).groupBy("folder").agg(
        F.count(F.lit(1)).alias("rewritten"))
    out = folders.join(per_due, "folder", "left").join(rewritten, "folder", "left")
    cols = ["due", "due_bytes", "deleted", "failed", "rewritten"]
    return out.select("folder", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
