"""Scheduled-deletion jobs over object listings of the crawl's temporary folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crawlkit.operators import retention
from crawlkit.session import new_output_dir
from crawlkit.sources.tables import read_table

UTC = dt.timezone.utc
# The deletion scheduled by the pipeline run under audit.
SCHEDULED_FOLDERS = ["update/seed/", "update/results/"]
SCHEDULED_AT = dt.datetime(2024, 3, 6, 12, 0, tzinfo=UTC)
DELETION_DELAY_S = 86_400
CHECK_DELAY_S = 86_520
AS_OF = dt.datetime(2024, 3, 7, 13, 0, tzinfo=UTC)


def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "storage_objects")


def expired_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects of the scheduled folders whose deletion delay has passed; nothing is deleted."""
    folders = retention.folder_table(spark, SCHEDULED_FOLDERS)
    out = retention.select_expired(_objects(spark, base_dir), folders, SCHEDULED_AT, DELETION_DELAY_S, AS_OF)
    return out.select("path", "folder", "size_bytes", "due_at")


def deletion_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scheduled folder: objects still present after the check delay."""
    folders = retention.folder_table(spark, SCHEDULED_FOLDERS)
    return retention.verify_deletion(_objects(spark, base_dir), folders, SCHEDULED_AT, CHECK_DELAY_S)


def deletion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per folder: objects due, deleted, failed and rewritten; the due list and audit are written."""
    out = new_output_dir(spark, "deletion_audit")
    objects = _objects(spark, base_dir)
    folders = retention.folder_table(spark, SCHEDULED_FOLDERS)
    retention.select_expired(objects, folders, SCHEDULED_AT, DELETION_DELAY_S, AS_OF).write.parquet(f"{out}/due")
    audit = retention.deletion_audit(objects, folders, SCHEDULED_AT, DELETION_DELAY_S, CHECK_DELAY_S, AS_OF)
    audit.write.parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/audit")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_LISTINGS_SQL = """
objs AS (SELECT DISTINCT ON (listed_at, path) * FROM storage_objects),
folders AS (SELECT unnest(['update/seed/', 'update/results/']) AS folder),
due_at AS (SELECT TIMESTAMPTZ '2024-03-06 12:00:00+00' + INTERVAL 86400 SECOND AS t),
due_listing AS (SELECT max(listed_at) AS t FROM objs WHERE listed_at <= (SELECT t FROM due_at)),
check_listing AS (SELECT min(listed_at) AS t FROM objs
                  WHERE listed_at >= TIMESTAMPTZ '2024-03-06 12:00:00+00' + INTERVAL 86520 SECOND),
due AS (SELECT o.path, f.folder, o.size_bytes, (SELECT t FROM due_at) AS due_at, o.last_modified
        FROM objs o JOIN folders f ON starts_with(o.path, f.folder)
        WHERE o.listed_at = (SELECT t FROM due_listing)
          AND TIMESTAMPTZ '2024-03-07 13:00:00+00' >= (SELECT t FROM due_at)),
chk AS (SELECT o.path, f.folder, o.size_bytes, o.last_modified, o.listed_at
        FROM objs o JOIN folders f ON starts_with(o.path, f.folder)
        WHERE o.listed_at = (SELECT t FROM check_listing))"""

EXPIRED_OBJECTS_SQL = f"""
WITH {_LISTINGS_SQL}
SELECT path, folder, size_bytes, due_at FROM due
"""

DELETION_VERIFICATION_SQL = f"""
WITH {_LISTINGS_SQL}
SELECT f.folder, (SELECT t FROM check_listing) AS listed_at,
       count(c.path)::BIGINT AS remaining, coalesce(sum(c.size_bytes), 0)::BIGINT AS remaining_bytes,
       count(c.path) = 0 AS clean
FROM folders f LEFT JOIN chk c USING (folder)
WHERE (SELECT t FROM check_listing) IS NOT NULL
GROUP BY f.folder
"""

DELETION_AUDIT_SQL = f"""
WITH {_LISTINGS_SQL}
SELECT f.folder,
  (SELECT count(*) FROM due d WHERE d.folder = f.folder)::BIGINT AS due,
  (SELECT coalesce(sum(size_bytes), 0) FROM due d WHERE d.folder = f.folder)::BIGINT AS due_bytes,
  (SELECT count(*) FROM due d WHERE d.folder = f.folder AND d.path NOT IN (SELECT path FROM chk))::BIGINT AS deleted,
  (SELECT count(*) FROM due d JOIN chk c USING (path)
   WHERE d.folder = f.folder AND c.last_modified = d.last_modified)::BIGINT AS failed,
  (SELECT count(*) FROM chk c WHERE c.folder = f.folder
   AND c.last_modified > TIMESTAMPTZ '2024-03-06 12:00:00+00')::BIGINT AS rewritten
FROM folders f
"""
