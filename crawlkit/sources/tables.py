"""Parquet tables read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkit import schemas
from crawlkit.session import configure


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema (never inferred)."""
    configure(spark)
    return spark.read.schema(schemas.schema(name)).parquet(table_path(base_dir, name))


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw crawl output at ``path`` (a file or a folder, possibly partitioned by round_id)."""
    configure(spark)
    return spark.read.schema(schemas.schema("crawl_records")).parquet(path)


def write_crawl(df: DataFrame, path: str) -> None:
    """Append crawl rows to the raw store at ``path``, partitioned by ``round_id``."""
    df.select(*schemas.CRAWL_COLUMNS).write.mode("append").partitionBy("round_id").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load a curated snapshot written by :func:`write_snapshot` (extra columns are ignored)."""
    configure(spark)
    df = spark.read.option("basePath", path).parquet(path)
    return df.select(*schemas.CURATED_COLUMNS)


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, table: str | None = None) -> None:
    """Write a curated snapshot into a new folder ``path`` (fails if it exists).

    With ``table``, the files are buckets of ``url_key`` and the session's catalog lists them under
    that name.  Merges that read the table by name find its rows grouped by key and don't shuffle
    them again.  Dropping the table keeps the files.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if table:
        # as many buckets as a shuffle has partitions, so that the other side of a merge lines up with them
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer.bucketBy(buckets, "url_key").format("parquet").option("path", path).saveAsTable(table)
    else:
        writer.parquet(path)
