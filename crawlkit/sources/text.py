"""UTF-8 text files (documents, logs) as rows, and numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """One row per non-empty file: ``path, text`` (the whole file decoded as UTF-8).

    Spark's file scans skip zero-length files, so an empty file yields no row.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.load(path)
    return df.select("path", F.col("content").cast("string").alias("text"))


def to_lines(df: DataFrame, col: str = "text", keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """Number the lines of ``col``: CRLF and lone CR become LF, then split at every LF (``line_no`` from 1)."""
    text = F.regexp_replace(F.regexp_replace(F.col(col), "\r\n", "\n"), "\r", "\n")
    out = df.select(*keys, F.posexplode(F.split(text, "\n", -1)).alias("_pos", "line"))
    return out.select(*keys, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
