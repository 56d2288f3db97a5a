"""Seed files: the next round's URL lists, written as CSV with a header, one folder per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StringType, StructType

from crawlkit.schemas import SEED_DDL
from crawlkit.session import configure

SEED_COLUMNS = ["url", "host", "priority", "lastmod", "is_hidden"]
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_seed_files(df: DataFrame, path: str, max_rows: int = 50) -> None:
    """Write seeds as CSV files with a header into one ``host_dir=<host>`` folder per host.

    Rows are gathered by host, a large host in several tasks by its measured size,
    and ``maxRecordsPerFile`` bounds every file.
    """
    rows = df.select(*SEED_COLUMNS, F.col("host").alias("host_dir"))
    (rows.hint("rebalance", "host_dir").write.mode("errorifexists").options(**_CSV)
     .option("maxRecordsPerFile", max_rows).partitionBy("host_dir").csv(path))


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Read seed CSV files with the declared schema; malformed lines are kept and flagged.

    Returns ``url, host, priority, lastmod, is_hidden, malformed``; a line that
    does not fit the schema has null fields and ``malformed`` true.  Spark refuses a query that reads
    nothing but the corrupt-record column, so cache the result before filtering on ``malformed`` alone.
    """
    configure(spark)
    schema = StructType(StructType.fromDDL(SEED_DDL).fields + [StructField("_corrupt", StringType())])
    df = (spark.read.schema(schema).options(**_CSV).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt").option("recursiveFileLookup", "true").csv(path))
    return df.select(*SEED_COLUMNS, F.col("_corrupt").isNotNull().alias("malformed"))


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_seed_files`."""
    return read_seeds(spark, path)
