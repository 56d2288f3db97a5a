"""Saved JSON list responses: documents with an items array, one typed row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlkit.session import configure


def write_json_documents(df: DataFrame, path: str, key: str, doc_col: str) -> None:
    """Write one JSON document per ``key`` value, each in its own ``key=<value>`` folder."""
    df.select(key, doc_col).repartition(key).write.mode("errorifexists").partitionBy(key).text(path)


def read_json_records(spark: SparkSession, path: str, items_field: str, item_schema: StructType | str,
                      key: str | None = None, key_type: str = "bigint") -> DataFrame:
    """Read multi-line JSON documents with a declared schema and explode ``items_field``.

    Returns ``[key,] item, <item fields>``; a missing field is null, never an
    error, because the declared schema is applied in permissive mode.
    """
    configure(spark)
    item = StructType.fromDDL(item_schema) if isinstance(item_schema, str) else item_schema
    doc = StructType.fromDDL(f"{items_field} array<{item.simpleString()}>")
    reader = spark.read.schema(doc).option("multiLine", "true").option("mode", "PERMISSIVE")
    if key is not None:
        reader = reader.option("basePath", path)
    df = reader.json(path)
    cols = []
    if key is not None:
        cols.append(F.col(key).cast(key_type).alias(key))
    out = df.select(*cols, F.posexplode(items_field).alias("item", "_it"))
    return out.select(*([key] if key else []), F.col("item").cast("int"), "_it.*")
