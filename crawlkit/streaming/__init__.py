"""Structured Streaming forms of the crawl jobs.

Sources are folders of arriving Parquet files read with declared schemas.
Every query keeps its progress in a checkpoint folder, so a restart resumes
from the last committed micro-batch.  Aggregations run in update mode; their
``foreachBatch`` sinks write each micro-batch's updated rows under the batch
id (a replayed batch rewrites the same folder), and readers take the newest
row per key.
"""
