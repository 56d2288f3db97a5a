"""crawlkit: PySpark jobs for web-crawl data.

The library turns raw crawl output, sitemaps, robots files and REST responses
into typed tables; validates, deduplicates and merges fetches by URL key;
lays snapshots out for fast scans; generates the next round's seed lists;
computes crawl-monitor metrics and alarms in batch and with Structured
Streaming; audits fleet health snapshots, cloud inventory and command logs;
and parses Markdown corpora and nested JSON feeds.

Every operator is a plain function from DataFrames to a DataFrame, so it can
be chained with ``DataFrame.transform``.  Jobs that read a folder of tables
live in :mod:`crawlkit.plans`; streaming jobs live in :mod:`crawlkit.streaming`.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
