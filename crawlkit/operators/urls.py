"""URL validation, keys, domain rules and per-host ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.urls import key_host, reject_reason, url_key

# Default domain rules of the seed job, as (action, match, pattern).
DEFAULT_DOMAIN_RULES: list[tuple[str, str, str]] = [
    ("allow", "suffix", "example"),
    ("allow", "suffix", "test"),
    ("deny", "regex", "casino|pills|bets"),
]


def validate_urls(df: DataFrame, col: str = "url") -> DataFrame:
    """Add ``reject_reason`` (first failed check, null when usable) and ``valid``."""
    return df.withColumn("reject_reason", reject_reason(F.col(col))).withColumn(
        "valid", F.col("reject_reason").isNull()
    )


def with_url_key(df: DataFrame, col: str = "url") -> DataFrame:
    """Add ``url_key`` and ``host`` for rows whose URL is valid (null otherwise)."""
    ok = reject_reason(F.col(col)).isNull()
    key = F.when(ok, url_key(F.col(col)))
    return df.withColumn("url_key", key).withColumn("host", key_host(F.col("url_key")))


def _rule_match(host: Column, match: str, pattern: str) -> Column:
    p = pattern.lower()
    if match == "exact":
        return host == F.lit(p)
    if match == "suffix":
        return (host == F.lit(p)) | host.endswith("." + p)
    if match == "regex":
        return host.rlike(pattern)
    raise ValueError(f"unknown match kind {match!r}")


def domain_allowed(host: Column, rules: Sequence[tuple[str, str, str]] = DEFAULT_DOMAIN_RULES) -> Column:
    """True when ``host`` passes the rules: any deny match rejects; with allow rules one must match."""
    deny = [_rule_match(host, m, p) for a, m, p in rules if a == "deny"]
    allow = [_rule_match(host, m, p) for a, m, p in rules if a == "allow"]
    denied = F.lit(False)
    for d in deny:
        denied = denied | F.coalesce(d, F.lit(False))
    if allow:
        allowed = F.lit(False)
        for a in allow:
            allowed = allowed | F.coalesce(a, F.lit(False))
    else:
        allowed = F.lit(True)
    return ~denied & allowed


def filter_domains(df: DataFrame, rules: Sequence[tuple[str, str, str]] = DEFAULT_DOMAIN_RULES,
                   host_col: str = "host") -> DataFrame:
    """Keep rows whose host the domain rules allow.

    The rules are compiled into one JVM expression, so the filter runs inside
    the scan's codegen stage with no join.
    """
    return df.filter(domain_allowed(F.lower(F.col(host_col)), rules))


def prioritize_urls(df: DataFrame, per_host: int = 50) -> DataFrame:
    """Rank URLs within each host (priority desc, lastmod desc nulls last, url_key asc); keep the top ``per_host``.

    The rank filter is applied right after ``row_number`` so Spark plans a
    per-partition group limit before the shuffle, which keeps a hot host from
    shipping all of its rows to one task.
    """
    w = Window.partitionBy("host").orderBy(
        F.col("priority").desc_nulls_last(), F.col("lastmod").desc_nulls_last(), F.col("url_key").asc()
    )
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_host)
