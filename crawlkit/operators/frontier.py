"""Keeping the crawl frontier clean: aliases of one page, crawl traps, domain rules and one budget for all hosts."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.text import strip_ws

# Rows that a search for a cut-off sorts at once, and values it compares all others with in a pass.
SORTED_AT_ONCE, PIVOTS = 100_000, 32


# ---------------------------------------------------------------- aliases


def _params(key: Column) -> Column:
    """Query parameters of a URL key, an empty list if it has none."""
    query = F.regexp_extract(key, r"(?s)^[^?]*\?(.*)$", 1)
    return F.when(key.contains("?"), F.split(query, "&")).otherwise(F.array().cast("array<string>"))


def _name(param: Column) -> Column:
    return F.substring_index(param, "=", 1)


def _with_params(key: Column, params: Column) -> Column:
    """``key`` with ``params`` as its query."""
    page = F.substring_index(key, "?", 1)
    return F.when(F.size(params) > 0, F.concat(page, F.lit("?"), F.array_join(params, "&"))).otherwise(page)


def parameter_evidence(fetches: DataFrame) -> DataFrame:
    """How often each query parameter changed a host's content: ``host, param, supporting, contradicting``.

    ``fetches(url_key, host, day, content_hash)`` holds fetches that returned content; a null hash
    only names parameters.  URLs that are equal without a parameter form a group for each day.
    A group of several URLs supports that the parameter is idle if all had the same content, else
    it contradicts.  Groups are reduced to their least and greatest key and hash before any
    shuffle ends, so one page under millions of URLs never meets in one task.
    """
    params = fetches.select(
        "url_key", "host", "day", "content_hash", F.explode(F.array_distinct(F.transform(_params(F.col("url_key")), _name))).alias("param")).distinct()
    named = params.groupBy("host", "param").agg(F.lit(0).alias("_"))
    without = F.filter(_params(F.col("url_key")), lambda p: _name(p) != F.col("param"))
    shown = params.where("content_hash is not null").withColumn("page", _with_params(F.col("url_key"), without))
    # a URL that never had the parameter belongs to the same group
    plain = shown.select("host", "param", "day", "page").distinct().join(
        fetches.where("content_hash is not null").select(F.col("url_key").alias("page"), "day", "content_hash"), ["day", "page"])
    groups = shown.select("host", "param", "day", "page", "url_key", "content_hash").unionByName(plain.withColumn("url_key", F.col("page")))
    groups = groups.groupBy("host", "param", "day", "page").agg(
        (F.min("url_key") != F.max("url_key")).alias("several"), (F.min("content_hash") == F.max("content_hash")).alias("same"))
    votes = groups.where("several").groupBy("host", "param").agg(
        F.count_if("same").alias("supporting"), F.count_if(~F.col("same")).alias("contradicting"))
    none = F.lit(0).cast("long")
    return named.join(votes, ["host", "param"], "left").select(
        "host", "param", F.coalesce("supporting", none).alias("supporting"), F.coalesce("contradicting", none).alias("contradicting"))


def canonical_urls(fetches: DataFrame, evidence: DataFrame, least_support: int = 5) -> DataFrame:
    """``url_key, host, canonical_key``: every URL without the parameters that never change its host's content.

    A parameter goes if at least ``least_support`` groups of ``evidence`` support that it is idle
    and none contradicts.  Where URLs that would become one had different content on one day,
    all of them stay as they are.
    """
    idle = evidence.where((F.col("supporting") >= least_support) & (F.col("contradicting") == 0)).groupBy("host").agg(
        F.collect_set("param").alias("idle"))
    keys = fetches.select("url_key", "host").distinct().join(idle, "host", "left")
    rest = F.filter(_params(F.col("url_key")), lambda p: ~F.array_contains("idle", _name(p)))
    keys = keys.select("url_key", "host", F.when(F.col("idle").isNull(), F.col("url_key")).otherwise(_with_params(F.col("url_key"), rest)).alias("short"))
    shown = fetches.where("content_hash is not null").select("url_key", "day", "content_hash").join(keys, "url_key")
    differ = shown.groupBy("short", "day").agg((F.min("content_hash") != F.max("content_hash")).alias("differ")).where("differ").select(
        "short", F.lit(True).alias("differ")).distinct()
    return keys.join(differ, "short", "left").select(
        "url_key", "host", F.when(F.col("differ"), F.col("url_key")).otherwise(F.col("short")).alias("canonical_key"))


# ---------------------------------------------------------------- traps


def folders(key: str) -> Column:
    """Every folder above column ``key``, a URL key or folder: its start up to each slash of the path."""
    page = f"substring_index({key}, '?', 1)"
    return F.expr(f"transform(sequence(3, length({page}) - length(replace({page}, '/', ''))), n -> concat(substring_index({page}, '/', n), '/'))")


def crawl_traps(fetches: DataFrame, least_urls: int = 50, urls_per_content: int = 20, least_days: int = 3, share: float = 0.9) -> DataFrame:
    """Folders that keep yielding URLs but hardly any content: ``folder, host, url_keys, contents, last_new_at``.

    ``fetches(url_key, host, fetched_at, content_hash)`` holds fetches that returned content.  A
    folder is a trap if it holds ``least_urls``, at most one content for ``urls_per_content`` of
    them, and if they were first met on ``least_days`` days.  The outermost traps are narrowed:
    while one trap below holds ``share`` of a folder's URLs, it takes its place.

    Pages are summed up by their own folder first, and these sums by the folders above, so the
    work for a level of the tree shrinks with the number of its folders.
    """
    own = F.element_at(folders("url_key"), -1).alias("own")
    pages = fetches.groupBy("url_key").agg(F.min("host").alias("host"), F.min("fetched_at").alias("first_at")).withColumn("own", own)
    up = lambda rows, *more: rows.select(F.explode(folders("own")).alias("folder"), *more)
    counts = up(pages.groupBy("own", "host").agg(F.count("*").alias("n"), F.max("first_at").alias("last")), "host", "n", "last").groupBy("folder").agg(
        F.min("host").alias("host"), F.sum("n").alias("url_keys"), F.max("last").alias("last_new_at")).where(F.col("url_keys") >= least_urls)
    contents = up(fetches.select(own, "content_hash").distinct(), "content_hash").distinct().groupBy("folder").agg(F.count("*").alias("contents"))
    days = up(pages.select("own", F.to_date("first_at").alias("day")).distinct(), "day").distinct().groupBy("folder").agg(F.count("*").alias("days"))
    traps = counts.join(contents, "folder").join(days, "folder").where(
        (F.col("contents") * urls_per_content <= F.col("url_keys")) & (F.col("days") >= least_days)).drop("days")
    traps = traps.withColumn("depth", F.size(folders("folder")))
    # a trap takes the place of the one right above it if it holds nearly all of its URLs
    parent = traps.select(F.col("folder").alias("_above"), F.col("url_keys").alias("_held"))
    above = F.when(F.col("depth") > 1, F.get(folders("folder"), F.col("depth") - 2))
    steps = traps.withColumn("_up", above).join(parent, F.col("_up") == F.col("_above"), "left").withColumn(
        "follows", F.coalesce(F.col("url_keys") >= F.col("_held") * share, F.lit(False))).drop("_up", "_above", "_held")
    levels = steps.select(F.col("folder").alias("_folder"), F.col("depth").alias("_depth"), "follows")
    lines = steps.drop("follows").withColumn("_folder", F.explode(folders("folder"))).join(levels, "_folder").groupBy(
        "folder", "host", "url_keys", "contents", "last_new_at", "depth").agg(
        F.min_by("_folder", "_depth").alias("outermost"), F.min("_depth").alias("top"), F.count_if("follows").alias("steps"))
    reached = lines.where("steps = depth - top")
    last = reached.groupBy("outermost").agg(F.max_by(F.struct("folder", "host", "url_keys", "contents", "last_new_at"), "depth").alias("t"))
    return last.select("t.*")


# ---------------------------------------------------------------- domain rules


def decide_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, allowed, domain``: what ``rules(domain, action)`` say about each of ``hosts(host)``.

    A rule holds for its domain and all hosts below it, and the longest matching domain decides;
    deny wins over allow.  Hosts without a rule are allowed unless some rule allows.  Each host
    is joined by its own endings, so the cost doesn't depend on the number of rules.
    """
    domain = F.lower(strip_ws(F.col("domain")))
    rules = rules.where(F.col("action").isin("allow", "deny")).select(domain.alias("domain"), "action").where("domain <> ''").groupBy("domain").agg(
        F.min(F.col("action") == "allow").alias("allow"), F.max(F.col("action") == "allow").alias("some"))
    endings = F.expr("transform(sequence(1, length(host) - length(replace(host, '.', '')) + 1), n -> substring_index(host, '.', -n))")
    matches = hosts.select("host").distinct().withColumn("domain", F.explode(endings)).join(rules, "domain")
    best = matches.groupBy("host").agg(F.max(F.struct(F.length("domain").alias("n"), "domain", "allow")).alias("best"))
    some_allowed = bool(rules.agg(F.max("some")).first()[0])
    return hosts.select("host").distinct().join(best, "host", "left").select(
        "host", F.coalesce("best.allow", F.lit(not some_allowed)).alias("allowed"), F.col("best.domain").alias("domain"))


# ---------------------------------------------------------------- budget


def row_at(rows: DataFrame, order: list[str], place: int) -> tuple | None:
    """Values of ``order`` in the row at ``place`` (from 1) in ascending order, None beyond the end.

    Each pass counts how many rows lie between a few values picked by hash, and goes on with the
    rows between the two that enclose the place.  Only the last few rows are sorted.  Values
    must be distinct and not null.
    """
    value = F.struct(*order)
    while True:
        n = rows.count()
        if place > n:
            return None
        if n <= SORTED_AT_ONCE:
            return tuple(rows.select(order).orderBy(*order).offset(place - 1).limit(1).first())
        pivots = rows.select(order).orderBy(F.xxhash64(*order)).limit(PIVOTS).collect()
        types = [rows.schema[c].dataType for c in order]
        passed = reduce(add, [(value >= F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(p, types, order)])).cast("int") for p in pivots])
        parts = sorted(rows.groupBy(passed.alias("part")).count().collect())
        for part, size in parts:
            if place <= size:
                break
            place -= size
        rows = rows.where(passed == part)


def spend_budget(pages: DataFrame, budget: int, per_host: int) -> DataFrame:
    """``pages(url_key, host, p_change)`` with ``chosen``: the most likely changes, at most ``per_host`` of a host.

    The same pages as when going through all of them from the highest chance on (then by key) and
    taking each whose host is below its limit.  Each host offers its first ``per_host`` pages;
    Spark limits them before the shuffle.  Of these, all up to the budget's last one are chosen.
    ``pages`` is read several times, so it should be a stored table.
    """
    offers = Window.partitionBy("host").orderBy(F.desc("p_change"), "url_key")
    offered = pages.withColumn("rank", F.row_number().over(offers)).where(F.col("rank") <= per_host).select(
        (-F.col("p_change")).alias("against"), "url_key")
    last = row_at(offered, ["against", "url_key"], budget) if budget > 0 else None
    within = F.lit(budget > 0) if last is None else F.struct("against", "url_key") <= F.struct(F.lit(last[0]).alias("against"), F.lit(last[1]).alias("url_key"))
    chosen = offered.where(within).select("url_key", F.lit(True).alias("_chosen"))
    return pages.join(chosen, "url_key", "left").withColumn("chosen", F.coalesce("_chosen", F.lit(False))).drop("_chosen")
