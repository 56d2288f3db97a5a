"""IP abuse beyond single exits: the shortest block list, and bursts below the fixed alarm threshold."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.operators.monitor import ABUSE_EXIT_CODE

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# Bits of an address that name the part of the address space in which a task looks for neighbours.
PART_BITS = 16


def _common_bits(a: Column, b: Column) -> Column:
    """Leading bits that two different 32-bit addresses share; null if one is null."""
    return F.when(a == b, 32).otherwise(32 - F.length(F.bin(a.bitwiseXOR(b)).cast("string")))


def _nearest_good(order: Window, value: str) -> Column:
    """Most leading bits shared with an address in good standing, which is one of the nearest two; null without any."""
    good = F.when(~F.col("blocked"), F.col(value))
    below = F.last(good, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    above = F.first(good, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    return F.greatest(_common_bits(F.col(value), below), _common_bits(F.col(value), above))


def blocked_ranges(exits: DataFrame) -> DataFrame:
    """The fewest CIDR blocks with every blocked address of ``exits(node_ip, exit_code)`` and none in good standing.

    A blocked address may lie in any block up to the bit in which it differs from the closest
    address in good standing.  That one is a neighbour in sorted order.  Neighbours are looked
    for inside each of 65,536 parts of the address space, and where a part has none, among the parts.
    """
    octet = lambda i: F.regexp_extract("node_ip", _ADDRESS, i).cast("long")
    value = octet(1) * (1 << 24) + octet(2) * (1 << 16) + octet(3) * (1 << 8) + octet(4)
    seen = exits.where(F.col("node_ip").rlike(_ADDRESS)).withColumn("ip", value).groupBy("ip").agg(
        F.coalesce(F.max(F.col("exit_code") == ABUSE_EXIT_CODE), F.lit(False)).alias("blocked"))
    seen = seen.withColumn("part", F.shiftright("ip", 32 - PART_BITS))
    near = seen.withColumn("bits", _nearest_good(Window.partitionBy("part").orderBy("ip"), "ip")).where("blocked")
    parts = seen.groupBy("part").agg(F.min("blocked").alias("blocked")).withColumn("first_ip", F.shiftleft("part", 32 - PART_BITS))
    parts = parts.withColumn("far_bits", _nearest_good(Window.orderBy("part"), "first_ip")).select("part", "far_bits")
    size = F.coalesce(F.coalesce("bits", "far_bits") + 1, F.lit(0))
    blocks = near.join(parts, "part").withColumn("size", size).withColumn("block", F.expr("ip div shiftleft(1L, 32 - size)"))
    found = blocks.groupBy("size", "block").agg(F.min("ip").alias("low"), F.max("ip").alias("high"), F.count(F.lit(1)).alias("blocked"))
    found = found.withColumn("prefix", _common_bits(F.col("low"), F.col("high")).cast("int"))
    base = found.withColumn("base", F.expr("(low div shiftleft(1L, 32 - prefix)) * shiftleft(1L, 32 - prefix)"))
    dotted = F.concat_ws(".", *[F.shiftright("base", s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])
    return base.select(F.concat(dotted, F.lit("/"), F.col("prefix").cast("string")).alias("cidr"), "blocked")


def window_counts(detections: DataFrame, start: dt.datetime, end: dt.datetime, minutes: int = 5) -> DataFrame:
    """``cluster, counts``: detections in each window from ``start`` to ``end``, one array of fixed length for each cluster."""
    n = int((end - start).total_seconds() // (60 * minutes))
    place = F.floor((F.unix_micros("ts") - F.unix_micros(F.lit(start))) / (60_000_000 * minutes)).cast("int")
    inside = detections.withColumn("at", place).where((F.col("at") >= 0) & (F.col("at") < n))
    per_window = inside.groupBy("cluster", "at").agg(F.count(F.lit(1)).alias("n"))
    found = per_window.groupBy("cluster").agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("found"))
    return found.select("cluster", F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.element_at("found", i), F.lit(0).cast("long"))).alias("counts"))


def burst_alarms(counts: np.ndarray, mean: float) -> list[tuple[int, int]]:
    """First and last window of each burst: a running sum of what lies above the usual rate passes its limit."""
    spread, total, first, found = max(1.0, mean**0.5), 0.0, 0, []
    for i, n in enumerate(counts):
        if total == 0.0:
            first = i
        total = max(0.0, total + n - mean - spread / 2)
        if total > 5 * spread:
            found.append((first, i))
            total = 0.0
    return found


def abuse_bursts(counts: DataFrame, start: dt.datetime, minutes: int = 5) -> DataFrame:
    """Alarms where detections run above a cluster's usual rate: ``cluster, raised_at, started_at, detections``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(c, b + 1, a, int(np.sum(n[a : b + 1]))) for c, n in zip(batch["cluster"], batch["counts"]) for a, b in burst_alarms(n, float(np.mean(n)))]
            yield pd.DataFrame(rows, columns=["cluster", "to", "from", "detections"])

    found = counts.mapInPandas(run, "cluster string, `to` int, `from` int, detections long")
    at = lambda c: F.timestamp_add("MINUTE", F.col(c) * minutes, F.lit(start))
    return found.select("cluster", at("to").alias("raised_at"), at("from").alias("started_at"), "detections")


def expected_false_alarms(counts: DataFrame, trials: int = 100) -> DataFrame:
    """Alarms to expect in each cluster's span if its detections were scattered at random, over ``trials`` drawn spans."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            means = []
            for n in batch["counts"]:
                mean = float(np.mean(n))
                spread, total, alarms = max(1.0, mean**0.5), np.zeros(trials), 0
                for drawn in np.random.default_rng(0).poisson(mean, (len(n), trials)):
                    total = np.maximum(0.0, total + drawn - mean - spread / 2)
                    alarms += int((total > 5 * spread).sum())
                    total[total > 5 * spread] = 0.0
                means.append(alarms / trials)
            yield pd.DataFrame({"cluster": batch["cluster"], "false_alarms": means})

    return counts.mapInPandas(run, "cluster string, false_alarms double")
