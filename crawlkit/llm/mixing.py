"""Mixes sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from crawlkit.llm.tables import kept, with_offset

GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_no``, ``source_size``, ``target``.

    ``sizes`` has a row for each source.  Sources by code point, null last, get ``weights``
    in turn and share ``share`` times all words in proportion.  None gets more than
    ``most`` times its size; the excess goes to the others by weight until none is above.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    named = sizes.withColumn("source_no", F.row_number().over(order) - 1).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")))
    by_cap = Window.orderBy("full_at", "source_no")
    level = (  # the first source, by the level at which its cap is reached, that stays below its cap sets the level
        named.withColumn("cap", F.col("source_size") * most)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("capped", F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("capped")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("full_at") >= F.col("level"), F.col("level"))).over(everything))
    )
    target = F.coalesce(F.least("cap", F.col("level") * F.col("weight")), F.col("cap"))
    return level.select("source", "source_no", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mix in order: ``slot``, ``source_no``, ``rank`` of the slot among its source's.

    Slot t draws the point frac(t x golden ratio), and the source whose part of the
    cumulative weights holds that point.  Such points fill every part evenly, so each
    stretch of the schedule has all sources in proportion.  A source whose slots fall
    short by rounding gets the missing ones at the end; slots beyond its need are left out.
    """
    spark = targets.sparkSession
    order = Window.orderBy("source_no")
    whole = F.floor(F.col("target") / F.col("source_size")) * F.ceil(F.col("source_size") / block_words)
    rest = F.ceil((F.floor("target") % F.col("source_size")) / block_words)
    needs = kept(
        targets.where("source_size > 0").withColumn("slots", (whole + rest).cast("long"))
        .withColumn("upto", F.sum("slots").over(order)).withColumn("from", F.col("upto") - F.col("slots"))
        .select("source_no", "slots", "from", "upto")
    )
    n, sources = needs.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count("*")).first()
    cells = max(1, 4 * sources)
    far = F.col("slot") % (1 << 20)
    point = ((F.floor(F.col("slot") / (1 << 20)) * ((GOLDEN * (1 << 20)) % 1)) % 1 + far * GOLDEN) % 1
    slots = spark.range(n).withColumnRenamed("id", "slot").withColumn("at", F.floor(point * n)).withColumn("cell", F.floor(F.col("at") * cells / n))
    parts = needs.where("slots > 0").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("from") * cells / n), F.floor((F.col("upto") - 1) * cells / n))))
    drawn = slots.join(parts, "cell").where("at >= from and at < upto").select("slot", "source_no", "slots", F.lit(1).alias("one"))
    # slots of a source are numbered chunk by chunk, so that no task holds all slots of one
    chunk = F.floor(F.col("slot") / 50_000)
    drawn = kept(drawn.withColumn("chunk", chunk))
    sums = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "chunk").orderBy("slot")
    ranked = drawn.withColumn("nth", F.row_number().over(inside) - 1).join(starts, ["source_no", "chunk"]).select(
        "slot", "source_no", "slots", (F.col("start") + F.col("nth")).alias("rank"))
    got = drawn.groupBy("source_no").agg(F.count("*").alias("got"))
    short = needs.join(got, "source_no", "left").where("slots > coalesce(got, 0)").select(
        F.lit(n).alias("slot"), "source_no", "slots", F.explode(F.sequence(F.coalesce("got", F.lit(0)), F.col("slots") - 1)).alias("rank"))
    return ranked.union(short).where("rank < slots").select("slot", "source_no", "rank")


def mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        block_words: int = 256) -> tuple[DataFrame, DataFrame]:
    """Mixes ``documents(doc_id, text, source)``; returns the documents' sizes and the mix.

    The first result has ``row_id``, ``doc_id``, ``size`` in words, ``source_size`` and its
    source's ``target``.  The second has a row for each piece of the mix: ``slot``,
    ``row_id`` and ``words``.  Each source's documents form one shuffled stream that is cut
    into blocks of ``block_words``; the schedule takes block after block and starts over
    when the stream ends, until the target is met to the word.  Texts that are null or
    hold no words have size 0 and take no part.  Repeated rows count each.  The order
    depends on doc_id only, so reruns agree.
    """
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    sized = kept(documents.select("doc_id", "source", words.cast("long").alias("size")).withColumn("row_id", F.monotonically_increasing_id()))
    targets = kept(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most))
    placed = kept(
        with_offset(sized, ["source"], [F.xxhash64("doc_id", F.lit("mix")), F.col("row_id")], "size", "start")
        .withColumnRenamed("source", "name")
        .join(targets, F.col("name").eqNullSafe(F.col("source")))
        .select("row_id", "doc_id", "size", "start", "source_no", "source_size", "target")
    )
    blocks = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
        .withColumn("per_round", F.ceil(F.col("source_size") / block_words))
    )
    rounds = targets.select("source_no", F.ceil(F.col("source_size") / block_words).alias("n"))
    slots = schedule(targets, block_words).join(rounds, "source_no").select(
        "slot", "source_no", (F.col("rank") % F.col("n")).alias("block"), F.floor(F.col("rank") / F.col("n")).alias("round"))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words, F.floor("target") - F.col("round") * F.col("source_size"))
    pieces = blocks.join(slots, ["source_no", "block"]).select("slot", "row_id", (high - low).alias("words")).where("words > 0")
    return placed.select("row_id", "doc_id", "size", "source_size", "target"), pieces
