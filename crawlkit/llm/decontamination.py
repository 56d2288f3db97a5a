"""Finds benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from crawlkit.llm.tables import kept, let

UNITS = ("km|kilometers?|kilometres?|cm|mm|meters?|metres?|miles?|feet|foot|inch(?:es)?|yards?|kg|kilograms?|grams?|mg|pounds?|lbs?|ounces?|oz|"
         "liters?|litres?|ml|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|mph|kmh|watts?|volts?")
DIGITS = r"\d(?:[\d.,]*\d)?"
WORD = rf"({DIGITS}|[\p{{L}}\p{{M}}]+)"
NUMBER, NAME, UNIT = "0", "Ǝ", "Ɯ"
#: A capitalised word inside a sentence.
NAMED = r"(?<=[\p{Ll},;] )\p{Lu}\p{Ll}[\p{L}\p{M}]*"
#: Capitalised words that follow each other, also where a sentence starts.
NAMES = r"(?<![\p{L}\p{M}])\p{Lu}\p{Ll}[\p{L}\p{M}]*+(?:\s\p{Lu}\p{Ll}[\p{L}\p{M}]*+)*+"
#: A copy with words put in may be so many times as long as the item.
STRETCH = 1.5
#: Words of a window.
WINDOW = 5
MORE = "array<struct<at:int,n:int>>"
#: Bits of the filter for each window of the benchmark, and the most it may have; a full filter only lets more through to the join.
BITS_PER_WINDOW, MOST_BITS = 64, 1 << 27


def _template(text: Column, names: str | None) -> Column:
    """``text`` with one typed placeholder for each number, match of ``names`` and unit of measure, in lower case."""
    text = F.regexp_replace(text, names, NAME) if names else text
    text = F.regexp_replace(text, DIGITS, NUMBER)
    text = F.regexp_replace(text, rf"(?i)0 ?(?:{UNITS})(?![\p{{L}}\p{{M}}])", f"{NUMBER} {UNIT}")
    return F.lower(text)


def _words(text: Column, names: str | None = None) -> Column:
    """The words of ``text``; what ``names`` matches stays in one piece."""
    return F.regexp_extract_all(text, F.lit(f"({names}|{WORD[1:]}" if names else WORD), F.lit(1))


def _windows(rows: DataFrame) -> DataFrame:
    """A row for each window of ``words``, with its place ``at`` and ``hash``; texts of fewer words have none."""
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "_first"))
    word = lambda k: F.get("words", F.col("at") + k)
    return placed.where(F.col("at") <= F.size("words") - WINDOW).withColumn("hash", F.xxhash64(*map(word, range(WINDOW)))).drop("_first")


def _filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test that every hash of ``hashes(hash)`` passes and few others do; its size follows that of the table."""
    bits = min(MOST_BITS, max(1 << 16, 1 << (hashes.count() * BITS_PER_WINDOW).bit_length()))
    cell = lambda h: F.shiftrightunsigned(h, 64 - (bits // 64).bit_length() + 1).cast("int")
    bit = lambda h: h.bitwiseAND(F.lit(63)).cast("int")
    held = hashes.select(cell(F.col("hash")).alias("cell"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
    cells = dict(held.groupBy("cell").agg(F.bit_or("bit")).collect())
    mask = F.split(F.lit(",".join(str(cells.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")
    return lambda h: F.getbit(F.get(mask, cell(h)), bit(h)) == 1


def _agree(slots: Column) -> Column:
    """Whether each value of the item stands for one value only."""
    return F.size(F.array_distinct(slots["asked"])) == F.size(slots)


def _chains(hits: Column, reach: Column) -> Column:
    """Ways to read ``hits`` as one copy of the item, each with ``found`` windows, ``start`` and ``slots``.

    ``hits`` are equal windows of a document and an item.  Those that follow each other on
    both sides form a piece.  Pieces chain if places grow on both sides, all lies within
    ``reach`` words of the document and the slots agree.  For each piece the chains that
    end with it are: itself, the longest, and the longest without words put in or left out.
    """
    def piece(hits: Column, heads: Column) -> Column:
        return F.transform(heads, lambda i, k: let(
            F.slice(hits, i + 1, F.coalesce(F.get(heads, k + 1), F.size(hits)) - i),
            lambda own: F.struct((own[0]["place"] + F.size(own) - 1).alias("to"), own[0]["shift"].alias("shift"), own.alias("hits"))))

    follows = lambda hits, i: (i > 0) & (F.get(hits, i - 1)["shift"] == hits[i]["shift"]) & (F.get(hits, i - 1)["place"] + 1 == hits[i]["place"])
    heads = lambda hits: F.filter(F.transform(hits, lambda h, i: i), lambda i: ~follows(hits, i))
    pieces = F.array_sort(let(F.array_sort(hits), lambda h: let(heads(h), lambda i: piece(h, i))))

    def chain(found, first, start, p, even, slots) -> Column:
        return F.struct(
            found.cast("int").alias("found"), first.cast("int").alias("first"), start.cast("int").alias("start"), p["to"].cast("int").alias("to"),
            p["shift"].cast("int").alias("shift"), even.alias("even"), slots.alias("slots"))

    def alone(p: Column) -> Column:
        return chain(F.size(p["hits"]), p["shift"] + p["hits"][0]["place"], p["hits"][0]["start"], p, F.lit(True), F.array_distinct(F.flatten(p["hits"]["slots"])))

    def longer(c: Column, p: Column) -> Column:
        new = F.least(F.size(p["hits"]), p["to"] - c["to"] - F.greatest(F.lit(0), c["shift"] - p["shift"]))
        return F.when((new > 0) & (p["shift"] + p["to"] - c["first"] < reach), let(new, lambda n: chain(
            c["found"] + n, c["first"], c["start"], p, c["even"] & (c["shift"] == p["shift"]),
            F.array_union(c["slots"], F.flatten(F.slice(p["hits"]["slots"], F.size(p["hits"]) - n + 1, n))))))

    def ending(chains: Column, p: Column) -> Column:
        more = F.filter(F.transform(chains, lambda c: longer(c, p)), lambda c: c.isNotNull() & _agree(c["slots"]))
        return let(more, lambda m: F.array(alone(p), F.array_max(m), F.array_max(F.filter(m, lambda c: c["even"]))))

    none = F.array().cast("array<struct<found:int,first:int,start:int,to:int,shift:int,even:boolean,slots:array<struct<asked:string,given:string>>>>")
    return F.aggregate(pieces, none, lambda chains, p: F.concat(chains, F.filter(F.array_distinct(ending(chains, p)), lambda c: c.isNotNull() & _agree(c["slots"]))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """Benchmark items found in ``documents(doc_id, text)``, one row for each document and item.

    Both sides turn into templates: numbers, names and units of measure become typed
    placeholders, case and punctuation go.  Windows of five template words are joined by
    hash.  A window counts if its words are truly equal, and a document holds an item
    if at least ``least_share`` of the item's windows follow each other as in the item,
    within a stretch of at most ``STRETCH`` times its length, and each of the item's
    numbers, names and units stands for one value only, the same at every mention.  So
    words may be put in or left out.

    Returns ``doc_id``, ``item_id``, ``share`` of the item's windows found, ``start`` (word
    of the document where the item starts, from 0) and ``changed``, whether any slot has a
    new value.  Items with names have a second template that keeps them as words, so copies
    all in small or capital letters are found too.  A third one has one placeholder for
    capitalised words in a row, as names have any number of words and may start a sentence.  Items of fewer than five words can't be told from chance
    and are never reported; null texts hold nothing.  Repeated rows give one result.
    """
    slots = F.array(*[F.lit(x.lower()) for x in (NUMBER, NAME, UNIT)])

    def cut(rows: DataFrame, key: str, names: str | None) -> DataFrame:
        """Windows of each text, with the words of its template, those as written and the places of names of several words."""
        whole = names == NAMES
        words = rows.where("text is not null").select(
            key, _words(_template(F.col("text"), names)).alias("words"), _words(F.col("text"), names if whole else None).alias("raw"))
        return _windows(words.withColumn("more", _more_words() if whole else F.array().cast(MORE)))

    def _more_words() -> Column:
        """The places of names of several words, with the words after the first."""
        names = F.array_compact(F.transform("raw", lambda w, i: F.when(w.rlike(r"\s"), i)))
        return F.transform(names, lambda i: F.struct(i.alias("at"), (F.size(F.split(F.get("raw", i), r"\s")) - 1).alias("n")))

    # slices only, so that no row carries all words of its text
    found = [F.col("hash"), F.col("at"), F.col("more"), F.slice("words", F.col("at") + 1, WINDOW).alias("words"), F.slice("raw", F.col("at") + 1, WINDOW).alias("raw")]

    def asked(rows: DataFrame, names: str | None) -> DataFrame:
        return cut(rows.select("item_id", "text"), "item_id", names).select(
            "item_id", F.lit(names or "").alias("names"), F.lit(names == NAMES).alias("whole"), (F.size("words") - WINDOW + 1).alias("n"), *found)

    having = lambda rows, names: rows.where(F.col("text").rlike(names))
    items = kept(asked(benchmark, NAMED).union(asked(having(benchmark, NAMED), None)).union(asked(having(benchmark, NAMES), NAMES)))
    known = _filter(items.select("hash").distinct())
    given = lambda rows, names: cut(rows.select("doc_id", "text"), "doc_id", names).where(known(F.col("hash"))).select(
        "doc_id", F.lit(names == NAMES).alias("whole"), *found)
    hits = kept(given(documents, NAMED).union(given(having(documents, NAMES), NAMES)))

    def slot(word: Column, k: Column) -> Column:
        """What the document has for a slot.  A name at either end of the item may run on into the words around it."""
        ask, give = F.lower(F.col("i.raw")[k]), F.lower(F.col("d.raw")[k])
        end = (F.col("i.at") + k == 0) | (F.col("i.at") + k == F.col("n") + 3)
        runs_on = end & (F.size(F.split(ask, r"\s")) != F.size(F.split(give, r"\s")))
        return F.when(F.array_contains(slots, word) & ~runs_on, F.struct(ask.alias("asked"), give.alias("given")))

    def word(side: str) -> Column:
        """Place of the window in words, of which a name may have several."""
        return F.aggregate(F.filter(f"{side}.more", lambda m: m["at"] < F.col(f"{side}.at")), F.col(f"{side}.at"), lambda n, m: n + m["n"])

    reach = F.ceil((F.col("n") + 4) * STRETCH).cast("int")
    pairs = hits.alias("d").join(items.alias("i"), (F.col("d.hash") == F.col("i.hash")) & (F.col("d.words") == F.col("i.words")) & (F.col("d.whole") == F.col("i.whole"))).select(
        "doc_id", "item_id", "names", "n", F.floor(F.col("d.at") / reach).alias("part"), F.struct(
            (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.at").alias("place"), (word("d") - word("i")).alias("start"),
            F.filter(F.transform("i.words", slot), lambda s: s.isNotNull()).alias("slots")).alias("hit"))
    # parts of two reaches that overlap by one, so each stretch lies in one of them
    parts = pairs.withColumn("part", F.explode(F.sequence(F.greatest(F.lit(0), F.col("part") - 1), F.col("part"))))
    places = parts.groupBy("doc_id", "item_id", "names", "n", "part").agg(F.collect_set("hit").alias("hits"))
    enough = places.where(F.size(F.array_distinct("hits.place")) / F.col("n") >= least_share)
    fits = enough.select("doc_id", "item_id", "n", F.inline(_chains(F.col("hits"), reach))).withColumn("share", F.col("found") / F.col("n")).where(F.col("share") >= least_share)
    return fits.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min_by("start", F.struct(-F.col("share"), "start")).alias("start"),
        F.min(F.exists("slots", lambda s: s["asked"] != s["given"])).alias("changed"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, all columns kept."""
    leaks = find_leaks(documents, benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return documents.join(leaks, F.col("doc_id") == F.col("_leak"), "left_anti")
