"""Secret scans over a content-addressed ledger: every distinct text is scanned once for each rule version."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crawlkit.llm.tables import kept

#: Raise this with every change of the rules below; texts scanned under an older version are scanned again.
RULE_VERSION = 2

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Kinds in their listed order, each with a text that every match holds (or None) and its pattern.
PATTERNS = [
    ("access", "AKIA", re.compile(r"AKIA[A-Z0-9]{14,}")),
    ("hex", None, re.compile(r"[0-9a-f]{16,}")),
    ("private_key", "-----BEGIN", re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")),
    ("web_token", "eyJ", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+")),
    ("forge_token", "gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    ("forge_pat", "github_pat_", re.compile(r"github_pat_[A-Za-z0-9_]{22,}")),
    ("chat_token", "xox", re.compile(r"xox[abeoprs]-[A-Za-z0-9-]{10,}")),
    ("maps_key", "AIza", re.compile(r"AIza[A-Za-z0-9_-]{35}")),
    ("url_login", "://", re.compile(r"://[^\s/:@]++:[^\s/:@]{3,}+@")),
]
KINDS = ["assign", *(kind for kind, _, _ in PATTERNS)]

#: Memory that one address takes in a hash join, and the most that a task may give to it.
ADDRESS_BYTES, HASH_JOIN_BYTES = 200, 64 << 20

FINDINGS = "findings array<struct<kind string, start int, end int>>"


def find_secrets(text: str | None) -> list[dict]:
    """Spans of likely credentials: kind, start and end in characters, by start, then by kind as listed.

    Matches of one kind don't overlap; those of different kinds may.  An assignment counts
    when its value has 12 characters or more, an access key id from 18 and a run of hex
    digits from 16.
    """
    text = text or ""
    low = text.lower()
    spans = []
    if any(w in low for w in ASSIGN_WORDS):
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    for kind, mark, pattern in PATTERNS:
        if mark is None or mark in text:
            spans += [(kind, *m.span()) for m in pattern.finditer(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, version: int = RULE_VERSION,
                  scan: Callable[[str | None], list[dict]] = find_secrets) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """New ledger rows for ``versions(path_id, text)``, and a function that joins a ledger back to all paths.

    A text's address is the SHA-256 of its UTF-8 bytes; null counts as empty.  The ledger
    has ``blob``, ``rule_version`` and ``findings``.  Texts that it already holds under
    ``version`` aren't scanned; of each other text one copy is.  Only addresses are
    shuffled to find that copy, then each text moves once at most.  Append the new rows to
    the stored ledger, then join: every path gets its text's findings, copies included.
    """
    blobs = versions.select("path_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    first = blobs.groupBy("blob").agg(F.min("path_id").alias("path_id"))
    if ledger is not None:
        first = first.join(ledger.where(F.col("rule_version") == version), "blob", "left_anti")
    first = kept(first)
    # a hash join spares the sort of all texts, where each task's share of the addresses fits its memory
    share = first.count() * ADDRESS_BYTES / int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = first.hint("shuffle_hash") if share <= HASH_JOIN_BYTES else first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [scan(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["blob"], pa.array(found, kind)], ["blob", "findings"])

    texts = (
        versions.select(F.col("path_id").alias("_path"), "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_blob"))
        .join(first, F.col("_path").eqNullSafe(F.col("path_id")) & (F.col("_blob") == F.col("blob")))
        .select("blob", "text")
    )
    new = (  # a path that repeats with the same text would otherwise enter the ledger twice
        texts.mapInArrow(run, f"blob string, {FINDINGS}").dropDuplicates(["blob"])
        .select("blob", F.lit(version).alias("rule_version"), "findings")
    )

    def join(rows: DataFrame) -> DataFrame:
        own = rows.where(F.col("rule_version") == version).select(F.col("blob").alias("_blob"), "findings").dropDuplicates(["_blob"])
        return blobs.join(own, F.col("blob") == F.col("_blob")).drop("_blob")

    return new, join


def scan_with_ledger(versions: DataFrame, path: str) -> DataFrame:
    """``path_id``, ``blob`` and ``findings`` of every row of ``versions(path_id, text)``.

    The ledger is a Parquet table at ``path``, created if absent.  Only texts that it doesn't
    hold under the present rules are scanned, and their findings are added to it.  Runs that
    add the same text at the same time do no harm.
    """
    spark = versions.sparkSession
    schema = f"blob string, {FINDINGS}, rule_version int"
    add = lambda rows: rows.select("blob", "findings", "rule_version").write.mode("append").partitionBy("rule_version").parquet(path)
    add(spark.createDataFrame([], schema))
    new, join = scan_versions(versions, spark.read.schema(schema).parquet(path))
    add(new)
    return join(spark.read.schema(schema).parquet(path))
