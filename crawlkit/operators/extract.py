"""Extraction over fetched bodies: sitemaps, robots files, WordPress responses and HTML pages.

Parsing that Spark's built-in functions cannot express (gzip, XML with
namespaces and CDATA, HTML5-style tag soup, exact JSON) runs in
``mapInArrow`` tasks: each batch keeps its input columns as Arrow arrays and
gains the parsed columns, so no row is ever collected to the Spark driver and the
pass-through columns never round-trip through Python objects.  Everything
else (robots grouping and matching, WordPress detection, routing) is plain
DataFrame code.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlkit.functions import parsers
from crawlkit.functions.text import strip_ws
from crawlkit.functions.urls import key_host, key_path, key_target, reject_reason, url_key

cloudpickle.register_pickle_by_value(sys.modules["crawlkit"])

ROBOTS_AGENT = "frontierbot"

WORDPRESS_RESOURCES = ["posts", "pages"]

# Rows handed to a Python parser at a time inside one Arrow batch.
SLICE_ROWS = 256

# ---------------------------------------------------------------- Arrow plumbing


def _safe_text(value: object) -> object:
    if isinstance(value, str):
        try:
            value.encode("utf-8")
        except UnicodeEncodeError:
            return value.encode("utf-8", "replace").decode("utf-8")
        return value
    if isinstance(value, tuple):
        return tuple(_safe_text(v) for v in value)
    if isinstance(value, list):
        return [_safe_text(v) for v in value]
    if isinstance(value, dict):
        return {k: _safe_text(v) for k, v in value.items()}
    return value


def _to_array(values: list, typ: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, type=typ)
    except (pa.ArrowException, UnicodeEncodeError, TypeError):
        return pa.array([_safe_text(v) for v in values], type=typ)


def with_parsed_columns(df: DataFrame, inputs: Sequence[str], new_ddl: str,
                        fn: Callable[..., tuple]) -> DataFrame:
    """Append columns computed by ``fn(*input_values)`` per row, inside Arrow batches.

    ``new_ddl`` declares the new columns; ``fn`` returns one tuple per row in
    that order.  Input columns pass through untouched as Arrow arrays.
    """
    new_schema = StructType.fromDDL(new_ddl)
    out_schema = StructType(df.schema.fields + new_schema.fields)
    arrow_new = to_arrow_schema(new_schema)
    names = list(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Slices bound the Python objects alive at once when bodies are large.
            for start in range(0, max(whole.num_rows, 1), SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                cols = [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]
                results = [fn(*vals) for vals in zip(*cols)] if cols else []
                arrays = list(batch.columns)
                for j, field in enumerate(arrow_new):
                    arrays.append(_to_array([r[j] for r in results], field.type))
                yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(list(batch.schema) + list(arrow_new)))

    return df.mapInArrow(run, out_schema)


def python_parallelism(spark) -> int:
    """Partition count for shuffles that feed per-row Python work: the shuffle setting, at least the cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, 1)


# ---------------------------------------------------------------- sitemap files


def _unpack(body: bytes | None) -> tuple:
    compressed, error, data = parsers.unpack_body(body)
    return compressed, error, data


def decompress_bodies(df: DataFrame, col: str = "body") -> DataFrame:
    """Add ``compressed``, ``error`` and ``data`` (the unpacked bytes, null on error).

    Bodies starting with the gzip magic bytes are unpacked completely, with
    output bounded at 50 MB (``too_large``); cut-off or invalid streams give
    ``corrupt``.  Other bodies pass through unchanged.
    """
    return with_parsed_columns(df, [col], "compressed boolean, error string, data binary", _unpack)


def _digest(body: bytes | None) -> tuple:
    compressed, error, data = parsers.unpack_body(body)
    if error is not None or data is None:
        return compressed, error, None, None
    return compressed, None, len(data), hashlib.sha256(data).hexdigest()


def unpack_digests(df: DataFrame, col: str = "body") -> DataFrame:
    """Add ``compressed``, ``error``, ``n_bytes`` and ``sha256`` of the unpacked body.

    The unpacked bytes stay inside the Python task; only their size and hash
    come back, so a 50 MB sitemap never crosses into the JVM.
    """
    return with_parsed_columns(df, [col], "compressed boolean, error string, n_bytes bigint, sha256 string", _digest)


def _document(body: bytes | None) -> tuple:
    compressed, error, data = parsers.unpack_body(body)
    if error is not None:
        return compressed, error, None, [], None
    kind, entries, parse_error = parsers.parse_sitemap(data)
    return compressed, None, kind, entries, parse_error


_DOCUMENT_DDL = (
    "compressed boolean, error string, sitemap_kind string, entries array<struct<position:int,loc:string,"
    "lastmod:timestamp,changefreq:string,priority:double>>, parse_error string"
)


def sitemap_documents(files: DataFrame) -> DataFrame:
    """One row per site file with a body: unpack error, document kind, entries and parse error.

    Unpacking and parsing happen in one Arrow pass over the bodies.
    """
    rows = files.filter(F.col("body").isNotNull()).select("file_id", "url", "is_hidden", "body")
    return with_parsed_columns(rows, ["body"], _DOCUMENT_DDL, _document).drop("body")


def entries_of(documents: DataFrame) -> DataFrame:
    """Sitemap entries of parsed documents: ``file_id, position, kind, loc, lastmod, changefreq, priority``."""
    ok = documents.filter(F.col("sitemap_kind").isNotNull())
    return ok.select("file_id", F.col("sitemap_kind").alias("kind"), F.explode("entries").alias("e")).select(
        "file_id", F.col("e.position").alias("position"), "kind", F.col("e.loc").alias("loc"),
        F.col("e.lastmod").alias("lastmod"), F.col("e.changefreq").alias("changefreq"),
        F.col("e.priority").alias("priority"),
    )


def sitemap_entries(files: DataFrame) -> DataFrame:
    """One row per sitemap entry; files that fail to unpack or are not sitemaps yield no rows."""
    return entries_of(sitemap_documents(files))


def errors_of(documents: DataFrame) -> DataFrame:
    """Per-file errors: unpack failures, and documents that are not well-formed sitemaps (robots files aren't meant to be)."""
    robots = F.coalesce(key_path(url_key(F.col("url"))) == "/robots.txt", F.lit(False))
    err = F.coalesce(F.col("error"), F.when(~robots, F.col("parse_error")))
    return documents.filter(err.isNotNull()).select("file_id", "url", err.alias("error"))


# ---------------------------------------------------------------- robots.txt


def parse_robots(files: DataFrame) -> DataFrame:
    """Robots files (path ``/robots.txt``, status 200, body present) as a rule table.

    Returns ``file_id, line_no, group_no, agents, directive, value``: one row per
    allow or disallow line inside a group, and per sitemap line anywhere
    (``group_no`` and ``agents`` null).  Group numbers come from a running sum
    over each file's lines, so no file is gathered into one array.
    """
    keyed = files.filter((F.col("status") == 200) & F.col("body").isNotNull()).filter(
        reject_reason(F.col("url")).isNull())
    keyed = keyed.filter(key_path(url_key(F.col("url"))) == "/robots.txt")
    text = F.regexp_replace(F.col("body").cast("string"), r"^\x{FEFF}", "")
    lines = keyed.select("file_id", F.posexplode(F.split(text, "\n", -1)).alias("pos", "raw"))
    lines = lines.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.regexp_replace(F.col("raw"), "\r$", ""), "(?s)#.*$", "").alias("line"),
    )
    parsed = lines.filter(F.col("line").contains(":")).select(
        "file_id", "line_no",
        F.lower(strip_ws(F.substring_index(F.col("line"), ":", 1))).alias("name"),
        strip_ws(F.expr("substring(line, instr(line, ':') + 1)")).alias("value"),
    )
    w = Window.partitionBy("file_id").orderBy("line_no")
    is_agent = F.col("name") == "user-agent"
    prev_agent = F.lag(is_agent.cast("int"), 1).over(w)
    starts = parsed.withColumn("_start", (is_agent & F.coalesce(prev_agent != 1, F.lit(True))).cast("int"))
    grouped = starts.withColumn("group_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = grouped.withColumn("group_no", F.when(F.col("group_no") > 0, F.col("group_no").cast("int")))
    agents = grouped.filter(is_agent).groupBy("file_id", "group_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.lower("value").alias("a")))),
                    lambda s: s["a"]).alias("agents")
    )
    rules = grouped.filter(F.col("name").isin("allow", "disallow") & F.col("group_no").isNotNull())
    rules = rules.join(agents, ["file_id", "group_no"], "left").select(
        "file_id", "line_no", "group_no", "agents", F.col("name").alias("directive"), "value")
    maps = grouped.filter(F.col("name") == "sitemap").select(
        "file_id", "line_no", F.lit(None).cast("int").alias("group_no"),
        F.lit(None).cast("array<string>").alias("agents"), F.col("name").alias("directive"), "value")
    return rules.unionByName(maps)


def _robots_regex(value: Column) -> Column:
    anchored = value.endswith("$")
    body = F.when(anchored, F.expr("substring(value, 1, length(value) - 1)")).otherwise(value)
    pieces = F.transform(F.split(body, r"\*", -1), lambda p: F.concat(F.lit(r"\Q"), F.replace(p, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit("^"), F.array_join(pieces, ".*"), F.when(anchored, F.lit("$")).otherwise(F.lit("")))


def agent_rules(rules: DataFrame, agent: str) -> DataFrame:
    """``file_id, directive, value`` of the groups that name ``agent``, else of the ``*`` groups; empty values match nothing."""
    usable = rules.filter(F.col("directive").isin("allow", "disallow"))
    usable = usable.withColumn("_named", F.array_contains(F.col("agents"), agent.lower())).withColumn(
        "_star", F.array_contains(F.col("agents"), "*"))
    has_named = usable.groupBy("file_id").agg(F.max(F.col("_named").cast("int")).alias("_has_named"))
    return usable.join(has_named, "file_id").filter(
        F.when(F.col("_has_named") == 1, F.col("_named")).otherwise(F.col("_star"))
    ).filter(F.col("value") != "").select("file_id", "directive", "value")


def apply_robots(urls: DataFrame, files: DataFrame, rules: DataFrame, agent: str = ROBOTS_AGENT) -> DataFrame:
    """Allowed verdict and winning rule for each distinct ``url_key`` of ``urls``.

    The host's robots file is its latest ``/robots.txt`` fetch (ties: larger
    file_id).  No file or a 4xx status allows everything; a null or 5xx status
    disallows everything.  With a 200 file, the groups naming the agent (else
    the ``*`` groups) apply: the longest matching value wins, allow wins ties,
    no match allows.  URLs join to rules on host, so a hot host only meets its
    own few rules.
    """
    targets = urls.select("url_key").distinct().withColumn("host", key_host(F.col("url_key"))).withColumn(
        "target", key_target(F.col("url_key")))
    robots = files.filter(reject_reason(F.col("url")).isNull()).withColumn("_key", url_key(F.col("url")))
    robots = robots.filter(key_path(F.col("_key")) == "/robots.txt").withColumn("host", key_host(F.col("_key")))
    latest = robots.groupBy("host").agg(
        F.max_by(F.struct("file_id", "status"), F.struct("fetched_at", "file_id")).alias("f")
    ).select("host", F.col("f.file_id").alias("file_id"), F.col("f.status").alias("status"))
    chosen = agent_rules(rules, agent)
    chosen = chosen.withColumn("_re", _robots_regex(F.col("value"))).withColumn("_len", F.length("value"))
    with_file = targets.join(latest, "host", "left")
    matched = with_file.join(chosen.withColumnRenamed("file_id", "_rule_file"),
                             (F.col("file_id") == F.col("_rule_file")) & (F.col("status") == 200)
                             & F.expr("target RLIKE _re"), "left")
    best = matched.groupBy("url_key", "host", "file_id", "status").agg(
        F.max(F.when(F.col("_rule_file").isNotNull(),
                     F.struct("_len", (F.col("directive") == "allow").alias("_allow"), "value"))).alias("_w"))
    allowed = (
        F.when(F.col("file_id").isNull(), F.lit(True))
        .when(F.col("status").isNull() | (F.col("status") >= 500), F.lit(False))
        .when((F.col("status") >= 400) & (F.col("status") < 500), F.lit(True))
        .when(F.col("status") == 200, F.coalesce(F.col("_w._allow"), F.lit(True)))
        .otherwise(F.lit(True))
    )
    rule = F.when(F.col("status") == 200, F.col("_w.value"))
    return best.select("url_key", "host", allowed.alias("allowed"), rule.alias("rule"))


# ---------------------------------------------------------------- WordPress

_GENERATOR_A = r"<meta\b[^>]*\bname\s*=\s*[\"']?generator(?:[\"'\s/>])[^>]*\bcontent\s*=\s*[\"']?wordpress"
_GENERATOR_B = r"<meta\b[^>]*\bcontent\s*=\s*[\"']?wordpress[^>]*\bname\s*=\s*[\"']?generator(?:[\"'\s/>])"


def wordpress_marked(body: Column) -> Column:
    """True when a page body shows WordPress markers (generator tag, wp-content, wp-includes, wp-json)."""
    low = F.lower(body)
    return (
        low.contains("/wp-content/") | low.contains("/wp-includes/") | low.contains("/wp-json/")
        | low.rlike(_GENERATOR_A) | low.rlike(_GENERATOR_B)
    )


def detect_wordpress(pages: DataFrame) -> DataFrame:
    """Per host of ``pages(host, marked)``: ``pages``, ``marked_pages`` and ``is_wordpress``.

    ``marked`` comes from :func:`wordpress_marked`; taking it at the scan keeps bodies out of every shuffle.
    Counting is a plain aggregation with map-side combining, so a host with
    millions of pages costs one partial count per task.
    """
    return pages.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("marked").alias("marked_pages")
    ).withColumn("is_wordpress", F.col("marked_pages") > 0)


def wordpress_api_targets(sites: DataFrame, resources: Sequence[str] = WORDPRESS_RESOURCES,
                          n_pages: int = 3) -> DataFrame:
    """One REST URL per WordPress site, resource and page number."""
    res = F.array(*[F.lit(r) for r in resources])
    out = sites.filter("is_wordpress").select(F.lower("host").alias("host"), F.explode(res).alias("resource"))
    out = out.select("host", "resource", F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page"))
    url = F.format_string("https://%s/wp-json/wp/v2/%s?per_page=10&page=%d", "host", "resource", "page")
    return out.select("host", "resource", F.col("page").cast("int").alias("page"), url.alias("url"))


_POSTS_DDL = (
    "posts array<struct<item:int,post_id:bigint,link:string,slug:string,title:string,content:string,"
    "date_gmt:timestamp,modified:timestamp_ntz>>, posts_error string"
)


def _posts(body: str | None) -> tuple:
    posts, error = parsers.parse_posts(body)
    return posts, error


def parse_wordpress_responses(responses: DataFrame, col: str = "body") -> DataFrame:
    """Add ``posts`` (parsed array items) and ``posts_error`` (why a body is not a post array)."""
    return with_parsed_columns(responses, [col], _POSTS_DDL, _posts)


def parse_wordpress_posts(responses: DataFrame, col: str = "body") -> DataFrame:
    """One row per object element of each JSON-array body: ``record_id, item, post_id, ...``."""
    parsed = parse_wordpress_responses(responses.select("record_id", col), col)
    return parsed.select("record_id", F.explode("posts").alias("p")).select("record_id", "p.*")


def split_hidden(df: DataFrame, flag: str = "is_hidden") -> tuple[DataFrame, DataFrame]:
    """``(hidden, visible)``: rows whose flag is true, and the rest (false or null)."""
    hidden = F.coalesce(F.col(flag), F.lit(False))
    return df.filter(hidden), df.filter(~hidden)


def route(flag: str = "is_hidden") -> Column:
    """``hidden`` when the flag is true, else ``visible``."""
    return F.when(F.coalesce(F.col(flag), F.lit(False)), F.lit("hidden")).otherwise(F.lit("visible"))


# ---------------------------------------------------------------- HTML pages

_PAGE_DDL = (
    "page struct<title:string,lang:string,text:string,hidden_text:string,"
    "links:array<struct<position:int,href:string,target:string,is_internal:boolean>>,"
    "items:array<struct<ordinal:int,source:string,key:string,value:string,error:string>>,error:string>"
)


def _page(html: str | None, key: str | None, host: str | None) -> tuple:
    p = parsers.parse_page(html, key, host)
    return ((p["title"], p["lang"], p["text"], p["hidden_text"], p["links"], p["items"], p["error"]),)


def extract_pages(pages: DataFrame, body: str = "body", key: str = "url_key", host: str = "host") -> DataFrame:
    """Parse each page once: adds a ``page`` struct with title, lang, text, hidden text, links, structured data.

    Links resolve against ``key`` (null key: no links).  Malformed HTML never
    fails: the parser closes elements implicitly and reports its own errors.
    """
    return with_parsed_columns(pages, [body, key, host], _PAGE_DDL, _page)


def page_content(parsed: DataFrame) -> DataFrame:
    """``record_id, title, lang, text, hidden_text`` from :func:`extract_pages` output."""
    return parsed.select("record_id", "page.title", "page.lang", "page.text", "page.hidden_text")


def extract_links(parsed: DataFrame) -> DataFrame:
    """One row per kept link: ``record_id, position, href, target, is_internal``."""
    return parsed.select("record_id", F.explode("page.links").alias("l")).select("record_id", "l.*")


def extract_structured_data(parsed: DataFrame) -> DataFrame:
    """Meta tags and JSON-LD members: ``record_id, ordinal, source, key, value, error``."""
    return parsed.select("record_id", F.explode("page.items").alias("s")).select("record_id", "s.*")



def page_blocks(pages: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``blocks``, the visible text nodes of each page in order."""
    return with_parsed_columns(pages, [body], "blocks array<string>", lambda html: (parsers.page_blocks(html),))


def own_text(pages: DataFrame) -> DataFrame:
    """Replaces ``blocks`` of ``pages(url_key, host, blocks)`` by each page's own ``text`` and the number ``removed``.

    A block goes if more than half of its host's pages, and at least two, have exactly the same.
    A host has at most twice as many such blocks as its average page, so each page can carry the
    list of its host.
    """
    marks = pages.select("host", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.md5(b.cast("binary"))))).alias("mark"))
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    common = marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").join(sizes, "host").where("n * 2 > pages")
    repeated = common.groupBy("host").agg(F.collect_list("mark").alias("_repeated"))
    own = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("_repeated", F.array().cast("array<string>")), F.md5(b.cast("binary"))))
    rest = pages.join(repeated, "host", "left").withColumn("_own", own)
    return rest.withColumn("text", F.array_join("_own", " ")).withColumn(
        "removed", (F.size("blocks") - F.size("_own")).cast("long")).drop("blocks", "_own", "_repeated")


def audit_robots(fetches: DataFrame, files: DataFrame, agent: str = ROBOTS_AGENT) -> DataFrame:
    """Verdict of the robots file in force at each of ``fetches(record_id, url_key, fetched_at)``: ``file_id, allowed, rule``.

    That is the host's latest file fetched no later (ties: larger file_id), even if it failed.
    Each file is in force until the next one of its host, so a fetch meets exactly one by a join
    on host and time.  The rules of a file are matched once for each URL, not for each fetch.
    """
    robots = files.where(reject_reason(F.col("url")).isNull()).withColumn("_key", url_key(F.col("url")))
    robots = robots.where(key_path(F.col("_key")) == "/robots.txt").select("file_id", "status", "fetched_at", key_host(F.col("_key")).alias("host")).distinct()
    later = F.lead("fetched_at").over(Window.partitionBy("host").orderBy("fetched_at", "file_id"))
    spans = robots.select("host", "file_id", "status", F.col("fetched_at").alias("_from"), later.alias("_to"))
    timed = fetches.withColumn("host", key_host(F.col("url_key"))).alias("f").join(
        spans.alias("s"), (F.col("f.host") == F.col("s.host")) & (F.col("fetched_at") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("fetched_at") < F.col("_to"))), "left").select("f.record_id", "f.url_key", "s.file_id", "s.status")
    asked = timed.where("status = 200").select("url_key", "file_id").distinct()
    rules = agent_rules(parse_robots(files), agent).withColumn("_re", _robots_regex(F.col("value")))
    hits = asked.withColumn("target", key_target(F.col("url_key"))).join(rules, "file_id").where(F.expr("target RLIKE _re"))
    best = hits.groupBy("url_key", "file_id").agg(F.max(F.struct(F.length("value").alias("n"), (F.col("directive") == "allow").alias("allow"), "value")).alias("w"))
    failed = F.col("file_id").isNotNull() & (F.col("status").isNull() | (F.col("status") >= 500))
    return timed.join(best, ["url_key", "file_id"], "left").select(
        "record_id", "url_key", "file_id", (~failed & F.coalesce("w.allow", F.lit(True))).alias("allowed"), F.col("w.value").alias("rule"))
