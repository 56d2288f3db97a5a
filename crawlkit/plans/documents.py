"""Document jobs: Markdown runbooks parsed into tables, JSON feeds flattened and profiled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.operators import curate, markdown, profile
from crawlkit.operators.extract import python_parallelism
from crawlkit.session import new_output_dir
from crawlkit.sources.json_records import read_json_records, write_json_documents
from crawlkit.sources.tables import read_table

NODE_ITEM_DDL = "metadata struct<name:string>, status struct<conditions:array<struct<type:string,status:string>>>"


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "markdown_docs")


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return markdown.markdown_blocks(markdown.text_lines(_docs(spark, base_dir)))


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered lines of every stored Markdown document."""
    return markdown.text_lines(_docs(spark, base_dir))


def markdown_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks of every document: code, heading, table, list item, rule, paragraph or blank."""
    return _blocks(spark, base_dir)


def markdown_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heading path of every non-heading, non-blank block."""
    return markdown.markdown_sections(_blocks(spark, base_dir))


def markdown_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """List items with nesting level and list membership."""
    return markdown.markdown_lists(_blocks(spark, base_dir))


def markdown_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every pipe table."""
    return markdown.markdown_tables(_blocks(spark, base_dir))


def inline_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain, bold and code spans of every paragraph."""
    return markdown.inline_spans(_blocks(spark, base_dir))


def plain_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headings, paragraphs and list items as escaped plain text."""
    return markdown.plain_text(_blocks(spark, base_dir), escape=True)


def markdown_corpus_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every document into block, section, list, cell and span tables; summarize each document."""
    out = new_output_dir(spark, "markdown_corpus_extract")
    docs = _docs(spark, base_dir)
    markdown.markdown_blocks(markdown.text_lines(docs)).write.parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")
    markdown.markdown_sections(blocks).write.parquet(f"{out}/sections")
    markdown.markdown_lists(blocks).write.parquet(f"{out}/lists")
    markdown.markdown_tables(blocks).write.parquet(f"{out}/cells")
    markdown.inline_spans(blocks).write.parquet(f"{out}/spans")
    return markdown.document_summary(docs, blocks, spark.read.parquet(f"{out}/cells"),
                                     spark.read.parquet(f"{out}/sections"))


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    crawl = read_table(spark, base_dir, "crawl_records").select("record_id", "stage", "status", "body")
    rows = crawl.filter((F.col("stage") == "wp_api") & (F.col("status") == 200))
    return curate.distinct_records(rows, python_parallelism(spark))


def json_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dotted paths and values of every object item of the saved REST feeds."""
    return profile.flatten_json(_feed(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of every numeric feed path."""
    leaves = profile.flatten_json(_feed(spark, base_dir)).filter(F.col("json_type") == "number")
    return profile.describe_numeric(leaves.select("path", F.col("value").cast("double").alias("v")), "path", "v")


def feed_schema_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of every saved REST feed by round: new, lost, changed in type or the same."""
    responses = read_table(spark, base_dir, "feed_responses").dropDuplicates(["response_id"])
    return profile.schema_history(responses)


def snapshot_json_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each snapshot's node list as a JSON list response, then load it back one row per item."""
    out = new_output_dir(spark, "snapshot_json_load")
    snaps = read_table(spark, base_dir, "cluster_snapshots").filter(F.col("nodes").isNotNull())
    items = F.transform("nodes", lambda n: F.struct(
        F.struct(n["name"].alias("name")).alias("metadata"),
        F.struct(n["conditions"].alias("conditions")).alias("status")))
    docs = snaps.select("snapshot_id", F.to_json(F.struct(items.alias("items"))).alias("doc"))
    write_json_documents(docs, f"{out}/responses", "snapshot_id", "doc")
    rows = read_json_records(spark, f"{out}/responses", "items", NODE_ITEM_DDL, key="snapshot_id")
    return rows.select("snapshot_id", "item", F.col("metadata.name").alias("name"),
                       F.col("status.conditions").alias("conditions"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

TEXT_LINES_SQL = """
WITH t AS (SELECT doc_id, string_split(replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))
                  AS ls FROM markdown_docs)
SELECT doc_id, unnest(range(1, len(ls) + 1))::INTEGER AS line_no, unnest(ls) AS line FROM t
"""

# Python's whitespace set as an RE2 class.
_WS_RE2 = r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Markdown blocks as a CTE named mb (ends inside a WITH clause).
_BLOCKS_CTE = f"""
t AS (SELECT doc_id, string_split(replace(replace(text, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10))
                  AS ls FROM markdown_docs),
l AS (SELECT doc_id, unnest(range(1, len(ls) + 1))::INTEGER AS line_no, unnest(ls) AS line FROM t),
s AS (SELECT *, regexp_replace(line, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS st FROM l),
c AS (SELECT *, starts_with(st, '```') AS fence,
             coalesce(sum(starts_with(st, '```')::INTEGER) OVER (PARTITION BY doc_id ORDER BY line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS fb FROM s),
k AS (SELECT *, NOT fence AND fb % 2 = 1 AS code,
             NOT fence AND fb % 2 = 0 AND regexp_matches(line, '^#{{1,4}} ') AS heading FROM c),
p AS (SELECT *, NOT fence AND NOT code AND NOT heading AND starts_with(st, '|') AS pipe FROM k),
p2 AS (SELECT *, pipe AND NOT coalesce(lag(pipe) OVER (PARTITION BY doc_id ORDER BY line_no), false) AS run_start
       FROM p),
r AS (SELECT *, sum(run_start::INTEGER) OVER (PARTITION BY doc_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS run
      FROM p2),
r2 AS (SELECT *, sum(pipe::INTEGER) OVER (PARTITION BY doc_id, run) AS run_len FROM r),
kinds AS (
  SELECT *, CASE WHEN code THEN 'code' WHEN heading THEN 'heading' WHEN pipe AND run_len >= 3 THEN 'table'
                 WHEN regexp_matches(st, '^[-*] ') OR regexp_matches(line, '^{_WS_RE2}*[0-9]+\\.{_WS_RE2}') THEN 'list_item'
                 WHEN st = '---' THEN 'rule' WHEN st <> '' THEN 'paragraph' ELSE 'blank' END AS kind,
            fence AND fb % 2 = 0 AS opening
  FROM r2),
m AS (
  SELECT *, CASE WHEN opening OR code THEN 'code' WHEN kind = 'table' THEN 'table' WHEN NOT fence THEN 'single' END AS bk,
            CASE WHEN opening THEN fb + 1 WHEN code THEN fb WHEN kind = 'table' THEN run ELSE line_no END AS bn
  FROM kinds),
b AS (
  SELECT doc_id, min(CASE WHEN opening THEN line_no + 1 ELSE line_no END)::INTEGER AS line_no,
    CASE WHEN bk = 'single' THEN any_value(kind) ELSE bk END AS kind,
    CASE WHEN bk = 'single' AND any_value(kind) = 'heading'
         THEN length(regexp_extract(any_value(line), '^(#{{1,4}}) ', 1)) END::INTEGER AS level,
    CASE WHEN bk = 'single' AND any_value(kind) = 'heading' THEN regexp_extract(any_value(line), '(?s)^#{{1,4}} (.*)$', 1)
         WHEN bk = 'single' THEN any_value(line)
         ELSE coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT opening), '') END AS text
  FROM m WHERE bk IS NOT NULL GROUP BY doc_id, bk, bn),
mb AS (SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY line_no))::INTEGER AS block_no, line_no, kind,
              level, text FROM b)"""

MARKDOWN_BLOCKS_SQL = f"""
WITH {_BLOCKS_CTE}
SELECT doc_id, block_no, line_no, kind, level, text FROM mb
"""

_CELLS_CTE = f"""{_BLOCKS_CTE},
tb AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY block_no) AS table_no,
              string_split(text, chr(10)) AS ls FROM mb WHERE kind = 'table'),
tl AS (SELECT doc_id, table_no, unnest(range(len(ls))) AS i, unnest(ls) AS line FROM tb),
tc AS (SELECT doc_id, table_no, i,
              list_transform(string_split(line, '|')[2:-2],
                             lambda x: regexp_replace(x, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g')) AS cs FROM tl),
hdr AS (SELECT doc_id, table_no, len(cs) AS width FROM tc WHERE i = 0),
tr AS (SELECT tc.doc_id, tc.table_no, CASE WHEN i = 0 THEN 0 ELSE i - 1 END AS row_no, cs, width
       FROM tc JOIN hdr USING (doc_id, table_no) WHERE i <> 1 AND width > 0),
tcol AS (SELECT doc_id, table_no, row_no, cs, unnest(range(1, width + 1)) AS col_no FROM tr),
cells AS (SELECT doc_id, table_no::INTEGER AS table_no, row_no::INTEGER AS row_no, col_no::INTEGER AS col_no,
                 coalesce(cs[col_no], '') AS cell FROM tcol)"""

_NUMBERED_RE2 = f"^{_WS_RE2}*[0-9]+\\.{_WS_RE2}"


def _strip_inline_sql(x: str) -> str:
    return (f"regexp_replace(regexp_replace({x}, '(?s)\\*\\*(.+?)\\*\\*', '\\1', 'g'), "
            f"'(?s)`(.+?)`', '\\1', 'g')")


_LIST_TEXT_SQL = _strip_inline_sql(
    f"CASE WHEN regexp_matches(text, '{_NUMBERED_RE2}') "
    f"THEN regexp_replace(text, '^{_WS_RE2}*[0-9]+\\.{_WS_RE2}+', '') "
    f"ELSE substr(regexp_replace(text, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), 3) END")

MARKDOWN_LISTS_SQL = f"""
WITH {_BLOCKS_CTE},
li AS (SELECT doc_id, block_no, kind, text, regexp_matches(text, '{_NUMBERED_RE2}') AS ordered,
              lag(kind) OVER w AS pk, lag(regexp_matches(text, '{_NUMBERED_RE2}')) OVER w AS po
       FROM mb WINDOW w AS (PARTITION BY doc_id ORDER BY block_no)),
items AS (SELECT *, coalesce(pk, '') <> 'list_item' OR po <> ordered AS starts FROM li WHERE kind = 'list_item'),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY doc_id ORDER BY block_no ROWS UNBOUNDED PRECEDING)
                       AS list_no FROM items)
SELECT doc_id, block_no, list_no::INTEGER AS list_no,
       (row_number() OVER (PARTITION BY doc_id, list_no ORDER BY block_no))::INTEGER AS item_no, ordered,
       (length(regexp_extract(text, '^({_WS_RE2}*)', 1)) // 2)::INTEGER AS level, {_LIST_TEXT_SQL} AS text
FROM numbered
"""

PLAIN_TEXT_SQL = f"""
WITH {_BLOCKS_CTE},
pt AS (SELECT doc_id, block_no, kind,
              CASE WHEN kind = 'list_item' THEN {_LIST_TEXT_SQL} ELSE {_strip_inline_sql("text")} END AS raw
       FROM mb WHERE kind IN ('heading', 'paragraph', 'list_item'))
SELECT doc_id, block_no, kind, replace(replace(raw, '<', '&lt;'), '>', '&gt;') AS text FROM pt
WHERE regexp_replace(replace(replace(raw, '<', '&lt;'), '>', '&gt;'), '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') <> ''
"""

def _open_heading_sql(level: int) -> str:
    shallower = ", ".join(f"coalesce(b{k}, -1)" for k in range(1, level)) or "-1"
    limit = f"greatest({shallower}, -1)"
    return f"CASE WHEN b{level} IS NOT NULL AND b{level} > {limit} THEN t{level} END"


_FRAME = "OVER (PARTITION BY doc_id ORDER BY block_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

_SECTIONS_CTE = f"""{_BLOCKS_CTE},
hs AS (SELECT *, """ + ", ".join(
    f"last_value(CASE WHEN kind = 'heading' AND level = {lv} THEN block_no END IGNORE NULLS) {_FRAME} AS b{lv}, "
    f"last_value(CASE WHEN kind = 'heading' AND level = {lv} THEN text END IGNORE NULLS) {_FRAME} AS t{lv}"
    for lv in range(1, 5)) + """ FROM mb),
sections AS (SELECT doc_id, block_no, kind, list_filter([""" + ", ".join(_open_heading_sql(lv) for lv in range(1, 5)) + """],
                    lambda x: x IS NOT NULL) AS heading_path
             FROM hs WHERE kind NOT IN ('heading', 'blank'))"""

MARKDOWN_SECTIONS_SQL = f"""
WITH {_SECTIONS_CTE}
SELECT doc_id, block_no, kind, heading_path FROM sections
"""

INLINE_SPANS_SQL = f"""
WITH {_BLOCKS_CTE},
o AS (SELECT doc_id, block_no,
             string_split(regexp_replace(text, '(?s)\\*\\*(.*?)\\*\\*', chr(1) || '\\1' || chr(1), 'g'), chr(1)) AS ps
      FROM mb WHERE kind = 'paragraph'),
o2 AS (SELECT doc_id, block_no, unnest(range(len(ps))) AS i, unnest(ps) AS piece FROM o),
bold AS (SELECT doc_id, block_no, i, 0 AS j, 'bold' AS style, piece AS text FROM o2 WHERE i % 2 = 1),
rest AS (SELECT doc_id, block_no, i,
                string_split(regexp_replace(piece, '(?s)`(.*?)`', chr(2) || '\\1' || chr(2), 'g'), chr(2)) AS qs
         FROM o2 WHERE i % 2 = 0),
inner_spans AS (SELECT doc_id, block_no, i, unnest(range(len(qs))) AS j, unnest(qs) AS text FROM rest),
spans AS (SELECT doc_id, block_no, i, j, style, text FROM bold
          UNION ALL
          SELECT doc_id, block_no, i, j, CASE WHEN j % 2 = 1 THEN 'code' ELSE 'plain' END, text FROM inner_spans)
SELECT doc_id, block_no, (row_number() OVER (PARTITION BY doc_id, block_no ORDER BY i, j))::INTEGER AS span_no,
       style, text
FROM spans WHERE text <> ''
"""

MARKDOWN_CORPUS_EXTRACT_SQL = f"""
WITH {_SECTIONS_CTE}, {_CELLS_CTE.split(_BLOCKS_CTE + ",", 1)[1]}
SELECT d.doc_id,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id)::BIGINT AS blocks,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id AND kind = 'heading')::BIGINT AS headings,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id AND kind = 'paragraph')::BIGINT AS paragraphs,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id AND kind = 'list_item')::BIGINT AS list_items,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id AND kind = 'code')::BIGINT AS code_blocks,
  (SELECT count(*) FROM mb WHERE mb.doc_id = d.doc_id AND kind = 'table')::BIGINT AS tables,
  (SELECT count(*) FROM cells c WHERE c.doc_id = d.doc_id)::BIGINT AS cells,
  coalesce((SELECT max(len(heading_path)) FROM sections x WHERE x.doc_id = d.doc_id), 0)::INTEGER AS max_depth
FROM markdown_docs d
"""

MARKDOWN_TABLES_SQL = f"""
WITH {_CELLS_CTE}
SELECT doc_id, table_no, row_no, col_no, cell FROM cells
"""

SNAPSHOT_JSON_LOAD_SQL = """
SELECT snapshot_id, unnest(range(len(nodes)))::INTEGER AS item, unnest(nodes).name AS name,
       unnest(nodes).conditions AS conditions
FROM cluster_snapshots WHERE nodes IS NOT NULL
"""
