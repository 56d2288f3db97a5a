"""Markdown corpus parsing as line-level DataFrame jobs.

Documents become numbered lines; fences, table runs, list membership and
heading paths come from running sums and ``last`` over windows partitioned by
document, so a document is only sorted, never gathered into one value.
Blocks that span lines (fenced code and tables) collect just their own lines.

Rules kept on purpose: an unclosed fence keeps its text; tables are runs of
three or more consecutive pipe lines (shorter runs stay paragraphs); bold and
code markers are removed without losing their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.text import WS_CLASS, strip_ws

_WS = WS_CLASS
_BULLET = r"^[-*] "
_NUMBERED = f"^{_WS}*[0-9]+\\.{_WS}"
# Lines never hold a line feed, so "." may match every other character (DOTALL).
_HEADING = r"(?s)^(#{1,4}) (.*)$"
_BOLD = r"(?s)\*\*(.+?)\*\*"
_CODE = r"(?s)`(.+?)`"
# Cuts between spans.  A text's own U+0002 is written as the third of these while spans are cut.
_MARK_A = "\u0002a"
_MARK_B = "\u0002b"
_OWN = "\u0002c"


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line``: CRLF and CR become LF, then the text splits at every LF."""
    text = F.regexp_replace(F.regexp_replace(F.col("text"), "\r\n", "\n"), "\r", "\n")
    out = docs.select("doc_id", F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"))
    return out.select("doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def markdown_blocks(lines: DataFrame) -> DataFrame:
    """Classify lines into blocks: ``doc_id, block_no, line_no, kind, level, text``.

    Kinds are code, heading, table, list_item, rule, paragraph and blank.  A
    line whose stripped form starts with three backticks toggles code mode and
    is no block; code-mode lines form one block, closed at the next fence or
    at the end of the text.
    """
    w = Window.partitionBy("doc_id").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    stripped = strip_ws(F.col("line"))
    rows = lines.withColumn("_s", stripped).withColumn("_fence", F.col("_s").startswith("```"))
    rows = rows.withColumn("_fences_before", F.coalesce(F.sum(F.col("_fence").cast("int")).over(before), F.lit(0)))
    rows = rows.withColumn("_code", ~F.col("_fence") & (F.col("_fences_before") % 2 == 1))
    plain = ~F.col("_fence") & ~F.col("_code")
    heading = plain & F.col("line").rlike(_HEADING)
    pipe = plain & ~heading & F.col("_s").startswith("|")
    rows = rows.withColumn("_heading", heading).withColumn("_pipe", pipe)
    prev_pipe = F.coalesce(F.lag("_pipe", 1).over(w), F.lit(False))
    rows = rows.withColumn("_run_start", (F.col("_pipe") & ~prev_pipe).cast("int"))
    rows = rows.withColumn("_run", F.sum("_run_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_run_len", F.sum(F.col("_pipe").cast("int")).over(
        Window.partitionBy("doc_id", "_run")))
    in_table = F.col("_pipe") & (F.col("_run_len") >= 3)
    kind = (
        F.when(F.col("_code"), F.lit("code"))
        .when(F.col("_heading"), F.lit("heading"))
        .when(in_table, F.lit("table"))
        .when(F.col("_s").rlike(_BULLET) | F.col("line").rlike(_NUMBERED), F.lit("list_item"))
        .when(F.col("_s") == "---", F.lit("rule"))
        .when(F.col("_s") != "", F.lit("paragraph"))
        .otherwise(F.lit("blank"))
    )
    rows = rows.withColumn("kind", kind)
    # Every line joins one block: code lines and their opening fence (so an empty
    # pair still yields a block) share the fence count, table lines their run,
    # any other line is a block alone.  Closing fences join none.
    opening = F.col("_fence") & (F.col("_fences_before") % 2 == 0)
    bk_kind = (F.when(opening | F.col("_code"), F.lit("code")).when(F.col("kind") == "table", F.lit("table"))
               .when(~F.col("_fence"), F.lit("single")))
    bk_num = (F.when(opening, F.col("_fences_before") + 1).when(F.col("_code"), F.col("_fences_before"))
              .when(F.col("kind") == "table", F.col("_run")).otherwise(F.col("line_no")))
    members = rows.withColumn("_bk", bk_kind).filter(F.col("_bk").isNotNull()).withColumn("_bn", bk_num)
    members = members.withColumn("_open", opening)
    single_text = F.when(F.col("kind") == "heading", F.regexp_extract("line", _HEADING, 2)).otherwise(F.col("line"))
    level = F.when(F.col("kind") == "heading", F.length(F.regexp_extract("line", _HEADING, 1))).cast("int")
    blocks = members.groupBy("doc_id", "_bk", "_bn").agg(
        F.min(F.when(F.col("_open"), F.col("line_no") + 1).otherwise(F.col("line_no"))).cast("int").alias("line_no"),
        F.first(F.when(F.col("_bk") == "single", F.col("kind")), ignorenulls=True).alias("_single_kind"),
        F.first(F.when(F.col("_bk") == "single", single_text), ignorenulls=True).alias("_single_text"),
        F.first(F.when(F.col("_bk") == "single", level), ignorenulls=True).alias("level"),
        F.array_sort(F.collect_list(F.when(~F.col("_open") & (F.col("_bk") != "single"),
                                           F.struct("line_no", "line")))).alias("_ls"),
    )
    joined = F.array_join(F.transform("_ls", lambda x: x["line"]), "\n")
    blocks = blocks.select(
        "doc_id", "line_no",
        F.when(F.col("_bk") == "single", F.col("_single_kind")).otherwise(F.col("_bk")).alias("kind"),
        "level",
        F.when(F.col("_bk") == "single", F.col("_single_text")).otherwise(joined).alias("text"),
    )
    bw = Window.partitionBy("doc_id").orderBy("line_no")
    return blocks.withColumn("block_no", F.row_number().over(bw).cast("int")).select(
        "doc_id", "block_no", "line_no", "kind", "level", "text")


def markdown_sections(blocks: DataFrame, max_level: int = 4) -> DataFrame:
    """Heading path of every block that is neither heading nor blank.

    For each level, the last heading of that level seen so far is open unless
    a heading of a shallower level came after it.
    """
    w = Window.partitionBy("doc_id").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    out = blocks
    is_h = F.col("kind") == "heading"
    for lvl in range(1, max_level + 1):
        h = F.when(is_h & (F.col("level") == lvl), F.struct(F.col("block_no").alias("b"), F.col("text").alias("t")))
        out = out.withColumn(f"_h{lvl}", F.last(h, ignorenulls=True).over(w))
    parts = []
    for lvl in range(1, max_level + 1):
        cur = F.col(f"_h{lvl}")
        shallower = [F.coalesce(F.col(f"_h{k}.b"), F.lit(-1)) for k in range(1, lvl)]
        limit = F.greatest(*shallower) if len(shallower) > 1 else (shallower[0] if shallower else F.lit(-1))
        parts.append(F.when(cur.isNotNull() & (cur["b"] > limit), cur["t"]))
    path = F.filter(F.array(*parts), lambda x: x.isNotNull())
    out = out.filter(~F.col("kind").isin("heading", "blank")).withColumn("heading_path", path)
    return out.select("doc_id", "block_no", "kind", "heading_path")


def strip_inline(text: Column) -> Column:
    """Replace each ``**x**`` by x, then each `` `x` `` by x (shortest non-empty x, left to right)."""
    return F.regexp_replace(F.regexp_replace(text, _BOLD, "$1"), _CODE, "$1")


def markdown_lists(blocks: DataFrame) -> DataFrame:
    """List items with ordered flag, nesting level, list number and item number."""
    w = Window.partitionBy("doc_id").orderBy("block_no")
    prev = blocks.select("doc_id", "block_no", "kind", "text").withColumn(
        "_ordered", F.col("text").rlike(_NUMBERED))
    prev = prev.withColumn("_prev_kind", F.lag("kind", 1).over(w)).withColumn(
        "_prev_ordered", F.lag("_ordered", 1).over(w))
    items = prev.filter(F.col("kind") == "list_item")
    starts = (F.coalesce(F.col("_prev_kind"), F.lit("")) != "list_item") | (F.col("_prev_ordered") != F.col("_ordered"))
    items = items.withColumn("_start", starts.cast("int"))
    lw = Window.partitionBy("doc_id").orderBy("block_no").rowsBetween(Window.unboundedPreceding, 0)
    items = items.withColumn("list_no", F.sum("_start").over(lw).cast("int"))
    items = items.withColumn("item_no", F.row_number().over(
        Window.partitionBy("doc_id", "list_no").orderBy("block_no")).cast("int"))
    lead = F.length(F.regexp_extract(F.col("text"), f"^({_WS}*)", 1))
    return items.select("doc_id", "block_no", "list_no", "item_no", F.col("_ordered").alias("ordered"),
                        F.floor(lead / 2).cast("int").alias("level"), list_item_text(F.col("text")).alias("text"))


def list_item_text(line: Column) -> Column:
    """Text of a list item line: bullet and numbering removed, then inline markers stripped."""
    numbered = line.rlike(_NUMBERED)
    body = F.when(numbered, F.regexp_replace(line, f"^{_WS}*[0-9]+\\.{_WS}+", "")).otherwise(
        F.substring(strip_ws(line), 3, 1 << 30))
    return strip_inline(body)


def markdown_tables(blocks: DataFrame) -> DataFrame:
    """Cells of every table block: header at row 0, later rows cut or padded to its width."""
    tw = Window.partitionBy("doc_id").orderBy("block_no")
    tables = blocks.filter(F.col("kind") == "table").withColumn("table_no", F.row_number().over(tw).cast("int"))
    rows = tables.select("doc_id", "table_no", F.posexplode(F.split("text", "\n", -1)).alias("i", "line"))
    cells = F.transform(F.split(F.col("line"), r"\|", -1), lambda c: strip_ws(c))
    rows = rows.withColumn("_cells", F.slice(cells, 2, F.greatest(F.size(cells) - 2, F.lit(0))))
    header = rows.filter(F.col("i") == 0).select("doc_id", "table_no", F.size("_cells").alias("_width"))
    body = rows.filter(F.col("i") != 1).join(header, ["doc_id", "table_no"])
    padded = F.transform(F.sequence(F.lit(1), F.col("_width")),
                         lambda k: F.coalesce(F.get(F.col("_cells"), k - 1), F.lit("")))
    body = body.filter(F.col("_width") > 0).withColumn("_row", padded)
    out = body.select("doc_id", "table_no", F.when(F.col("i") == 0, 0).otherwise(F.col("i") - 1).alias("row_no"),
                      F.posexplode("_row").alias("c", "cell"))
    return out.select("doc_id", "table_no", F.col("row_no").cast("int"), (F.col("c") + 1).cast("int").alias("col_no"),
                      "cell")


def inline_spans(blocks: DataFrame) -> DataFrame:
    """Plain, bold and code spans of every paragraph; bold is cut first, so code inside bold stays bold."""
    paras = blocks.filter(F.col("kind") == "paragraph").select("doc_id", "block_no", "text")
    text = F.replace("text", F.lit("\u0002"), F.lit(_OWN))
    marked = F.regexp_replace(text, r"(?s)\*\*(.*?)\*\*", f"{_MARK_A}$1{_MARK_A}")
    outer = paras.select("doc_id", "block_no", F.posexplode(F.split(marked, _MARK_A, -1)).alias("i", "piece"))
    bold = outer.filter(F.col("i") % 2 == 1).select("doc_id", "block_no", "i", F.lit(0).alias("j"),
                                                    F.lit("bold").alias("style"), F.col("piece").alias("text"))
    rest = outer.filter(F.col("i") % 2 == 0)
    code_marked = F.regexp_replace(F.col("piece"), r"(?s)`(.*?)`", f"{_MARK_B}$1{_MARK_B}")
    inner = rest.select("doc_id", "block_no", "i", F.posexplode(F.split(code_marked, _MARK_B, -1)).alias("j", "text"))
    inner = inner.withColumn("style", F.when(F.col("j") % 2 == 1, F.lit("code")).otherwise(F.lit("plain")))
    spans = bold.unionByName(inner.select("doc_id", "block_no", "i", "j", "style", "text")).filter(F.col("text") != "")
    w = Window.partitionBy("doc_id", "block_no").orderBy("i", "j")
    return spans.withColumn("span_no", F.row_number().over(w).cast("int")).select(
        "doc_id", "block_no", "span_no", "style", F.replace("text", F.lit(_OWN), F.lit("\u0002")).alias("text"))


def plain_text(blocks: DataFrame, escape: bool = True) -> DataFrame:
    """Headings, paragraphs and list items without inline markers; ``<`` and ``>`` escaped when asked.

    List items use their list text (marker removed); one projection, no join.
    """
    rows = blocks.filter(F.col("kind").isin("heading", "paragraph", "list_item"))
    text = F.when(F.col("kind") == "list_item", list_item_text(F.col("text"))).otherwise(strip_inline(F.col("text")))
    out = rows.select("doc_id", "block_no", "kind", text.alias("text"))
    if escape:
        out = out.withColumn("text", F.replace(F.replace("text", F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;")))
    return out.filter(strip_ws(F.col("text")) != "")


def document_summary(docs: DataFrame, blocks: DataFrame, cells: DataFrame, sections: DataFrame) -> DataFrame:
    """Per document (empty ones included): block counts by kind, table cells and deepest heading path."""
    counts = blocks.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("kind") == "heading").alias("headings"),
        F.count_if(F.col("kind") == "paragraph").alias("paragraphs"),
        F.count_if(F.col("kind") == "list_item").alias("list_items"),
        F.count_if(F.col("kind") == "code").alias("code_blocks"),
        F.count_if(F.col("kind") == "table").alias("tables"),
    )
    ncells = cells.groupBy("doc_id").agg(F.count(F.lit(1)).alias("cells"))
    depth = sections.groupBy("doc_id").agg(F.max(F.size("heading_path")).alias("max_depth"))
    out = docs.select("doc_id").join(counts, "doc_id", "left").join(ncells, "doc_id", "left").join(
        depth, "doc_id", "left")
    cols = ["blocks", "headings", "paragraphs", "list_items", "code_blocks", "tables", "cells"]
    return out.select("doc_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols],
                      F.coalesce(F.col("max_depth"), F.lit(0)).cast("int").alias("max_depth"))
