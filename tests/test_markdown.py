"""Markdown blocks, sections, lists, tables, spans and plain text on a hand-written document."""

from __future__ import annotations

from crawlkit.operators import markdown as md

DOC = "\r\n".join([
    "# Title",                 # 1 heading
    "intro **bold `code` in** and `x` end",  # 2 paragraph
    "```",                     # 3 fence
    "# not a heading",         # 4 code
    "| not | a table |",       # 5 code
    "```",                     # 6 fence
    "##### five hashes",       # 7 paragraph
    "## Sub",                  # 8 heading
    "- a **b**",               # 9 list (bullet)
    "  * nested",              # 10 list level 1
    "1. first",                # 11 numbered, new list
    "   2.  second `c`",       # 12 numbered, level 1
    "| h1 | h2 |",             # 13 table
    "|---|---|",               # 14
    "| x |",                   # 15 ragged short
    "| p | q | r |",           # 16 ragged long
    "",                        # 17 blank
    "| only | two |",          # 18 paragraph (run of 2)
    "| lines |",               # 19 paragraph
    "---",                     # 20 rule
    "### Deep <tag> & more",   # 21 heading level 3
    "text",                    # 22 paragraph
    "#nospace",                # 23 paragraph
    "```",                     # 24 unclosed fence
    "kept code",               # 25 code to the end
])


def _docs(spark, text=DOC, doc_id=1):
    return spark.createDataFrame([(doc_id, "a.md", text)], "doc_id bigint, path string, text string")


def _blocks(spark):
    return md.markdown_blocks(md.text_lines(_docs(spark)))


def test_lines_normalize_breaks(spark):
    docs = spark.createDataFrame([(1, "p", "a\r\nb\rc\n"), (2, "p", "")], "doc_id bigint, path string, text string")
    got = [(r[0], r[1], r[2]) for r in md.text_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, ""), (2, 1, "")]


def test_block_kinds(spark):
    rows = [(r["block_no"], r["line_no"], r["kind"], r["level"], r["text"])
            for r in _blocks(spark).orderBy("block_no").collect()]
    kinds = [(r[1], r[2]) for r in rows]
    assert kinds == [
        (1, "heading"), (2, "paragraph"), (4, "code"), (7, "paragraph"), (8, "heading"), (9, "list_item"),
        (10, "list_item"), (11, "list_item"), (12, "list_item"), (13, "table"), (17, "blank"), (18, "paragraph"),
        (19, "paragraph"), (20, "rule"), (21, "heading"), (22, "paragraph"), (23, "paragraph"), (25, "code"),
    ]
    by_line = {r[1]: r for r in rows}
    assert by_line[4][4] == "# not a heading\n| not | a table |"
    assert by_line[25][4] == "kept code"
    assert by_line[1][3] == 1 and by_line[1][4] == "Title"
    assert by_line[13][4] == "| h1 | h2 |\n|---|---|\n| x |\n| p | q | r |"
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))


def test_sections(spark):
    sec = {r["block_no"]: list(r["heading_path"]) for r in md.markdown_sections(_blocks(spark)).collect()}
    blocks = {r["line_no"]: r["block_no"] for r in _blocks(spark).collect()}
    assert sec[blocks[2]] == ["Title"]
    assert sec[blocks[9]] == ["Title", "Sub"]
    assert sec[blocks[22]] == ["Title", "Sub", "Deep <tag> & more"]
    assert blocks[1] not in sec and blocks[17] not in sec


def test_sections_close_deeper_levels(spark):
    text = "## A\n### B\ntext1\n# C\ntext2\n### D\ntext3"
    blocks = md.markdown_blocks(md.text_lines(_docs(spark, text)))
    paths = [list(r["heading_path"]) for r in md.markdown_sections(blocks).orderBy("block_no").collect()]
    assert paths == [["A", "B"], ["C"], ["C", "D"]]


def test_lists(spark):
    rows = [(r["list_no"], r["item_no"], r["ordered"], r["level"], r["text"])
            for r in md.markdown_lists(_blocks(spark)).orderBy("block_no").collect()]
    assert rows == [(1, 1, False, 0, "a b"), (1, 2, False, 1, "nested"), (2, 1, True, 0, "first"),
                    (2, 2, True, 1, "second c")]


def test_tables_cut_and_pad(spark):
    cells = sorted((r["table_no"], r["row_no"], r["col_no"], r["cell"])
                   for r in md.markdown_tables(_blocks(spark)).collect())
    assert cells == [(1, 0, 1, "h1"), (1, 0, 2, "h2"), (1, 1, 1, "x"), (1, 1, 2, ""), (1, 2, 1, "p"), (1, 2, 2, "q")]


def test_inline_spans_bold_first(spark):
    spans = [(r["span_no"], r["style"], r["text"]) for r in md.inline_spans(_blocks(spark)).filter(
        "block_no = 2").orderBy("span_no").collect()]
    assert spans == [(1, "plain", "intro "), (2, "bold", "bold `code` in"), (3, "plain", " and "),
                     (4, "code", "x"), (5, "plain", " end")]


def test_inline_spans_rebuild_paragraph(spark):
    text = "a **b** `c` **`d`** e ****"
    blocks = md.markdown_blocks(md.text_lines(_docs(spark, text)))
    spans = md.inline_spans(blocks).orderBy("span_no").collect()
    wrap = {"bold": "**{}**", "code": "`{}`", "plain": "{}"}
    assert "".join(wrap[s["style"]].format(s["text"]) for s in spans) == "a **b** `c` **`d`** e "


def test_plain_text_escapes_and_drops_empty(spark):
    blocks = _blocks(spark)
    out = {r["block_no"]: (r["kind"], r["text"]) for r in md.plain_text(blocks).collect()}
    texts = sorted(out.values())
    assert ("heading", "Deep &lt;tag&gt; & more") in texts
    assert ("paragraph", "intro bold code in and x end") in texts
    assert ("list_item", "second c") in texts
    assert all(k != "code" and k != "table" for k, _ in texts)


def test_summary_counts_empty_documents(spark):
    docs = spark.createDataFrame([(1, "a", DOC), (2, "b", "")], "doc_id bigint, path string, text string")
    blocks = md.markdown_blocks(md.text_lines(docs))
    summary = {r["doc_id"]: r for r in md.document_summary(
        docs, blocks, md.markdown_tables(blocks), md.markdown_sections(blocks)).collect()}
    assert summary[2]["blocks"] == 1 and summary[2]["max_depth"] == 0
    assert summary[1]["code_blocks"] == 2 and summary[1]["tables"] == 1 and summary[1]["cells"] == 6
    assert summary[1]["max_depth"] == 3
