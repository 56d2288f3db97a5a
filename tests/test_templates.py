"""Log templates match their lines and are shorter than leaving every word with a digit open."""

from __future__ import annotations

import os
import re
from crawlkit.plans import monitoring
from crawlkit.sources.tables import read_table


def matches(template: str, line: str) -> bool:
    words = " ".join(re.split("[ \t]+", line.strip(" \t")))
    pattern = " ".join(r"\S+(?: \S+)*" if w == "<*>" else re.escape(w) for w in template.split(" "))
    return re.fullmatch(pattern, words, re.S) is not None


def cost(found: dict[str, str]) -> int:
    left_open = sum(len(templates_line.split()) - sum(w != "<*>" for w in t.split()) for templates_line, t in found.items())
    return left_open + sum(len(t.split()) for t in set(found.values()))


def test_templates_of_all_runs(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = {(r.run_id, r.line_no): (r.line, r.exit_code) for r in read_table(spark, folder, "command_logs").collect()}
    rows = monitoring.log_templates(spark, folder).collect()
    assert len(rows) == len(lines)
    found = {lines[r.run_id, r.line_no][0]: r.template for r in rows}
    assert all(matches(t, x) for x, t in found.items())
    plain = {x: " ".join("<*>" if re.search("[0-9]", w) else w for w in x.split()) for x in found}
    assert cost(found) <= 0.9 * cost(plain)
    good = {r.template for r in rows if lines[r.run_id, r.line_no][1] == 0}
    assert all(r.failed_only == (r.template not in good) for r in rows)
