"""Text rules shared by several jobs, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters of Python's str.isspace(), as a Java regex class:
# tab, LF, VT, FF, CR, the four ASCII separators 0x1C-0x1F, space, NEL, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WS_CLASS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (all Unicode whitespace, like ``str.strip``)."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def sha256_hex(col: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of a string (or of a binary); null for null."""
    return F.sha2(col, 256)
