"""Per-row parsers that run inside Arrow tasks (gzip, sitemap XML, HTML, JSON).

These are small helpers: Spark partitions the rows and each task calls them
on one body at a time.  None of them raises on bad input; failures come back
as an error value so one malformed body never fails a job.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import zlib
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit, urlunsplit
from xml.etree import ElementTree

# ---------------------------------------------------------------- gzip

GZIP_MAGIC = b"\x1f\x8b"
MAX_UNPACKED_BYTES = 50 * 1024 * 1024


def gunzip_bounded(data: bytes, limit: int = MAX_UNPACKED_BYTES) -> tuple[bytes | None, str | None]:
    """Fully decompress a gzip stream (all members); ``(None, 'corrupt' | 'too_large')`` on failure."""
    out = bytearray()
    buf = data
    try:
        while True:
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            while True:
                chunk = d.decompress(buf, limit + 1 - len(out))
                out += chunk
                if len(out) > limit:
                    return None, "too_large"
                if d.eof:
                    break
                buf = d.unconsumed_tail
                if not buf:
                    tail = d.flush()
                    out += tail
                    if len(out) > limit:
                        return None, "too_large"
                    if not d.eof:
                        return None, "corrupt"
                    break
            rest = d.unused_data
            if not rest or not rest.strip(b"\x00"):
                return bytes(out), None
            if rest[:2] != GZIP_MAGIC:
                return None, "corrupt"
            buf = rest
    except zlib.error:
        return None, "corrupt"


def unpack_body(body: bytes | None, limit: int = MAX_UNPACKED_BYTES) -> tuple[bool, str | None, bytes | None]:
    """``(compressed, error, bytes)``: gzip bodies (by magic bytes) are unpacked, others pass through."""
    if body is None:
        return False, None, None
    if body[:2] == GZIP_MAGIC:
        out, err = gunzip_bounded(body, limit)
        return True, err, out
    return False, None, body


# ---------------------------------------------------------------- sitemaps

_LASTMOD = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2}))?$"
)
_NUMBER = re.compile(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")
_XML_WS = " \t\r\n"


def parse_lastmod(text: str | None) -> dt.datetime | None:
    """W3C datetime subset: a date (midnight UTC) or date-time with Z or an offset, in UTC."""
    if text is None:
        return None
    m = _LASTMOD.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    if (hh is None) != (zone is None):
        return None
    try:
        if hh is None:
            return dt.datetime(int(y), int(mo), int(d), tzinfo=dt.timezone.utc)
        micro = int((frac or "0")[:6].ljust(6, "0"))
        if zone == "Z":
            tz = dt.timezone.utc
        else:
            sign = 1 if zone[0] == "+" else -1
            oh, om = int(zone[1:3]), int(zone[4:6])
            if oh > 23 or om > 59:
                return None
            tz = dt.timezone(sign * dt.timedelta(hours=oh, minutes=om))
        value = dt.datetime(int(y), int(mo), int(d), int(hh), int(mi), int(ss or 0), micro, tzinfo=tz)
        return value.astimezone(dt.timezone.utc)
    except (ValueError, OverflowError):
        return None


def _local(tag: object) -> str:
    if not isinstance(tag, str):
        return ""
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def _child_text(entry: ElementTree.Element, name: str) -> str | None:
    for child in entry:
        if _local(child.tag) == name:
            text = "".join(child.itertext()).strip(_XML_WS)
            return text or None
    return None


def parse_sitemap(doc: bytes | None) -> tuple[str | None, list[tuple], str | None]:
    """``(kind, entries, error)``; entries are ``(position, loc, lastmod, changefreq, priority)``."""
    if doc is None:
        return None, [], "no_body"
    try:
        root = ElementTree.fromstring(doc, ElementTree.XMLParser(encoding="utf-8"))  # whatever the file declares
    except (ElementTree.ParseError, ValueError, UnicodeError):
        return None, [], "invalid_xml"
    kind = _local(root.tag)
    if kind not in ("urlset", "sitemapindex"):
        return None, [], "not_a_sitemap"
    want = "url" if kind == "urlset" else "sitemap"
    entries = []
    pos = 0
    for entry in root:
        if _local(entry.tag) != want:
            continue
        pos += 1
        loc = _child_text(entry, "loc")
        lastmod = parse_lastmod(_child_text(entry, "lastmod"))
        freq = _child_text(entry, "changefreq")
        freq = freq.lower() if freq is not None else None
        priority = None
        if kind == "urlset":
            raw = _child_text(entry, "priority")
            priority = 0.5
            if raw is not None and _NUMBER.match(raw):
                v = float(raw)
                if 0.0 <= v <= 1.0:
                    priority = v
        entries.append((pos, loc, lastmod, freq, priority))
    return kind, entries, None


# ---------------------------------------------------------------- HTML pages

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr", "keygen", "basefont", "bgsound", "frame"}
_CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl",
             "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
             "hgroup", "hr", "li", "listing", "main", "menu", "nav", "ol", "p", "plaintext", "pre", "section",
             "summary", "table", "ul", "dd", "dt", "xmp"}
_SCOPE = {"applet", "caption", "html", "table", "td", "th", "marquee", "object", "template", "button"}
_HEAD_ONLY = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "script", "style",
              "template", "title"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select", "datalist"}),
            "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
            "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
            "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"})}


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    if "hidden" in attrs:
        return True
    style = attrs.get("style")
    if style:
        s = re.sub(r"\s+", "", style).lower()
        return "display:none" in s or "visibility:hidden" in s
    return False


def normalize_space(parts: list[str]) -> str:
    """Join text nodes with one space, collapse whitespace runs, trim."""
    return " ".join(" ".join(parts).split())


class _PageParser(HTMLParser):
    # content up to the end tag is text; that of the first two also holds character references
    REFERENCES = ("title", "textarea")
    CDATA_CONTENT_ELEMENTS = (*REFERENCES, "script", "style", "iframe", "xmp", "noembed", "noframes")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, bool, bool]] = []  # open elements: tag, hidden, part of a template
        self.in_body = False
        self.title: list[str] | None = None
        self.title_done = False
        self.in_title = False
        self.lang: str | None = None
        self.seen_html = False
        self.root_attrs: dict[str, dict[str, str | None]] = {"html": {}, "body": {}}
        self.nodes: list[tuple[bool, list[str]]] = []  # text nodes: hidden, and the pieces they came in
        self.node_open = False  # whether more text belongs to the last node
        self.links: list[str] = []
        self.items: list[tuple[str, str | None, str | None, str | None]] = []
        self.raw: str | None = None
        self.raw_parts: list[str] = []
        self.raw_ld = False

    def _hidden_now(self) -> bool:
        return bool(self.stack) and self.stack[-1][1]

    def _in_template(self) -> bool:
        return bool(self.stack) and self.stack[-1][2]

    def body_text(self, hidden: bool) -> list[str]:
        """The text nodes inside (or outside) hidden elements, in page order."""
        all_hidden = any(_is_hidden(a) for a in self.root_attrs.values())
        return ["".join(parts) for inside, parts in self.nodes if (inside or all_hidden) == hidden]

    def _pop_to(self, tag: str, stop: set[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i][0]
            if t == tag:
                del self.stack[i:]
                return
            if t in stop:
                return

    def _pop_any(self, tags: set[str], stop: set[str]) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i][0]
            if t in tags:
                del self.stack[i:]
                return
            if t in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        a: dict[str, str | None] = {}
        for k, v in attrs:
            a.setdefault(k, v)
        if tag in self.root_attrs:  # a repeated tag only adds attributes that the first lacks
            self.root_attrs[tag] = a | self.root_attrs[tag]
        if tag == "html":
            if not self.seen_html:
                self.seen_html = True
                lang = a.get("lang")
                self.lang = lang.lower() if lang is not None else None
            return
        if tag == "body":
            self.in_body = True
            return
        if tag == "head":
            return
        self.node_open = False
        if not self.in_body and tag not in _HEAD_ONLY:
            self.in_body = True
        if tag in _CLOSES_P:
            self._pop_to("p", _SCOPE)
        if tag in _IMPLIED:
            closes, stop = _IMPLIED[tag]
            self._pop_any(closes, stop | _SCOPE)
        if tag in _HEADINGS and self.stack and self.stack[-1][0] in _HEADINGS:
            self.stack.pop()
        if tag == "a":
            self._pop_to("a", _SCOPE)
            href = a.get("href", False)
            if href is not False and not self._in_template():
                self.links.append(href or "")
        if tag == "meta":
            key = a["name"] if "name" in a and a["name"] is not None else a.get("property")
            content = a.get("content")
            if key is not None and content is not None and not self._in_template():
                self.items.append(("meta", key.lower(), content, None))
        if tag in _VOID:
            return
        hidden, inert = self._hidden_now() or _is_hidden(a), self._in_template() or tag == "template"
        if tag in ("script", "style"):
            self.raw = tag
            self.raw_parts = []
            self.raw_ld = tag == "script" and not inert and (a.get("type") or "").strip().lower() == "application/ld+json"
            self.stack.append((tag, hidden, inert))
            return
        if tag == "title" and not inert and not self.title_done and self.title is None:
            self.title = []
            self.in_title = True
        self.stack.append((tag, hidden, inert))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if any(t in ("svg", "math") for t, *_ in self.stack):  # elsewhere HTML ignores the slash
            if self.stack[-1][0] == tag:
                self.stack.pop()
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("script", "style") and self.raw == tag:
            if self.raw_ld:
                self._jsonld("".join(self.raw_parts))
            self.raw = None
            self.raw_parts = []
            self.raw_ld = False
        if tag == "title" and self.in_title:
            self.in_title = False
            self.title_done = True
        if tag in ("html", "body", "head"):
            return
        depth = len(self.stack)
        self._pop_to(tag, set())
        if len(self.stack) < depth or tag in ("p", "br"):  # other stray end tags leave the text node whole
            self.node_open = False

    def handle_comment(self, data: str) -> None:
        self.node_open = False

    def handle_data(self, data: str) -> None:
        if self.raw is not None:
            self.raw_parts.append(data)
            return
        if self._in_template():
            return
        if self.cdata_elem in self.REFERENCES:
            data = unescape(data)
        if self.in_title and self.title is not None:
            self.title.append(data)
            if not self.in_body:
                return
        if not self.in_body:
            if not data.strip():
                return
            self.in_body = True
        if not self.node_open:
            self.nodes.append((self._hidden_now(), []))
            self.node_open = True
        self.nodes[-1][1].append(data)

    def _jsonld(self, raw: str) -> None:
        try:
            value = loads_exact(raw)
        except (ValueError, RecursionError):
            self.items.append(("jsonld", None, raw, "invalid_json"))
            return
        if isinstance(value, _Obj):
            for k, v in value:
                text = v if (isinstance(v, str) and not isinstance(v, RawNumber)) else compact_json(v)
                self.items.append(("jsonld", k, text, None))

    def close(self) -> None:
        if self.raw is not None and self.raw_ld:
            self._jsonld("".join(self.raw_parts))
        self.raw = None
        super().close()
        if self.cdata_elem and self.cdata_elem not in ("script", "style"):  # never closed: the rest of the page is its text
            self.handle_data(self.rawdata)


class RawNumber(str):
    """A JSON number kept as the text it was written with."""


class _Obj(list):
    """A JSON object as its ordered (key, value) members."""


def _pairs(pairs: list[tuple[str, object]]) -> _Obj:
    return _Obj(pairs)


def _reject_constant(name: str) -> object:
    raise ValueError(f"{name} is not JSON")


def loads_exact(text: str) -> object:
    """``json.loads`` keeping member order, duplicate keys and the written text of numbers.

    ``NaN`` and ``Infinity`` are rejected, as strict JSON requires.
    """
    return json.loads(text, parse_float=RawNumber, parse_int=RawNumber, parse_constant=_reject_constant,
                      object_pairs_hook=_pairs)


def compact_json(value: object) -> str:
    """Compact JSON text (no spaces) of a value parsed by :func:`loads_exact`."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, RawNumber):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, _Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact_json(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(compact_json(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def resolve_link(href: str, base: str) -> str | None:
    """Absolute http(s) target of ``href`` against ``base`` (RFC 3986, fragment dropped), else None."""
    try:
        target = urljoin(base, href)
        parts = urlsplit(target)
        path = urlsplit(urljoin("http://host/", parts.path)).path if "/." in parts.path and parts.path[:2] != "//" else parts.path
    except ValueError:
        return None
    if parts.scheme.lower() not in ("http", "https"):
        return None
    found = urlunsplit((parts.scheme, parts.netloc, path, parts.query, ""))
    return found + "?" if "?" in href.split("#")[0] and not parts.query else found


def link_host(target: str) -> str | None:
    try:
        return urlsplit(target).hostname
    except ValueError:
        return None


def parse_page(html: str | None, base_key: str | None = None, base_host: str | None = None) -> dict:
    """Title, lang, visible and hidden text, links and structured data of one HTML page."""
    p = _PageParser()
    error = None
    try:
        p.feed(html or "")
        p.close()
    except Exception as exc:  # malformed markup must not fail the job
        error = type(exc).__name__
    links = []
    if base_key is not None:
        pos = 0
        for raw in p.links:
            href = raw.strip()
            if not href or href.startswith("#"):
                continue
            target = resolve_link(href, base_key)
            if target is None:
                continue
            pos += 1
            host = link_host(target)
            internal = host is not None and base_host is not None and host.lower() == base_host.lower()
            links.append((pos, href, target, internal))
    items = [(i + 1, *it) for i, it in enumerate(p.items)]
    return {
        "title": normalize_space(["".join(p.title)]) if p.title is not None else None,
        "lang": p.lang,
        "text": normalize_space(p.body_text(hidden=False)),
        "hidden_text": normalize_space(p.body_text(hidden=True)),
        "links": links,
        "items": items,
        "error": error,
    }


def page_blocks(html: str | None) -> list[str]:
    """The visible text nodes of a page in order, each with its white space collapsed; empty ones left out."""
    p = _PageParser()
    try:
        p.feed(html or "")
        p.close()
    except Exception:  # what came before the broken markup still counts
        pass
    return [text for text in (normalize_space([node]) for node in p.body_text(hidden=False)) if text]


# ---------------------------------------------------------------- JSON feeds

_DATE_GMT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\Z", re.ASCII)


def parse_plain_datetime(value: object) -> dt.datetime | None:
    """``YYYY-MM-DDThh:mm:ss`` as a naive datetime, else None."""
    if not isinstance(value, str) or isinstance(value, RawNumber):
        return None
    m = _DATE_GMT.match(value)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


def _member(obj: _Obj, key: str) -> object:
    for k, v in obj:
        if k == key:
            return v
    return None


def _as_text(value: object) -> str | None:
    if isinstance(value, str) and not isinstance(value, RawNumber):
        return value
    return None


def _as_int(value: object) -> int | None:
    if isinstance(value, RawNumber) and re.fullmatch(r"-?\d+", value):
        v = int(value)
        if -(2**63) <= v < 2**63:
            return v
    return None


def parse_posts(body: str | None) -> tuple[list[tuple], str | None]:
    """Posts of a WordPress REST array: ``(item, id, link, slug, title, content, date_gmt, modified)``."""
    if body is None:
        return [], "no_body"
    try:
        value = loads_exact(body)
    except (ValueError, RecursionError):
        return [], "invalid_json"
    if isinstance(value, _Obj) or not isinstance(value, list):
        return [], "not_array"
    posts = []
    for i, item in enumerate(value):
        if not isinstance(item, _Obj):
            continue
        title = _member(item, "title")
        content = _member(item, "content")
        gmt = parse_plain_datetime(_member(item, "date_gmt"))
        posts.append((
            i,
            _as_int(_member(item, "id")),
            _as_text(_member(item, "link")),
            _as_text(_member(item, "slug")),
            _as_text(_member(title, "rendered")) if isinstance(title, _Obj) else None,
            _as_text(_member(content, "rendered")) if isinstance(content, _Obj) else None,
            gmt.replace(tzinfo=dt.timezone.utc) if gmt is not None else None,
            parse_plain_datetime(_member(item, "modified")),
        ))
    return posts, None


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    if value is True or value is False:
        return "boolean"
    if isinstance(value, RawNumber):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Obj):
        return "object"
    return "array"


def flatten_value(value: object, prefix: str | None = None, sep: str = ".") -> list[tuple[str, str, str | None]]:
    """Leaves of a parsed object as ``(path, json_type, value)``; arrays are leaves."""
    out: list[tuple[str, str, str | None]] = []
    if isinstance(value, _Obj):
        for k, v in value:
            path = k if prefix is None else f"{prefix}{sep}{k}"
            out.extend(flatten_value(v, path, sep))
        return out
    kind = _json_type(value)
    if kind == "null":
        text = None
    elif kind == "boolean":
        text = "true" if value else "false"
    elif kind in ("number", "string"):
        text = str(value)
    else:
        text = compact_json(value)
    out.append((prefix or "", kind, text))
    return out


def flatten_array_items(body: str | None, sep: str = ".") -> list[tuple[int, str, str, str | None]]:
    """``(item, path, json_type, value)`` for every object element of a JSON array body."""
    if body is None:
        return []
    try:
        value = loads_exact(body)
    except (ValueError, RecursionError):
        return []
    if isinstance(value, _Obj) or not isinstance(value, list):
        return []
    rows = []
    for i, item in enumerate(value):
        if isinstance(item, _Obj):
            for path, kind, text in flatten_value(item, None, sep):
                rows.append((i, path, kind, text))
    return rows


def flatten_feed(body: str | None) -> tuple[int, list[tuple[int, str, str]]]:
    """Object elements of a JSON array body: how many, and their distinct ``(item, path, json_type)``."""
    try:
        value = loads_exact(body) if body is not None else None
    except (ValueError, RecursionError):
        return 0, []
    if isinstance(value, _Obj) or not isinstance(value, list):
        return 0, []
    items = [item for item in value if isinstance(item, _Obj)]
    return len(items), sorted({(i, path, kind) for i, item in enumerate(items) for path, kind, _ in flatten_value(item)})
