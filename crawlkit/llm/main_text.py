"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: One comment, raw-text element, tag or stretch of text at a time.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*>?"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold the parts of a page.
BOXES = set("div td center".split())
#: Elements that never belong to an article's text.
ASIDE_TAGS = set("nav header footer aside form menu button dialog head".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
#: Words of class and id names that mark menus, notices, adverts, forms and reader comments.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|"
    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|side-?bar|aside|footer|header|masthead|related|recommend\w*|"
    r"share|sharing|social|comments?|comment-?list|respond|replies|disqus|login|search|skip-?link|widget|toolbar)(?![a-z])", re.I)
#: Words that turn such a name into the state of a larger part, as in has-sidebar or comments-open.
STATES = set("has no not with without is open opened closed enabled disabled on off".split())
COMMENTS = re.compile(r"comment|respond|replies|disqus", re.I)
ATTR = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SPACE = re.compile(r"\s+")


def _marks_aside(names: str) -> bool:
    return any(ASIDE_NAMES.search(n) and STATES.isdisjoint(re.split("[-_]+", n.lower())) for n in names.split())


def _is_aside(name: str, attrs: str) -> bool:
    if name in ASIDE_TAGS:
        return True
    if not attrs or name in ("html", "body", "article", "main"):
        return False
    own = {k.lower(): a or b or c for k, a, b, c in ATTR.findall(attrs)}
    return (
        own.get("role", "").lower() in ASIDE_ROLES or own.get("aria-hidden", "").lower() == "true"
        or re.search(r"(?:^|\s)hidden(?:\s|=|$)", ATTR.sub(lambda m: f" {m[1]} ", attrs)) is not None
        or "display:none" in own.get("style", "").replace(" ", "").lower()
        or _marks_aside(own.get("class", "") + " " + own.get("id", ""))
    )


def lines_of(page: str | None) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Text lines of a page without markup: text, characters of link text, number of its article, boxes around it.

    Every block element starts a new line.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out with all they hold.
    The number is 0 outside ``article`` and ``main``; an article inside another one belongs to it.
    Boxes are numbered from the outermost on, and given only for lines outside articles.
    A page may stand in a form or another such element as a whole.  If no article lies outside,
    an element that holds one, or most of the page's text, isn't left out; reader comments always are.
    """
    wraps: set[int] = set()
    while True:
        lines, left_out = _read_lines(page or "", wraps)
        if any(article for _, _, article, _ in lines):
            return lines
        rest = sum(len(text) for text, *_ in lines) + sum(size for _, size, _ in left_out)
        more = {at for at, size, holds in left_out if holds or size * 2 > rest}
        if not more:
            return lines
        wraps |= more


def _read_lines(page: str, wraps: set[int]) -> tuple[list[tuple[str, int, int, tuple[int, ...]]], list[tuple[int, int, bool]]]:
    """Lines of a page, and the elements left out that may wrap it: place, characters of text and whether an article lies inside.

    Elements that start at ``wraps`` are read like any other.
    """
    left_out: list[tuple[int, int, bool]] = []
    wrapper: list | None = None
    lines: list[tuple[str, int, int, tuple[int, ...]]] = []
    parts: list[str] = []
    stack: list[str] = []
    places: list[int] = []  # where in the page each element of the stack starts
    aside = 0  # depth of the stack at which the outermost left-out element stands
    inside = 0  # likewise for the outermost article
    linked = links = article = articles = 0

    def end_line() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            lines.append((text, linked, article, () if article else tuple(n for n, x in zip(places, stack) if x in BOXES)))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if wrapper and not aside:
            left_out.append(tuple(wrapper))
            wrapper = None
        if m["text"] is not None:
            if not aside:
                parts.append(m["text"])
                linked += len(m["text"]) if links else 0
            elif wrapper:
                wrapper[1] += 0 if links else len(m["text"].strip())
            continue
        if m["name"] is None:
            continue
        name = m["name"].lower()
        if name in BLOCKS and not aside:
            end_line()
        if m["end"]:
            if name in stack:
                at = len(stack) - 1 - stack[::-1].index(name)
                # an end tag closes what is open inside it, but no article or left-out element around it
                if name in BLOCKS or not BLOCKS.intersection(stack[at:]):
                    del stack[at:], places[at:]
                    if len(stack) < inside:
                        article = inside = 0
                    links = stack.count("a")
                    if len(stack) < aside:
                        aside = 0
        elif name not in VOID and not m["attrs"].endswith("/"):
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1] == name:
                stack.pop(), places.pop()
                if len(stack) < aside:
                    aside = 0
            stack.append(name)
            places.append(m.start())
            links += name == "a"
            if aside and wrapper:
                wrapper[2] = wrapper[2] or name in ("article", "main")
            if not aside and m.start() not in wraps and _is_aside(name, m["attrs"]):
                aside = len(stack)
                if name not in ("nav", "header", "footer", "aside", "menu", "head") and not COMMENTS.search(m["attrs"]):
                    wrapper = [m.start(), 0, False]
            elif not aside and name in ("article", "main") and not article:
                articles += 1
                article, inside = articles, len(stack)
    end_line()
    return lines, left_out + ([tuple(wrapper)] if wrapper else [])


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """Text between the surge and the dive of a page's line-block distribution.

    A line's block is the text length, links apart, of the ``window`` lines from it on.
    The text surges where a block first reaches ``surge`` characters and dives where
    blocks fall to zero or the lines end.  Of several such stretches the longest counts.
    Where it lies in an article element, the stretch widens to all lines of that element,
    so short first and last paragraphs stay.  Elsewhere all stretches of the fullest box
    count, as a list of links may stand in the middle of a text.  A page whose blocks never
    reach ``surge`` keeps its fullest stretches.  Null or empty pages give an empty text.
    """
    lines = lines_of(page)
    if not lines:
        return ""
    own = [max(0, len(text) - linked) for text, linked, _, _ in lines]
    blocks = [sum(own[i : i + window]) for i in range(len(own))]
    level = min(surge, max(blocks))
    stretches, at = [], 0
    while at < len(lines):
        if blocks[at] >= level and own[at] + level > 0:
            end = at
            while end < len(lines) and blocks[end] > 0:
                end += 1
            end = max(end, at + 1)
            stretches.append((sum(own[at:end]), -at, end))
            at = end
        else:
            at += 1
    best = max(stretches, default=(0, 0, 0))
    start, end = -best[1], best[2]
    inside = [n for _, _, n, _ in lines[start:end] if n]
    if inside:
        most = max(set(inside), key=lambda n: sum(s for s, (_, _, k, _) in zip(own, lines) if k == n))
        return " ".join(text for text, _, n, _ in lines if n == most)
    held = Counter(box for _, _, _, boxes in lines for box in boxes)

    def box(start: int, end: int) -> tuple[int, ...]:
        """The boxes around all long lines of a stretch, or around its longest; one that holds a single line is no more than a paragraph."""
        least = min(level, max(own[start:end]))
        return tuple(commonprefix([[b for b in lines[i][3] if held[b] > 1] for i in range(start, end) if own[i] >= least]))

    free = [(size, -at, to, box(-at, to)) for size, at, to in stretches if not any(n for _, _, n, _ in lines[-at:to])]
    sizes: Counter[tuple[int, ...]] = Counter()
    for size, _, _, around in free:
        sizes[around] += size
    fullest = max(sizes, key=sizes.__getitem__, default=())
    # outside all boxes only what stands there itself belongs together
    return " ".join(text for _, at, to, around in free if around[: len(fullest) or None] == fullest for text, _, _, _ in lines[at:to])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, from its whole ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
