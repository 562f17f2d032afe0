"""Main text of web pages, found by agreement between the pages of a host.

Pages of a host share a template.  Each page scores its containers and votes
for the best one by a generalised path of tags and classes.  The path with
the most votes of a host is then used for all of its pages, so that a page
with a short article and a long footer is still read rightly.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.tables import stored

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^<>]*+>?""", re.S
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no text of the page.
_OPAQUE = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "title", "textarea", "select", "button", "head"}
_RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in ("script", "style", "title", "textarea", "noscript", "iframe")}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold other parts of a page than its article.
_ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Whole names in class, id or role that mark such parts.  Names that only mention one, as ``with-sidebar`` or ``related-work``, do not.
_ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:article|blog|bottom|cookie|entry|global|left|main|page|post|primary|right|secondary|site|top)[_-])?"
    r"(?:(?P<own>comments?|disqus|footer|nav|navbar|navigation|replies)|ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|menu|modal|newsletter|"
    r"notices?|pagination|popup|promo\w*|recommended|related|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|block|body|bottom|box|buttons?|column|container|content|form|holder|inner|items?|left|links?|list|menu|nav|panel|right|"
    r"section|slot|thread|top|unit|widgets?|wrap|wrapper|\d+))*(?=$|\s)",
    re.I,
)
_CONTAINERS = {"html", "body", "article", "main", "section", "div", "td", "center", "header"}
_BLOCKS = _CONTAINERS | _ASIDE | {
    "address", "blockquote", "caption", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "hgroup", "hr", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: An opening tag ends an open element of these names, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page:
    """Running texts of a page and the tree of places that they lie in.

    Place 0 is the page.  Any other is an element that can hold the article or
    be marked as no part of it, and has a higher number than the one around it.
    """

    def __init__(self) -> None:
        self.blocks: list[tuple[str, int, int]] = []  # text, how much of it is linked, place
        self.around = [0]
        self.paths: list[str | None] = [None]  # of containers
        self.marks: list[bool | None] = [False]  # as of _aside()
        self.containers: list[str | None] = [None]  # the path of the nearest container around or at each place
        self.articles: list[int] = [0]  # the article or main element around or at each place

    def add(self, around: int, path: str | None, mark: bool | None, article: bool) -> int:
        self.around.append(around)
        self.paths.append(path)
        self.marks.append(mark)
        self.containers.append(path or self.containers[around])
        self.articles.append(len(self.around) - 1 if article else self.articles[around])
        return len(self.around) - 1

    def summed(self, amounts: Iterable[tuple[int, float]], shares: list[float] | None = None) -> list[float]:
        """For each place the amounts in it and, by their shares, in the places inside it."""
        total = [0] * len(self.around)
        for place, amount in amounts:
            total[place] += amount
        for place in range(len(total) - 1, 0, -1):
            total[self.around[place]] += total[place] * (shares[place] if shares else 1)
        return total

    def within(self, chosen: list[bool]) -> list[bool]:
        """Whether each place is a chosen one or lies in one."""
        inside = chosen[:1]
        for place in range(1, len(chosen)):
            inside.append(chosen[place] or inside[self.around[place]])
        return inside


def general_path(tag: str, attributes: str, parent: str | None) -> str:
    """The path of an element by tags and classes; digits in classes are the same for all pages.

    The path around it goes in as a digest, so deep elements have short paths.
    """
    names = sorted({re.sub(r"\d+", "0", w) for m in _CLASS.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()})
    return f"{xxhash.xxh3_64_hexdigest(parent) if parent else ''}>{'.'.join([tag, *names])}"


def _aside(tag: str, attributes: str) -> bool | None:
    """Whether an element is marked as no part of the article; None if it is, but could be wrapped around the page.

    Comments, footers and navigation can well be longer than the article.
    """
    if tag in _ASIDE:
        return None if tag == "form" else True
    if tag in ("html", "body", "main"):
        return False
    marks = [m for c in _CLASS.finditer(attributes) for m in _ASIDE_NAMES.finditer(c[1] or c[2] or c[3] or "")]
    return (any(m["own"] for m in marks) or None) if marks else False


def read_blocks(page: str) -> Page:
    """Text blocks of a page in order, each with its place among the containers.

    Only block elements end a block; links, bold text and the like go on within
    it.  Scripts, styles, comments and the parts named in the tables above are
    left out, but for marked parts that hold the article: most of the text in
    article and main elements, or most text of the page.  Character references
    are decoded and white space inside a block is one space.
    """
    read = Page()
    # Open elements: tag, is it left out, is it a link, its place, and where the nearest open block and container are.
    open_elements: list[tuple[str, bool, bool, int, int, int]] = [("", False, False, 0, 0, 0)]
    opened: dict[str, list[int]] = {}
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join("".join(parts).split()):
                read.blocks.append((text, linked, open_elements[-1][3]))
            parts.clear()
            linked = 0

    def nearest(names: Iterable[str]) -> int:
        return max((opened[name][-1] for name in names if opened.get(name)), default=0)

    def close(at: int, least: int) -> None:
        """Close the element at ``at`` and all inside it, unless one at ``least`` keeps it open."""
        while at > least and len(open_elements) > at:
            opened[open_elements.pop()[0]].pop()

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        _, hidden, link, place, block_at, container_at = open_elements[-1]
        if end > at and not hidden:
            text = html.unescape(page[at:end])
            parts.append(text)
            linked += len(text) * link
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            end_block()
        if found[1]:
            close(nearest([tag]), 0 if tag in _BLOCKS else block_at)
            continue
        if tag in _BLOCKS:
            close(nearest(["p"]), container_at)
            if tag in _ENDS:
                close(nearest(_ENDS[tag]), nearest(["ul", "ol", "dl", "table"]))
            _, hidden, link, place, block_at, container_at = open_elements[-1]
        if tag in _VOID or found[3].endswith("/"):
            if tag == "br" and not hidden:
                parts.append(" ")
            continue
        if tag in _RAW:
            stop = _RAW[tag].search(page, at)
            at = stop.end() if stop else len(page)
            continue
        here = len(open_elements)
        if tag in _BLOCKS:
            block_at = here
            # A class does not hide a paragraph or a heading of an article.
            mark = not (tag in _TEXT and read.articles[place]) and _aside(tag, found[3])
            path = None
            if tag in _CONTAINERS:
                container_at, path = here, general_path(tag, found[3], read.containers[place])
            if path or mark is not False:
                place = read.add(place, path, mark, tag in ("article", "main") and mark is False)
        open_elements.append((tag, hidden or tag in _OPAQUE, link or tag == "a", place, block_at, container_at))
        opened.setdefault(tag, []).append(here)
    end_block()
    return _without_asides(read)


def _without_asides(page: Page) -> Page:
    """Leave out the blocks that are in a marked part, unless that part holds the article."""
    worth = [(place, len(text) - linked) for text, linked, place in page.blocks]
    inside = page.summed(worth)
    # Text of an article counts for the marked parts around that article.
    of_articles = [(page.around[page.articles[place]], n) for place, n in worth if page.articles[place]]
    around_articles, in_articles = page.summed(of_articles), sum(n for _, n in of_articles)
    hidden = [
        mark is not False and (not a or 2 * a <= in_articles) and not (mark is None and 2 * n > inside[0])
        for mark, a, n in zip(page.marks, around_articles, inside)
    ]
    gone = page.within(hidden)
    page.blocks = [block for block in page.blocks if not gone[block[2]]]
    return page


def best_container(page: Page) -> str | None:
    """The container path that holds most unlinked text close to it.

    A block counts in full for the container right around it and half as much
    for each one further out, so a tight container wins over the whole page.
    The winner is then widened, at most to the article or main element around
    it, as long as what that adds is mostly unlinked text: a lead, a heading or
    other sections.
    """
    near = page.summed(((place, len(text) - linked) for text, linked, place in page.blocks), [0.5 if path else 1 for path in page.paths])
    text = page.summed((place, len(text)) for text, _, place in page.blocks)
    links = page.summed((place, linked) for _, linked, place in page.blocks)
    scores: dict[str, list[float]] = {}
    for place, path in enumerate(page.paths):
        if path and text[place]:
            sums = scores.setdefault(path, [0, 0, 0, place])
            for i, amount in enumerate((near[place], text[place], links[place])):
                sums[i] += amount
    best = max(scores, key=lambda path: (scores[path][0], path), default=None)
    if best is None:
        return None
    inner, place = best, page.around[scores[best][3]]
    while place:
        path = page.paths[place]
        if path:
            tag = _tag(path)
            if _tag(inner) in ("article", "main") or tag in ("html", "body"):
                break
            added, linked = (scores[path][i] - scores[inner][i] for i in (1, 2))
            if 2 * linked > added:
                break
            inner = path
            if added or tag in ("article", "main"):
                best = path
        place = page.around[place]
    return best


def _tag(path: str) -> str:
    return path.partition(">")[2].partition(".")[0]


def main_text(page: Page, path: str | None) -> str:
    """The blocks inside containers of ``path``, one on each line.

    Where the page has none, its own best container is taken.
    """

    def inside(path: str | None) -> list[str]:
        chosen = page.within([path is not None and p == path for p in page.paths])
        return [text for text, _, place in page.blocks if chosen[place]]

    return "\n".join(inside(path) or inside(best_container(page)) or [text for text, _, _ in page.blocks])


def host_of(url: str = "url") -> Column:
    """The host of a URL in lower case; empty when there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host of ``pages (host, html)``: ``(host, path, votes)``.

    Every page has one vote.  Votes are counted before they are shuffled, so a
    host with very many pages costs a few rows per task.
    """

    @F.arrow_udf("string")
    def vote(documents: pa.Array) -> pa.Array:
        return pa.array([best_container(read_blocks(d.as_py() or "")) for d in documents], pa.string())

    votes = pages.select("host", vote("html").alias("path")).filter("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    best = F.max_by(F.struct("path", "votes"), F.struct("votes", "path"))
    return counted.groupBy("host").agg(best.alias("best")).select("host", "best.path", "best.votes")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html, ...)``.

    A null or empty page has the empty text.  Pages without a host agree among
    themselves.  The winning paths are stored first, so that the join with the
    pages can be split where one host has very many.
    """
    hosted = pages.select("page_id", "url", "html", host_of().alias("host"))
    winners = stored(host_paths(hosted), "host-paths").select("host", "path")

    @F.arrow_udf("string")
    def extract(documents: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(read_blocks(d.as_py() or ""), p.as_py()) for d, p in zip(documents, paths)], pa.string())

    read = hosted.join(winners, "host", "left").select("page_id", "url", extract("html", "path").alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
