"""Main text of web pages, by the ratio of text to tags along the page.

The standard library's parser streams a page's tags and text. Every block of
text is a line with a ratio of characters to tags; smoothed along the page,
the ratio is high where running text is and low in menus and notices. The
element that holds the lines above the threshold is the article, and all its
blocks are the text, short ones included. Without an article element on the
page, only lists of links around that element are left out, not titles, leads
or other text beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.pieces import text_slices

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
HOLDERS = frozenset("article body center div html main section table tbody td tr".split())
# Never part of an article; a header only counts as its own within an article.
ASIDE = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|"
    r"side-?bar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
# Names that say what a page has, not what the element is.
STATE_NAMES = re.compile(r"(?:has|no|with|without)-|.*comments?-(?:open|closed)\Z")
# These hold much text by nature, so much text alone doesn't make them an article.
LONG_NAMES = re.compile(
    r"(?<![a-z])(?:comments?|consent|cookies?|disqus|modal|popup|replies)(?![a-z])"
)
HEADER_NAMES = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")
# A page cut off inside a tag or comment ends before it.
CUT_OFF = re.compile(r"<(?:[a-zA-Z/?][^<>]*|!(?:--(?:(?!-->).)*|[^<>]*)?)\Z", re.DOTALL)
SPREAD = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SPREAD) ** 2)
_KERNEL /= _KERNEL.sum()


def _aside_names(attrs: dict[str, str | None], in_article: bool) -> list[str]:
    """The classes and the id that name an aside."""
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
    return [
        name
        for name in names
        if (ASIDE_NAMES.search(name) or (not in_article and HEADER_NAMES.search(name)))
        and not STATE_NAMES.match(name)
    ]


class _Lines(HTMLParser):
    """Blocks of text with their tag counts and the elements that hold them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, innermost holder, whether left out, within an article,
        # innermost doubtful element.
        self.open: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]
        self.count: dict[str, int] = {}
        self.parents, self.tags_of_holder = [0], [""]
        self.text: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, int, bool, int, bool]] = []
        self.unlinked = False  # whether the line has words outside links
        # Elements named like asides, and forms: their names and the doubtful element
        # around each. Whether they are asides shows once the page is read.
        self.names: list[list[str]] = [[]]
        self.around = [0]
        self.articles: list[tuple[str, int]] = []

    def finish_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, holder, aside, _, doubt = self.open[-1]
            own = self.unlinked or any(self.count.get(tag) for tag in HEADINGS)
            self.lines.append((text, self.tags, holder, aside, doubt, own))
            self.tags = 0
        self.text.clear()
        self.unlinked = False

    def _close(self, tag: str) -> None:
        while True:
            name = self.open.pop()[0]
            self.count[name] -= 1
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.finish_line()
            for ended in ("p", tag) if tag in ("li", "dt", "dd", "td", "th", "tr") else ("p",):
                if self.count.get(ended) and self._within_holder(ended):
                    self._close(ended)
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            return
        _, holder, aside, article, doubt = self.open[-1]
        named = dict(attrs)
        out = (
            tag in ASIDE
            or "hidden" in named
            or (named.get("role") or "").lower() in ASIDE_ROLES
            or (not article and tag == "header")
        )
        names = [] if tag in ("html", "body") else _aside_names(named, article)
        if tag == "form":
            names.append("<form>")
        if (out or names) and not aside:
            self.finish_line()
            if names:
                self.names.append(names)
                self.around.append(doubt)
                doubt = len(self.names) - 1
        if tag in ("article", "main") and not (aside or out):
            self.articles.append((tag, doubt))
        if tag in HOLDERS:
            self.parents.append(holder)
            self.tags_of_holder.append(tag)
            holder = len(self.parents) - 1
        self.open.append((tag, holder, aside or out, article or tag in ("article", "main"), doubt))
        self.count[tag] = self.count.get(tag, 0) + 1

    def _within_holder(self, tag: str) -> bool:
        for name, *_ in reversed(self.open):
            if name == tag:
                return True
            if name in HOLDERS or name in ("ul", "ol", "dl", ""):
                return False
        return False

    def _leaves_doubt(self, tag: str) -> bool:
        """Whether the end of ``tag`` ends a doubtful element."""
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            at -= 1
        return self.open[at - 1][4] != self.open[-1][4]

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.count.get(tag):
            if tag in BLOCKS or self.open[-1][2] or self._leaves_doubt(tag):
                self.finish_line()
            self._close(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if not self.unlinked and not self.count.get("a"):
            self.unlinked = any(map(str.isalnum, data))


def smoothed_ratios(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Characters per tag of each line, blurred along the page by a Gaussian."""
    ratio = lengths / np.maximum(tags, 1)
    near = np.convolve(np.pad(ratio, 3), _KERNEL, "valid")
    return near / np.convolve(np.pad(np.ones(len(ratio)), 3), _KERNEL, "valid")


def _asides(page: _Lines, doubt: np.ndarray, length: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Which doubtful elements are asides, by the dense text within each.

    A name whose elements hold most of the page's dense text is one of layout,
    such as "content-sidebar-wrap", and so is what it begins ("x-widget" in
    "x-widget-title"). An element around the main element or the only article
    is no aside either. Comments, consent texts and the like are asides
    however long they are, unless they are around the main element or all
    there is.
    """
    size = len(page.names)
    long = np.array([any(map(LONG_NAMES.search, names)) for names in page.names])
    holds = np.zeros(size, bool)
    holds_main = np.zeros(size, bool)
    for tag, at in page.articles:
        holds_main[at] |= tag == "main"
        holds[at] |= tag == "main" or len(page.articles) == 1
    for i in range(size - 1, 0, -1):
        holds[page.around[i]] |= holds[i]
        holds_main[page.around[i]] |= holds_main[i]
    long &= ~holds_main
    in_long = long.copy()
    for i in range(1, size):
        in_long[i] |= in_long[page.around[i]]
    rest = usable & ~in_long[doubt]
    if not rest.any():
        long[:], rest = False, usable
    dense = _dense(page, length, rest)
    weight = np.bincount(doubt[dense], length[dense], size)
    for i in range(size - 1, 0, -1):
        weight[page.around[i]] += weight[i]
    # Text within two elements of a name counts once.
    by_name: dict[str, float] = {}
    outer: list[frozenset[str]] = [frozenset()]
    for i in range(1, size):
        above = outer[page.around[i]]
        new = frozenset(page.names[i]) - above
        for name in new:
            by_name[name] = by_name.get(name, 0) + weight[i]
        outer.append(above | new if new else above)
    layout = [name for name, held in by_name.items() if 2 * held > weight[0]]

    def tells(name: str) -> bool:
        begin = max((x for x in layout if name.startswith(x)), key=len, default="")
        rest = name[len(begin) :]
        return rest == "<form>" or bool(ASIDE_NAMES.search(rest) or HEADER_NAMES.search(rest))

    telling = {name for name in by_name if tells(name)}
    out = np.zeros(size, bool)
    for i in range(1, size):
        named = not holds[i] and not telling.isdisjoint(page.names[i])
        out[i] = out[page.around[i]] or long[i] or named
    return out


def _dense(page: _Lines, length: np.ndarray, usable: np.ndarray) -> np.ndarray:
    """Which usable lines are running text; all of them if none stands out."""
    ratio = smoothed_ratios(length, np.array([line[1] for line in page.lines]))
    dense = usable & (ratio >= ratio.std())
    return dense if dense.any() else usable


def _article(page: _Lines) -> list[str]:
    lines = page.lines
    length = np.array([len(text) for text, *_ in lines], float)
    holder = np.array([line[2] for line in lines])
    usable = np.array([not line[3] for line in lines])
    if len(page.names) > 1:
        doubt = np.array([line[4] for line in lines])
        usable &= ~_asides(page, doubt, length, usable)[doubt]
    if not usable.any():
        return []
    dense = _dense(page, length, usable)
    # Dense text within each element; elements come after those around them.
    weight = np.bincount(holder[dense], length[dense], len(page.parents))
    # Lines within each element that are more than links.
    own = np.bincount(holder[usable & np.array([line[5] for line in lines])], minlength=len(weight))
    for i in range(len(weight) - 1, 0, -1):
        weight[page.parents[i]] += weight[i]
        own[page.parents[i]] += own[i]
    articles = [i for i, tag in enumerate(page.tags_of_holder) if tag in ("article", "main")]
    best = max(articles, key=lambda i: weight[i], default=0)
    if not weight[best]:
        best = 0
    if not best:  # no marked article: go down while only links stand beside one element
        for i in range(1, len(weight)):
            if page.parents[i] == best and weight[i] == weight[best] and own[i] == own[best]:
                best = i
    inside = np.zeros(len(weight), bool)
    inside[best] = True
    for i in range(best + 1, len(weight)):
        inside[i] = inside[page.parents[i]]
    return [lines[i][0] for i in np.flatnonzero(usable & inside[holder])]


def main_text(html: str) -> str:
    """The article of one page, a line per block; empty if there is none."""
    page = _Lines()
    page.feed(CUT_OFF.sub("", html))
    page.close()
    page.finish_line()
    return "\n".join(_article(page)) if page.lines else ""


def extract(
    pages: DataFrame, html_column: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """``pages`` with the column ``text``, the main text of each whole page.

    Null or empty html gives an empty text. All columns but the html stay, or
    those in ``keep``; one already named ``text`` is replaced.
    """
    names = [n for n in keep or pages.columns if n not in ("text", html_column)]
    schema = pages.select(*names).schema.add("text", "string")
    # The html travels in a struct of its own, so no other column can clash with it.
    rows = pages.select(F.struct(*names).alias("row"), F.col(html_column).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column("row").flatten()
            for a, b, htmls in text_slices(batch.column("html")):
                texts = pa.array([main_text(h) for h in htmls], pa.string())
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in kept), texts], names=[*names, "text"])

    return rows.mapInArrow(run, schema)
