"""The main text of a web page.

The parser's events are read as a stream of lines, one per block of the page.
Each line has a ratio of text to tags; on a logarithmic scale and smoothed with a
Gaussian, the ratios fall into a high cluster, running text, and a low one of
menus and other short items.  Running text is then completed: to the whole of the
``article`` or ``main`` around it, or else to its neighbours in the enclosing
block, so short paragraphs stay.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is not shown as part of the page's text.
HIDDEN = set("script style noscript template iframe object svg canvas button select textarea title".split())
# Elements that stand beside the main text; so does a header outside of any section.
BESIDE = set("nav footer aside dialog".split())
# Elements that end a line.
BLOCKS = set(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Blocks that may hold a whole text.
CONTAINERS = set("article center details div fieldset form main section td".split())
SECTIONS = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Words in class, id or role that mark menus, notices and adverts.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pagination|popup|promo|promoted|related|replies|"
    r"share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|taboola|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Words among them that mark adverts and requests, which are never part of a text, however long.
ADVERTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|cookies?|consent|newsletter|outbrain|popup|promo|promoted|signup|"
    r"sponsor|sponsored|subscribe|taboola)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Ids of sections with reader comments; other ids of sections say what they are about.
COMMENT_SECTION = re.compile(r"(?:comments?|disqus|replies)(?:[_-](?:area|box|container|list|section|thread|wrapper))?", re.IGNORECASE)
# Names that begin like this mark reader comments.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)

PARAGRAPH = 200  # characters a tag from which a line counts as a full paragraph
RUNNING = 80  # characters of a line that is more than a label
NOTICE = 300  # characters that a notice has at most; a longer one may be a part of the text
MENU = 3  # linked lines in a row that make a menu


@dataclass(slots=True)
class _Block:
    """A block of the page: lines ``first`` to before ``end``."""

    tag: str
    mark: str  # "beside", "comments", "advert", "notice", "menu" or none
    first: int
    end: int = -1
    closed: bool = False  # by its own end tag


class _Lines(HTMLParser):
    """Lines of visible text with their tag count and length of link text, and the blocks around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.blocks: list[_Block] = []
        self.words: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False
        self.open: list[_Block] = []
        self.count: Counter[str] = Counter()  # open blocks by tag
        self.hidden = 0  # open elements without visible text

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.tags, self.linked))
            self.tags = self.linked = 0
        self.words = []

    def pop(self) -> _Block:
        block = self.open.pop()
        block.end = len(self.lines)
        self.count[block.tag] -= 1
        self.hidden -= block.tag in HIDDEN
        return block

    def end_block(self, tag: str) -> None:
        """Close the last open ``tag`` and what is open in it; only its own end tag closes a section."""
        if self.count[tag]:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at].tag == tag:
                    while len(self.open) > at + 1:
                        self.pop()
                    self.pop().closed = True
                    return
                if self.open[at].tag in SECTIONS and tag not in SECTIONS:
                    return

    def mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in BESIDE or (tag == "header" and not any(self.count[s] for s in SECTIONS)):
            return "beside"
        if tag in ("html", "body", *SECTIONS, *HEADINGS):
            return ""
        names = {key: value for key, value in attrs if value and key in ("class", "id", "role")}
        # Paragraphs and sections are given ids after what they are about.
        subject = names.pop("id", "") if tag in ("p", "section") or "section" in names.get("class", "").split() else ""
        if any(map(COMMENTS.search, names.values())) or (tag == "section" and COMMENT_SECTION.fullmatch(subject.strip())):
            return "comments"
        if tag == "form" or any(map(ADVERTS.search, names.values())):
            return "advert"
        if any(map(MARKS.search, names.values())):
            return "notice"
        return "menu" if tag != "p" and MARKS.search(subject) else ""

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.end_block("p")  # any block ends an open paragraph
            if tag in ("li", "dt", "dd", "tr", "td", "th") and self.open and self.open[-1].tag == tag:
                self.pop()
            if tag in SECTIONS and not self.count["template"]:
                while self.hidden:  # never closed
                    self.pop()
            self.in_link &= tag != "p"
        elif tag == "a":
            self.in_link = any(key == "href" for key, _ in attrs)
        if tag in HIDDEN or (tag in BLOCKS and tag not in ("br", "hr")):
            block = _Block(tag, "" if self.hidden or tag in HIDDEN else self.mark(tag, attrs), len(self.lines))
            self.open.append(block)
            self.count[tag] += 1
            self.hidden += tag in HIDDEN
            if tag in BLOCKS:
                self.blocks.append(block)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.in_link = False
        elif tag == "a":
            self.in_link = False
        self.end_block(tag)

    def handle_data(self, data):
        if not self.hidden:
            self.words.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if ...]>`` are comments in HTML, known or not."""
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def close(self):
        super().close()
        self.end_line()
        while self.open:
            self.pop()


def content_region(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines have a high ratio of text to tags, by themselves and after Gaussian smoothing.

    Ratios count by their logarithm and up to that of a full paragraph, so one
    long line does not lift the bar above the others.
    """
    ratios = np.log(np.clip(ratios, 1, PARAGRAPH))
    reach = np.arange(-3, 4)
    kernel = np.exp(-np.square(reach / sigma) / 2)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), kernel / kernel.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    if high - low < np.log(3):  # all alike
        return np.ones(len(ratios), bool)
    for _ in range(20):  # two means
        above = smooth >= (low + high) / 2
        low, high = (smooth[~above].mean() if (~above).any() else low), smooth[above].mean()
    if high - low < np.log(3):  # one cluster
        return np.ones(len(ratios), bool)
    region = above & (ratios >= (low + high) / 2)
    return region if region.any() else above


def left_out(blocks: list[_Block], sizes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines that stand beside the main text, and lines that are in it only if text around them is.

    A mark alone removes nothing.  A form or advert is left out unless it is what
    holds the page's title or most of its text, another marked block if it also reads
    like a menu or notice.
    Reader comments, which never hold the page's title, are left out if there is
    other running text.
    """
    out, doubtful = np.zeros(len(sizes), bool), np.zeros(len(sizes), bool)
    sections = [(at, block) for at, block in enumerate(blocks) if block.tag in SECTIONS]
    for at, block in enumerate(blocks):
        if block.mark == "beside":
            end = block.end
            if not block.closed:  # it ends where a section begins, and does not swallow the page
                end = next((s.first for n, s in sections if n > at and s.first < end), end)
                if end == block.end and 2 * sizes[block.first : end].sum() > sizes.sum():
                    continue
            out[block.first : end] = True
    shown = np.where(out, 0, sizes)
    titles = [(at, block) for at, block in enumerate(blocks) if block.tag == "h1"]
    running = (shown >= RUNNING) & (2 * linked <= sizes)
    for at, block in enumerate(blocks):
        lines = slice(block.first, block.end)
        if block.mark in ("", "beside") or out[lines].all():
            continue
        own = shown[lines].sum()
        apart = any(s.end <= block.first if n < at else s.first >= block.end for n, s in sections)  # the text has its own section
        titled = any(n > at and title.first < block.end for n, title in titles)
        if block.mark == "comments" and not titled and (apart or running.sum() > running[lines].sum()):
            out[lines] = True
        elif apart or 2 * own <= shown.sum():
            advert = block.mark in ("advert", "comments") and not titled
            if advert or 2 * linked[lines][~out[lines]].sum() > own or (block.mark != "menu" and own <= NOTICE):
                out[lines] = True
            else:
                doubtful[lines] = True
    return out, doubtful


def completed(chosen: np.ndarray, blocks: list[_Block], barred: np.ndarray, menu: np.ndarray) -> slice:
    """From the first to the last chosen line, and on through the enclosing block up to a menu or a barred line."""
    first, last = np.flatnonzero(chosen)[[0, -1]].tolist()
    around = [b for b in blocks if b.tag in CONTAINERS and b.first <= first and last < b.end and b.end - b.first > 1]
    start, end = min(((b.first, b.end) for b in around), key=lambda b: b[1] - b[0], default=(0, len(chosen)))

    def reach(edge: int, lines: range) -> int:
        links = 0
        for line in lines:
            links = links + 1 if menu[line] else 0
            if barred[line] or links == MENU:
                break
            edge = edge if links else line
        return edge

    return slice(reach(first, range(first - 1, start - 1, -1)), reach(last, range(last + 1, end)) + 1)


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in order, joined by single spaces."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    texts, tags, linked = zip(*parser.lines)
    sizes, linked = np.array([len(text) for text in texts], np.float64), np.array(linked, np.float64)
    out, doubtful = left_out(parser.blocks, sizes, linked)
    if out.all():
        return ""
    menu = 2 * linked > sizes
    chosen = np.zeros(len(texts), bool)
    chosen[~out] = content_region((sizes / np.maximum(1, tags))[~out])
    for weak in (menu | doubtful, menu):  # a page of nothing else is taken as it is
        if (chosen & ~weak).any():
            chosen &= ~weak
            break
    inside, picked = np.zeros(len(texts), bool), np.zeros(len(texts), bool)
    for block in parser.blocks:
        if block.tag in SECTIONS:
            lines = slice(block.first, block.end)
            inside[lines] = True
            picked[lines] |= chosen[lines].any()
    if (chosen & ~inside).any():
        lines = completed(chosen & ~inside, parser.blocks, inside, menu)
        picked[lines] |= ~inside[lines]
    return " ".join(text for text, kept in zip(texts, picked & ~out) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, read from its whole HTML.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments.  Character references are decoded and
    white space becomes single spaces.  A null or empty page, or one without
    text, gives an empty string.  An input column named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn("text", extract(html_col))
