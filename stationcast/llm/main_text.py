"""The main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page's events. Text is gathered in blocks (paragraphs,
headings, list items, table rows), each with its number of tags. The ratio of characters to tags
of each block is smoothed with a Gaussian over its neighbours, and the blocks above a threshold
form the content's core, with the headings of such blocks. The article is the marked one that
holds most of that core, or else the smallest element that holds all of it, as an article may lie
in several parts. All of its blocks are the text, short ones too. Parts that are never content (menus, headers,
footers, sidebars, notices, adverts, forms, scripts, comments of readers) are left out.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that can hold an article.
HOLDERS = frozenset("html body article main section div".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEVER = frozenset(
    "nav footer aside form script style head noscript template button select textarea iframe svg canvas object"
    " dialog menu datalist".split()
)
NEVER_ROLES = frozenset("navigation banner complementary contentinfo search form alert dialog menu".split())
# Words in class names and ids, taken apart at hyphens, that mark what is no content.
NEVER_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|breadcrumbs?|cookies?\w*|consent|gdpr|popup|modal|newsletter|subscribe\w*"
    r"|signup|login|shar(?:e|ing)\w*|social\w*|related|recommend\w*|pagination|comments?|commentlist|respond|replies|disqus\w*"
)
# These do so at the end of a name, if the part doesn't hold the page's text after all.
LAYOUT = re.compile(r"sidebar|side|banner|nav\w*|menus?|header|footer|notices?|notifications?|alerts?|widgets?|toolbar|skip")
# A name that begins so says what is absent or around (no-sidebar), and a header of these is a title.
AROUND = frozenset("no not has have with without hide".split())
TITLED = frozenset("entry post article page story content".split())
# An open element of the first kind ends when one of its own kind or a block begins.
SELF_CLOSING = {"p": BLOCKS, "li": {"li"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
SIGMA = 1.0
# A block belongs to the core above this part of the mean smoothed ratio.
THRESHOLD = 0.5
# A marked article holds at least this part of the core's characters.
MOST = 0.6


def _named(names: str, inside: bool) -> str | None:
    """What class names and an id say a part is: ``never`` content, ``layout`` around it, or nothing."""
    found = None
    for name in names.lower().split():
        words = re.split("[-_]+", name.strip("-_"))
        if words[0] in AROUND:
            continue
        if any(map(NEVER_WORDS.fullmatch, words)):
            return "never"
        title = words[-1] == "header" and (inside or words[0] in TITLED)
        if LAYOUT.fullmatch(words[-1]) and not title:
            found = "layout"
    return found


class _Open(NamedTuple):
    """An open tag: the element that holds its text, whether that is never content, and what is around it."""

    tag: str
    element: int
    never: bool
    inside: bool
    part: int


class _Blocks(HTMLParser):
    """Gathers blocks as [element, text parts, tags, characters in links, part].

    Parts with the names of a page's layout are numbered; 0 is all the rest.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]
        self.leaves: set[int] = set()
        self.marked: set[int] = set()
        self.headings: dict[int, str] = {}
        self.open = [_Open("", 0, False, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.parts = 0
        self.blocks: list[list] = []
        self.fresh = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML, up to the page's end if need be."""
        end = self.parse_bogus_comment(i, report)
        return end if end > 0 else len(self.rawdata)

    def _close(self, at: int) -> None:
        self.open_tags.subtract(x.tag for x in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            for i in range(len(self.open) - 1, max(0, len(self.open) - 8), -1):
                if tag in SELF_CLOSING.get(self.open[i].tag, ()):
                    self._close(i)
                    break
                if self.open[i].tag in BLOCKS:
                    break
            self.fresh = True
        elif not self.fresh:
            self.blocks[-1][2] += 1
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            return
        _, element, never, inside, part = self.open[-1]
        whole = tag in ("article", "main")
        if not never:
            given = {k: v or "" for k, v in attrs}
            never = (
                tag in NEVER
                or (tag == "header" and not inside)
                or given.get("role", "").lower() in NEVER_ROLES
                or "hidden" in given
                or "display:none" in given.get("style", "").replace(" ", "").lower()
            )
            names = f"{given.get('class', '')} {given.get('id', '')}"
            if not whole and tag not in ("html", "body") and (kind := _named(names, inside)):
                never |= kind == "never"
                self.parts += 1
                part = self.parts
        if whole:
            part = 0
        if tag in BLOCKS:
            self.parents.append(element)
            element = len(self.parents) - 1
            if tag not in HOLDERS:
                self.leaves.add(element)
            if whole:
                self.marked.add(element)
            if tag in HEADINGS:
                self.headings[element] = tag
        self.open_tags[tag] += 1
        self.open.append(_Open(tag, element, never, inside or whole, part))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.fresh = True
        if self.open_tags[tag] > 0:
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)

    def handle_data(self, data: str) -> None:
        _, element, never, _, part = self.open[-1]
        if never:
            return
        if self.fresh or self.blocks[-1][4] != part:
            if data.isspace():
                return
            self.blocks.append([element, [], 1, 0, part])
            self.fresh = False
        self.blocks[-1][1].append(data)
        if self.open_tags["a"] > 0:
            self.blocks[-1][3] += len(data)

    def content(self) -> list[tuple[int, str, int, int]]:
        """Blocks as (element, text, tags, characters in links), white space in the text made single.

        Parts of the layout are left out. On a page without a marked article, one that holds most of
        the text stays.
        """
        blocks = [(e, " ".join("".join(parts).split()), tags, links, part) for e, parts, tags, links, part in self.blocks]
        said = np.zeros(self.parts + 1)
        for _, text, _, links, part in blocks:
            said[part] += max(0, len(text) - links)
        most = int(said.argmax()) if not self.marked and 2 * said.max() > said.sum() else 0
        return [block[:4] for block in blocks if block[1] and block[4] in (0, most)]


def main_text(html: str | None) -> str:
    """The article's blocks, white space within them made single, joined by an empty line."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.content()
    if not blocks:
        return ""
    # Text in links counts for nothing: lists of links are menus.
    ratio = np.array([max(0, len(text) - links) / tags for _, text, tags, links in blocks])
    near = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)
    smooth = np.convolve(ratio, near / near.sum())[3:-3]
    core = smooth >= THRESHOLD * smooth.mean()
    elements = [element for element, _, _, _ in blocks]
    said = np.array([2 * links < len(text) for _, text, _, links in blocks])
    held = _held(parser.parents, elements, [len(text) * inside for (_, text, _, _), inside in zip(blocks, core, strict=True)])
    # Elements are numbered as they open, so the last one that holds enough is the innermost.
    dense = _holder(parser, int(np.flatnonzero(held >= MOST * held[0])[-1]))
    # A marked article around it is the whole of it.
    article = dense
    while article > 0 and article not in parser.marked:
        article = parser.parents[article]
    if not article:
        # The title, and a heading right before core text, belong to it however short they are.
        # Blocks that are mostly links do not, even beside long text.
        names = [parser.headings.get(element) for element in elements]
        title = np.array([name == "h1" for name in names])
        heads = np.array([name is not None for name in names]) & np.append(core[1:], False)
        whole = _held(parser.parents, elements, (core | title | heads) & said)
        article = _holder(parser, int(np.flatnonzero(whole == whole[0])[-1])) if whole[0] else dense
    inside, close = (_within(parser.parents, top) for top in (article, dense))
    return "\n\n".join(
        text
        for (element, text, _, _), own in zip(blocks, said, strict=True)
        if inside[element] and (own or article in parser.marked or close[element])
    )


def _held(parents: list[int], elements: list[int], amounts: Iterable[float]) -> np.ndarray:
    """Per element, the sum of the amounts of all blocks inside it."""
    held = np.zeros(len(parents))
    for element, amount in zip(elements, amounts, strict=True):
        held[element] += amount
    for element in range(len(held) - 1, 0, -1):
        held[parents[element]] += held[element]
    return held


def _holder(parser: _Blocks, element: int) -> int:
    """The element that can hold an article around a block, which by itself is only a part of one."""
    while element in parser.leaves and element > 0:
        element = parser.parents[element]
    return element


def _within(parents: list[int], top: int) -> list[bool]:
    """Per element, whether it is the top one or lies in it."""
    inside = [element == top for element in range(len(parents))]
    for element in range(top + 1, len(parents)):
        inside[element] = inside[parents[element]]
    return inside


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [main_text(x.as_py()) for x in part.column(2)]
            columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """Per row of ``page_id``, ``url`` and ``html``: the main ``text`` and its length ``n_chars``.

    A null or empty page, and one without content, has an empty text.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )
