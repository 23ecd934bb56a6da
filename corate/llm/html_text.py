"""The main text of web pages by composite text density.

A page is parsed into its block elements.  Each block's density is its characters per tag, lowered where the
characters or tags belong to links, and the block whose children's densities add up highest holds the main text.
The lowest density on the path from that block up to the body is the threshold that neighbouring blocks must
reach to belong to the text too, as when an article is split by an inset.  Where the page marks up ``article`` or
``main`` elements, the search is held to these, and what lies beside the block there belongs to the text unless it is
both below the threshold and rich in links: a short title or a second half is text, a list of teasers is not.

Elements that never hold main text (menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles,
reader comments) are left out by tag, role or class beforehand.
The main word of a class or id decides: ``social-links`` and ``reader-comments`` are left out, ``social-history`` is not.  Headings are never left out by
name, sections of an article not by their id, which repeats their heading, and no element that holds the densest article.

White space in a block becomes one space and blocks are joined by line feeds.  Null and empty pages, and pages
without text, give an empty text; unclosed and unmatched tags are closed where browsers would close them.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead "
             "tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT_TAGS = set("aside button canvas datalist dialog footer form head iframe menu nav noscript object script select "
                    "style svg template textarea title".split())
LEFT_OUT_ROLES = set("alert banner complementary contentinfo dialog form menu navigation search".split())
LEFT_OUT_NAMES = set("ad ads adsbygoogle adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                     "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related share "
                     "sidebar social sponsor sponsored subscribe widget".split())
# Words that say nothing about what an element holds; a name of these and of words above is left out as well.
FILLERS = set("area articles bar block box buttons container icons inner item items left links list main page post posts "
              "right section site slot top bottom unit wrap wrapper".split())
# Of longer names, such as reader-comments or comment-thread, these words tell what the element is wherever they end or begin one.
TELLING_ENDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent disqus navbar navigation "
                   "newsletter notice popup promo sidebar widget".split())
TELLING_STARTS = set("ads advert advertisement adverts comment comments disqus newsletter sponsor sponsored subscribe".split())
# Names that begin so say what a page has or lacks, not what the element is.
STATES = set("has is no not with without".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# A start tag on the left closes an open element on the right, unless one of the named containers lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
NAME = re.compile(r"[^\W\d_]+")
MARKED = ("article", "main")
# Text beside the main block is rich in links if they hold more than one in so many of its characters.
LINK_SHARE = 5


class Block:
    __slots__ = ("tag", "parent", "chars", "link_chars", "tags", "link_tags", "density", "total", "children", "loose")

    def __init__(self, tag: str, parent: int) -> None:
        self.tag, self.parent = tag, parent
        self.chars = self.link_chars = self.link_tags = self.children = 0
        self.tags, self.density, self.total, self.loose = 1, 0.0, 0.0, False


class PageParser(HTMLParser):
    """Collects the blocks in page order, parents first, and the stretches of text with the block each lies in."""

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        """``spared``: places in the page order of blocks that are not to be left out by name."""
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("html", -1)]
        self.spared = spared
        self.named: set[int] = set()  # blocks whose names say to leave them out
        self.holders: set[int] = set()  # those of them that hold an article or main element
        self.texts: list[tuple[int, list[str]]] = []
        # Open elements: tag, its block, whether its text is left out, whether it lies in a link, in an article.
        self.open: list[tuple[str, int, bool, bool, bool]] = [("html", 0, False, False, False)]
        self.fresh = True

    def _close(self, depth: int) -> None:
        self.fresh = self.fresh or any(e[0] in BLOCKS for e in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and (tag == "html" or any(e[0] == "body" for e in self.open)):
            return
        closes, within = CLOSES.get(tag, ({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if closes else ():
            if self.open[depth][0] in closes:
                self._close(depth)
                break
            if self.open[depth][0] in within:
                break
        _, block, left_out, linked, inside = self.open[-1]
        if tag in BLOCKS:
            self.fresh = True
            self.blocks.append(Block(tag, block))
            block = len(self.blocks) - 1
        elif not left_out:
            self.blocks[block].tags += 1
        linked = linked or tag == "a"
        if tag == "a" and not left_out:
            self.blocks[block].link_tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        attributes = dict(attrs)
        if tag in MARKED:
            self.holders |= self.named.intersection(e[1] for e in self.open)
        named = self._is_named_so(tag, attributes, inside)
        if named and tag in BLOCKS:
            self.named.add(block)
            named = block not in self.spared
        left_out = left_out or named or self._is_left_out(tag, attributes, inside)
        self.open.append((tag, block, left_out, linked, inside or tag in MARKED))

    def _is_left_out(self, tag: str, attrs: dict[str, str | None], inside: bool) -> bool:
        return (tag in LEFT_OUT_TAGS or tag == "header" and not inside or "hidden" in attrs
                or tag not in ("html", "body", "main") and (attrs.get("role") or "").lower() in LEFT_OUT_ROLES)

    def _is_named_so(self, tag: str, attrs: dict[str, str | None], inside: bool) -> bool:
        """Whether a class or id says that the element never holds main text."""
        if tag in ("html", "body", "main") or tag in HEADINGS:
            return False
        names = (attrs.get("class") or "").lower().split()
        if not (inside and (tag == "section" or "section" in names)):
            names += (attrs.get("id") or "").lower().split()
        telling = LEFT_OUT_NAMES if inside else LEFT_OUT_NAMES | {"header"}
        if tag == "article":
            return not telling.isdisjoint(names)
        return any(telling.intersection(words) and telling.union(FILLERS).issuperset(words)
                   or words[0] not in STATES and (words[-1] in TELLING_ENDS or words[0] in TELLING_STARTS)
                   for words in map(NAME.findall, names) if words)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        _, block, left_out, linked, _ = self.open[-1]
        if left_out:
            return
        if self.fresh or not self.texts:
            self.texts.append((block, []))
            self.fresh = False
        self.texts[-1][1].append(data)
        n = len(data) if not data.isspace() else 0
        self.blocks[block].chars += n
        self.blocks[block].link_chars += n * linked


def measure(blocks: list[Block]) -> None:
    """Sets each block's density, the sum of its children's (its own where it has none) and if it has loose plain text."""
    for block in blocks:
        block.loose = 0 < block.chars >= LINK_SHARE * block.link_chars
    for block in reversed(blocks[1:]):
        above = blocks[block.parent]
        for name in ("chars", "link_chars", "tags", "link_tags"):
            setattr(above, name, getattr(above, name) + getattr(block, name))
    page = blocks[0]
    for block in reversed(blocks):
        if block.chars:
            plain = max(block.chars - block.link_chars, 1)
            linked = block.chars / plain * block.link_chars + page.link_chars / page.chars * block.chars
            base = max(math.log(linked + math.e), math.e)
            adjusted = block.chars / max(block.link_chars, 1) * block.tags / max(block.link_tags, 1)
            block.density = block.chars / block.tags * math.log(max(adjusted, 1), base)
        block.total = block.total if block.children else block.density
        if block.parent >= 0:
            blocks[block.parent].total += block.density
            blocks[block.parent].children += 1


def _path(blocks: list[Block], at: int) -> list[int]:
    path = [at]
    while blocks[path[-1]].parent >= 0:
        path.append(blocks[path[-1]].parent)
    return path


def _chosen(blocks: list[Block]) -> list[bool]:
    """Whether the text directly in each block, of which the densities are known, belongs to the main text."""
    bounded = [False] * len(blocks)
    for k, block in enumerate(blocks):
        bounded[k] = block.tag in MARKED and block.chars > 0 or block.parent >= 0 and bounded[block.parent]
    marked = any(bounded)
    best = max((k for k in range(len(blocks)) if bounded[k] or not marked), key=lambda k: (blocks[k].total, -k))
    above = set(_path(blocks, best)) - {best}
    threshold = min(blocks[k].density for k in above | {best})
    chosen = [False] * len(blocks)
    for k, block in enumerate(blocks):
        if k in above:
            chosen[k] = bounded[k] and block.loose
        elif k == best or block.parent not in above and chosen[block.parent]:
            chosen[k] = True
        elif block.chars and (bounded[k] or not marked) and (block.parent in above or block.tag in MARKED):
            chosen[k] = block.density >= threshold or marked and (
                block.tag == "h1" or block.chars >= LINK_SHARE * block.link_chars)
    return chosen


def _parsed(html: str, spared: frozenset[int] = frozenset()) -> PageParser:
    parser = PageParser(spared)
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment that is never closed hides the rest of the page
        parser.rawdata = ""
    parser.close()
    measure(parser.blocks)
    return parser


def main_text(html: str) -> str:
    """The main text of one page."""
    parser = _parsed(html)
    if parser.holders:
        # Reader comments and teasers may be articles too; only one that outweighs all the other text is what the page is for.
        whole = _parsed(html, frozenset(parser.holders)).blocks
        held = {k: parser.holders.intersection(_path(whole, k)) for k, b in enumerate(whole) if b.tag in MARKED}
        densest = max(held, key=lambda k: (bool(held[k]), whole[k].total, -k))
        if whole[densest].total > max(block.total for block in parser.blocks):
            parser = _parsed(html, frozenset(held[densest]))
    inside = _chosen(parser.blocks)
    lines = (" ".join("".join(parts).split()) for k, parts in parser.texts if inside[k])
    return "\n".join(line for line in lines if line)


def extract_text(html: str | Column) -> Column:
    """The main text of every page of an HTML column."""

    @F.arrow_udf("string")
    def column(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return column(html)
