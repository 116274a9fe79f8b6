"""Main text of web pages by composite text density.

Each page is read into a tree of block-level elements. A block's density is its
number of characters per tag, adjusted for links: text that is mostly links gets
a low density, and the more so the fewer links the page has as a whole. The
subtree whose children have the highest sum of densities is the article. The
lowest density on the way from there up to the body is the threshold for what lies
beside it; headings there are always part of the article. Within a marked-up article, short blocks
belong to it too, unless they are mostly links. Elements that never hold the article (menus, footers, scripts)
are taken out first, by tag, role, or the words of their class and id. Forms go too, unless they hold most of the
page's text: some sites wrap the whole page in one.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_TEXT = "script style noscript template textarea title iframe svg math object select".split()
FURNITURE_TAGS = set("nav header footer aside form dialog menu button audio video canvas head datalist".split())
NEVER_ARTICLE = FURNITURE_TAGS - {"form"}
FURNITURE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice alert popup modal newsletter subscribe signup login sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination header masthead footer toolbar share sharing social related recommended comment comments disqus".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
HEAD_CONTENT = set("html head base basefont bgsound link meta noframes".split())
NEVER_FURNITURE = set("html body main article".split()) | HEADINGS
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary fieldset legend hgroup center hr".split()
) | FURNITURE_TAGS
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_START = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
CLOSING_STOPS = {"li": {"ul", "ol"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "dt": {"dl"}, "dd": {"dl"}}

TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?:svg|math)(?=[\s/>])(?:[^>\"'/]++|\"[^\"]*+\"|'[^']*+'|/(?!>)|[\"'])*+/>"
    rf"|<(?P<raw>{'|'.join(RAW_TEXT)})(?=[\s/>])[^>]*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


@dataclass
class Block:
    tag: str
    parent: Block | None
    hinted: bool = False
    children: list = field(default_factory=list)  # blocks and pieces of text, in page order
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0


def _hinted_furniture(tag: str, attributes: str) -> bool:
    """True if role, class or id name the element as page furniture."""
    if tag in NEVER_FURNITURE or not attributes.strip():
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        words = set(re.split(r"[^a-z0-9]+", "".join(values).lower()))
        if name.lower() == "hidden" or words & (FURNITURE_ROLES if name.lower() == "role" else FURNITURE_WORDS):
            return True
    return False


def read_page(page: str) -> Block:
    """The tree of a page's block elements; inline tags only count, unclosed elements end where the next one demands."""
    root = block = Block("body", None)
    skipping: list[str] = []  # open inline elements whose text is furniture
    in_link = False
    at = 0

    def leave_head() -> None:
        """The head ends at the first thing that cannot stand in it, with or without a closing tag."""
        nonlocal block, in_link, skipping
        if block.tag == "head":
            block, in_link, skipping = block.parent, False, []

    def add_text(text: str) -> None:
        if text.strip():
            leave_head()
        if text and not skipping:
            block.children.append(html.unescape(text))
            n = len("".join(text.split()))
            block.chars += n
            block.link_chars += n * in_link

    for token in TOKEN.finditer(page):
        add_text(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag and not token["end"] and tag not in HEAD_CONTENT:
            leave_head()
        if not tag:
            if token["raw"] or token[0].startswith("<!--"):
                continue
        elif tag not in BLOCKS:
            if tag == "br":
                add_text(" ")
            if token["end"]:
                if skipping and tag == skipping[-1]:
                    skipping.pop()
            elif tag not in VOID and (skipping and tag == skipping[-1] or _hinted_furniture(tag, token["attributes"])):
                skipping.append(tag)
            if tag == "a":
                in_link = not token["end"]
                block.link_tags += in_link
            block.tags += not token["end"]
        elif token["end"]:
            opened = block
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            if opened.parent:
                block, in_link, skipping = opened.parent, False, []
        elif tag not in ("html", "body"):
            in_link, skipping = False, []
            if block.tag == "p":
                block = block.parent
            opened = block
            while opened.parent and opened.tag not in CLOSING_STOPS.get(tag, {opened.tag}):
                if opened.tag in CLOSED_BY_START.get(tag, ()):
                    block = opened.parent
                    break
                opened = opened.parent
            new = Block(tag, block, tag in FURNITURE_TAGS or _hinted_furniture(tag, token["attributes"]))
            block.children.append(new)
            if tag not in VOID:
                block = new
    add_text(page[at:])
    return root


def _in_order(root: Block) -> list[Block]:
    """All blocks, parents before children; no recursion, as pages may be nested deeply."""
    found, stack = [], [root]
    while stack:
        block = stack.pop()
        found.append(block)
        stack += [c for c in block.children if isinstance(c, Block)]
    return found


def _add_up(blocks: list[Block]) -> None:
    for block in reversed(blocks):
        if block.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
            block.parent.tags += 1


def _prune(root: Block) -> None:
    """Take furniture out, but nothing that a class name alone condemns and that holds most of the page's text.

    Forms stay if they hold most of the text outside menus and the like.
    """
    blocks = _in_order(root)
    chars = {id(b): b.chars for b in blocks}
    outside_menus = dict(chars)
    for b in reversed(blocks):
        if b.parent:
            chars[id(b.parent)] += chars[id(b)]
            if b.tag not in NEVER_ARTICLE:
                outside_menus[id(b.parent)] += outside_menus[id(b)]

    def goes(b: Block) -> bool:
        held = outside_menus if b.tag == "form" else chars
        return b.hinted and (b.tag in NEVER_ARTICLE or 2 * held[id(b)] < held[id(root)])

    for b in blocks:
        kept: list = []
        for c in b.children:
            if not (isinstance(c, Block) and goes(c)):
                kept.append(c)
            elif c.tag == "header" and _in_article(c):
                kept += [h for h in _in_order(c) if h.tag in HEADINGS]
        b.children = kept


def _in_article(block: Block | None) -> bool:
    while block and block.tag != "article":
        block = block.parent
    return block is not None


def _score(blocks: list[Block]) -> None:
    """Set each block's density. One is added to the logarithm's base, which is 1 on pages without links."""
    body = blocks[0]
    for b in blocks:
        if b.chars:
            plain, links = max(b.chars - b.link_chars, 1), max(b.link_chars, 1)
            base = 1 + math.log(b.chars / plain * b.link_chars + body.link_chars / body.chars * b.chars + math.e)
            tags = max(b.tags, 1)
            adjusted = b.chars / links * tags / max(b.link_tags, 1)
            b.density = b.chars / tags * math.log(max(adjusted, 1.0)) / math.log(base)


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by a blank line; empty if the page has no text."""
    root = read_page(page or "")
    _prune(root)
    blocks = _in_order(root)
    _add_up(blocks)
    _score(blocks)

    def sum_below(b: Block) -> float:
        return sum(c.density for c in b.children if isinstance(c, Block))

    best = max(blocks, key=sum_below)
    path = [best]
    while path[-1].parent and path[-1].tag not in ("article", "main"):
        path.append(path[-1].parent)
    threshold = min(b.density for b in path)
    on_path = {id(b) for b in path[1:]}
    marked_up = path[-1].tag in ("article", "main")

    def belongs(b: Block) -> bool:
        return b.density >= threshold or b.tag in HEADINGS or marked_up and 2 * b.link_chars <= b.chars

    pieces: list[list[str]] = [[]]
    stack: list = [(path[-1], False)]
    while stack:
        part, sure = stack.pop()
        if isinstance(part, str):
            pieces[-1].append(part)
        elif part is None:
            pieces.append([])
        elif sure or part is best or id(part) in on_path or belongs(part):
            pieces.append([])
            stack.append((None, False))
            stack += [(c, id(part) not in on_path) for c in reversed(part.children)]
    texts = (" ".join("".join(p).split()) for p in pieces)
    return "\n\n".join(t for t in texts if t)


def main_text_of(page: Column) -> Column:
    """Column of the main texts; null pages count as empty."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None).astype(object)

    return extract(page)
