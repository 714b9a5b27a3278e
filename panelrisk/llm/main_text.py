"""The main text of web pages, found in two passes over their blocks.

The first pass decides what it can: blocks inside menus, adverts and the like, and blocks full of links,
are left out; long blocks with many stop words and few links are kept; short blocks stay open. Standing
inside an article speaks for a block: an open one is kept, and one with too few stop words stays open.
The second pass gives open blocks the label of the nearest decided neighbour; between two equally near
ones they are kept if one of them is. On pages with few known stop words, as in other languages, fewer or
none are asked for, and length and links decide. Only blocks on the same side of an article's edge are neighbours.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from panelrisk.llm.batches import add_text_columns

#: Comments, elements whose content is no text, then single tags. A value in quotes may hold ">"; quotes elsewhere mean nothing.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title|math|object)(?=[\s>/]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements inside a line of text; every other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: the start tags that end them, and the elements in which these look for them.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("td th tr", "table"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("td th tr thead tbody tfoot", "table")),
}
ENDS = {name: (frozenset(ended.split()), frozenset(within.split())) for name, (ended, within) in ENDS.items()}
LEFT_OUT = frozenset("nav footer aside form button dialog menu label fieldset".split())
ARTICLE = frozenset("article main".split())
#: Words in class, id or role that name a part which is no main text, and words that may stand before or after them.
NAME = (
    r"(?:ads?|advert[^\W_]*|sponsor[^\W_]*|promo[^\W_]*|banner|nav[^\W_]*|menu[^\W_]*|breadcrumbs?|sidebar|side|footer|header|"
    r"comments?|replies|respond|disqus|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommend[^\W_]*|widget|toolbar|pagination|pager|search|complementary|contentinfo|legal)"
)
BEFORE = r"(?:site|main|top|bottom|primary|secondary|global)"
AFTER = (
    r"(?:box|bar|list|links?|buttons?|icons?|items?|posts?|articles?|stories|container|wrapper|wrap|inner|area|block|section|"
    r"slot|unit|form|panel|content|text|title|\d+)"
)
#: A whole name such as "site-footer" or "related-posts"; "has-sidebar" and "no-sidebar" name a layout.
NAMES = re.compile(rf"(?<!\S)(?:{BEFORE}[_-]+)*{NAME}(?:[_-]+(?:{NAME}|{AFTER}))*(?!\S)", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has in is it not of on or that the this to was with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "al como con del el es esta las lo los más no para por se su una y".split()
)
OUT, KEEP, OPEN = 0, 1, 2


@dataclass(frozen=True)
class BlockRules:
    """Limits of the first pass: characters, and shares of characters or words."""

    short: int = 70
    long: int = 200
    most_links: float = 0.5
    few_links: float = 0.2
    many_stop_words: float = 0.3
    some_stop_words: float = 0.15


@dataclass
class Block:
    text: str
    link_chars: int
    left_out: bool
    in_article: bool


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with what encloses them.

    An element that its tag or name marks as a side part counts as one unless it encloses the article: the
    one with the most text, if that is more than all text outside of side parts.
    """
    blocks: list[Block] = []
    # side parts are numbered from 1; for each the one around it, for each block the innermost and its outermost
    # article, for each article the innermost around it
    outer: list[int] = [0]
    places: list[tuple[int, int]] = []
    around: list[int] = [0]
    side = 0
    parts: list[str] = []
    links = 0
    # open elements that matter: name, whether hidden, whether a side part, whether an article; and counts
    stack: list[tuple[str, bool, bool, bool]] = []
    hidden = articles = anchors = at = 0
    depth: dict[str, int] = {}

    def close_block():
        nonlocal parts, links
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, links, hidden > 0, articles > 0))
            places.append((side, len(around) - 1 if articles else 0))
        parts, links = [], 0

    def leave(count):
        nonlocal hidden, articles, side
        for _ in range(count):
            top, was_hidden, was_side, was_article = stack.pop()
            depth[top] -= 1
            hidden, articles = hidden - was_hidden, articles - was_article
            side = outer[side] if was_side else side

    def open_above(ended, within):
        """How many open elements to leave so that the innermost of `ended` is closed; 0 if there is none."""
        for count, (name, *_) in enumerate(reversed(stack), 1):
            if name in ended:
                return count
            if within(name):
                return 0
        return 0

    def add(text):
        nonlocal links
        if "&" in text:
            text = html.unescape(text)
        parts.append(text)
        if anchors:
            links += len(text.strip())

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close_block()
        if name == "a":
            anchors = 0 if tag[2] else 1
        if name in VOID or tag[4].endswith("/"):
            continue
        if tag[2]:
            if depth.get(name):
                leave(open_above((name,), lambda _: False))
            continue
        if name not in INLINE and depth.get("p"):
            leave(open_above(("p",), lambda other: other not in INLINE))
        if name in ENDS:
            ended, within = ENDS[name]
            while count := open_above(ended, within.__contains__):
                leave(count)
        if name in INLINE and not tag[4]:
            continue
        marks = " ".join(next(filter(None, m.groups()), "") for m in ATTRIBUTE.finditer(tag[4])) if tag[4] else ""
        site_header = name == "header" and not articles
        is_article = name in ARTICLE or marks == "main"
        is_hidden = bool(HIDDEN.search(tag[4]))
        is_side = name in LEFT_OUT or site_header or (
            name not in ("body", "html") and not (is_article and not articles) and bool(NAMES.search(marks)))
        if is_side:
            outer.append(side)
            side = len(outer) - 1
        if is_article and not articles:
            around.append(side)
        stack.append((name, is_hidden, is_side, is_article))
        depth[name] = depth.get(name, 0) + 1
        hidden, articles = hidden + is_hidden, articles + is_article
    add(page[at:])
    close_block()
    chars = [0] * len(around)
    outside = 0
    for block, (part, article) in zip(blocks, places):
        size = 0 if block.left_out else len(block.text) - block.link_chars
        if not part:
            outside += size
        elif article and part == around[article]:
            chars[article] += size
    main = max(range(len(around)), key=chars.__getitem__)
    part = around[main] if chars[main] > outside else 0
    enclosing = {0}
    while part:
        enclosing.add(part)
        part = outer[part]
    for block, (part, _) in zip(blocks, places):
        block.left_out = block.left_out or part not in enclosing
    return blocks


def stop_share(text: str) -> float:
    """The share of stop words among the words of a text."""
    words = text.lower().split()
    return sum(map(STOP_WORDS.__contains__, words)) / len(words)


def asked_share(blocks: list[Block], rules: BlockRules) -> float:
    """The part of the usual stop words to ask for on a page: 1 where they are many, 0 where they say nothing."""
    long = [b for b in blocks if not b.left_out and len(b.text) >= rules.short and b.link_chars <= rules.few_links * len(b.text)]
    chars = sum(len(b.text) for b in long)
    share = sum(stop_share(b.text) * len(b.text) for b in long) / max(chars, 1)
    return min(1.0, share / rules.many_stop_words) if share >= rules.some_stop_words else 0.0


def first_label(block: Block, asked: float, rules: BlockRules) -> int:
    """What one block shows by itself, on a page where the part `asked` of the usual stop words is enough."""
    size = len(block.text)
    links = block.link_chars / size
    if block.left_out or links > rules.most_links:
        return OUT
    label = OPEN if size < rules.short else OUT
    if label == OUT and links <= rules.few_links:
        stops = stop_share(block.text)
        if stops >= asked * rules.some_stop_words:
            label = KEEP if stops >= asked * rules.many_stop_words or size >= rules.long else OPEN
    if block.in_article:
        return OPEN if label == OUT else KEEP
    return label


def settled(labels: list[int]) -> list[int]:
    """`labels` with each open one replaced by that of its nearest decided neighbours; kept if there are none."""
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = i if label != OPEN else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = i if labels[i] != OPEN else last
        after.append(last)
    after.reverse()
    out = []
    for i, label in enumerate(labels):
        if label == OPEN:
            a, b = before[i], after[i]
            near = min((abs(j - i) for j in (a, b) if j is not None), default=0)
            found = [labels[j] for j in (a, b) if j is not None and abs(j - i) == near]
            label = KEEP if KEEP in found or not found else OUT
        out.append(label)
    return out


def main_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """The kept blocks of a page in order, joined by one space; empty if there are none."""
    blocks = blocks_of(page)
    asked = asked_share(blocks, rules)
    labels = [first_label(b, asked, rules) for b in blocks]
    inside, outside = (iter(settled([n for n, b in zip(labels, blocks) if b.in_article == side])) for side in (True, False))
    return " ".join(b.text for b in blocks if next(inside if b.in_article else outside) == KEEP)


def extract(pages: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()) -> DataFrame:
    """`pages` with `text`, the main text of each whole page; null and empty pages have an empty one."""

    def make():
        return lambda texts: [pa.array([main_text(t.decode("utf-8", "replace"), rules) for t in texts], pa.string())]

    return add_text_columns(pages, html_col, "text string", make)
