"""The main text of web pages, by composite text density.

A page is read into a tree of block elements; inline markup only adds to its
block's tag count.  Every block gets its characters per tag, adjusted for
links: blocks whose text is mostly links weigh little.  The main text is the
subtree whose direct blocks have the largest sum of densities.  The lowest
density on the way from there up to the body is the threshold: an ancestor
takes over when another of its blocks is at least that dense, so an article in
several sections stays whole, as does anything in an ``article`` element.  The
body also holds the rest of the page, so it never takes over: it adds its
blocks from the first to the last dense one, without lists of links.  Headings
above the main text belong to it.

Elements that are never main text are left out by their name or role: menus,
page headers, footers, side bars, notices, adverts, forms, scripts, styles and
reader comments.  A class such as ``widget-area`` only hints at a role, and
elements that have it stay if they hold most of the page's text;
``has-sidebar`` and the like describe what is around an element and say nothing.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined in page order by an empty line.  Unclosed and
misplaced tags are accepted.  A null, empty or text-free page gives an empty
text.  Repeated pages are read alike.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.DOTALL)
# For tags with an odd number of quotes.
_BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>")
_ROLE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# HTML elements by how they behave.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template svg select".split())
_NEVER = frozenset("nav footer aside form menu dialog button head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_LIKE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Words in a class, id or role that mark parts other than the main text.
_ROLES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
_COMMENTS = frozenset("comment comments disqus replies reply".split())
# Words that turn a class into a statement about the page around an element.
_STATES = frozenset("disable disabled enable enabled has hide hides is no not show shows supports with without".split())


@dataclass
class _Block:
    tag: str
    parent: _Block | None
    dropped: bool
    hints: tuple[str, ...] = ()  # classes that may mean it is not main text
    children: list[_Block] = field(default_factory=list)
    pieces: list[str | _Block] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0


def _roles(attributes: str) -> tuple[bool, tuple[str, ...]]:
    """Whether a class, id or role says that an element is not main text, and those that only hint at it."""
    hints = []
    for match in _ROLE.finditer(attributes):
        for name in "".join(match.groups("")).lower().split():
            words = {word for word in re.split(r"[^a-z]+", name) if word}
            if words & _ROLES and not words & _STATES:
                if len(words) == 1 or words & _COMMENTS:
                    return True, ()
                hints.append(name)
    return False, tuple(hints)


def _new_block(tag: str, attributes: str, parent: _Block) -> _Block:
    if parent.dropped or tag in _NEVER:
        return _Block(tag, parent, True)
    if tag == "header":  # an article's own header holds its title
        above = parent
        while above.parent and above.tag not in ("article", "main"):
            above = above.parent
        return _Block(tag, parent, above.parent is None)
    if tag in ("article", "main", "body", "html") and "comment" not in attributes:
        return _Block(tag, parent, False)
    return _Block(tag, parent, *_roles(attributes))


class _Inline:
    """The open inline elements of a block."""

    def __init__(self):
        self.open: list[tuple[str, bool]] = []  # names, and whether each is dropped
        self.names: Counter[str] = Counter()
        self.dropped = 0

    def begin(self, tag: str, attributes: str) -> None:
        dropped, hints = _roles(attributes)
        self.open.append((tag, dropped or bool(hints)))
        self.names[tag] += 1
        self.dropped += self.open[-1][1]

    def end(self, tag: str) -> None:
        while self.names[tag]:
            name, dropped = self.open.pop()
            self.names[name] -= 1
            self.dropped -= dropped
            if name == tag:
                break


def _read(page: str) -> _Block:
    """The tree of blocks; ``pieces`` holds each block's texts and blocks in order.

    Time grows with the page's length, however broken its tags are.
    """
    root = block = _Block("html", None, False)
    names: Counter[str] = Counter()  # the open blocks
    inline = _Inline()
    at, length, last_end, token_pattern = 0, len(page), page.rfind(">"), _TOKEN

    def leave(block: _Block) -> _Block:
        names[block.tag] -= 1
        return block.parent

    def next_token(start: int) -> re.Match | None:
        nonlocal token_pattern
        if start > last_end and not page.startswith("<!--", start):
            return None
        token = token_pattern.match(page, start)
        if token is None and token_pattern is _TOKEN and page[start + 1 : start + 2].isalpha():
            token_pattern = _BROKEN_TAG  # a quote is never closed, so quotes mean nothing from here on
            token = token_pattern.match(page, start)
        if token is None and token_pattern is _BROKEN_TAG and page.startswith("<!", start):
            token = _TOKEN.match(page, start)
        return token

    while at < length:
        start = page.find("<", at)
        while start >= 0 and not (token := next_token(start)):
            start = page.find("<", start + 1)  # a bare "<" is text
        text = page[at : start if start >= 0 else length]
        if text and not block.dropped and not inline.dropped:
            text = html.unescape(text)
            size = len(text.strip())
            block.pieces.append(text)
            block.chars += size
            block.link_chars += size if inline.names["a"] else 0
        if start < 0:
            break
        at = token.end()
        if not token[2]:
            continue
        closing, tag = token[1], token[2].lower()
        if closing:
            if tag not in _BLOCKS:
                inline.end(tag)
            elif names[tag]:
                while block.tag != tag:
                    block = leave(block)
                block, inline = leave(block), _Inline()
        elif tag == "svg" and token[3].endswith("/"):
            continue  # the only one of these elements that can close itself
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else length
        elif tag in _BLOCKS and tag != "html":
            closes = _CLOSED_BY_LIKE.get(tag, ())
            while block.parent and (block.tag == "p" or block.tag in closes):
                block = leave(block)
            child = _new_block(tag, token[3], block)
            block.children.append(child)
            block.pieces.append(child)
            inline = _Inline()
            if tag not in _EMPTY:
                block = child
                names[tag] += 1
        else:
            block.tags += 1
            if tag in _EMPTY:
                block.pieces.append(" ")
            else:
                inline.begin(tag, token[3])
                block.link_tags += tag == "a"
    return root


def _settle_hints(root: _Block) -> None:
    """Drop the blocks whose class hints at another role, unless all with that class hold most of the page's text."""
    blocks = _in_order(root)
    held = {id(block): block.chars for block in blocks}
    for block in reversed(blocks[1:]):
        held[id(block.parent)] += held[id(block)]
    by_class: Counter[str] = Counter()
    around: dict[int, frozenset[str]] = {id(root): frozenset()}
    for block in blocks[1:]:
        outer = around[id(block.parent)]
        new = frozenset(block.hints) - outer
        around[id(block)] = outer | new if new else outer
        for name in new:
            by_class[name] += held[id(block)]
    for block in blocks:
        block.dropped |= any(2 * by_class[name] <= held[id(root)] for name in block.hints)


def _in_order(root: _Block) -> list[_Block]:
    """All blocks that may be main text, parents first."""
    found = [root]
    for block in found:
        found.extend(child for child in block.children if not child.dropped)
    return found


def _weigh(blocks: list[_Block]) -> None:
    """Add up the counts below each block and set its density."""
    for block in reversed(blocks):
        if block.parent:
            for count in ("chars", "link_chars", "link_tags"):
                setattr(block.parent, count, getattr(block.parent, count) + getattr(block, count))
            block.parent.tags += block.tags + 1
    page = blocks[0]
    page_links = page.link_chars / max(1, page.chars)
    for block in blocks:
        chars, links, tags = block.chars, max(1, block.link_chars), max(1, block.tags)
        if chars:
            plain = max(1, chars - block.link_chars)
            base = max(1.5, math.log(chars / plain * block.link_chars + page_links * chars + math.e))
            block.density = chars / tags * max(0.0, math.log(max(1.0, chars / links * tags / max(1, block.link_tags)), base))


def _is_links(piece: str | _Block) -> bool:
    return isinstance(piece, _Block) and 2 * piece.link_chars > piece.chars


def _with_headings(pieces: list[str | _Block], first: int) -> int:
    """Where the nearest headings above piece ``first`` begin, if no list of links comes between; else ``first``."""
    start = first
    for i in range(first - 1, -1, -1):
        piece = pieces[i]
        if isinstance(piece, str) or piece.dropped:
            continue
        if piece.tag in _HEADINGS:
            start = i
        elif start < first or _is_links(piece):
            break
    return start


def _main_pieces(root: _Block) -> deque[str | _Block]:
    """The texts and blocks that make up the main text, in page order."""
    _settle_hints(root)
    blocks = _in_order(root)
    _weigh(blocks)
    best = max(blocks, key=lambda b: sum(child.density for child in b.children))
    if not best.children:
        best = max(blocks, key=lambda b: b.density)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    lowest = min(block.density for block in path)
    threshold = min((block.density for block in path if block.tag not in ("body", "html")), default=lowest)
    chosen: deque[str | _Block] = deque([best])
    for below, block in zip(path, path[1:]):
        is_page = block.tag in ("body", "html")
        least = lowest if is_page else threshold
        at, dense = 0, []
        for i, piece in enumerate(block.pieces):
            if piece is below:
                at = i
            elif isinstance(piece, _Block) and not piece.dropped and piece.density >= least:
                dense.append(i)
        if block.tag in ("article", "main") or (dense and not is_page):
            chosen = deque([block])
            continue
        first, last = min([at, *dense]), max([at, *dense])
        wanted = {at, *dense}
        first = _with_headings(block.pieces, first)
        around = [(i, piece) for i, piece in enumerate(block.pieces[first : last + 1], first) if i in wanted or not _is_links(piece)]
        chosen.extendleft(piece for i, piece in reversed(around) if i < at)
        chosen.extend(piece for i, piece in around if i > at)
    return chosen


def extract_main_text(page: str) -> str:
    """The blocks of the page's main text, joined by empty lines."""
    texts, line = [], []

    def end_line() -> None:
        text = " ".join("".join(line).split())
        if text:
            texts.append(text)
        line.clear()

    todo: list[str | _Block | None] = list(reversed(_main_pieces(_read(page))))
    while todo:
        piece = todo.pop()
        if isinstance(piece, str):
            line.append(piece)
            continue
        end_line()
        if piece is not None and not piece.dropped:
            todo.append(None)  # the end of the block ends its last line
            todo.extend(reversed(piece.pieces))
    end_line()
    return "\n\n".join(texts)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page (page_id, url, html): page_id, url, text, n_chars."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([extract_main_text(page.as_py() or "") for page in column], pa.string())

    return pages.select("page_id", "url", extract(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
