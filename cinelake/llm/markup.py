"""The text blocks and elements of a web page, in one pass over its markup.

End tags that HTML lets authors leave out (``</p>``, ``</li>``, ``</td>`` and others) are
implied as browsers imply them.  The time grows in proportion to the page's length.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import xxhash

TAG = re.compile(r"""(?isx)
    <!--(?:-?>|.*?(?:--!?>|$(?!\n))) | <!\[CDATA\[.*?(?:\]\]>|$(?!\n)) | <[!?][^>]*(?:>|$(?!\n))
    | <(/?)([a-z][a-z0-9:-]*+)
      ((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+)>""")
#: Elements whose content is no text of the page.
UNREAD = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn",
          "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

#: Elements that may be left open, in groups: the start of a member ends an open one.
P, ITEM, TERM, CELL, ROW, ROWS = range(6)
GROUP = {"p": P, "li": ITEM, "dt": TERM, "dd": TERM, "td": CELL, "th": CELL, "tr": ROW,
         "thead": ROWS, "tbody": ROWS, "tfoot": ROWS}
#: Inside these, an open member further out is not ended.
WALLS = {"ul": (ITEM,), "ol": (ITEM,), "menu": (ITEM,), "dl": (TERM,), "table": (CELL, ROW, ROWS)}

#: Elements that never hold main text, wherever they stand.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu",
         "object", "canvas", "audio", "video"}
#: Words that name such an element in its class, id, role or label.
MARKS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "adsense",
         "banner", "sponsor", "sponsored", "promo", "promotion", "cookie", "cookies", "consent",
         "gdpr", "notice", "notices", "alert", "popup", "modal", "overlay", "newsletter",
         "subscribe", "subscription", "signup", "login", "sidebar", "widget", "widgets", "menu",
         "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "topbar", "masthead",
         "footer", "copyright", "share", "sharing", "social", "related", "recommended",
         "comment", "comments", "disqus", "replies", "respond", "pagination", "pager", "search",
         "complementary", "contentinfo", "form"}
#: Words that may stand beside them: ``related-posts`` is a mark, ``related-work`` is not.
BESIDE = {"area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons",
          "container", "content", "div", "fb", "google", "group", "header", "icons", "inner", "item",
          "items", "js", "left", "links", "list", "main", "media", "outer", "page", "panel", "post",
          "posts", "primary", "reader", "right", "secondary", "section", "site", "slot", "stories",
          "thread", "top", "unit", "user", "wp", "wrap", "wrapper"}
NAMED = re.compile(r"""(?i)(?<![\w-])(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = re.compile(r"""(?i)(?<![\w-])hidden(?![\w-])(?!\s*=\s*["']?false)|display\s*:\s*none""")

#: Where a text stands: in furniture, outside articles, in an article, in one inside furniture.
FURNITURE, OUTSIDE, ARTICLE, TEASER = range(4)


class Block(NamedTuple):
    """A run of text without block markup; ``path`` is the key of the element around it."""
    path: int
    place: int
    text: str


class _Open(NamedTuple):
    name: str
    path: int
    place: int
    #: The element that makes this one furniture.
    cause: str
    #: For each group, where in the stack its open member is, or -1.
    members: tuple[int, ...]


def key_of(parent: int, text: str) -> int:
    """A key for a text or an element name below the element with the key ``parent``."""
    return xxhash.xxh3_64_intdigest(text, parent) >> 1


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of the main text, by its name and attributes."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ("html", "body") or "=" not in attributes and "hidden" not in attributes.lower():
        return False
    for kind, *values in NAMED.findall(attributes):
        label = "".join(values)
        for word in [label] if kind.lower() == "aria-label" else label.split():
            parts = {p for p in re.split(r"[\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", word).lower()) if p}
            if parts <= MARKS | BESIDE and (parts & MARKS or not in_article and parts == {"header"}):
                return True
    return HIDDEN.search(NAMED.sub("", attributes)) is not None


def read_page(page: str) -> tuple[list[Block], list[tuple[int, int]]]:
    """The blocks of a page in order, and ``(path, parent path)`` of its elements.

    Furniture has no blocks.  An element is known by the names of the elements around it.
    """
    blocks: list[Block] = []
    elements: list[tuple[int, int]] = []
    stack = [_Open("", 0, OUTSIDE, "", (-1,) * 6)]
    opened: Counter = Counter()
    last_end: dict[str, int] = {}
    #: Inline furniture ends with its own end tag: how many of its name are open.
    inline_depth = 0
    current: list[str] = []
    around, end = stack[0], 0

    def close_block() -> None:
        if current:
            if text := " ".join(html.unescape("".join(current)).split()):
                blocks.append(Block(around.path, around.place, text))
            current.clear()

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop().name] -= 1

    def left_open(name: str, at: int) -> bool:
        if name not in last_end:
            last_end[name] = max((m.start() for m in re.finditer(f"(?i)</{name}[\\s/>]", page)), default=-1)
        return last_end[name] < at

    while tag := TAG.search(page, end):
        if stack[-1].place != FURNITURE:
            around = around if current else stack[-1]
            current.append(page[end:tag.start()])
        end = tag.end()
        if not tag[2]:
            continue
        name, closing, attributes = tag[2].lower(), bool(tag[1]), tag[3]
        top = stack[-1]
        if name in INLINE:
            if top.name == name:
                inline_depth += -1 if closing else 1
                if not inline_depth:
                    close_to(len(stack) - 1)
            elif (not closing and name not in VOID and top.place != FURNITURE
                  and is_furniture(name, attributes, top.place >= ARTICLE)):
                stack.append(_Open(name, top.path, FURNITURE, name, top.members))
                opened[name] += 1
                inline_depth = 1
            continue
        if name == "br":
            if current:
                current.append(" ")
            continue
        if name in UNREAD:
            if not closing and not (name == "svg" and attributes.endswith("/")):
                stop = re.compile(f"(?i)</{name}(?=[\\s/>])[^>]*>").search(page, end)
                end = stop.end() if stop else len(page)
            continue
        close_block()
        group = GROUP.get(name)
        if closing:
            if group is not None:
                at = top.members[group]
                # Another member of the group stays open: </dt> does not end a <dd>.
                if at > 0 and stack[at].name == name:
                    close_to(at)
            elif opened[name]:
                while stack[-1].name != name:
                    close_to(len(stack) - 1)
                close_to(len(stack) - 1)
            continue
        for ended in (P, group):
            if ended is not None and (at := stack[-1].members[ended]) > 0:
                close_to(at)
        if name in VOID:
            continue
        top = stack[-1]
        place, cause = top.place, top.cause
        if name in ("article", "main") and place < ARTICLE:
            # Furniture whose end tag is missing ends where the article starts.
            place = ARTICLE if place == OUTSIDE or left_open(cause, end) else TEASER
        elif place != FURNITURE and is_furniture(name, attributes, place >= ARTICLE):
            place, cause = FURNITURE, name
        members = top.members
        if group is not None or name in WALLS:
            members = tuple(len(stack) if g == group else -1 if g in WALLS.get(name, ()) else at
                            for g, at in enumerate(members))
        path = key_of(top.path, name)
        elements.append((path, top.path))
        stack.append(_Open(name, path, place, cause, members))
        opened[name] += 1
    if stack[-1].place != FURNITURE:
        around = around if current else stack[-1]
        current.append(page[end:])
    close_block()
    return blocks, elements
