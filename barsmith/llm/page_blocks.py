"""Leaf blocks of a web page: runs of text between block-level tags, with what encloses them."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

# Parts whose content is never text of the page, comments and declarations, then tags with quoted attributes.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LINK = "a"
NOTHING = "", 0, ""  # around text that stands outside all elements
# Opening one of these ends an open element of the same group, as its end tag may be left out.
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

# What an element can say about the text inside it: by its tag, and by words in its class, id or role.
TAG_GROUPS = (
    {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "button", "label"},
    {"ul", "ol", "dl"}, {"table"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"p"}, {"blockquote", "pre"}, {"figure"}, {"section"}, {"dialog"},
)
NAME_GROUPS = (
    {"content", "article", "post", "entry", "story", "text", "main", "body"},
    {"nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager"},
    {"ad", "ads", "advert", "advertisement", "adverts", "sponsor", "sponsored", "promo", "promotion", "banner"},
    {"comment", "comments", "commentlist", "reply", "replies", "respond", "discussion", "disqus"},
    {"sidebar", "side", "widget", "related", "recommended", "complementary", "more", "trending", "popular"},
    {"footer", "foot", "copyright", "contentinfo", "legal", "colophon"},
    {"header", "head", "masthead", "logo", "topbar"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "gdpr", "dialog", "paywall"},
    {"share", "sharing", "social", "tags", "meta", "byline", "toolbar", "login", "search", "form"},
)
GROUPS = len(TAG_GROUPS) + len(NAME_GROUPS)
_TAG_BITS = {tag: 1 << number for number, group in enumerate(TAG_GROUPS) for tag in group}
_NAME_BITS = {name: 1 << len(TAG_GROUPS) + number for number, group in enumerate(NAME_GROUPS) for name in group}


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    around: int  # a bit for each group that an enclosing element belongs to
    parent: str  # tag of the innermost block element


def _bits(tag: str, attributes: str) -> int:
    bits = _TAG_BITS.get(tag, 0)
    for value in _NAMES.findall(attributes) if attributes else ():
        for name in re.findall("[a-z]+", value.lower()):
            bits |= _NAME_BITS.get(name, 0)
    return bits


def leaf_blocks(page: str) -> list[Block]:
    """All non-empty blocks in page order, references decoded, white space turned into one space."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int, str]] = []  # with the bits of the element and all around it, and its nearest block
    places: defaultdict[str, list[int]] = defaultdict(list)  # among the open ones, by tag
    parts: list[str] = []
    linked, links = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, around, block = open_tags[-1] if open_tags else NOTHING
            blocks.append(Block(text, min(linked, len(text)), around, block))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        """End the element at a place among the open ones, and all within it."""
        nonlocal links
        while len(open_tags) > place:
            tag, _, _ = open_tags.pop()
            places[tag].pop()
            links -= tag == _LINK

    place = 0
    for match in _MARKUP.finditer(page):
        piece = page[place: match.start()]
        place = match.end()
        parts.append(piece)
        linked += len(piece) if links else 0
        if match[3] is None:
            continue
        tag = match[3].lower()
        if tag not in _INLINE:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if match[2]:
            if places[tag]:
                close(places[tag][-1])
        elif tag not in _VOID:
            if tag in _CLOSES:
                near = [at for at in range(max(0, len(open_tags) - 4), len(open_tags)) if open_tags[at][0] in _CLOSES[tag]]
                close(near[-1] if near else len(open_tags))
            _, around, block = open_tags[-1] if open_tags else NOTHING
            places[tag].append(len(open_tags))
            open_tags.append((tag, around | _bits(tag, match[4]), block if tag in _INLINE else tag))
            links += tag == _LINK
    parts.append(page[place:])
    end_block()
    return blocks
