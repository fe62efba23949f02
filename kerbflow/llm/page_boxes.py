"""Parse HTML into nested block-level elements (boxes) and text blocks. Accepts any input and runs in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body div section article main td center form".split())
_BLOCK_LEVEL_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        """address aside blockquote caption dd details dialog dl dt fieldset figcaption
    figure footer header hgroup li menu nav ol p pre summary table th tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Keywords in class names, ids and roles that are used to classify an element.
_COMMENT_WORDS = frozenset(
    "comment comments commentlist disqus discussion replies reply respond responses".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr
    login menu menubar modal nav navbar navigation newsletter notice overlay pager pagination paywall popup promo
    recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
_CONTENT_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*(?:/>|>(.*?)(?:</\1\s*>|\Z)|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|tag|category|author|js)[-_]|(?:active|current|odd|even|first|last)$"
)
_NUMERIC_ID = re.compile(r"(?<![a-zA-Z0-9])\d+|\d{4,}")
_WORD = re.compile(r"[A-Z]?[a-z]+(?![a-z]|\d+[a-z])|[A-Z]+(?![a-z])")
# Extra digits cannot change how a numeric character reference decodes, and thousands exceed Python's int() limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,9})\d*")

COMMENTS = "comments"
HEADER = "header"
CLUTTER = "clutter"


class TagTraits(NamedTuple):
    """Properties parsed from a start tag: its normalised path segment (``step``) and its classification."""

    step: str
    hidden: bool
    mark: str | None
    is_article: bool
    hints_content: bool


@dataclass(eq=False)
class Box:
    """A block-level element. Its text blocks, including those of its descendants, are ``Page.blocks[first:end]``."""

    tag: str
    traits: TagTraits
    parent: Box | None
    path: int
    first: int
    end: int = 0


class Block(NamedTuple):
    text: str
    box: Box
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    in_link: bool
    hidden: bool


def parse_tag_traits(tag: str, raw_attrs: str) -> TagTraits:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not _STATE_CLASS.match(name)
    ]
    # Ignore heading ids, which are generated from the heading text and do not indicate its role.
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
    names = " ".join([*classes, element_id, attrs.get("role", "")])
    words = {word.lower() for word in _WORD.findall(names)}
    label_rules = (
        (COMMENTS, words & _COMMENT_WORDS),
        (CLUTTER, tag == "form" or words & _BOILERPLATE_WORDS),
        (HEADER, tag == "header" or words & _HEADER_WORDS),
    )
    return TagTraits(
        step=_NUMERIC_ID.sub(
            "*", ".".join([tag, *sorted(classes)]) + (element_id and f"#{element_id}")
        ),
        hidden=tag in _NON_CONTENT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        mark=next((label for label, applies in label_rules if applies), None),
        is_article=tag == "article" or attrs.get("itemprop") == "articleBody",
        hints_content=tag == "main" or bool(words & _CONTENT_WORDS),
    )


class Page:
    """A parsed HTML page with ``boxes`` in start-tag order (body first), ``blocks`` in page order, and a ``title``.

    A box boundary or line break ends a block. Within a block, entities are decoded and whitespace is collapsed.
    """

    def __init__(
        self, html: str, traits_cache: dict[tuple[str, str], TagTraits]
    ) -> None:
        self.boxes = [
            Box("body", TagTraits("body", False, None, False, False), None, 0, 0)
        ]
        self.blocks: list[Block] = []
        self.title = ""
        self._known_traits = traits_cache
        self._stack = [_OpenElement("body", self.boxes[0], False, False)]
        self._open = Counter()
        self._pieces, self._linked = [], 0

        parts = iter([*_MARKUP.split(html), *[None] * 5])
        for text, raw_tag, raw_text, slash, tag, raw_attrs in zip(*[parts] * 6):
            if text and not self._stack[-1].hidden:
                self._pieces.append(_decode_entities(text))
                self._linked += self._stack[-1].in_link and len(
                    self._pieces[-1].strip()
                )
            if tag and slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            elif raw_text and not self.title and raw_tag.lower() == "title":
                self.title = " ".join(_decode_entities(raw_text).split())
        while self._stack:
            self._pop()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr"):
            return self._end_block()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_LEVEL_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return None
        if tag in _BLOCK_LEVEL_TAGS:
            while self._stack[-1].box.tag == "p" or self._stack[
                -1
            ].box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._end_block()
        traits = self._known_traits.get((tag, raw_attrs))
        if not traits:
            traits = self._known_traits[tag, raw_attrs] = parse_tag_traits(
                tag, raw_attrs
            )
        _, box, in_link, hidden = self._stack[-1]
        if tag in _BLOCK_LEVEL_TAGS:
            path_hash = xxhash.xxh3_64_intdigest(traits.step.encode(), box.path) >> 1
            box = Box(tag, traits, box, path_hash, len(self.blocks))
            self.boxes.append(box)
        elif traits.mark == CLUTTER and box.tag in CONTAINER_TAGS:
            hidden = True
        is_link = tag == "a" and "href" in raw_attrs.lower()
        self._stack.append(
            _OpenElement(tag, box, in_link or is_link, hidden or traits.hidden)
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close an element and its descendants. Unmatched end tags are ignored, and inline ones never close a box."""
        while self._open[tag] and (
            tag in _BLOCK_LEVEL_TAGS
            or tag in _NON_CONTENT_TAGS
            or self._stack[-1].tag not in _BLOCK_LEVEL_TAGS
        ):
            if self._pop() == tag:
                return

    def _pop(self) -> str:
        tag, box, *_ = self._stack[-1]
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            box.end = len(self.blocks)
        self._stack.pop()
        self._open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text:
                self.blocks.append(
                    Block(text, self._stack[-1].box, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0


def _decode_entities(text: str) -> str:
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)
