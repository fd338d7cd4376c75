"""Parse possibly malformed HTML into text blocks with structural metadata."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by layout role. Any tag that is not inline is a block boundary.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label"
    " mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time"
    " tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div main section table td".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)

# Keywords in a class, id or role that indicate boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_GENERATED_CLASS = re.compile(r"[a-zA-Z]*+\d++[a-zA-Z]\w*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{64,};?")
_ARTICLE_PATH = re.compile(r"\.(?:article|entry|post|story)\b")
_MAX_CONTAINER_DEPTH = 48


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item.

    ``containers`` holds the ids of its ancestor layout elements, outermost first, and ``path``
    identifies them consistently across a site's pages. ``article`` is the id of the enclosing
    article element, and ``furniture`` is the id of the outermost boilerplate ancestor, such as a
    menu or advert. Each is 0 if there is no such element.
    """

    text: str
    path: str
    containers: Sequence[int]
    article: int
    in_main: bool
    furniture: int
    is_title: bool
    is_subtitle: bool
    is_link: bool


class _Element(NamedTuple):
    name: str
    path: str = ""
    containers: Sequence[int] = (0,)
    article: int = 0
    in_main: bool = False
    furniture: int = 0


class _Hints(NamedTuple):
    signature: str
    is_main: bool
    is_header: bool
    is_furniture: bool


def _hints(name: str, attributes: str) -> _Hints:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id, which is usually derived from its text.
    keys = ("class", "role") if re.fullmatch(r"h\d", name) else ("class", "id", "role")
    labels = _DESCRIPTIVE_CLASS.sub("", " ".join(values.get(key, "") for key in keys))
    labels = (
        part
        for part in re.split(r"[\W_]", labels)
        if not _GENERATED_CLASS.fullmatch(part)
    )
    words = {word.lower() for part in labels for word in _WORD.findall(part)}
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    label = (values.get("class") or values.get("id") or "").partition(" ")[0]
    return _Hints(
        signature=f"{name}.{re.sub(r'[-_][0-9]+$', '', label)}/",
        is_main="main" in (name, values.get("role")),
        is_header=name == "header" or "header" in words,
        is_furniture=is_hidden
        or name in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words),
    )


class BlockParser:
    """Linear-time HTML parser that handles unclosed elements much as a browser would."""

    def __init__(self) -> None:
        self._hints = lru_cache(4_096)(_hints)

    def read(self, page: str) -> list[Block]:
        """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
        blocks = self._read(page, wrapper=0)
        text_lengths = Counter()
        for block in blocks:
            text_lengths[block.furniture] += len(block.text)
        # A form or "sidebar layout" containing the title and most of the text is a page wrapper,
        # so parse again without treating it as boilerplate.
        for element_id in {block.furniture for block in blocks if block.is_title} - {0}:
            if (
                2 * text_lengths[element_id] > text_lengths.total()
                and element_id in self._possible_wrappers
            ):
                return self._read(page, wrapper=element_id)
        return blocks

    def _read(self, page: str, wrapper: int) -> list[Block]:
        self._blocks, self._parts, self._linked = [], [], 0
        self._wrapper, self._possible_wrappers = wrapper, set()
        self._stack, self._open = [_Element("")], Counter()
        text, *tokens = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}"))
        self._add(text)
        tags = zip(tokens[1::5], tokens[2::5], tokens[3::5], tokens[4::5])
        for element_id, (closing, name, attributes, text) in enumerate(tags, 1):
            if name:
                name = name.lower()
                if name not in _INLINE_TAGS:
                    self._end_block()
                (
                    self._close(name)
                    if closing
                    else self._enter(name, attributes, element_id)
                )
            if text:
                self._add(text)
        self._end_block()
        return self._blocks

    def _add(self, text: str) -> None:
        element = self._stack[-1]
        if self._parts and element.furniture != self._holder.furniture:
            if element.furniture:
                return
            self._end_block()
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        self._holder = element
        self._linked += len(text) if self._open["a"] else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                flags = (
                    self._open["h1"] > 0,
                    self._open["h2"] > 0,
                    3 * self._linked > 2 * len(text),
                )
                self._blocks.append(Block(text, *self._holder[1:], *flags))
            self._parts, self._linked = [], 0

    def _close(self, name: str) -> None:
        depth = self._open[name]
        while depth and self._open[name] == depth:
            self._open[self._stack.pop().name] -= 1

    def _enter(self, name: str, attributes: str, element_id: int) -> None:
        if name in _VOID_TAGS or name in ("html", "head", "body"):
            return
        if (
            name not in _INLINE_TAGS
            and not self._open["svg"]
            and not self._open["select"]
        ):
            self._close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
            self._close(name)
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        hints = self._hints(name, attributes)
        _, path, containers, article_id, in_main, boilerplate_id = self._stack[-1]
        # A header inside an article contains its title; a nested article is a user comment.
        is_comment = name == "article" and article_id
        is_site_header = hints.is_header and not (
            article_id or in_main or _ARTICLE_PATH.search(path + hints.signature)
        )
        if (
            hints.is_furniture or is_comment or is_site_header
        ) and element_id != self._wrapper:
            boilerplate_id = boilerplate_id or element_id
            if not hints.is_header and (name in _CONTAINER_TAGS or name == "form"):
                self._possible_wrappers.add(element_id)
        if name == "article":
            article_id = article_id or element_id
        if hints.is_main:
            boilerplate_id, in_main = 0, True
        if name in _CONTAINER_TAGS and len(containers) < _MAX_CONTAINER_DEPTH:
            path = path + hints.signature
            containers = (*containers, element_id)
        self._stack.append(
            _Element(name, path, containers, article_id, in_main, boilerplate_id)
        )
        self._open[name] += 1
