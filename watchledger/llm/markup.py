"""Parse possibly malformed HTML into a sequence of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import filterfalse

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that can contain an article, and all elements that start a new text block.
_CONTAINER_TAGS = frozenset("body article main section div td center form".split())
_BLOCK_TAGS = (
    (_CONTAINER_TAGS - {"body"})
    | HEADING_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th figure "
        "figcaption details summary fieldset hgroup header footer nav aside menu dialog".split()
    )
)

# Void elements, raw text elements (content is not markup), and inline elements that are not prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_IGNORED_TAGS = frozenset(
    "button select datalist label template svg canvas object audio video".split()
)

# Start tags that implicitly close an element whose end tag was omitted.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup related replies share sharing sidebar signup social subscribe "
    "toolbar widget".split()
)
# Words that only describe an element's layout or position, as in ad-slot or site-footer.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons container form global icons inner item items left links "
    "list main outer page panel posts primary right secondary section site slot thread top unit "
    "wrap wrapper".split()
)

# Weight multipliers for text inside a repeated container or inside suspected boilerplate.
_RECORD_SHARE, _SUSPECT_SHARE = 0.25, 0.1

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*+>?
      | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as has-sidebar or tag-social do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    """A block-level HTML element.

    Attributes:
        token: Hash of its DOM path (tags and names), equal for elements in the same role.
        inside: Indices of the element and its descendants in the parsed page.
        furniture: Whether its tag, or an ancestor's, marks it as boilerplate.
        labelled_by: The attribute (class, role or id) with a name that denotes only boilerplate.
        labelled: Whether the element or an ancestor has such a name.
        suspect: Whether any name of the element or an ancestor contains a boilerplate word.
        owner: The nearest container, including itself, whose token is unique on the page.
        in_record: Whether the path to ``owner`` includes a repeated container, such as a comment.
    """

    tag: str
    token: int
    parent: Element | None
    inside: range
    names: frozenset[str] = frozenset()
    anonymous: bool = True
    muted: bool = False
    labelled_by: str | None = None
    labelled: bool = False
    suspect: bool = False
    n_children: int = 0
    chars: int = 0
    link_chars: int = 0
    landmarks: set[str] = field(default_factory=set)
    furniture: bool = False
    article: Element | None = None
    owner: Element | None = None
    in_record: bool = False


@dataclass(eq=False)
class TextBlock:
    """A block of text. ``token`` is a hash of the text and its parent element's DOM path."""

    text: str
    token: int
    parent: Element
    link_chars: int

    @property
    def weight(self) -> float:
        """This block's contribution to its owner's score as the article body."""
        if self.parent.furniture:
            return 0.0
        multiplier = (
            _RECORD_SHARE**self.parent.in_record * _SUSPECT_SHARE**self.parent.suspect
        )
        return (len(self.text) - self.link_chars) * multiplier


def parse_page(html: str) -> list[Element | TextBlock]:
    """Return the elements and non-empty text blocks in document order, starting with the body."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        parser.text(html[position : match.start()])
        closing, tag, attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
        elif tag:
            parser.start(tag, attributes)
    parser.text(html[position:])
    page = parser.finish()
    _classify_elements([node for node in page if isinstance(node, Element)])
    return page


def _hash_token(content: str, parent_token: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent_token) >> 1


class _PageParser:
    """Tracks the stack of open elements and buffers text until a block ends."""

    def __init__(self) -> None:
        self._top = Element("body", 1, None, range(0))
        self._page: list[Element | TextBlock] = [self._top]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def text(self, raw: str) -> None:
        if raw and not self._top.muted:
            self._parts.append(text := unescape(raw))
            self._link_chars += len(text) * self._in_link
            self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._top.tag, ()):
                self._pop()
            self._push(tag, *_parse_attributes(attributes))
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            names, hidden, labelled_by = _parse_attributes(attributes)
            is_advert = labelled_by == "class" and not _ADVERT_WORDS.isdisjoint(names)
            if hidden or tag in _IGNORED_TAGS or self._open[tag] or is_advert:
                self._push(tag, names, hidden=True)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> list[Element | TextBlock]:
        while self._top.parent:
            self._pop()
        self._end_block()
        self._top.inside = range(len(self._page))
        return self._page

    def _push(
        self, tag: str, names: list[str], hidden: bool, labelled_by: str | None = None
    ) -> None:
        parent, index = self._top, len(self._page)
        anonymous = (
            parent.anonymous and not names and tag not in ("article", "main", "section")
        )
        # If no element on the path has a name, distinguish containers by sibling index.
        sibling_index = parent.n_children if anonymous and tag in ("div", "td") else ""
        token = _hash_token(f"<{tag}{sibling_index} {' '.join(names)}", parent.token)
        muted = hidden or parent.muted
        self._top = Element(
            tag, token, parent, range(index, 0), frozenset(names), anonymous, muted
        )
        self._top.labelled_by = None if tag in HEADING_TAGS else labelled_by
        self._page.append(self._top)
        self._open[tag] += 1
        parent.n_children += not muted

    def _pop(self) -> str:
        element = self._top
        if not element.muted:
            self._end_block()
        element.inside = range(element.inside.start, len(self._page))
        self._open[element.tag] -= 1
        self._top = element.parent
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self._top
            link_chars = min(self._link_chars, len(text))
            while parent.muted:
                parent = parent.parent
            self._page.append(
                TextBlock(
                    text, _hash_token(f">{text}", parent.token), parent, link_chars
                )
            )
            parent.chars += len(text)
            parent.link_chars += link_chars
        self._parts, self._link_chars, self._after_break = [], 0, False


def _parse_attributes(attributes: str) -> tuple[list[str], bool, str | None]:
    """Return the class/role/id words, the hidden flag, and the attribute marking boilerplate."""
    if not attributes:
        return [], False, None
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words, labelled_by = [], None
    for attribute in ("class", "role", "id"):
        for name in filterfalse(
            _MODIFIER_CLASS.match, values.get(attribute, "").split()
        ):
            parts = [word.lower() for word in _NAME_WORD.findall(name)]
            words += parts
            if (
                semantic_words := set(parts) - _LAYOUT_WORDS
            ) and semantic_words <= _BOILERPLATE_WORDS:
                labelled_by = labelled_by or attribute
    hidden = (
        "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")) is not None
    )
    return words, hidden, labelled_by


def _classify_elements(elements: list[Element]) -> None:
    """Aggregate character counts and landmarks bottom-up, then propagate flags top-down."""
    body, *descendants = elements
    for element in reversed(descendants):
        if element.tag in ("h1", "article", "main") and element.chars:
            element.landmarks.add(element.tag)
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.landmarks |= element.landmarks

    token_counts = Counter(element.token for element in elements)
    body.owner = body
    for element in descendants:
        parent = element.parent
        is_wrapper = _is_wrapper(element, body)
        element.labelled_by = None if is_wrapper else element.labelled_by
        element.furniture = parent.furniture or _is_boilerplate(element, is_wrapper)
        element.labelled = parent.labelled or element.labelled_by is not None
        has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(element.names)
        element.suspect = parent.suspect or has_boilerplate_word and not is_wrapper
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        is_container = element.tag in _CONTAINER_TAGS and len(element.inside) > 2
        if (is_container or element.tag in ("article", "main")) and token_counts[
            element.token
        ] == 1:
            element.owner = element
        else:
            element.owner, element.in_record = (
                parent.owner,
                parent.in_record or is_container,
            )


def _is_wrapper(element: Element, body: Element) -> bool:
    """Check whether the element wraps the main content, as a form or boilerplate-named one can."""
    has_most_content = "h1" in element.landmarks and 2 * element.chars > body.chars
    return (
        has_most_content
        or "main" in element.landmarks
        or {"h1", "article"} <= element.landmarks
    )


def _is_boilerplate(element: Element, is_wrapper: bool) -> bool:
    if element.tag == "header" or element.names - _LAYOUT_WORDS == {"header"}:
        return not element.parent.article and element.names.isdisjoint(
            ("entry", "post", "article")
        )
    return element.tag in _BOILERPLATE_TAGS or element.tag == "form" and not is_wrapper
