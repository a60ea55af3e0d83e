"""Lenient HTML parser that extracts visible text blocks and an element tree, even from malformed pages."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tag categories. Tags not listed as inline end the current text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark math mi mn mo "
    "mrow msub msup nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var "
    "wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog footer form header label menu nav search".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr "
    "header login masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination "
    "popup promo recommended related replies reply share sharing side sidebar signup skip social sponsor sponsored "
    "subscribe tags toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry post section story".split())

# Only these words cause an inline element to be dropped. An inline "comment" is usually syntax-highlighted code.
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts".split())

# Classes such as "has-sidebar" or "tag-social" describe the page or its topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_SCRIPT_DELIMITER_PATTERN = re.compile(
    r"<!(?=--)|-->|</?script(?=[\s/>])", re.IGNORECASE
)
_UNQUOTED_LAST_VALUE_PATTERN = re.compile(r"""=\s*+[^\s"'=]*+\Z""")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")

# Short start tags repeat across a site's pages. Long ones may contain embedded images, so they are not cached.
_MAX_CACHED_ATTRIBUTES_LENGTH = 200


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `role` comes from its markup: "article", "main", "furniture" (boilerplate) or None."""

    tag: str
    role: str | None
    parent: "Element | None"
    depth: int
    classes: str = ""

    @property
    def kind(self) -> tuple[str, str]:
        """The (tag, classes) pair shared by siblings rendered from the same template."""
        return self.tag, self.classes


class TextBlock(NamedTuple):
    """Whitespace-normalised visible text, the fraction of it inside links and controls, and its containing element."""

    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """Text blocks and elements, both in document order. The first element is the page root."""

    blocks: list[TextBlock]
    elements: list[Element]


class _OpenTag(NamedTuple):
    """An open tag. `scope` is the innermost block-level or hidden tag, which may be this one."""

    tag: str
    scope: str
    element: Element
    is_unseen: bool
    is_link: bool


def read_page(html: str) -> Page:
    """Parse a page in one pass. Unclosed elements end with their parent; unmatched end tags except </p> are ignored."""
    parser = _PageParser()
    position = int(html.startswith("\ufeff"))
    while markup_match := _MARKUP_PATTERN.search(html, position):
        if markup_match.start() > position:
            parser.text(html[position : markup_match.start()])
        position = markup_match.end()
        closing_slash, tag, attributes = markup_match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parser.line_break()
        elif closing_slash:
            parser.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            parser.start(tag, attributes)
        elif not _is_self_closing(attributes):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(
                html, _find_script_end(html, position) if tag == "script" else position
            )
            position = end_match.end() if end_match else len(html)
    parser.text(html[position:])
    parser.end_block()
    return parser.page


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted value such as `href=/news/`."""
    return attributes.endswith("/") and not _UNQUOTED_LAST_VALUE_PATTERN.search(
        attributes
    )


def _find_script_end(html: str, position: int) -> int:
    """Return the offset of a script's end tag, skipping nested script tags inside HTML comment delimiters."""
    in_comment = is_nested = False
    for delimiter in _SCRIPT_DELIMITER_PATTERN.finditer(html, position):
        match delimiter.group().lower():
            case "<!":
                in_comment = True
            case "-->":
                in_comment = is_nested = False
            case "<script":
                is_nested = in_comment
            case _ if is_nested:
                is_nested = False
            case _:
                return delimiter.start()
    return len(html)


class _PageParser:
    """Builds a Page by tracking the stack of open tags and buffering the current text block."""

    def __init__(self):
        root = Element("", None, None, 0)
        self.page = Page([], [root])
        self._open = [_OpenTag("", "", root, False, False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._after_break = False

    def text(self, raw_text: str) -> None:
        current_tag = self._open[-1]
        if current_tag.is_unseen:
            return
        fragment = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#65533", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(fragment)
        self._after_break &= fragment.isspace()
        if current_tag.is_link:
            self._link_length += len(" ".join(fragment.split()))

    def line_break(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = not self._open[-1].is_unseen

    def start(self, tag: str, attributes: str) -> None:
        in_article = self._open_counts["article"] + self._open_counts["main"] > 0
        classify = (
            _classify_tag_cached
            if len(attributes) <= _MAX_CACHED_ATTRIBUTES_LENGTH
            else _classify_tag
        )
        role, classes, is_hidden, is_link = classify(tag, attributes, in_article)
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            while (
                current_scope := self._open[-1].scope
            ) == "p" or current_scope in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(current_scope)
        elif tag == "a":
            self.end(tag)
        ends_block = (
            tag not in _INLINE_TAGS and not is_hidden and not self._open[-1].is_unseen
        )
        if ends_block:
            self.end_block()
        if tag in _VOID_TAGS or _is_self_closing(attributes) and not is_link:
            return

        parent_tag = self._open[-1]
        element = parent_tag.element
        if ends_block:
            element = Element(tag, role, element, element.depth + 1, classes)
            self.page.elements.append(element)
        is_link = (
            is_link or parent_tag.is_link or role == "furniture" and not ends_block
        )
        scope = parent_tag.scope if tag in _INLINE_TAGS and not is_hidden else tag
        self._open.append(
            _OpenTag(tag, scope, element, is_hidden or parent_tag.is_unseen, is_link)
        )
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._open[-1].scope in _HEADING_TAGS:
            tag = self._open[-1].scope
        elif tag == "p" and not self._open[-1].is_unseen:
            self.end_block()
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > max(target_count, 0):
            if self._open[-1].element is not self._open[-2].element:
                self.end_block()
            self._open_counts[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.page.blocks.append(
                TextBlock(
                    text, min(self._link_length / len(text), 1), self._open[-1].element
                )
            )
        self._pieces, self._link_length = [], 0


def _classify_tag(
    tag: str, attributes: str, in_article: bool
) -> tuple[str | None, str, bool, bool]:
    """Return (role, classes, is_hidden, is_link) for a start tag."""
    if tag in ("html", "body"):
        return None, "", False, False
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
    )
    is_hidden = (
        is_hidden
        or "style" in attr_values
        and _HIDDEN_STYLE_PATTERN.search(attr_values["style"]) is not None
    )

    # Ignore a heading's id, which is just a slug of its title, such as "related-work".
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    identifiers = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attr_values.get(name, "") for name in hint_attrs)
    )
    words = {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(identifiers)}
    boilerplate_hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if in_article or words & _ARTICLE_WORDS:
        boilerplate_hints.discard("header")
    is_hidden = is_hidden or tag in _INLINE_TAGS and bool(words & _ADVERT_WORDS)

    role = None
    if boilerplate_hints:
        role = "furniture"
    elif (
        tag == "article"
        or attr_values.get("role") == "article"
        or attr_values.get("itemprop") == "articleBody"
    ):
        role = "article"
    elif tag == "main" or attr_values.get("role") == "main":
        role = "main"
    return (
        role,
        attr_values.get("class", ""),
        is_hidden,
        tag == "a" and "href" in attr_values,
    )


_classify_tag_cached = lru_cache(maxsize=1_024)(_classify_tag)
