"""Segment a web page into text blocks annotated with structural metadata from the markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
# Block-level elements, void elements (no end tag), and elements whose content is not prose.
_BLOCK_TAGS = HEADINGS | _word_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _word_set(
    "audio button canvas iframe label noscript object script select style svg template textarea title video"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))
# Tags, ARIA roles and class/id keywords that identify boilerplate or article content.
_BOILERPLATE_TAGS = _word_set("aside dialog footer header menu nav")
_BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search"
)
_BOILERPLATE_NAMES = _word_set(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disclaimer discussion foot footer gdpr header legal masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_NAMES = _word_set("article content entry main post story")

# Python rejects integer strings with thousands of digits, and no valid code point is that large.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, such as "has-sidebar", describe an element's features or topic rather than its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_COMMENTS_TITLE = re.compile(
    r"(?i)\W*\d* ?(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``chars`` and the ``holds_`` flags include all descendants."""

    tag: str
    parent: "Element | None"
    role: str = ""
    names: frozenset[str] = frozenset()
    chars: int = 0
    holds_headline: bool = False
    holds_landmark: bool = False
    in_article: bool = False
    furniture: bool = False

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or self.role in ("article", "articlebody")

    @property
    def is_main(self) -> bool:
        return "main" in (self.tag, self.role)

    @property
    def named_as_article(self) -> bool:
        return self.tag not in ("html", "body") and bool(self.names & _ARTICLE_NAMES)


@dataclass(slots=True)
class Block:
    """The text between block-level tags, with whitespace collapsed and markup removed."""

    text: str
    link_density: float
    element: Element


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and its elements in document order. Accepts any string as HTML."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    _mark_boilerplate(parser.elements)
    return parser.blocks, parser.elements


def _mark_boilerplate(elements: list[Element]) -> None:
    root = elements[0]
    for element in reversed(elements[1:]):
        element.holds_headline |= element.tag == "h1"
        element.holds_landmark |= element.is_main or (
            element.is_article and element.holds_headline
        )
        element.parent.chars += element.chars
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_landmark |= element.holds_landmark
    for element in elements[1:]:
        element.in_article = element.parent.in_article or element.tag == "article"
        element.furniture = element.parent.furniture or _is_boilerplate(element, root)


def _is_boilerplate(element: Element, root: Element) -> bool:
    """Return whether the markup identifies an element as boilerplate.

    Tags and roles are trusted unless the element contains a main-content landmark. Class/id keywords
    and forms are weaker signals, also ignored if it contains a headline and most of the page's text.
    """
    if element.tag in _BOILERPLATE_TAGS or element.role in _BOILERPLATE_ROLES:
        return not element.holds_landmark
    # In HTML, a nested <article> represents a comment on the outer article.
    is_form_or_comment = element.tag == "form" or (
        element.tag == "article" and element.parent.in_article
    )
    if not is_form_or_comment and not element.names & _BOILERPLATE_NAMES:
        return False
    wraps_content = element.holds_landmark or (
        element.holds_headline and 2 * element.chars > root.chars
    )
    return element.tag not in ("html", "body") and not wraps_content


@dataclass(slots=True)
class _OpenTag:
    """An open tag and the parser state that applies to text directly inside it."""

    tag: str
    element: Element
    element_depth: int
    silent: bool = False
    linked: bool = False


class _BlockParser(HTMLParser):
    """A linear-time HTML parser that tracks open tags and recovers from missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("", self.elements[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                top := self._stack[-1]
            ).element.tag in tags_to_close and top.tag not in _NON_CONTENT_TAGS:
                self._close_from(top.element_depth)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        top, depth = self._stack[-1], len(self._stack)
        skip_text = (
            top.silent
            or tag in _NON_CONTENT_TAGS
            or (tag not in ("html", "body") and _is_hidden(attributes))
        )
        in_link = top.linked or (tag == "a" and "href" in attributes)
        open_tag = _OpenTag(tag, top.element, top.element_depth, skip_text, in_link)
        names = _extract_class_and_id_words(tag, attributes)
        # Treat inline and custom elements with a boilerplate class or id as separate blocks.
        if tag in _BLOCK_TAGS or (
            names & _BOILERPLATE_NAMES and top.element.tag not in ("pre", *HEADINGS)
        ):
            self.end_block()
            role = (attributes.get("role") or attributes.get("itemprop", "")).lower()
            open_tag.element, open_tag.element_depth = (
                Element(tag, top.element, role, names),
                depth,
            )
            self.elements.append(open_tag.element)
        self._depths[tag].append(depth)
        self._stack.append(open_tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        depths = self._depths.get(tag)
        if depths and tag not in ("html", "body"):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.silent:
            self._pieces.append(data)
            self._link_chars += len("".join(data.split())) if top.linked else 0

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._stack[-1].element
            text = " ".join(words)
            self.blocks.append(
                Block(text, self._link_chars / (len(text) - len(words) + 1), element)
            )
            element.chars += len(text)
            is_section_heading = (
                element.tag in HEADINGS - {"h1"} and self.elements[-2] is element.parent
            )
            if (
                is_section_heading
                and len(text) < 40
                and _COMMENTS_TITLE.fullmatch(text)
            ):
                element.parent.names |= {"comments"}
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        if depth <= self._stack[-1].element_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _extract_class_and_id_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenise an element's class and id. Heading ids are skipped because they only repeat the heading."""
    class_and_id = f"{attributes.get('class', '')} {'' if tag in HEADINGS else attributes.get('id', '')}"
    return frozenset(
        map(str.lower, _NAME_PARTS.findall(_QUALIFIER.sub("", class_and_id)))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"]
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )
