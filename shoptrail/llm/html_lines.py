"""Extract a page's visible text as lines, each labeled with a zone inferred from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

UNMARKED, MAIN, ARTICLE, FURNITURE = range(4)

# Void elements have no content, non-text elements are skipped, and inline ones do not break a line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

# Tags, ARIA roles, and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment"
    " commentlist comments consent cookie cookies copyright foot footer gdpr header login masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)

# A class such as "has-sidebar" describes the page layout, not the element itself.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_UNCLOSED_MARKUP_PATTERN = re.compile("<[A-Za-z/!?]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ (comments?|replies|responses)|(reader |user )?comments|leave a (comment|reply))"
    r"[ (\d):]*",
    re.IGNORECASE,
)

# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLICITLY_CLOSED_TAGS = {
    "p": {"p"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MENU_LINK_DENSITY = 0.7


class TextLine(NamedTuple):
    """A block of text and its position in the DOM.

    ``slot`` is a hash of the enclosing tags and classes. ``joint`` is the depth of the lowest common
    ancestor of this line and the previous one. ``headline`` is 1 in an h1, 2 in an h2, otherwise 0.
    """

    text: str
    zone: int
    slot: int
    joint: int
    headline: int


@dataclass
class _BoilerplateRegion:
    """The range of lines spanned by an element marked as boilerplate."""

    first: int
    end: int | None = None
    holds_parts: bool = False


@dataclass
class _Element:
    tag: str
    zone: int = UNMARKED
    slot: int = 0
    box: _BoilerplateRegion | None = None
    heading_box: _BoilerplateRegion | None = None
    unseen: bool = False
    in_link: bool = False
    heading: int = 0
    around_heading: "_Element | None" = None


class _TextLineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._lines: list[tuple[TextLine, _BoilerplateRegion | None]] = []
        self._open = [_Element("")]
        self._depths = Counter()
        self._parts: list[str] = []
        self._linked = self._joint = 0
        self._block = self._open[0]

    def read(self, html: str) -> list[TextLine]:
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        if not _UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._end_line()

        def is_page_wrapper(region: _BoilerplateRegion) -> bool:
            return (
                region.holds_parts
                and region.first == 0
                and region.end in (None, len(self._lines))
            )

        return [
            (
                line._replace(zone=FURNITURE)
                if region and not is_page_wrapper(region)
                else line
            )
            for line, region in self._lines
        ]

    def handle_starttag(self, tag, attrs):
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].unseen
        ):
            self._end_line()
            if tag not in _VOID_TAGS:
                self._close("p")
        while self._open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._child(self._open[-1], tag, dict(attrs)))
            self._depths[tag] += 1

    def handle_endtag(self, tag):
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data):
        if not (element := self._open[-1]).unseen:
            self._parts.append(data)
            self._block = element
            if element.in_link:
                self._linked += sum(map(str.isalnum, data))

    def parse_marked_section(self, start, report=True):
        # The base class raises on an unknown "<![...", which browsers skip like a comment.
        return self.parse_bogus_comment(start, report)

    def _child(
        self, parent: _Element, tag: str, attributes: dict[str, str | None]
    ) -> _Element:
        child = _Element(**vars(parent) | {"tag": tag})
        signals = _get_boilerplate_signals(tag, attributes)
        child.in_link |= "href" in attributes
        child.unseen |= (
            tag in _NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (tag in _INLINE_TAGS and bool(signals))
        )
        if tag in _INLINE_TAGS:
            return child

        child.slot = crc32(f"{tag} {attributes.get('class')}".encode(), parent.slot)
        if tag in _HEADING_TAGS:
            child.box, child.heading = parent.heading_box, int(tag[1])
            child.around_heading = parent.around_heading or parent
        elif tag == "article" or attributes.get("itemprop") == "articleBody":
            child.zone = ARTICLE
        elif tag == "main" or attributes.get("role") == "main":
            child.zone = max(child.zone, MAIN)
        if signals:
            if parent.box:
                parent.box.holds_parts = True
            child.box = _BoilerplateRegion(len(self._lines))
            # An article's own header contains its headline, which is not boilerplate.
            if signals != {"header"} or child.zone == UNMARKED:
                child.heading_box = child.box
        return child

    def _close(self, tag):
        while self._depths[tag]:
            closed = self._open.pop()
            self._depths[closed.tag] -= 1
            self._joint = min(self._joint, len(self._open))
            if closed.box and closed.box is not self._open[-1].box:
                closed.box.end = len(self._lines)
            if closed.tag == tag:
                return

    def _end_line(self):
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._block
            if block.heading > 1 and _COMMENTS_HEADING_PATTERN.fullmatch(text):
                # Treat the rest of the heading's container as a comment section.
                container = block.around_heading
                block.box = container.box = container.heading_box = _BoilerplateRegion(
                    len(self._lines)
                )
            is_menu = (
                self._linked
                and block.zone != ARTICLE
                and self._linked > _MENU_LINK_DENSITY * sum(map(str.isalnum, text))
            )
            zone = FURNITURE if is_menu else block.zone
            headline = block.heading if block.heading <= 2 else 0
            self._lines.append(
                (TextLine(text, zone, block.slot, self._joint, headline), block.box)
            )
            self._joint = len(self._open)
        self._parts, self._linked = [], 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _get_boilerplate_signals(tag: str, attributes: dict[str, str | None]) -> set[str]:
    signals = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        signals |= {attributes.get("role")} & _BOILERPLATE_ROLES
        for (
            name
        ) in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
            if not tokens & _MODIFIER_WORDS:
                signals |= tokens & _BOILERPLATE_NAMES
    return signals


def extract_text_lines(html: str) -> list[TextLine]:
    """Return a page's text blocks in order, with entities decoded and whitespace normalized.

    An element such as a form is not treated as boilerplate if it wraps the whole page, including
    other boilerplate.
    """
    return _TextLineParser().read(html)
