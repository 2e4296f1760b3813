"""Tokenise a web page into a sequence of tags and text runs, tolerating malformed HTML."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from operator import itemgetter
from typing import NamedTuple

# Token zones: inside the marked-up article, outside the marked-up article or main element, outside the headline's
# container, or anywhere else.
ARTICLE = "article"
AROUND = "around"
BESIDE = "beside"
PLAIN = "plain"
WORD = "word"
LINKED_WORD = "linked word"
CLUTTER = "clutter"
_MAIN, _HEADER = "main", "header"
# Synthetic container opened by a heading such as "3 comments". The name cannot collide with a real tag.
_COMMENT_THREAD = "comment thread"

# Elements grouped by layout: text blocks, generic containers and void elements.
TEXT_BLOCKS = frozenset(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_CONTAINERS = frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav section".split()
)
_BLOCKS = TEXT_BLOCKS | _CONTAINERS | {_COMMENT_THREAD}
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_LANDMARKS = ("aside", "footer", "header", "nav")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tag names, and words or substrings in a class, id or role, that mark an element as clutter (boilerplate).
_CLUTTER_ELEMENTS = frozenset(
    "aside button dialog footer form label menu nav object select svg template video".split()
)
_CLUTTER_WORDS = frozenset(
    """ad ads alert aside banner byline complementary consent contentinfo copyright dialog disclaimer discussion
    feedback foot gdpr login masthead modal nav navigation notice notification overlay pager pagination paywall popup
    promo promotion rail recommended related replies reply respond search share sharing side signup skip social
    subscribe toolbar topbar trending widget widgets""".split()
)
_CLUTTER_SUBSTRINGS = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|newsletter|sidebar|sponsor"
)
# Common comment section headings in English, French, German and Spanish.
_THREAD_HEADING = re.compile(
    r"(?:(?:\d+|readers?'?|user|your) )?(?:comments|commentaires|kommentare|comentarios)(?: ?\(?\d+\)?)?:?"
    r"|\d+ (?:comment|reply|replies|responses?)|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?:\s[^>]*+)?(?:(?<!/)>.*?(?:</\1\s*+>|\Z)|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile("<title[^<>]*+>([^<]*+)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-cookies" describe the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_NUMERIC_CHAR_REF = re.compile("&#0*+([0-9]{0,8})[0-9]*(?<=[0-9])")
_ALPHANUMERIC = re.compile(r"\w")
_MENU_LINKS = 3
_BYLINE_WORDS = 10
_THREAD_HEADING_EVENTS = 12


class Token(NamedTuple):
    """A tag, or a `text` run of `count` words between two tags. `block` is the index of its rendered block."""

    zone: str
    kind: str
    count: int
    block: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None" = None
    role: str | None = None
    classes: str = ""
    last_block: "_Element | None" = None
    heading: "_Element | None" = None
    has_end_tag: bool = False
    is_repeated: bool = False
    is_linked: bool = False
    in_any_article: bool = False
    words: int = 0
    links: int = 0
    has_prose: bool = False
    has_headline: bool = False
    is_clutter: bool = False
    zone: str = PLAIN
    unmarked_zone: str = PLAIN


class Page:
    """Linear-time HTML parser. Skips comments, scripts, styles and the title, and infers missing end tags."""

    def __init__(self, html: str):
        self._elements = [_Element("html")]
        self._events: list[tuple[_Element, str | None, int]] = []
        self._open, self._open_blocks, self._open_names = (
            self._elements[:],
            self._elements[:],
            Counter(),
        )
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            if text:
                self._add_text(text)
        self._find_clutter()
        self._find_zones(
            self._headline_box(
                title_match[1] if (title_match := _TITLE.search(html)) else ""
            )
        )

    def tokens(self, hints: bool = True) -> list[Token]:
        """Return the page's tokens, collapsing clutter such as a menu, form or advert into a single tag.

        If `hints` is false, semantic markup is ignored and all containers are treated as generic.
        """
        tokens, block_index = [], 0
        for element, text, word_count in self._events:
            # A tag takes the zone of its element's parent.
            enclosing = element.parent if text is None else element
            is_clutter = hints and element.is_clutter
            zone = (
                enclosing.zone
                if hints and enclosing.zone != PLAIN
                else enclosing.unmarked_zone
            )
            if text is None and not (is_clutter and element.parent.is_clutter):
                block_index += element.name in _BLOCKS
                tokens.append(
                    Token(
                        zone,
                        CLUTTER if is_clutter else _classify_element(element),
                        1,
                        block_index,
                        "",
                    )
                )
            elif not is_clutter:
                tokens.append(
                    Token(
                        zone,
                        LINKED_WORD if element.is_linked else WORD,
                        word_count,
                        block_index,
                        text,
                    )
                )
        return tokens

    def _add_text(self, text: str) -> None:
        text = _decode_entities(text)
        element = self._open[-1]
        word_count = len(text.split())
        element.words += word_count
        element.has_prose = (
            element.has_prose
            or not element.is_linked
            and bool(_ALPHANUMERIC.search(text))
        )
        self._events.append((element, text, word_count))

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            while (
                innermost := self._open_blocks[-1].name
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(name, ()):
                self._end(innermost)
            if innermost == _COMMENT_THREAD and name in _HEADINGS:
                self._leave_thread(name)
        elif name == "a" == self._open[-1].name:
            self._end(name)
        parent = self._open[-1]
        element = _Element(name, parent, *_parse_role_and_classes(name, attributes))
        element.links, element.is_linked = (
            int(name == "a"),
            name == "a" or parent.is_linked,
        )
        element.in_any_article = element.role == ARTICLE or parent.in_any_article
        element.has_headline = name == "h1" or element.role == _MAIN
        self._elements.append(element)
        self._events.append((element, None, 0))
        if (
            name in _VOID_ELEMENTS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        self._open.append(element)
        self._open_names[name] += 1
        if name in _BLOCKS:
            prev_sibling, self._open_blocks[-1].last_block = (
                self._open_blocks[-1].last_block,
                element,
            )
            if prev_sibling and (prev_sibling.name, prev_sibling.classes) == (
                name,
                element.classes,
            ):
                prev_sibling.is_repeated = element.is_repeated = True
            self._open_blocks.append(element)

    def _end(self, name: str) -> None:
        if not self._open_names[name] and name in _BLOCKS:
            self._start("br", "")
        while self._open_names[name]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            self._events.append((element, None, 0))
            if element.name in _BLOCKS:
                self._open_blocks.pop()
            if element.name == name:
                element.has_end_tag = True
                if name in _HEADINGS[1:]:
                    self._enter_thread(element)
                return

    def _enter_thread(self, heading: _Element) -> None:
        """Open a synthetic comment thread container if the heading just closed introduces a comment section.

        Link text is ignored, since a linked heading only points to the comments.
        """
        recent_events = self._events[-_THREAD_HEADING_EVENTS:]
        heading_events = recent_events[recent_events.index((heading, None, 0)) :]
        words = "".join(
            [
                text
                for element, text, _ in heading_events
                if text and not element.is_linked
            ]
        ).split()
        if _THREAD_HEADING.fullmatch(" ".join(words)):
            heading.role = CLUTTER
            self._start(_COMMENT_THREAD, "role=comments")
            self._open[-1].heading = heading

    def _leave_thread(self, heading_tag: str) -> None:
        """Close the comment thread at a heading of the same or a higher level.

        If this happens inside an article, the thread was really an article section, so clear its clutter role.
        """
        thread = self._open_blocks[-1]
        if heading_tag <= thread.heading.name:
            self._end(_COMMENT_THREAD)
            if thread.in_any_article:
                thread.role = thread.heading.role = None

    def _find_clutter(self) -> None:
        """Flag clutter from markup hints, except for wrappers that contain the headline and most of the page's words.

        Some forms and containers wrap the page by design, and any element can if its end tag is missing. A nested
        article is treated as a user comment.
        """
        root, *elements = self._elements
        for element in reversed(elements):
            parent = element.parent
            parent.words += element.words
            parent.links += element.links
            parent.has_prose |= element.has_prose
            parent.has_headline |= element.has_headline
        for element in elements:
            has_hint = (
                element.role == CLUTTER
                or element.role == _HEADER
                and not element.in_any_article
            )
            may_wrap = (
                not element.has_end_tag
                or element.role == CLUTTER
                and element.name not in _LANDMARKS
            )
            is_wrapper = (
                may_wrap and element.has_headline and 2 * element.words > root.words
            )
            is_menu = (
                element.links >= _MENU_LINKS
                and not element.has_prose
                and element.name in ("div", "ul")
            )
            is_comment = (
                element.name == ARTICLE
                and element.parent.in_any_article
                and not element.has_headline
            )
            element.is_clutter = (
                element.parent.is_clutter
                or is_menu
                or is_comment
                or has_hint
                and not is_wrapper
            )

    def _headline_box(self, title: str) -> _Element | None:
        """Return the smallest element containing the headline and more text than a byline, or None without a headline.

        The headline is the heading that matches the most words of the title, falling back to the h1.
        """
        title = " ".join(_decode_entities(title).split())
        candidates = []
        for element, text, word_count in self._events:
            if word_count and element.name in ("h1", "h2") and not element.is_clutter:
                matches_title = " ".join(text.split()) in title
                candidates += [(matches_title, word_count, element)] * (
                    matches_title or element.name == "h1"
                )
        if not candidates:
            return None
        box = headline = max(candidates, key=itemgetter(0, 1))[2]
        while box.parent and (
            box.words <= headline.words + _BYLINE_WORDS
            or box.name == "section"
            and box.is_repeated
        ):
            box = box.parent
        return box

    def _find_zones(self, headline_box: _Element | None) -> None:
        """Assign each element a zone relative to the main content and the headline's container.

        With several articles, the main one is the largest with a headline, or else one with most of the page's words.
        An article that is outside the headline's container and smaller than it is skipped as a teaser.
        """
        root, *elements = self._elements
        if headline_box not in (None, root):
            root.unmarked_zone = BESIDE
            for element in elements:
                element.unmarked_zone = (
                    PLAIN if element is headline_box else element.parent.unmarked_zone
                )

        candidates = [
            element
            for element in elements
            if element.role and element.words and not element.is_clutter
        ]
        articles = [
            element
            for element in candidates
            if element.role == ARTICLE and not element.parent.in_any_article
        ]
        articles = [
            a
            for a in articles
            if a.has_headline
            or a.unmarked_zone != BESIDE
            or a.words > headline_box.words
        ]
        if len(articles) > 1:
            with_headline = [article for article in articles if article.has_headline]
            articles = with_headline or [
                article for article in articles if 2 * article.words > root.words
            ]
        main_elements = [element for element in candidates if element.role == _MAIN]
        if main_content := max(
            articles or main_elements, key=lambda element: element.words, default=None
        ):
            root.zone = AROUND
            for element in elements:
                element.zone = (
                    (ARTICLE if articles else PLAIN)
                    if element is main_content
                    else element.parent.zone
                )


def _decode_entities(text: str) -> str:
    # Truncate numeric references: int() rejects thousands of digits, and eight already exceed the largest code point.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#0\1", text)) if "&" in text else text


def _classify_element(element: _Element) -> str:
    if element.name not in _BLOCKS:
        return "inline"
    if element.name in TEXT_BLOCKS and not (
        element.name == "td" and element.last_block
    ):
        return element.name
    return ("repeated " if element.is_repeated else "") + (
        "outer box" if element.last_block else "box"
    )


@lru_cache(maxsize=4096)
def _parse_role_and_classes(name: str, attributes: str) -> tuple[str | None, str]:
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attr_values.get("class", "")
    role = attr_values.get("role", "")
    # Ignore a heading's id, which is usually generated from its text.
    identifiers = (
        f"{classes} {role} {'' if name[1:].isdigit() else attr_values.get('id', '')}"
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", identifiers))
    }
    is_hidden = (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    )
    if name in ("html", "body"):
        return None, classes
    if _MAIN in (name, role):
        return _MAIN, classes
    if (
        name in _CLUTTER_ELEMENTS
        or words & _CLUTTER_WORDS
        or any(map(_CLUTTER_SUBSTRINGS.search, words))
        or is_hidden
    ):
        return CLUTTER, classes
    if name == _HEADER or _HEADER in words and name in _CONTAINERS:
        return _HEADER, classes
    return (
        ARTICLE
        if ARTICLE in (name, role) or attr_values.get("itemprop") == "articleBody"
        else None
    ), classes
