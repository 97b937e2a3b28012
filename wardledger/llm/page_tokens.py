"""Tokenize a web page into tags and text, labelling each token with its page zone."""

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Zones. MARKED/UNMARKED: inside/outside the element marked up as the article. DENSE/SPARSE:
# inside/outside the highest-scoring container, for pages without article markup. FURNITURE:
# boilerplate such as menus and adverts.
MARKED = "marked"
UNMARKED = "unmarked"
DENSE = "dense"
SPARSE = "sparse"
FURNITURE = "furniture"

# Token kinds: three for text and three for tags.
WORD = "word"
LINK_WORD = "link word"
HEADLINE_WORD = "headline word"
INLINE_TAG = "inline tag"
BLOCK_TAG = "block tag"
LAYOUT_TAG = "layout tag"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
      (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML elements, grouped by how they affect the text in and around them.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre"
    " ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_CHECK_EXEMPT_TAGS = _HEADING_TAGS | {"body", "html"}
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg"
    " video".split()
)

# Keywords in an element's class, id or role that indicate its type of content.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup recommended related replies reply"
    " responses search share sharing side sidebar signup social subscribe"
    " toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_NAMED, _MAIN, _ARTICLE = 1, 2, 3

# Visible labels that identify a container as boilerplate rather than article content.
_ADVERT_LABEL = re.compile(
    r"""\s*+(?: advert(?:isement)?s? | anzeige | publicidad | publicité | sponsored(?:\ content)?
    | (?:\d++\ )?(?:comentarios | commentaires | comments | kommentare) | \d++\ (?:comment|replies)
    | leave\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | share\ this
    )(?:\ \(\d++\))?:?\s*+""",
    re.IGNORECASE | re.VERBOSE,
)

# A single-block container may be a paragraph or a notice, so only this fraction of its words is
# credited to its parent.
_WRAPPER_TEXT_FRACTION = 0.6

# A container that starts within this many words of a headline is associated with that headline.
_BYLINE_WORDS = 15

# Characters per word, used to estimate word counts for scripts written without spaces.
_WORD_CHARACTERS = 8

_MENU_LINKS = 3
_LINK_SEPARATORS = frozenset("|/>-·•»›")


class Token(NamedTuple):
    """A tag, or the text between two tags with its character references decoded."""

    kind: str
    zone: str
    text: str
    words: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    attributes: str
    parent: "_Element | None"
    furniture: bool = False
    claim: int = 0
    led_by_headline: bool = False
    # Nearest container ancestor, nearest boilerplate ancestor, and word offset in the page.
    box: "_Element | None" = None
    fixture: "_Element | None" = None
    words_before: int = 0
    # Subtree totals, excluding boilerplate. Link text doesn't count towards `words`.
    words: int = 0
    blocks: int = 0
    links: int = 0
    has_headline: bool = False
    # Word count of the element's own paragraphs, and whether it is in a boilerplate subtree.
    own_words: float = 0
    set_aside: bool = False
    zone: str = ""

    @property
    def is_container(self) -> bool:
        return self.name not in _INLINE_TAGS and self.name not in _BLOCK_TAGS

    def fullness(self) -> float:
        """Return a content score for how article-like the element is, based on text alone."""
        if not self.is_container or self.furniture and not self.has_headline:
            return 0
        score = self.own_words / 100 if self.set_aside else self.own_words
        return 4 * score if self.led_by_headline and self.blocks > 1 else score

    def heads_a_part_of(self, zone: str) -> bool:
        """Return whether this is a heading in the header of an article or section in `zone`."""
        if (
            self.name not in _HEADING_TAGS
            or self.fixture is None
            or self.fixture.name != "header"
        ):
            return False
        section = self.fixture.parent
        return (
            section.name in ("article", "section")
            and section.zone == zone
            and not self.furniture
        )

    def belongs_to(self, article: "_Element") -> bool:
        """Return whether this is the headline of `article` or a sibling section with matching markup."""
        nearest_ancestors = self.parent, self.parent.parent
        if (
            article.has_headline
            or article.parent is None
            or article.parent.name in ("", "body", "html")
        ):
            return self.name == "h1" and article in nearest_ancestors
        if self.name == "h1":
            return article.parent in nearest_ancestors and not self.set_aside
        if (self.parent, self.name, self.attributes) != (
            article.parent,
            article.name,
            article.attributes,
        ):
            return False
        return (
            self.name == "section" or self.name == "div" and "class" in self.attributes
        )


class Page:
    """Single-pass HTML parser that tolerates malformed markup, including unclosed tags."""

    def __init__(self, source: str):
        self._open = [_Element("", "", None)]
        self._open_names = Counter()
        self._elements = self._open.copy()
        self._found: list[tuple[str, _Element, str, int]] = []
        self._in_block = False
        self._words_since_headline = math.inf
        self._words, self._captioned = 0, None
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), bool(match[2]), match[4])
        self._add_text(source[position:])
        self._add_up()
        self._fullest = max(self._elements, key=_Element.fullness)
        self._article = self._find_article()

    @property
    def marks_its_article(self) -> bool:
        """Whether a tag, role or attribute keyword identifies the article element."""
        return self._article is not None

    def tokens(self, use_article_markup: bool = True) -> list[Token]:
        """Return all tokens in document order, optionally ignoring the page's article markup."""
        is_marked = use_article_markup and self.marks_its_article
        article = self._article if is_marked else self._fullest
        inside_zone, outside_zone = (MARKED, UNMARKED) if is_marked else (DENSE, SPARSE)
        # An ancestor of the article is never boilerplate, even a form or a "sidebar-layout" wrapper.
        article_ancestors = set(_ancestors(article))
        for element in self._elements:
            if element in article_ancestors:
                element.zone = outside_zone
            elif (
                element is article
                or element.belongs_to(article)
                or element.heads_a_part_of(inside_zone)
            ):
                element.zone = inside_zone
            else:
                element.zone = FURNITURE if element.furniture else element.parent.zone
        return [
            Token(kind, node.zone, text, word_count)
            for kind, node, text, word_count in self._found
        ]

    def _add_text(self, source: str) -> None:
        text = html.unescape(source)
        element = self._open[-1]
        parts = text.split()
        word_count = max(len(parts), sum(map(len, parts)) // _WORD_CHARACTERS)
        if word_count:
            container = element if element.is_container else element.box
            self._captioned = container if self._is_caption(text, container) else None
            self._words += word_count
        if word_count and not self._in_block:
            element.blocks += 1
            self._in_block = True
        if self._open_names["h1"]:
            kind, self._words_since_headline = HEADLINE_WORD, 0
        elif self._open_names["a"] or text.strip() in _LINK_SEPARATORS:
            kind = LINK_WORD
        else:
            kind = WORD
            self._words_since_headline += word_count
        if kind != LINK_WORD:
            element.words += word_count
            element.own_words += word_count
        self._found.append((kind, element, text, word_count))

    def _is_caption(self, text: str, container: _Element) -> bool:
        """Return whether `text` is a boilerplate label at the start of `container`.

        The label only takes effect if no further text follows in the same block.
        """
        is_first_text = (
            container.name in ("div", "section")
            and container.words_before == self._words
        )
        return bool(
            is_first_text
            and not self._open_names["h1"]
            and _ADVERT_LABEL.fullmatch(text)
        )

    def _add_tag(self, name: str, is_end_tag: bool, attributes: str) -> None:
        kind = (
            INLINE_TAG
            if name in _INLINE_TAGS
            else BLOCK_TAG if name in _BLOCK_TAGS else LAYOUT_TAG
        )
        self._in_block &= kind == INLINE_TAG
        if self._captioned and not self._in_block:
            self._captioned.furniture, self._captioned = True, None
        if is_end_tag and self._open_names[name]:
            element = self._close(name)
        elif is_end_tag or name == "a" and "href" not in attributes.lower():
            element = self._open[-1]
        else:
            element = self._begin(name, attributes)
        self._found.append((kind, element, "", 0))

    def _begin(self, name: str, attributes: str) -> _Element:
        if (
            self._open_names["p"]
            and name not in _INLINE_TAGS
            and name not in _VOID_TAGS
        ):
            self._close("p")
        while self._open[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._open[-1].name)
        # Class and id keywords on headings or inside code blocks don't describe the page layout.
        check_keywords = (
            name not in _NAME_CHECK_EXEMPT_TAGS and not self._open_names["pre"]
        )
        # Inline elements in a paragraph only match advert keywords, so that a class such as
        # "legal-link" doesn't remove words from a sentence.
        boilerplate_keywords = (
            _ADVERT_WORDS
            if name in _INLINE_TAGS and self._open_names["p"]
            else _BOILERPLATE_WORDS
        )
        parent = self._open[-1]
        element = _Element(
            name,
            attributes,
            parent,
            *_classify_element(name, attributes, check_keywords, boilerplate_keywords),
        )
        # Treat a nested <article> as a reader comment.
        element.furniture |= name == "article" and self._open_names[name] > 0
        element.box = parent if parent.is_container else parent.box
        element.fixture = parent if parent.furniture else parent.fixture
        element.words_before = self._words
        element.led_by_headline = self._words_since_headline <= _BYLINE_WORDS
        element.parent.led_by_headline |= name == "h1"
        self._elements.append(element)
        if name not in _VOID_TAGS and not f" {attributes}".endswith((" /", '"/', "'/")):
            self._open.append(element)
            self._open_names[name] += 1
        return element

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == name:
                return element

    def _add_up(self) -> None:
        """Aggregate counts bottom-up and mark link-only containers and lists as boilerplate."""
        for element in self._elements[:0:-1]:
            parent = element.parent
            min_links = 1 if element.name == "div" else _MENU_LINKS
            element.furniture |= element.links >= min_links and not element.words
            parent.has_headline |= element.has_headline or element.name == "h1"
            if element.furniture:
                continue
            parent.words += element.words
            parent.blocks += element.blocks
            parent.links += element.links + (element.name == "a")
            if not element.is_container:
                parent.own_words += element.own_words
            elif element.blocks == 1:
                parent.own_words += _WRAPPER_TEXT_FRACTION * element.words
        for element in self._elements[1:]:
            element.set_aside = element.furniture or element.parent.set_aside

    def _find_article(self) -> _Element | None:
        """Return the best element with article markup and a headline or most of the text, if any."""
        page_word_count = self._elements[0].words
        top_container = self._fullest

        def is_valid_candidate(element: _Element) -> bool:
            if element.set_aside:
                return element.words > page_word_count and (
                    element.has_headline or not page_word_count
                )
            return 2 * element.words > (
                0
                if element.has_headline and element.claim > _NAMED
                else page_word_count
            )

        best_candidate = max(
            (
                element
                for element in self._elements
                if element.claim and is_valid_candidate(element)
            ),
            key=lambda element: (
                element.has_headline,
                element.claim == _ARTICLE,
                element.own_words,
                element.words,
            ),
            default=None,
        )
        # If the article has its own container inside a main column, the column may hold other content.
        is_main_column = (
            best_candidate in _ancestors(top_container)
            and best_candidate.claim != _ARTICLE
        )
        is_full_article = top_container.has_headline and top_container.blocks > 2
        return (
            None
            if is_main_column
            and is_full_article
            and 3 * top_container.words > best_candidate.words
            else best_candidate
        )


def _ancestors(element: _Element) -> Iterator[_Element]:
    while element := element.parent:
        yield element


def _classify_element(
    name: str,
    attributes: str,
    check_keywords: bool,
    boilerplate_keywords: frozenset[str],
) -> tuple[bool, int]:
    """Return whether an element is boilerplate and how strongly its markup indicates an article."""
    keywords = set()
    is_hidden = False
    has_boilerplate_markup = name in _BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute in ("class", "id", "role", "itemprop") and check_keywords:
            keywords.update(
                part.lower()
                for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", value))
            )
        is_hidden |= (
            attribute == "hidden"
            or attribute == "style"
            and bool(_INVISIBLE.search(value))
        )
        has_boilerplate_markup |= attribute.startswith("data-ad-")
        has_boilerplate_markup |= attribute == "aria-label" and bool(
            _ADVERT_LABEL.fullmatch(value.strip("\"'"))
        )
    is_boilerplate = (
        is_hidden
        or has_boilerplate_markup
        or not keywords.isdisjoint(boilerplate_keywords)
    )
    has_article_keyword = (
        name not in _INLINE_TAGS
        and name not in _BLOCK_TAGS
        and not keywords.isdisjoint(_ARTICLE_WORDS)
    )
    return is_boilerplate, {"article": _ARTICLE, "main": _MAIN}.get(
        name, _NAMED * has_article_keyword
    )
