"""Convert HTML to lines: one for each text block, and blank lines where there was only markup.

Malformed HTML is common on the web, so parsing never fails. Unclosed elements end with their parent, unmatched end
tags are ignored, and the running time is linear in the length of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape
from itertools import count

# Matches comments and declarations, raw-text elements, and tags (capturing the closing slash, name and attributes).
_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |[!?][^>]*+>?
         |(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML elements grouped by their effect on the layout.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS.union(
    "address blockquote br caption dd dl dt figcaption hr li ol p pre summary td th tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body details dialog div figure footer form header main menu nav section table".split()
)

# Elements that are implicitly closed when one of these siblings starts.
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Boilerplate indicators: tags, ARIA roles, and words used in classes and ids.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts commentlist comments disqus footer navbar".split()
)

# Words that describe an element's layout rather than its purpose.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons col column container global icons inner item items left links list
    main outer page panel posts primary right row secondary section site slot top unit user wrap wrapper""".split()
)
_CONTENT_NAMES = frozenset("article content entry hentry main post story".split())

# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's contents or topic, not its purpose.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![a-zA-Z])(?:category|has|no|tag|topic|with|without)(?![a-z])\S*"
)

# Classes and ids on these tags say nothing about the layout. A heading's id, for example, usually comes from its text.
_TEXT_TAGS = _HEADING_TAGS.union(
    "a b body code em font html i mark pre small span strong th thead tr".split()
)

# Weight of text under a class or id that mixes a boilerplate word with other words, such as "related-work".
_AMBIGUOUS_WEIGHT = 0.25


@dataclass(slots=True)
class TextBlock:
    """A block of text. ``blanks_before`` counts the container tags since the previous block."""

    text: str
    # Weighted length: reduced under an ambiguous class or id, and 0 for link-heavy text outside any article.
    length: float
    blanks_before: int
    # Whether this is an h1 that is not a link. Linked headings are typically site names or teasers.
    is_title: bool
    # The number of the innermost enclosing article; 0 outside all articles.
    article: int
    # The number of open containers, and how many of them also enclose the previous block.
    depth: int
    shared_depth: int
    # Whether an image lies between this block and the previous one, outside the containers of both.
    follows_picture: bool


def strip_markup(html: str) -> list[TextBlock]:
    """Return the page's text blocks in order, excluding scripts, styles and elements marked up as boilerplate."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


@dataclass(slots=True)
class _BoilerplateCandidate:
    """State shared by all text in a likely boilerplate element, which may later be reclassified as a page wrapper."""

    name: str
    outer: _BoilerplateCandidate | None
    is_wrapper: bool = False
    # Whether it was flagged only by its class or id; its highest-level heading; and the length of its own body text.
    by_name: bool = False
    heading: str = "none"
    chars: int = 0


@dataclass(slots=True)
class _Element:
    name: str
    furniture: _BoilerplateCandidate | None = None
    # Whether the element is inside an article or the page's main content.
    is_marked: bool = False
    in_link: bool = False
    in_title: bool = False
    depth: int = 0
    article: int = 0
    in_code: bool = False
    weight: float = 1


class _PageParser:
    """Incremental parser that tracks the stack of open elements and the blocks parsed so far."""

    def __init__(self):
        self._stack = [_Element("")]
        self._open_counts = Counter()
        # Tag names of the open block-level elements.
        self._open_blocks = [""]
        self._blocks: list[tuple[int, int, list[tuple[str, _Element]]]] = []
        self._articles = count(1)
        self._fragments: list[tuple[str, _Element]] = []
        self._blanks = self._least_depth = 0

    def add_text(self, text: str) -> None:
        self._fragments.append((text, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            if tag != "br" and self._open_blocks[-1] == "p":
                self.close("p")
            if self._open_blocks[-1] in _CLOSED_BY_SIBLING.get(tag, ()):
                self.close(self._open_blocks[-1])
            self._end_block(tag)
        if tag == "img":
            self._fragments.append(("", replace(self._stack[-1], name=tag)))
        if tag not in _VOID_TAGS and (
            is_block
            or not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(
                _create_child_element(self._stack[-1], tag, attributes, self._articles)
            )
            self._open_counts[tag] += 1
            if is_block:
                self._open_blocks.append(tag)

    def close(self, tag: str) -> None:
        if self._open_counts[tag]:
            while True:
                closed_tag = self._stack.pop().name
                self._open_counts[closed_tag] -= 1
                if closed_tag == self._open_blocks[-1]:
                    self._open_blocks.pop()
                if closed_tag == tag:
                    break
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block(tag)

    def finish(self) -> list[TextBlock]:
        self._end_block("")
        self._acquit_wrappers()
        blocks = []
        blanks = 0
        shared_depth = 0
        saw_image = False
        follows_image = False
        for blanks_before, min_depth, fragments in self._blocks:
            blanks = blanks + blanks_before
            shared_depth = min(shared_depth, min_depth)
            follows_image |= saw_image and min_depth <= shared_depth
            content = [
                (_unescape(text), el)
                for text, el in fragments
                if not el.furniture or el.furniture.is_wrapper
            ]
            if text := " ".join("".join(text for text, _ in content).split()):
                link_chars = sum(
                    len(" ".join(text.split())) + 1
                    for text, el in content
                    if el.in_link
                )
                first_el = next(el for text, el in content if text.strip())
                length = (
                    0
                    if 2 * link_chars > len(text) and not first_el.article
                    else first_el.weight * len(text)
                )
                layout = first_el.article, first_el.depth, shared_depth, follows_image
                blocks.append(
                    TextBlock(
                        text,
                        length,
                        blanks,
                        first_el.in_title and not first_el.in_link and length > 0,
                        *layout,
                    )
                )
                blanks = 0
                shared_depth = first_el.depth
                saw_image = False
                follows_image = False
            elif blocks and shared_depth < blocks[-1].depth:
                saw_image |= any(el.name == "img" for _, el in content)
        return blocks

    def _acquit_wrappers(self) -> None:
        """Keep elements flagged only by class or id if they contain the headline and most of the body text."""
        candidates = {}
        content_chars = 0
        has_content_title = False
        for text, el in (
            fragment for *_, fragments in self._blocks for fragment in fragments
        ):
            chars = 0 if el.in_link or el.in_title else len(text.strip())
            if el.furniture and not el.furniture.is_wrapper:
                candidates[id(el.furniture)] = el.furniture
                el.furniture.chars += chars
            else:
                content_chars = content_chars + chars
                has_content_title = has_content_title or (
                    el.in_title and not el.in_link
                )
        # Comment sections also have an h2, so an h2 only counts if the page has almost no other content.
        min_ratios = {"h1": 1} if has_content_title else {"h1": 1, "h2": 10}
        for candidate in candidates.values():
            if (
                candidate.heading in min_ratios
                and candidate.chars > min_ratios[candidate.heading] * content_chars
            ):
                while candidate and candidate.by_name and not candidate.is_wrapper:
                    candidate.is_wrapper, candidate = True, candidate.outer

    def _end_block(self, tag: str) -> None:
        depth = self._stack[-1].depth
        if self._fragments:
            self._blocks.append((self._blanks, self._least_depth, self._fragments))
            self._fragments, self._blanks, self._least_depth = [], 0, depth
        self._least_depth = min(self._least_depth, depth)
        self._blanks += tag in _CONTAINER_TAGS and self._stack[-1].furniture is None


def _unescape(text: str) -> str:
    """Unescape HTML entities, first truncating numeric references because Python rejects very long integers."""
    return unescape(
        re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _create_child_element(
    parent: _Element, tag: str, attributes: str, article_ids: Iterator[int]
) -> _Element:
    attrs = (
        {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_RE.findall(attributes)
        }
        if attributes
        else {}
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    is_article = tag == "article" or (
        attrs.get("itemprop") == "articleBody" and not parent.article
    )
    boilerplate = parent.furniture

    # Layout wrappers can have classes such as "sidebar-layout", and some sites wrap the whole page in a form.
    if is_main or (
        tag == "h1"
        and (parent.is_marked or (boilerplate and boilerplate.name == "form"))
    ):
        candidate = boilerplate
        while (
            candidate
            and not candidate.is_wrapper
            and candidate.name not in ("aside", "footer", "nav")
        ):
            candidate.is_wrapper, candidate = (
                candidate.name != "header",
                candidate.outer,
            )
    if tag in _HEADING_TAGS and boilerplate:
        for candidate in filter(None, [boilerplate, boilerplate.outer]):
            candidate.heading = min(candidate.heading, tag)
        # An article's own header is boilerplate too, except for its headline.
        if parent.is_marked and boilerplate.name == "header":
            boilerplate = boilerplate.outer
    weight = (
        1 if is_main or parent.in_code or tag in _TEXT_TAGS else _class_id_weight(attrs)
    )
    if not is_main and tag not in ("html", "body") and _is_boilerplate(tag, attrs):
        boilerplate = _BoilerplateCandidate(tag, boilerplate)
    elif weight == 0:
        boilerplate = _BoilerplateCandidate(tag, boilerplate, by_name=True)

    return _Element(
        tag,
        boilerplate,
        is_marked=parent.is_marked or is_main or is_article,
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_title=parent.in_title or tag == "h1",
        depth=parent.depth + (tag in _CONTAINER_TAGS),
        article=next(article_ids) if is_article else parent.article,
        in_code=parent.in_code or tag in ("code", "pre"),
        weight=min(parent.weight, weight or 1),
    )


def _is_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return (
        tag in _BOILERPLATE_TAGS or is_hidden or attrs.get("role") in _BOILERPLATE_ROLES
    )


def _class_id_weight(attrs: dict[str, str]) -> float:
    """Return 0 if a class or id clearly indicates boilerplate, ``_AMBIGUOUS_WEIGHT`` for a partial match, else 1."""
    names = _MODIFIER_CLASS_RE.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    ).split()
    weight = 1
    for name in names:
        words = {
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        } - _LAYOUT_WORDS
        if words & _BOILERPLATE_WORDS:
            is_strong_match = (
                words <= _BOILERPLATE_WORDS or words & _STRONG_BOILERPLATE_WORDS
            )
            weight = min(
                weight,
                (
                    0
                    if is_strong_match and _CONTENT_NAMES.isdisjoint(names)
                    else _AMBIGUOUS_WEIGHT
                ),
            )
    return weight
