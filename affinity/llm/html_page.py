"""Lenient HTML parser that splits a page into text blocks and scores their containers for content extraction."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from html import unescape

import xxhash

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <(?:[!?]|/(?![a-z]))[^>]*+>?
    | <(script|style|title|textarea|iframe|noscript)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# No valid code point has this many digits, and Python rejects very long integer strings.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Elements are classified as boilerplate or content by tag, role, or the words in their class or id.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story text".split())
# Prefixes of classes that describe page state rather than the element, such as has-sidebar.
STATE_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")

# Fraction of a container's score propagated to the enclosing container. Landmarks use their own weight instead.
SCORE_DECAY = 0.6
LANDMARK_WEIGHTS = {"article": 1.6, "main": 1.1}
HINT_WEIGHT, WEIGHT_IN_FURNITURE = 1.2, 0.02


@dataclass(eq=False)
class Element:
    """An HTML element with its tree position, classification flags and subtree text statistics."""

    tag: str
    step: str
    parent: "Element | None" = None
    depth: int = 0
    path_id: int = 0
    block_depth: int = 0
    furniture: bool = False
    in_furniture: bool = False
    in_article: bool = False
    excluded: bool = False
    hinted: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    headline_chars: int = 0
    score: float = 0.0
    fullest_child: "Element | None" = None

    @property
    def path(self) -> str:
        """The path of normalised container tags and classes from the root to this element."""
        steps, element = [], self
        while element:
            if element.tag in CONTAINER_TAGS or not element.parent:
                steps.append(element.step)
            element = element.parent
        return ">".join(reversed(steps))


class Page:
    """A page parsed into elements and text blocks in linear time. Tolerates unclosed and unmatched tags."""

    def __init__(self, html: str):
        self._elements = [Element("body", "body")]
        self._open = self._elements[:]
        self._depths = defaultdict(list)
        self._blocks: list[tuple[Element, str]] = []
        self._pieces: list[str] = []
        parts = MARKUP_PATTERN.split(
            OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        )
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in IGNORED_TAGS:
                if tag in BLOCK_TAGS or tag in BREAK_TAGS:
                    self._end_block()
                if closing:
                    self._end(tag)
                elif tag in BLOCK_TAGS or not (
                    tag in BREAK_TAGS or attributes.endswith("/")
                ):
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._close(1)
        self._weigh(self._elements[0])

    @cached_property
    def containers(self) -> list[Element]:
        """Candidate main-content containers, sorted by descending score with ties in document order."""
        eligible = (
            element
            for element in self._elements
            if element.tag in CONTAINER_TAGS or not element.parent
        )
        return sorted(
            (element for element in eligible if element.score > 0),
            key=lambda element: -element.score,
        )

    def text_of(self, container: Element) -> str:
        """Return the text of a container and its siblings with the same selector, excluding boilerplate."""
        include_siblings = "." in container.step or container.tag == "section"
        selected = set()
        for element in self._elements:
            is_sibling = (
                include_siblings
                and element.parent is container.parent
                and element.step == container.step
            )
            if (
                element is container
                or (is_sibling or element.parent in selected)
                and not element.furniture
            ):
                selected.add(element)
        return "\n".join(text for block, text in self._blocks if block in selected)

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if not current.excluded:
            self._pieces.append(text := unescape(text))
            if self._depths["a"]:
                self._open[current.block_depth].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._open[self._open[-1].block_depth]
                block.chars += len(text)
                self._blocks.append((block, text))
            self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        while is_block and (block := self._open[self._open[-1].block_depth]).tag in (
            "p",
            *IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self._close(block.depth)
        parent, depth = self._open[-1], len(self._open)
        element = Element(
            tag,
            tag,
            parent,
            depth,
            parent.path_id,
            links=tag == "a",
            excluded=tag in BOILERPLATE_TAGS,
        )
        element.block_depth = depth if is_block else parent.block_depth
        element.in_article = parent.in_article or tag == "article"
        element.furniture = tag == "form" or tag == "header" and not element.in_article
        if attributes:
            _parse_attributes(element, attributes)
        element.furniture |= element.excluded
        element.excluded |= parent.excluded or element.furniture and not is_block
        element.in_furniture = parent.in_furniture or parent.furniture
        if tag in CONTAINER_TAGS:
            element.path_id = (
                xxhash.xxh3_64_intdigest(element.step.encode(), parent.path_id) >> 1
            )
        parent.hinted |= tag == "h1"
        self._elements.append(element)
        self._open.append(element)
        self._depths[tag].append(depth)

    def _end(self, tag: str) -> None:
        # An inline element's end tag never closes the blocks opened inside it.
        depths = self._depths[tag]
        if depths and (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        """Close the open elements at `depth` or deeper and propagate their statistics to their parents."""
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            parent = element.parent
            is_container = element.tag in CONTAINER_TAGS
            if is_container or element.tag == "ul" and not element.in_article:
                element.furniture |= (
                    element.links > 1 and element.link_chars > 0.6 * element.chars
                )
            if not element.furniture:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.headline_chars += element.chars * (element.tag in ("h1", "h2"))
                if is_container and (
                    not parent.fullest_child
                    or element.chars > parent.fullest_child.chars
                ):
                    parent.fullest_child = element
                # Until `_weigh` runs, `score` holds the accumulated decay penalty of the nested containers.
                non_link_chars = element.chars - element.link_chars
                parent.score += (
                    SCORE_DECAY * (non_link_chars + element.score) - non_link_chars
                    if is_container
                    else element.score
                )
            if is_container:
                self._weigh(element)

    @staticmethod
    def _weigh(element: Element) -> None:
        non_link_chars = element.chars - element.link_chars
        landmark_weight = LANDMARK_WEIGHTS.get(element.tag)
        hint_weight = HINT_WEIGHT if element.hinted else 1
        element.score = (
            non_link_chars * landmark_weight
            if landmark_weight
            else (non_link_chars + element.score) * hint_weight
        )
        # Prefer a wrapper over its largest child if all it adds is a headline.
        largest_child = element.fullest_child
        if (
            element.parent
            and largest_child
            and 0 < element.headline_chars == element.chars - largest_child.chars
        ):
            element.score = max(element.score, largest_child.score * HINT_WEIGHT)
        if element.furniture:
            element.score = 0
        elif element.in_furniture:
            element.score *= WEIGHT_IN_FURNITURE * bool(
                landmark_weight or element.hinted
            )


def _parse_attributes(element: Element, attributes: str) -> None:
    attrs = {
        name: "".join(values)
        for name, *values in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    style = attrs.get("style", "").replace(" ", "")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    element.excluded |= is_hidden or attrs.get("role") in BOILERPLATE_ROLES
    if "class" in attrs or "id" in attrs:
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not name.startswith(STATE_PREFIXES)
        ]
        # Ignore heading and paragraph ids, which are usually generated from their text.
        ids = (
            attrs.get("id", "").split()
            if element.tag in CONTAINER_TAGS or element.tag in ("ol", "ul")
            else []
        )
        words = set(re.findall("[a-z]+", " ".join(classes + ids)))
        element.furniture |= (
            not words.isdisjoint(BOILERPLATE_WORDS)
            or "header" in words
            and not element.in_article
        )
        element.hinted = not words.isdisjoint(CONTENT_WORDS)
        element.step = ".".join(
            [
                element.tag,
                *sorted({re.sub("[0-9]{2,}", "*", name) for name in classes or ids}),
            ]
        )
