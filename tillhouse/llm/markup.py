"""Parse a web page into containers of text blocks in a single lenient, non-recursive pass."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea", "noscript", "iframe")
}

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article div main section td".split())
_BLOCK_TAGS = (_HEADING_TAGS | _CONTAINER_TAGS).union(
    "address aside blockquote br caption center dd details dialog dl dt fieldset figcaption figure footer form header "
    "hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Elements that are implicitly closed by a sibling's start tag.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Boilerplate is detected by tag, by ARIA role, and by keywords in the class or id.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A name such as "has-sidebar" describes the layout and not the element.
_LAYOUT_WORDS = set("enabled has layout no with without".split())

_MAX_PATH_SEGMENTS = 6
_MAX_SEGMENT_CHARS = 80
_PARENT_SHARE = 0.6
_MARK_BONUS = 3
_BYLINE_CHARS = 300
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the range of text fragments it spans.

    Only containers have a ``path`` (tags, classes and ids), a ``prose`` count (non-link characters) and a ``score``.
    """

    tag: str
    parent: "Element | None"
    container: "Element | None"
    first: int
    stop: int | None = None
    path: str = ""
    furniture: bool = False
    in_link: bool = False
    in_heading: bool = False
    article: "Element | None" = None
    holds_main: bool = False
    holds_title: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    dropped: bool = False
    headings_only: bool = False
    own_prose: int = 0
    prose: int = 0
    score: float = 0.0

    @property
    def shown(self) -> bool:
        """Whether the element's direct text counts as article content."""
        return not self.dropped and (self.in_heading or not self.headings_only)

    @property
    def appeal(self) -> float:
        """The content score, boosted for ``<article>`` markup and for containing the headline."""
        has_title_bonus = self.holds_title and 2 * self.own_prose > self.prose
        return self.score * _MARK_BONUS ** (bool(self.article) + has_title_bonus)


def normalize_path(path: str) -> str:
    """Replace the numbers in a path with wildcards, since they often differ between pages of the same template."""
    return re.sub("[0-9]+", "*", path)


class Page:
    """A parsed page with its scored containers and their text."""

    def __init__(self, html: str):
        self._root = Element("body", None, None, 0, path="body")
        self._elements = [self._root]
        # Text fragments paired with their parent element; None marks a block boundary.
        self._pieces: list[tuple[Element, str] | None] = []
        self._open = self._root
        self._open_tags = Counter()
        self._read(html)
        self._drop_furniture()
        self._score()
        self.containers = [
            element
            for element in self._elements
            if element.path and not element.dropped
        ]

    def best(self) -> Element | None:
        """Return the most likely article container based on this page alone, or None if there is no content."""
        best = max(self.containers, key=lambda element: element.appeal)
        if not best.score:
            return None
        if best.article:
            return best.article
        children = defaultdict(list)
        for element in self.containers:
            children[element.container].append(element)
        # Expand to ancestors to include a headline, intro or matching sections, unless that adds unrelated content.
        current = best
        while (parent := current.container) not in (None, self._root):
            siblings = [
                element
                for element in children[parent]
                if element.prose and element is not current
            ]
            sections = [
                element
                for element in siblings
                if element.path == current.path and _is_distinctive(current)
            ]
            headers = [
                element
                for element in siblings
                if element.holds_title and element.prose <= _BYLINE_CHARS
            ]
            if set(siblings).difference(sections, headers) or (
                current.holds_title and parent.own_prose and not sections
            ):
                break
            current, best = parent, parent if parent.prose > current.prose else best
        return best

    def at(self, path: str) -> list[Element]:
        """Return the top-scoring container matching an exact or normalized path.

        If it is a section or has a class or id, return all containers that share its exact path.
        """
        matches = [
            element
            for element in self.containers
            if path in (element.path, normalize_path(element.path))
        ]
        if not matches:
            return []
        best = max(matches, key=lambda element: element.appeal)
        return (
            [element for element in matches if element.path == best.path]
            if _is_distinctive(best)
            else [best]
        )

    def with_headline(self, containers: list[Element]) -> list[Element]:
        """Prepend the immediately preceding ``<h1>``, if any, unless the containers already include a headline."""
        if any(container.holds_title for container in containers):
            return containers
        preceding = (
            frag[0]
            for frag in reversed(self._pieces[: containers[0].first])
            if frag and frag[1].strip()
        )
        previous = next(preceding, None)
        return (
            [previous, *containers] if previous and previous.tag == "h1" else containers
        )

    def text(self, containers: Iterable[Element]) -> str:
        """Return the containers' text, one block per line, with HTML entities decoded and whitespace collapsed."""
        return "\n".join(
            filter(
                None, (" ".join(block.split()) for block in self._blocks(containers))
            )
        )

    def _blocks(self, containers: Iterable[Element]) -> Iterator[str]:
        next_index = 0
        for container in containers:
            parts = []
            for frag in [
                *self._pieces[max(next_index, container.first) : container.stop],
                None,
            ]:
                if frag is None:
                    yield "".join(parts)
                    parts = []
                elif frag[0].shown:
                    parts.append(unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", frag[1])))
            next_index = max(
                next_index,
                len(self._pieces) if container.stop is None else container.stop,
            )

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if closing:
                self._close(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_ENDS[tag].search(html, position).end()
                )
            elif tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                self._start(tag, attributes)
            if tag in _BLOCK_TAGS:
                self._pieces.append(None)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            element, n_chars = self._open, len(text.strip())
            self._pieces.append((element, text))
            element.chars += n_chars
            element.link_chars += n_chars * element.in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "a":
            self._close("a" if tag == "a" else "p")
        while self._open.tag in _CLOSED_BY.get(tag, ()):
            self._close(self._open.tag)
        parent = self._open
        segment, is_boilerplate = _describe_element(tag, attributes)
        element = Element(
            tag, parent, parent if parent.path else parent.container, len(self._pieces)
        )
        element.furniture, element.holds_main, element.holds_title = (
            is_boilerplate,
            tag == "main",
            tag == "h1",
        )
        element.links = int(tag == "a" and "href" in attributes.lower())
        element.in_link = parent.in_link or bool(element.links)
        element.in_heading = parent.in_heading or tag in _HEADING_TAGS
        element.article = parent.article or (element if tag == "article" else None)
        if tag in _CONTAINER_TAGS:
            element.path = "/".join(
                [*element.container.path.split("/")[1 - _MAX_PATH_SEGMENTS :], segment]
            )
        self._elements.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self._open_tags.get(tag):
            element, self._open = self._open, self._open.parent
            element.stop = len(self._pieces)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _drop_furniture(self) -> None:
        for element in self._elements[:0:-1]:
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
        for element in self._elements[1:]:
            parent = element.parent
            is_list = (
                element.tag in ("ul", "ol", "div", "td")
                and element.links > 1
                and not element.holds_title
            )
            is_menu = (
                is_list and element.link_chars >= _MENU_LINK_DENSITY * element.chars > 0
            )
            is_menu = (
                is_menu and element.chars - element.link_chars <= 5 * element.links
            )
            # Some sites wrap the whole page in a form, or in an element whose class or id looks like boilerplate.
            wraps_page = (
                element.tag != "header"
                and element.holds_title
                and 2 * element.chars > self._root.chars
            )
            is_article_header = (
                element.furniture
                and parent.article
                and (element.tag == "header" or element.holds_title)
            )
            is_exempt = element.holds_main or wraps_page or is_article_header
            element.dropped = parent.dropped or (
                (element.furniture or is_menu) and not is_exempt
            )
            element.headings_only = parent.headings_only or bool(
                is_article_header and not wraps_page
            )

    def _score(self) -> None:
        """Score each container by its own non-link text length plus a fraction of its child containers' scores."""
        for element, text in filter(None, self._pieces):
            if element.shown and (element.in_heading or not element.in_link):
                (element if element.path else element.container).own_prose += len(
                    text.strip()
                )
        for element in reversed(self._elements):
            if element.path:
                element.score += element.own_prose
                element.prose += element.own_prose
                if element.container:
                    element.container.prose += element.prose
                    element.container.score += _PARENT_SHARE * element.score


def _is_distinctive(container: Element) -> bool:
    return container.tag == "section" or "." in container.path.rpartition("/")[2]


def _describe_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's path segment and whether it is boilerplate."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    label, has_keyword = _parse_class_and_id(
        values.get("class", ""), values.get("id", "")
    )
    has_keyword = has_keyword and tag not in _HEADING_TAGS
    is_boilerplate = bool(
        hidden
        or has_keyword
        or tag in _BOILERPLATE_TAGS
        or values.get("role") in _BOILERPLATE_ROLES
    )
    return (tag + label)[:_MAX_SEGMENT_CHARS], is_boilerplate


@lru_cache(maxsize=1024)
def _parse_class_and_id(classes: str, identifier: str) -> tuple[str, bool]:
    """Return a path label for the classes and id, and whether any indicates boilerplate. Skip category/tag names."""
    names = {
        name: [word.lower() for word in _NAME_WORD.findall(name)]
        for name in [*classes.split(), identifier]
    }
    names = {
        name: words
        for name, words in names.items()
        if words and words[0] not in ("category", "tag")
    }
    keywords = {
        word
        for words in names.values()
        if _LAYOUT_WORDS.isdisjoint(words)
        for word in words
    }
    return "".join(f".{name}" for name in sorted(names)).replace("/", "-"), bool(
        keywords & _BOILERPLATE_WORDS
    )
