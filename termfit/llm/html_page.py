"""Parse a web page into scored text containers.

Markup is parsed leniently, in one pass and without recursion: tags may be unclosed or misplaced,
and nesting may be of any depth.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from itertools import filterfalse

_MARKUP_PATTERN = re.compile(
    r"<!(?=--).*?(?:--!?>|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Python rejects integers with thousands of digits. Eight digits already exceed every code point.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption dd details dl dt fieldset figcaption figure footer h1 h2
    h3 h4 h5 h6 header hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset("audio canvas noembed noframes object svg video".split())
_BOILERPLATE_TAGS = _EMBEDDED_TAGS | frozenset(
    "aside button dialog footer menu nav select template".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_MENU_CANDIDATE_TAGS = frozenset("div ol section td ul".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Words in a class, id or role that indicate boilerplate, and those that indicate content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_ROLES = _BOILERPLATE_WORDS | {"alertdialog", "form", "menubar", "search"}
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Headings that start a section of reader comments or related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |reader )?comments|\d+ (?:comment|replies|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories))(?: \(\d+\))?:?",
    re.IGNORECASE,
)
# Classes that describe an element's state or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|is|no|with|tag|category)-\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names mix digits and letters, so any word they contain is coincidental.
_GENERATED_NAME_PATTERN = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Deeper containers get no path of their own. Their text still counts toward their ancestors.
_MAX_PATH_LENGTH = 1000


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with text statistics aggregated over its subtree."""

    tag: str
    parent: "Element | None"
    path: str
    is_container: bool = False
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    is_furniture: bool = False
    named_furniture: bool = False
    named_content: bool = False
    holds_headline: bool = False
    owns_headline: bool = False
    holds_article: bool = False
    holds_blocks: bool = False
    has_end_tag: bool = False
    n_texts_before: int = 0
    n_links: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    headline_chars: int = 0
    largest_box: "Element | None" = None
    weight: float = 0.0

    @property
    def score(self) -> float:
        """A heuristic score for how likely the element is to be the article's container."""
        hints = (self.tag == "article") + self.owns_headline + self.named_content / 2
        return self.weight * (1 + hints)


class Page:
    """A parsed page. ``containers`` maps each generalized path to its best-scoring element."""

    def __init__(self, html: str):
        self._elements = [Element("body", None, "body", is_container=True)]
        self._texts: list[tuple[Element | None, str]] = []
        self._read(html)
        self._weigh()
        self.containers = {"body": self._elements[0]}
        for element in self._elements[1:]:
            element.is_furniture |= element.parent.is_furniture
            if element.is_container and not element.is_furniture:
                if (
                    element.score
                    > self.containers.setdefault(element.path, element).score
                ):
                    self.containers[element.path] = element

    def text(self, path: str, without: Collection[str] = ()) -> str:
        """Return the text of the container at ``path``, plus same-path siblings if it has a class.

        Boxes (small nested containers) whose paths are listed in ``without`` are excluded.
        """
        box_paths = self._boxes(path)
        included = {
            element
            for element, box_path in box_paths.items()
            if box_path not in without
        }
        texts = (
            text
            for element, text in self._texts
            if element is None or element in included
        )
        return " ".join("".join(texts).split())

    def box_texts(self, path: str) -> dict[str, str]:
        """Return the raw text of the boxes (small nested containers) in ``path``, by box path."""
        box_paths = self._boxes(path)
        texts = defaultdict(list)
        for element, text in self._texts:
            if box_path := box_paths.get(element):
                texts[box_path].append(text)
        return {box_path: "".join(parts) for box_path, parts in texts.items()}

    def _boxes(self, path: str) -> dict[Element, str | None]:
        """Map each element in a container to the path of its enclosing box, or None."""
        best, box_paths = self.containers[path], {}
        has_class = "." in path.rpartition(">")[2]
        for element in self._elements:
            if element.is_furniture:
                continue
            is_sibling_match = (
                has_class and element.parent is best.parent and element.path == path
            )
            if element is best or is_sibling_match:
                box_paths[element] = None
            elif element.parent in box_paths:
                is_box = (
                    element.is_container and 3 * element.prose_chars < best.prose_chars
                )
                box_paths[element] = box_paths[element.parent] or (
                    element.path if is_box else None
                )
        return box_paths

    def _read(self, html: str) -> None:
        stack = self._elements[:]
        open_tags = Counter()
        n_texts = 0

        def close_tag(tag: str) -> None:
            while open_tags[tag]:
                closed = stack.pop()
                open_tags[closed.tag] -= 1
                if closed.tag == tag:
                    closed.has_end_tag = True
                    break

        parts = _MARKUP_PATTERN.split(html) + [None] * 4
        for text, is_end, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(
                    stack[-1], unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                )
            if text.strip():
                if (
                    stack[-1].tag in _SUBHEADING_TAGS
                    and stack[-2].n_texts_before == n_texts
                ):
                    stack[-2].named_furniture |= bool(
                        _BOILERPLATE_HEADING_PATTERN.fullmatch(text.strip())
                    )
                n_texts += 1
            if not tag:
                continue
            if (tag := tag.lower()) in _BLOCK_TAGS:
                self._texts.append((None, " "))
            if is_end:
                close_tag(tag)
                continue
            if tag == "a" or (tag in _BLOCK_TAGS and tag != "br"):
                close_tag("a" if tag == "a" else "p")
            while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                close_tag(stack[-1].tag)
            if tag not in _CONTENTLESS_TAGS and not (
                tag in _EMBEDDED_TAGS and attributes.endswith("/")
            ):
                stack.append(_build_element(tag, attributes, stack[-1]))
                stack[-1].n_texts_before = n_texts
                self._elements.append(stack[-1])
                open_tags[tag] += 1

    def _add_text(self, element: Element, text: str) -> None:
        self._texts.append((element, text))
        if element.in_link:
            element.link_chars += len(text.strip())
        else:
            element.prose_chars += len(text.strip())

    def _weigh(self) -> None:
        """Aggregate statistics bottom-up, halving the weight of prose at each container level."""
        total_prose_chars = sum(element.prose_chars for element in self._elements)
        for element in self._elements:
            element.weight = element.prose_chars
        for element in reversed(self._elements[1:]):
            # An unclosed menu or header appears to contain the article after it, so keep it.
            element.is_furniture &= element.has_end_tag or not element.holds_article
            element.is_furniture |= _is_boilerplate_by_name(
                element, total_prose_chars
            ) or _is_menu(element)
            if element.is_furniture:
                continue
            if _is_headline_and_body(element):
                element.weight = element.headline_chars + element.largest_box.weight
            _add_to_parent(element)


def _add_to_parent(element: Element) -> None:
    parent = element.parent
    parent.n_links += element.n_links
    parent.link_chars += element.link_chars
    parent.prose_chars += element.prose_chars
    parent.headline_chars += (
        element.prose_chars if element.tag == "h1" else element.headline_chars
    )
    parent.holds_headline |= element.holds_headline
    parent.owns_headline |= element.owns_headline and not element.is_container
    is_article = element.tag in ("article", "main") and element.holds_headline
    parent.holds_article |= is_article or element.holds_article
    parent.holds_blocks |= element.tag in _BLOCK_TAGS or element.holds_blocks
    is_box = element.is_container and not _is_text_fragment(element)
    parent.weight += element.weight / (2 if is_box else 1)
    if is_box and element.weight >= (parent.largest_box or element).weight:
        parent.largest_box = element


def _build_element(tag: str, markup: str, parent: Element) -> Element:
    element = Element(
        tag, parent, parent.path, in_article=parent.in_article or tag == "article"
    )
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }
    element.n_links = int(tag == "a" and "href" in attributes)
    element.in_link = parent.in_link or element.n_links > 0
    element.holds_headline = element.owns_headline = tag == "h1"
    is_main_header = tag == "header" and parent.tag == "main"
    element.is_furniture = (
        tag in _BOILERPLATE_TAGS
        or (tag == "header" and not parent.in_article and not is_main_header)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    classes = _extract_name_words(attributes.get("class"))
    role = attributes.get("role", "").lower()
    words = {*classes, *_extract_name_words(attributes.get("id")), role}
    has_boilerplate_name = role in _BOILERPLATE_ROLES or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    # The header of <main> is flagged as both, so it is kept only if it contains the headline.
    element.named_furniture = is_main_header or tag == "form" or has_boilerplate_name
    element.named_content = (
        is_main_header or tag == "main" or not words.isdisjoint(_CONTENT_WORDS)
    )
    element.in_content = (
        parent.named_content if parent.is_container else parent.in_content
    )
    if tag in _CONTAINER_TAGS and len(parent.path) < _MAX_PATH_LENGTH:
        element.is_container = True
        element.path = ".".join([f"{parent.path}>{tag}", *sorted(classes)])
    return element


def _extract_name_words(names: str | None) -> set[str]:
    """Split a class or id into words, dropping numbers and modifiers that vary between pages."""
    if not names:
        return set()
    tokens = filterfalse(
        _GENERATED_NAME_PATTERN.search,
        re.split(r"[\W_]+", _MODIFIER_PATTERN.sub("", names)),
    )
    return {
        word.lower() for token in tokens for word in _NAME_WORD_PATTERN.findall(token)
    }


def _is_boilerplate_by_name(element: Element, total_prose_chars: int) -> bool:
    """Return whether an element has a boilerplate name, unless it wraps headline and article."""
    wraps_article = element.named_content or 2 * element.prose_chars > total_prose_chars
    return element.named_furniture and not (element.holds_headline and wraps_article)


def _is_text_fragment(container: Element) -> bool:
    """Return whether a container is just a section, paragraph or cell of the surrounding text."""
    last_segment = container.path.rpartition(">")[2]
    is_paragraph = (
        container.in_content and not container.holds_blocks and "." not in last_segment
    )
    return container.parent.in_article or last_segment == "section" or is_paragraph


def _is_headline_and_body(element: Element) -> bool:
    """Return whether a container holds only the headline and a single body container."""
    body = element.largest_box
    if (
        not (element.is_container and element.owns_headline and body)
        or body.holds_headline
    ):
        return False
    return element.prose_chars == element.headline_chars + body.prose_chars


def _is_menu(element: Element) -> bool:
    is_link_dense = (
        element.n_links >= 3 and element.link_chars > 4 * element.prose_chars
    )
    return (
        is_link_dense
        and element.tag in _MENU_CANDIDATE_TAGS
        and not element.holds_headline
    )
