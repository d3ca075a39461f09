"""Extract text lines from an HTML page and classify them as content or boilerplate based on the markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html import unescape
from itertools import count
from typing import NamedTuple

# Markup-based line labels: boilerplate, article content, or undecided.
FURNITURE, PROSE, UNDECIDED = "-", "+", "?"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address aside body center details dialog div dl fieldset figure footer form header hr html main menu nav ol"
    " section summary table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(("div", "td"))
_OPTIONAL_END_TAGS = frozenset("dd dt li option td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# ARIA roles, and words in class names and ids, that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe widget".split()
)
# Class names with these prefixes describe an element's content or layout, not its purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# Page zones. _AROUND is boilerplate; _BURIED is an article in it: a teaser, or the main one in a misnamed wrapper.
_AROUND, _BURIED, _UNMARKED, _MAIN, _ARTICLE = range(5)
# Containers nested deeper than this are treated as part of their parent container.
_MAX_LAYOUT_DEPTH = 16


class Line(NamedTuple):
    """A block's text, markup-based label, tag, and the ids of its enclosing layout containers."""

    text: str
    verdict: str
    block: str
    containers: Sequence[int]


class _Element(NamedTuple):
    tag: str
    zone: int
    block: str
    containers: tuple[int, ...]


def extract_lines(html: str) -> list[Line]:
    """Return one line per non-empty block, with character references decoded and whitespace collapsed.

    Skips scripts, styles and comments. Tolerates malformed markup and runs in time linear in the page size.
    """
    parser, position = _LineParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.read(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read(html[position:])
    parser.end_line()

    sizes: Counter[int] = Counter()
    for text, element, _ in parser.lines:
        sizes[element.zone] += len(text)
    content = (
        _ARTICLE
        if sizes[_ARTICLE]
        else _MAIN if sizes[_MAIN] else max(_UNMARKED, _BURIED, key=sizes.__getitem__)
    )
    return [
        Line(
            text,
            _classify_line(element, content, 3 * link_chars > 2 * len(text)),
            element.block,
            element.containers,
        )
        for text, element, link_chars in parser.lines
    ]


def select_main_content(lines: list[Line]) -> list[Line]:
    """On a page with no marked article, keep the title and the container holding most of the remaining text.

    Descends into a container only if it has no sibling paragraph, so a box inside an article is never selected alone.
    """
    selected = range(len(lines))
    for depth in range(
        0 if any(line.verdict == PROSE for line in lines) else _MAX_LAYOUT_DEPTH
    ):
        children: dict[int | None, list[int]] = defaultdict(list)
        for i in selected:
            children[
                lines[i].containers[depth] if depth < len(lines[i].containers) else None
            ].append(i)
        sizes = {
            child: sum(len(lines[i].text) for i in indices)
            for child, indices in children.items()
        }
        block_tags = {
            child: {lines[i].block for i in indices}
            for child, indices in children.items()
        }
        largest = max(sizes, key=sizes.get, default=None)
        # A container with both a title and paragraphs may be a short article above a long comment section.
        candidates = [
            child
            for child, tags in block_tags.items()
            if "p" in tags and (child is None or "h1" in tags)
        ]
        is_dominant = (
            largest is not None
            and len(children[largest]) > 1
            and 2 * sizes[largest] > sum(sizes.values())
        )
        if not is_dominant or set(candidates) - {largest}:
            break
        selected = children[largest]
    return [
        lines[i]
        for i in sorted(
            {*selected, *(i for i, line in enumerate(lines) if line.block == "h1")}
        )
    ]


def _classify_line(element: _Element, content: int, has_high_link_density: bool) -> str:
    if element.zone != content:
        return (
            UNDECIDED
            if element.block == "h1" and element.zone >= _UNMARKED
            else FURNITURE
        )
    if content != _UNMARKED and element.block in _PROSE_TAGS:
        return PROSE
    return FURNITURE if has_high_link_density else UNDECIDED


class _LineParser:
    """Tracks open elements and collects each line's text, innermost element and link character count."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, _Element, int]] = []
        self._stack = [_Element("", _UNMARKED, "", ())]
        self._numbers = count()
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def read(self, text: str) -> None:
        if text:
            # Truncate numeric references: Python rejects thousands of digits, and eight are already out of range.
            self._pieces.append(
                unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked += len(self._pieces[-1].strip()) if self._open["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or tag in _OPTIONAL_END_TAGS and self._stack[-1].block == tag:
            self.close(tag)
        if tag == "br":
            self.read(" ")
        if tag in _VOID_TAGS or tag not in _BLOCK_TAGS and attributes.endswith("/"):
            return
        parent = self._stack[-1]
        zone = _classify_zone(tag, attributes, parent.zone)
        if zone != parent.zone:
            self.end_line()
        containers = parent.containers
        if tag in _CONTAINER_TAGS and len(containers) < _MAX_LAYOUT_DEPTH:
            containers += (next(self._numbers),)
        self._stack.append(
            _Element(tag, zone, tag if tag in _BLOCK_TAGS else parent.block, containers)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        target_open_count = max(self._open[tag] - 1, 0)
        while self._open[tag] > target_open_count:
            element, parent = self._stack[-1], self._stack[-2]
            if element.tag in _BLOCK_TAGS or element.zone != parent.zone:
                self.end_line()
            self._open[self._stack.pop().tag] -= 1

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append((text, self._stack[-1], self._linked))
            self._pieces, self._linked = [], 0


def _classify_zone(tag: str, raw_attributes: str, parent_zone: int) -> int:
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, _MAIN)
    hints = _boilerplate_hints(attributes) if attributes else set()
    if tag in _BOILERPLATE_TAGS:
        hints.add(tag)
    # A header inside an article contains its title, so it is not boilerplate.
    if hints and not (parent_zone == _ARTICLE and hints == {"header"}):
        return _AROUND
    if (
        tag == "article"
        or attributes.get("role") == "article"
        or attributes.get("itemprop") == "articlebody"
    ):
        return _ARTICLE if parent_zone >= _UNMARKED else _BURIED
    return parent_zone


def _boilerplate_hints(attributes: dict[str, str]) -> set[str]:
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return {"hidden"}
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".replace(
        "_", "-"
    ).split()
    words = {
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in name.split("-")
    }
    return words & _BOILERPLATE_WORDS | {attributes.get("role")} & _BOILERPLATE_ROLES
