"""Parse HTML into a tree of visible content, handling implied start and end tags."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from cardflow.llm.html_styles import (
    SelectorMatches,
    StyleSheet,
    parse_declarations,
    matches_all_screens,
)

# Element categories from the HTML standard and its default style sheet.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
PARAGRAPHS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
_TABLE_PARTS = CELLS | _ROW_GROUPS | {"caption", "tr"}
_BLOCKS = (PARAGRAPHS | _TABLE_PARTS).union(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary""".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_HIDDEN_TAGS = (_RAW_TEXT - _PREFORMATTED).union(
    "audio canvas datalist defs desc metadata rp template video".split()
)
_FOREIGN = ("math", "svg")
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _SCOPES | LISTS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
}

# As in browsers, more deeply nested content is flattened into the ancestor at this depth.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LAYOUT_ATTRIBUTE = re.compile(
    r"(?i)align|hidden|open|reversed|span|start|style|type|value"
)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*(?<=\d{9})")

# (kind, tag, content), where kind is "start", "end" or "text". A start token's content is its
# attribute string. A text token has a tag only if it comes from a raw text element.
_Token = tuple[str, str, str]


@dataclass(slots=True)
class Element:
    """An HTML element. CSS properties are stored in ``attributes`` as ``style:name``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    block: bool = True
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    matches: SelectorMatches = field(default_factory=SelectorMatches)


def parse(page: str) -> Element:
    """Parse a page and return its body without hidden content. Accepts any string."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokenize(page))
    builder = _TreeBuilder(StyleSheet(_extract_style_sheets(tokens)))
    for kind, tag, content in tokens:
        if kind == "start":
            builder.start(tag, content)
        elif kind == "end":
            builder.end(tag)
        else:
            builder.text(content)
    return builder.body


def _tokenize(page: str) -> Iterator[_Token]:
    pos, in_foreign = 0, False
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield "text", "", _decode_entities(page[pos : markup.start()])
        closing, tag, attributes = markup.groups("")
        pos, tag = markup.end(), tag.lower()
        if tag:
            yield "end" if closing else "start", tag, attributes
        if tag in _FOREIGN:
            in_foreign = not closing and not attributes.endswith("/")
        elif (
            tag in _RAW_TEXT
            and not closing
            and not (in_foreign and attributes.endswith("/"))
        ):
            end = re.compile(rf"(?i)</{tag}[\s/>]|\Z").search(page, pos).start()
            yield "text", tag, (
                _decode_entities(page[pos:end]) if tag == "textarea" else page[pos:end]
            )
            pos = end
    yield "text", "", _decode_entities(page[pos:])


def _extract_style_sheets(tokens: Iterable[_Token]) -> Iterator[str]:
    """Yield the applicable style sheets from anywhere in the page, except inside templates."""
    template_depth, media = 0, ""
    for kind, tag, content in tokens:
        if tag == "template":
            template_depth = (
                template_depth + 1 if kind == "start" else max(template_depth - 1, 0)
            )
        elif tag == "style" and kind == "start":
            media = _parse_attributes(content).get("media", "")
        elif (
            tag == "style"
            and kind == "text"
            and not template_depth
            and matches_all_screens(media)
        ):
            yield content


def _decode_entities(text: str) -> str:
    """Decode character references, truncating overlong numbers to stay within Python's digit limit."""
    return (
        html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text)) if "&" in text else text
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of their depths by tag."""

    def __init__(self, sheet: StyleSheet):
        self.body = self.current = Element("body")
        self._sheet = sheet
        self._roots = {"html": "", "body": ""}
        self._open = [self.body]
        self._depths = defaultdict(list)
        self._block_depths = [0]
        self._match_roots()

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in self._roots and not self._roots[tag]:
            self._roots[tag] = raw_attrs
            self._match_roots()
        if tag in ("html", "head", "body", "colgroup", "col"):
            return
        if tag in _TABLE_PARTS:
            if not self._make_way_in_table(tag):
                return
        elif tag in _BLOCKS:
            self._close(("p",), _SCOPES)
            if tag in HEADINGS and self.current.tag in HEADINGS:
                self._close_from(len(self._open) - 1)
        elif tag == "a":
            self.end("a")
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        needs_attrs = raw_attrs and (self._sheet or _LAYOUT_ATTRIBUTE.search(raw_attrs))
        self._push(tag, _parse_attributes(raw_attrs) if needs_attrs else {})
        if tag in _VOID or (raw_attrs.endswith("/") and self._depth(_FOREIGN)):
            self._close_from(len(self._open) - 1)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag in _BLOCKS or tag in _SCOPES or tag in _HIDDEN_TAGS:
            scopes = _SCOPES | LISTS if tag == "li" else _SCOPES
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), scopes)
                and tag == "p"
            ):
                self.start(tag)
                self.end(tag)
        elif depth := self._depth((tag,)):
            # An unclosed block stays open past an inline end tag, unless the inline element is
            # hidden and would hide the content that follows.
            if depth > self._block_depths[-1] or not self._open[depth].displayed:
                self._close((tag,), _SCOPES)

    def text(self, text: str) -> None:
        has_content = text.strip() if self._stray() else text
        if has_content and self.current.visible and self._shows(""):
            self._attach(text)

    def _match_roots(self) -> None:
        """Match selectors against the root. It stays visible, as pages hide it only while loading."""
        self.body.matches = SelectorMatches()
        for tag, raw_attrs in self._roots.items() if self._sheet else ():
            _, self.body.matches = self._sheet.match(
                tag, _parse_attributes(raw_attrs), self.body.matches
            )

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        style = ""
        matches = self.current.matches
        if self._sheet:
            style, matches = self._sheet.match(tag, attributes, matches)
        if style or "style" in attributes:
            attributes = attributes | parse_declarations(
                f"{style};{attributes.get('style', '')}"
            )
        display = attributes.get("style:display")
        hidden_by_default = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_hidden = (
            tag in _HIDDEN_TAGS
            or display == "none"
            or (hidden_by_default and not display)
        )
        visibility = attributes.get("style:visibility")
        default_white_space = (
            "pre" if parent.preformatted or tag in _PREFORMATTED else "normal"
        )
        element = Element(
            tag,
            attributes,
            block=(
                not display.startswith(("inline", "contents"))
                if display
                else tag in _BLOCKS
            ),
            displayed=not is_hidden and self._shows(tag),
            visible=visibility == "visible"
            or (parent.visible and visibility not in ("hidden", "collapse")),
            preformatted=attributes.get(
                "style:white-space", default_white_space
            ).startswith("pre"),
            matches=matches,
        )
        if len(self._open) > _MAX_DEPTH:
            element.children = parent.children
            self._mark_deep_edge(element)
        elif element.displayed and tag in _TABLE_PARTS:
            parent.children.append(element)
        elif element.displayed:
            self._attach(element)
        self._depths[tag].append(len(self._open))
        if tag in _BLOCKS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        self.current = element

    def _shows(self, tag: str) -> bool:
        """Return whether a ``tag`` child is displayed. A closed ``details`` shows only its summary."""
        is_collapsed = (
            self.current.tag == "details" and "open" not in self.current.attributes
        )
        return self.current.displayed and (not is_collapsed or tag == "summary")

    def _stray(self) -> bool:
        """Return whether the insertion point is inside a table but outside its cells."""
        return self.current.tag in _ROW_GROUPS or self.current.tag in ("table", "tr")

    def _attach(self, content: Element | str) -> None:
        """Append content to the current element.

        Misplaced table content is appended to the table itself, which renders it before its rows.
        """
        parent = self._open[self._depth(("table",))] if self._stray() else self.current
        parent.children.append(content)

    def _make_way_in_table(self, tag: str) -> bool:
        """Close and open the elements implied by a table part. Return False if outside a table."""
        table_depth = self._depth(("table",))
        if table_depth <= self._depth(("template",)):
            return False
        parent_tags = (
            ("tr", *_ROW_GROUPS) if tag in CELLS else _ROW_GROUPS if tag == "tr" else ()
        )
        self._close_from(max(table_depth, self._depth(parent_tags)) + 1)
        if parent_tags and self.current.tag == "table":
            self._push("tbody", {})
        if tag in CELLS and self.current.tag != "tr":
            self._push("tr", {})
        return True

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        depth = self._depth(tags)
        if in_scope := depth > 0 and depth >= self._depth(scopes):
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in _BLOCKS:
                self._block_depths.pop()
            if len(self._open) > _MAX_DEPTH:
                self._mark_deep_edge(element)
        self.current = self._open[-1]

    @staticmethod
    def _mark_deep_edge(element: Element) -> None:
        """Preserve the line break at the start or end of a block flattened by the depth limit."""
        if element.block and element.displayed or element.tag == "br":
            element.children.append(Element("div"))
