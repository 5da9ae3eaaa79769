"""A lenient HTML tree builder that infers the tags the HTML standard allows authors to omit."""

from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import cached_property

from tillquant.llm.html_tokens import Tag, tokenize_html

# As in browsers, elements nested deeper than this are flattened into siblings. Their text is kept.
MAX_DEPTH = 200

# Tag names grouped by their role in the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp".split()
)
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small span strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset({"svg", "math"})
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | (BLOCK_TAGS - {"address", "div", "p"})

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "table": ({"table"}, _SCOPE_TAGS),
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    children: list["Element | str"] = field(default_factory=list)

    @cached_property
    def marks(self) -> frozenset[str]:
        """The simple CSS selectors that match this element: ``tag``, ``.class`` and ``#id``."""
        classes = (f".{name}" for name in self.attributes.get("class", "").split())
        return frozenset([self.tag, *classes, f"#{self.attributes.get('id', '')}"])

    def ancestors(self) -> Iterator["Element"]:
        element = self
        while element := element.parent:
            yield element


def parse_html(html: str) -> tuple[Element, str]:
    """Parse a page or fragment and return its root element and the concatenated text of its style sheets.

    The root represents both ``html`` and ``body``. No node is created for ``head``, since nothing in it is visible.
    """
    builder = _TreeBuilder()
    for token in tokenize_html(html):
        if isinstance(token, str):
            builder.text(token)
        elif token.is_end:
            builder.end_tag(token.name)
        else:
            builder.start_tag(token)
    return builder.root, "\n".join(builder.style_sheets)


class _TreeBuilder:
    def __init__(self):
        self.root = Element("body", {})
        self.style_sheets: list[str] = []
        self._open = [self.root]

    def start_tag(self, token: Tag) -> None:
        tag, attributes = token.name, token.attributes
        if tag in ("html", "body"):
            self.root.attributes = attributes | self.root.attributes
        elif tag in _TABLE_PART_TAGS:
            self._open_table_part(tag, attributes)
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._end({"p"}, _SCOPE_TAGS)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
            self._begin(tag, attributes)
        # Self-closing syntax closes an element only in SVG and MathML.
        if token.self_closing and any(
            element.tag in _FOREIGN_TAGS for element in self._open
        ):
            self.end_tag(tag)

    def end_tag(self, tag: str) -> None:
        if tag == "br":
            self._begin(tag, {})
        elif tag == "p":
            if not self._end({"p"}, _SCOPE_TAGS):
                self._open[-1].children.append(Element("p", {}, self._open[-1]))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._end({tag}, {"table", "template"})
        elif tag == "template":
            self._end({tag}, ())
        elif tag in _FORMATTING_TAGS:
            self._end_formatting(tag)
        elif tag not in ("html", "body"):
            self._end(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                _SCOPE_TAGS | {"ol", "ul"} if tag == "li" else _SCOPE_TAGS,
            )

    def text(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "style" and current.attributes.get("media") in (
            None,
            "",
            "all",
            "screen",
        ):
            self.style_sheets.append(data)
        elif current.tag in ("pre", "listing", "textarea") and not current.children:
            current.children.append(data.removeprefix("\n"))
        else:
            current.children.append(data)

    def _open_table_part(self, tag: str, attributes: dict[str, str]) -> None:
        """Pop the stack to the table part's parent and open it, inserting a missing ``tr``. No-op outside a table."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else {"table"}
        )
        depth = self._depth_of(parent_tags, {"template"})
        if depth:
            del self._open[depth + 1 :]
            if tag in CELL_TAGS and self._open[-1].tag != "tr":
                self._begin("tr", {})
            self._begin(tag, attributes)

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        del self._open[MAX_DEPTH:]
        element = Element(tag, attributes, self._open[-1])
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)

    def _end(self, tags: Container[str], scope_tags: Container[str]) -> bool:
        """Close the innermost in-scope element matching ``tags`` and its descendants. Return whether one was found."""
        depth = self._depth_of(tags, scope_tags)
        if depth:
            del self._open[depth:]
        return depth > 0

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element such as ``b``. A block opened inside it stays open, as do the block's descendants."""
        depth = self._depth_of({tag}, _SCOPE_TAGS)
        while 0 < depth < len(self._open) and self._open[depth].tag not in BLOCK_TAGS:
            del self._open[depth]

    def _depth_of(self, tags: Container[str], scope_tags: Container[str]) -> int:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0
