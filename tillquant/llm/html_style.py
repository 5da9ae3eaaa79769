"""Minimal CSS support for the properties that control text visibility and layout."""

import math
import re
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

from tillquant.llm.html_tree import BLOCK_TAGS, CELL_TAGS, Element

# Elements whose content a browser does not render as text.
_UNRENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
_LINE_BREAKING_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)(\s*!\s*important)?",
    re.I,
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]+")
_SUPPORTED_SELECTOR_PATTERN = re.compile(r"[\w\s.#-]+")


class _StyleRule(NamedTuple):
    """A CSS declaration. ``steps`` holds its compound selectors right to left: the element's, then its ancestors'."""

    precedence: tuple[float, ...]
    steps: Sequence[frozenset[str]]
    name: str
    value: str

    def applies_to(self, element: Element) -> bool:
        ancestors = element.ancestors()
        key_selector, *ancestor_steps = self.steps
        return key_selector <= element.marks and all(
            any(step <= node.marks for node in ancestors) for step in ancestor_steps
        )


class StyleSheet:
    """A page's CSS rules with type, class, id and descendant selectors. Other selectors and ``@media`` are ignored."""

    def __init__(self, css: str):
        self._rules: dict[str, list[_StyleRule]] = {}
        tokens = re.split(r"([{}])", _COMMENT_PATTERN.sub("", css))
        depth = 0
        for index in range(1, len(tokens), 2):
            if (
                tokens[index] == "{"
                and depth == 0
                and _DECLARATION_PATTERN.search(tokens[index + 1])
            ):
                for selector in tokens[index - 1].rpartition(";")[2].split(","):
                    self._add(selector, tokens[index + 1], index)
            depth = depth + 1 if tokens[index] == "{" else max(depth - 1, 0)

    def style_of(self, element: Element) -> dict[str, str]:
        """Resolve an element's style from browser defaults, matching rules and inline ``style``, in cascade order."""
        tag, attributes = element.tag, element.attributes
        if tag in _UNRENDERED_TAGS:
            return {"display": "none"}
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        style = {
            "display": (
                "none"
                if is_hidden
                else "block" if tag in _LINE_BREAKING_TAGS else "inline"
            )
        }
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        rules = (
            list(_declared(attributes["style"], (math.inf,)))
            if "style" in attributes
            else []
        )
        if self._rules:
            rules += [
                rule
                for selector in element.marks
                for rule in self._rules.get(selector, ())
                if rule.applies_to(element)
            ]
        for rule in sorted(rules, key=attrgetter("precedence")):
            style[rule.name] = rule.value
        return style

    def _add(self, selector: str, declarations: str, source_order: int) -> None:
        steps = [
            frozenset(
                part if part[0] in ".#" else part.lower()
                for part in _SIMPLE_SELECTOR_PATTERN.findall(compound)
            )
            for compound in reversed(selector.split())
        ]
        if steps and all(steps) and _SUPPORTED_SELECTOR_PATTERN.fullmatch(selector):
            specificity = (
                selector.count("#"),
                selector.count("."),
                sum(map(len, steps)),
                source_order,
            )
            self._rules.setdefault(min(steps[0]), []).extend(
                _declared(declarations, specificity, steps)
            )


def _declared(
    css: str, specificity: tuple[float, ...], steps: Sequence[frozenset[str]] = ()
) -> Iterator[_StyleRule]:
    for name, value, important in _DECLARATION_PATTERN.findall(css):
        yield _StyleRule(
            (bool(important), *specificity), steps, name.lower(), value.lower()
        )
