"""An HTML tokenizer that follows the HTML standard and runs in linear time, even on malformed markup.

Python's ``html.parser`` is unsuitable for web crawl data: it raises on some declarations and takes quadratic time on a
page of unclosed tags.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Every alternative also matches a construct truncated by the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*)(?P<end>>?)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Truncate to eight digits: that already exceeds every code point, and Python raises on integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# End tag patterns for raw text elements. Character references are decoded only in textarea and title.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.ASCII | re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style xmp textarea title".split()
}


class Tag(NamedTuple):
    name: str
    attributes: dict[str, str]
    is_end: bool
    self_closing: bool


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield tags and the text between them, skipping comments, declarations and a truncated final tag."""
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield _unescape_entities(page[position : match.start()])
        position = match.end()
        if not match["end"]:
            continue
        raw_attributes = match["attributes"]
        tag = Tag(
            match["name"].lower(),
            _parse_attributes(raw_attributes),
            bool(match["slash"]),
            raw_attributes.endswith("/"),
        )
        yield tag
        if tag.name in _RAW_TEXT_END_PATTERNS and not (tag.is_end or tag.self_closing):
            end_match = _RAW_TEXT_END_PATTERNS[tag.name].search(page, position)
            text = page[position : end_match.start() if end_match else None]
            yield (
                _unescape_entities(text) if tag.name in ("textarea", "title") else text
            )
            position += len(text)
    yield _unescape_entities(page[position:])


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): _unescape_entities("".join(values))
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )
