"""A single-pass HTML tokeniser.

As in a browser, an unterminated tag or comment extends to the end of the page. No input is scanned twice, so a
malformed page costs no more than a well-formed page of the same size.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*) (?P<rest>(?: [^>=]+ | =\s*(?:"[^"]*"?|'[^']*'?)? )*+) >?
      | !-- (?: -?> | .*?(?:--!?>|\Z) )
      | [!?/] [^>]* >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# End tag patterns for raw text elements, whose content is neither parsed as markup nor rendered as page text.
_END_OF_RAW_TEXT = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# A trailing slash after any other character is part of an unquoted attribute value.
_SELF_CLOSING = (" /", "\t/", "\n/", '"/', "'/")
# Numeric references this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class TagToken(NamedTuple):
    """A start tag, or an end tag if `attributes` is None. Tag and attribute names are lowercased."""

    name: str
    attributes: dict[str, str] | None


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of each name."""
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(attribute_text)
        )
    }


def tokens(html: str) -> Iterator[TagToken | str]:
    """Yield tags and decoded text in document order, skipping comments and the content of raw text elements.

    A self-closing tag such as `<x/>` yields both a start tag and an end tag.
    """
    html = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    position = 0
    while match := _MARKUP.search(html, position):
        if position < match.start():
            yield unescape(html[position : match.start()])
        position = match.end()
        slash, name, attribute_text = match.groups()
        if name is None:
            continue
        name = name.lower()
        if not slash:
            yield TagToken(
                name, _parse_attributes(attribute_text) if attribute_text else {}
            )
        if slash or attribute_text == "/" or attribute_text.endswith(_SELF_CLOSING):
            yield TagToken(name, None)
        elif name in _END_OF_RAW_TEXT:
            position = _END_OF_RAW_TEXT[name].search(html, position).start()
    if position < len(html):
        yield unescape(html[position:])
