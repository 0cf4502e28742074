"""Tokenize possibly malformed HTML into a well-nested stream of block tags and text.

Each token is one line: ``<`` followed by a label opens a block, ``>`` closes it, ``=`` prefixes text and ``@``
prefixes text that is mostly link text. Inline tags emit no token, so they never split a word.
"""

import re
from html import unescape

from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

OPEN, CLOSE, TEXT, LINK_TEXT = "<", ">", "=", "@"

# Element names follow the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section select summary table tbody td
    tfoot th thead tr ul""".split()
)
_BREAK_TAGS = frozenset({"br", "hr"})
_NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
# Start tags that implicitly close a block when opened directly inside it. Any block except a form control closes <p>.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}
# As in browsers, blocks nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 64

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unshown>{_NON_CONTENT_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)"
    rf"|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_HIDDEN = re.compile(
    r"hidden=.*|aria-hidden=.?true.*|style=.*display\s*:\s*none.*", re.DOTALL
)
_NAME = re.compile(r"[a-z][a-z_-]*")


def _build_element_label(tag: str, attributes: str) -> str:
    """Build a label from the tag name, classes, id and role, dropping digits because they vary between pages."""
    names = [tag]
    for key, value in _ATTRIBUTE.findall(attributes.lower()):
        if key in ("class", "id", "role"):
            names += _NAME.findall(value)
        elif _HIDDEN.fullmatch(f"{key}={value}"):
            names.append("hidden")
    return " ".join(names)


class _TokenStream:
    def __init__(self):
        self.tokens: list[str] = []
        self.in_link = False
        self._open: list[str] = []
        self._parts: list[str] = []
        self._link_length = 0

    def add_text(self, text: str) -> None:
        self._parts.append(text := unescape(text))
        if self.in_link:
            self._link_length += len(" ".join(text.split()))

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.tokens.append(
                    (LINK_TEXT if 2 * self._link_length > len(text) else TEXT) + text
                )
            self._parts, self._link_length, self.in_link = (
                [],
                0,
                self.in_link and not text,
            )

    def close_to(self, depth: int) -> None:
        self._end_text()
        self.tokens += [CLOSE] * (len(self._open) - depth)
        del self._open[depth:]

    def open(self, tag: str, attributes: str) -> None:
        depth = len(self._open)
        while depth and tag in _IMPLICITLY_CLOSED_BY.get(self._open[depth - 1], ()):
            depth -= 1
        self.close_to(min(depth, MAX_DEPTH - 1))
        self._open.append(tag)
        self.tokens.append(
            OPEN + (_build_element_label(tag, attributes) if attributes else tag)
        )

    def close(self, tag: str) -> None:
        if tag in self._open:
            self.close_to(len(self._open) - 1 - self._open[::-1].index(tag))
        else:
            self.add_text(" ")


def tokenize(html: str) -> list[str]:
    """Tokenize a page, dropping comments, scripts and styles, decoding entities and collapsing whitespace."""
    stream = _TokenStream()
    offset = int(html.startswith("\ufeff"))
    for markup in _MARKUP.finditer(html):
        if markup.start() > offset:
            stream.add_text(html[offset : markup.start()])
        offset = markup.end()
        tag = (markup["name"] or "").lower()
        if tag == "a":
            stream.in_link = (
                not markup["slash"] and "href" in markup["attributes"].lower()
            )
        elif tag in _BREAK_TAGS:
            stream.add_text(" ")
        elif tag in _BLOCK_TAGS and markup["slash"]:
            stream.close(tag)
        elif tag in _BLOCK_TAGS:
            stream.open(tag, markup["attributes"])
    stream.add_text(html[offset:])
    stream.close_to(0)
    return stream.tokens
