"""Parse possibly malformed HTML into a well-nested stream of block tags and text.

Inline markup is flattened into the surrounding text. Comments, scripts, styles and form controls
are skipped. Parsing time is linear in the length of the page.
"""

import html
import re
from collections.abc import Iterator
from functools import lru_cache

OPEN, TEXT, CLOSE = range(3)
# Labels for a plain text block and for a block that consists mostly of links.
PLAIN_TEXT, LINK_TEXT = "#text", "#link"
# Label suffix for elements whose tag or attributes identify them as boilerplate.
BOILERPLATE_MARKER = "!"
# Elements nested deeper than this only act as text block boundaries.
MAX_DEPTH = 80

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Elements used for article content, as opposed to page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
LAYOUT_TAGS = frozenset(
    "main article section div center hgroup address details summary fieldset legend "
    "table caption thead tbody tfoot tr th td".split()
)
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo "
    "sidebar aside complementary widget related share sharing social newsletter subscribe signup "
    "cookie cookies consent gdpr notice alert modal popup dialog "
    "comment comments reply replies discussion disqus".split()
)
# Elements whose content is never page text. An unclosed script or style runs to the end of the page.
_CODE_TAGS = ("script", "style")
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?", re.IGNORECASE)
    for tag in (
        *_CODE_TAGS,
        *"title noscript template svg iframe textarea select button".split(),
    )
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_FRAME_TAGS = ("html", "head", "body")
# A start tag implicitly closes an open element in the first set, unless an element in the second
# set (a scope boundary) lies between them.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and no code point is that large anyway.
_LONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


def tokens(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield (``OPEN``, label, ""), (``TEXT``, label, text) and (``CLOSE``, "", "") events."""
    stack = _ElementStack()
    for text, closing, tag, attributes in _tokenize_html(page):
        if text:
            stack.add_text(text)
        if tag == "a":
            stack.in_link = not closing and "href" in attributes.lower()
        if tag in ("br", "hr"):
            yield from stack.flush()
        elif closing:
            yield from stack.end(tag)
        elif tag and tag not in _VOID_TAGS and tag not in _FRAME_TAGS:
            yield from stack.start(tag, attributes)
    yield from stack.close_to(0)


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text segment with the closing slash, name and attributes of the next tag."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, position):
        closing, tag, attributes = match.groups("")
        text = page[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag not in _SKIPPED_TAG_END_PATTERNS:
            yield text, closing, tag, attributes
            continue
        yield text, "", "", ""
        if not (closing or attributes.endswith("/") or tag in unclosed_tags):
            if end_match := _SKIPPED_TAG_END_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in _CODE_TAGS:
                return
            else:
                unclosed_tags.add(tag)
    yield page[position:], "", "", ""


class _ElementStack:
    """Tracks the open elements and the text buffered since the last block boundary."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def flush(self) -> list[tuple[int, str, str]]:
        if not self.parts:
            return []
        text = "".join(self.parts).strip()
        # Most blocks need no whitespace normalisation. isprintable() is false for any whitespace
        # other than a plain space.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        label = LINK_TEXT if 3 * self.linked > 2 * len(text) else PLAIN_TEXT
        self.parts, self.linked = [], 0
        return [(TEXT, label, text)] if text else []

    def close_to(self, depth: int) -> list[tuple[int, str, str]]:
        events = self.flush() + [(CLOSE, "", "")] * (len(self.open) - depth)
        del self.open[depth:]
        return events

    def start(self, tag: str, attributes: str) -> list[tuple[int, str, str]]:
        in_article = tag == "header" and ("article" in self.open or "main" in self.open)
        label = _element_label(tag, attributes, in_article)
        if tag not in _BLOCK_TAGS and (
            not label.endswith(BOILERPLATE_MARKER) or "pre" in self.open
        ):
            return []
        events = self.close_to(
            self._implied_depth(tag) if tag in _BLOCK_TAGS else len(self.open)
        )
        if len(self.open) < MAX_DEPTH:
            self.open.append(tag)
            events.append((OPEN, label, ""))
        return events

    def end(self, tag: str) -> list[tuple[int, str, str]]:
        if tag in _BLOCK_TAGS:
            self.in_link = False
        if tag in self.open:
            return self.close_to(len(self.open) - 1 - self.open[::-1].index(tag))
        return self.flush() if tag in _BLOCK_TAGS else []

    def _implied_depth(self, tag: str) -> int:
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            for depth in reversed(range(len(self.open))):
                if self.open[depth] in tags_to_close:
                    return depth
                if self.open[depth] in scope_tags:
                    break
        holds_only_text = bool(self.open) and (
            self.open[-1] == "p" or self.open[-1] in HEADINGS
        )
        return len(self.open) - holds_only_text


@lru_cache(maxsize=4096)
def _element_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag and its first class or id, with serial numbers removed.

    The label of a boilerplate element ends with ``BOILERPLATE_MARKER``.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role"))
    is_boilerplate = (
        (tag in BOILERPLATE_TAGS and not in_article)
        or not BOILERPLATE_WORDS.isdisjoint(
            word.lower() for word in _NAME_WORD.findall(names)
        )
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    if classes := values.get("class", "").split():
        name = re.sub(r"[-_]\d+", "", classes[0])
    else:
        name = re.sub(r"\d+", "", values.get("id", ""))
    name = name.replace(BOILERPLATE_MARKER, "")[:40]
    return (
        tag
        + (f".{name}" if name else "")
        + (BOILERPLATE_MARKER if is_boilerplate else "")
    )
