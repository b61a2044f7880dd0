"""Parse possibly malformed HTML into a tree of block elements and their text blocks."""

import hashlib
import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element categories inferred from markup: unclassified, the article, the main region around it, definite
# boilerplate, and suspected boilerplate based on its name.
PLAIN, ARTICLE, REGION, NOISE, SUSPECT = range(5)
ROOT = (-1, "body", "body", PLAIN, 0)

# HTML elements, grouped by how they affect text flow.
NON_CONTENT_TAGS = (
    "script style title textarea noscript template svg iframe select".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub sup "
    "time tt u var".split()
)
PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Matching siblings with these tags are merged into one node, so the tree shape does not depend on paragraph count.
REPEATING_TAGS = PARAGRAPH_TAGS | {"li", "dt", "dd", "pre", "blockquote"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and ARIA roles that never hold article text, and class and id keywords that suggest boilerplate.
BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog", "button", "label"}
BOILERPLATE_ROLES = {
    "navigation",
    "banner",
    "contentinfo",
    "complementary",
    "search",
    "menu",
    "dialog",
    "alert",
    "form",
}
BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply responses share sharing side sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(NON_CONTENT_TAGS)})(?=[\s/>]){ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric suffixes that identify a page or record. Short class suffixes, as in `col-8`, are styling and are kept.
NUMERIC_SUFFIX_PATTERNS = {
    "class": re.compile(r"[-_]\d{3,}"),
    "id": re.compile(r"[-_]\d+"),
}
# A word in a class or id. Skips letters mixed with digits, as in the generated name `f3ad9c`.
NAME_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]++)\d?(?![a-z0-9])")
CAMEL_CASE_BOUNDARY_PATTERN = re.compile("(?<=[a-z])(?=[A-Z][a-z]{2})")
# Eight significant digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def digest(text: str) -> int:
    """Return a signed 64-bit hash of `text`."""
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], signed=True)


@dataclass(slots=True)
class Page:
    """A parsed page's element tree and text blocks.

    `nodes` maps (parent id, tag, signature, category, index among siblings with the same signature) to node ids in
    document order. Each entry in `blocks` is (node id, text, number of characters inside links).
    """

    nodes: dict[tuple[int, str, str, int, int], int] = field(
        default_factory=lambda: {ROOT: 0}
    )
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def parse_html(markup: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    parts = MARKUP_PATTERN.split(markup)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


class _TreeBuilder:
    def __init__(self):
        self.page = Page()
        self._stack: list[tuple[str, int, dict[str, int]]] = [("", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_depth, self._link_chars = 0, 0

    def add_text(self, text: str) -> None:
        self._text.append(
            html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._link_depth:
            self._link_chars += len(text)

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.page.blocks.append(
                    (self._stack[-1][1], text, min(self._link_chars, len(text)))
                )
            self._text, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        signature, category = _classify_element(tag, attributes)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._stack)
        if tag in INLINE_TAGS:
            # Inline elements only get a node if they may be removed. Inside <pre>, classes are just syntax highlighting.
            in_code_block = category == SUSPECT and self._open_tags["pre"]
            if (category == PLAIN or in_code_block) and not self._open_tags[tag]:
                return
        else:
            while (
                self._stack[-1][0] in PARAGRAPH_TAGS
                or self._stack[-1][0] in IMPLIED_END_TAGS.get(tag, "").split()
            ):
                self._pop()
        self.end_block()
        _, parent_id, siblings = self._stack[-1]
        sibling_idx = siblings[signature] = (
            0 if tag in REPEATING_TAGS else siblings.get(signature, -1) + 1
        )
        node_id = self.page.nodes.setdefault(
            (parent_id, tag, signature, category, sibling_idx), len(self.page.nodes)
        )
        self._stack.append((tag, node_id, {}))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _pop(self) -> str:
        self.end_block()
        tag = self._stack.pop()[0]
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's signature (its tag, class and id without numeric suffixes) and its category."""
    matches = (
        ATTRIBUTE_PATTERN.findall(
            CAMEL_CASE_BOUNDARY_PATTERN.sub("-", attributes).lower()
        )
        if attributes
        else ()
    )
    attrs = {name: value.strip("\"'") for name, value in matches}
    names = [
        pattern.sub("", attrs[name])
        for name, pattern in NUMERIC_SUFFIX_PATTERNS.items()
        if attrs.get(name)
    ]
    words = NAME_TOKEN_PATTERN.findall(" ".join(names)) if names else []
    role = attrs.get("role")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        category = NOISE
    elif tag == "main" or role == "main":
        category = REGION
    elif tag in ("header", "form") or not BOILERPLATE_WORDS.isdisjoint(words):
        category = SUSPECT
    else:
        category = ARTICLE if "article" in (tag, role) else PLAIN
    return " ".join([tag, *names]), category
