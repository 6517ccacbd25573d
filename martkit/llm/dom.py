"""Parse a possibly malformed HTML page into a tree of block elements and their text."""

import re
from collections import Counter
from html import unescape

# Elements whose content is never body text.
OPAQUE_TAG_PATTERN = (
    "button|iframe|noscript|object|script|select|style|svg|template|textarea|title"
)
# Prose block elements. Siblings with the same label are merged into one tree node.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tr".split()
)
# Layout block elements. Siblings with the same label are distinguished by position.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table tbody td tfoot th thead ul".split()
)
BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS
# Void elements, and elements whose tags say nothing about their content.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
IMPLIED_END_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Tags, and words in id, class and role attributes, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
            | ({OPAQUE_TAG_PATTERN})(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A tree node for all elements of a page that share the same label path from the root."""

    def __init__(
        self, index: int, parent: "Node | None", tag: str, label: str, names: tuple
    ):
        self.index = index
        self.parent = parent
        self.tag = tag
        self.label = label
        self.names = names
        self.children: dict[str, Node] = {}
        self.style: list[str] = []
        self.texts: list[str] = []
        self.link_chars = 0


class Page:
    """A parsed page: `nodes`, parents first, and (node index, text) `blocks` in document order."""

    def __init__(self, html: str):
        self.nodes = [Node(0, None, "", "", ())]
        self.blocks: list[tuple[int, str]] = []
        self._open = [(self.nodes[0], {})]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._in_link = False
        parts = MARKUP_PATTERN.split(html)
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            *[parts[start::5] for start in range(2, 6)]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def _text(self, text: str) -> None:
        self._pending.append(_unescape_html(text) if "&" in text else text)
        if self._in_link:
            self._open[-1][0].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                node = self._open[-1][0]
                node.texts.append(text)
                self.blocks.append((node.index, text))
            self._pending = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0].tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(tag, _extract_attribute_tokens(attributes))
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in IGNORED_TAGS:
            self._in_link |= tag == "a"
            # Outside prose blocks, an inline element may act as its own block, such as an ad.
            names = (
                ()
                if self._open[-1][0].tag in PROSE_TAGS
                else _extract_attribute_tokens(attributes)
            )
            if "hidden" in names or BOILERPLATE_WORDS.intersection(names):
                self._end_block()
                self._push(tag, names)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags.get(tag):
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def _push(self, tag: str, names: tuple[str, ...]) -> None:
        parent, sibling_counts = self._open[-1]
        label = ".".join((tag, *names)) if names else tag
        if tag not in PROSE_TAGS:
            sibling_counts[label] = sibling_counts.get(label, 0) + 1
            label = f"{label}:{sibling_counts[label]}"
        if label not in parent.children:
            parent.children[label] = Node(len(self.nodes), parent, tag, label, names)
            self.nodes.append(parent.children[label])
        parent.style.append(label)
        self._open.append((parent.children[label], {}))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0].tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag


def _unescape_html(text: str) -> str:
    """Decode HTML entities. Numbers too long to parse are outside Unicode and become U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text) if "&#" in text else text)


def _extract_attribute_tokens(attributes: str) -> tuple[str, ...]:
    """Return the tokens in an element's id, class and role, plus "hidden" if it isn't visible."""
    if not attributes or not RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return ()
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    joined_values = " ".join(values.get(name, "") for name in ("id", "class", "role"))
    tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(joined_values)} - {
        "hidden"
    }
    if "hidden" in values or HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        tokens.add("hidden")
    return tuple(sorted(tokens))
