"""Parse batches of HTML pages into flat arrays of block elements and text nodes."""

import re
from collections.abc import Iterable
from html import unescape

import numpy as np

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main "
    "menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"})

# Elements whose content is never rendered as text.
IGNORED_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|iframe|svg|canvas|object|video|audio"

# Deeper nodes are attached to the ancestor at about this depth, as they are in browsers.
MAX_DEPTH = 256

TEXT_TAG = "#text"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({IGNORED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


class Forest:
    """The DOM nodes of a batch of pages in document order, so parents precede their children.

    Each page has an untagged root. Text nodes are leaves tagged `TEXT_TAG`, and `texts` holds their
    unescaped content with whitespace collapsed. Inline elements are not nodes, but link text counts
    towards `link_chars`. Unclosed elements end with their parent; unmatched end tags are ignored.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes, roots = [], []
        for html in pages:
            roots.append(len(nodes))
            _parse(html or "", nodes)
        self.roots = np.array(roots)
        parent, depth, self.tags, self.attributes, self.texts, link_chars = zip(*nodes)
        self.parent, self.depth, self.link_chars = map(
            np.array, (parent, depth, link_chars)
        )
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def __len__(self) -> int:
        return len(self.parent)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.float32)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def along_paths(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Accumulate `values` with `combine` along the path from the root to each node."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values


def _parse(html: str, nodes: list[tuple]) -> None:
    stack, open_tags = [len(nodes)], [""]
    nodes.append((len(nodes), 0, "", "", "", 0))
    text_buffer, link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            nodes.append(
                (stack[-1], len(stack), TEXT_TAG, "", text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    parts = iter([None] * MARKUP_PATTERN.groups + MARKUP_PATTERN.split(html))
    for _, closing, tag, attributes, text in zip(parts, parts, parts, parts, parts):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            if text_buffer:
                flush_text()
            if not closing:
                while open_tags[-1] == "p" or open_tags[-1] in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    del stack[-1], open_tags[-1]
                if len(stack) < MAX_DEPTH:
                    nodes.append((stack[-1], len(stack), tag, attributes, "", 0))
                    stack.append(len(nodes) - 1)
                    open_tags.append(tag)
            elif tag in open_tags:
                while open_tags.pop() != tag:
                    stack.pop()
                stack.pop()
                in_link = False
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            text_buffer.append(" ")
        if text:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text)
    flush_text()
