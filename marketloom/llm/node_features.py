"""DOM node features for the content extraction model."""

import re

import numpy as np
import pandas as pd

from marketloom.llm.dom import TEXT_TAG, Forest

# HTML tags grouped by their role in a page.
TAG_ROLES = {
    "text": TEXT_TAG,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table tbody thead tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "margin": "nav menu aside footer dialog button label legend fieldset",
}

# Patterns for tokens commonly found in an element's class, id and role attributes.
TOKEN_ROLES = {
    "content": "article.*|body|content|entry|main|post|story|text",
    "banner": "head|header|masthead|top|topbar",
    "navigation": ".*menu.*|.*nav|nav.*|breadcrumbs?|pager|pagination|search|skip|tags?|toc",
    "side": "aside|complementary|popular|rail|recommend.*|related.*|side|sidebar|trending|widgets?",
    "foot": "bottom|contentinfo|copyright|foot|.*footer|legal",
    "advert": "ads?|adsbygoogle|advert.*|banner|promo.*|sponsor.*",
    "notice": "alert|consent|cookies?|dialog|gdpr|modal|newsletter|notice|popup|signup|subscribe",
    "comment": "comment|comments|discussion|disqus|replies|reply|respond|responses",
    "extra": "author|byline|meta|share|sharing|social",
}

NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b""", re.IGNORECASE
)

# Sentinel for the text fraction of the nearest enclosing node with a given role, if none exists.
NO_ANCESTOR = 2.0


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape (n_features, n_nodes)."""
    roles = {**_tag_roles(forest), **_token_roles(forest)}
    parent = forest.parent
    root = forest.roots[np.cumsum(forest.depth == 0) - 1]
    own_chars = np.fromiter(map(len, forest.texts), np.float32, len(forest))
    is_boilerplate = np.any(
        [roles[name] for name in ("margin", "hidden", *list(TOKEN_ROLES)[2:])], axis=0
    )
    is_header = roles["header"] | roles["banner"]
    non_link_chars = own_chars - forest.link_chars

    chars = forest.subtree_sums(own_chars)
    link_chars = forest.subtree_sums(forest.link_chars)
    n_nodes = forest.subtree_sums(np.ones(len(forest)))
    n_text_nodes = forest.subtree_sums(roles["text"])
    text_fraction = chars / np.maximum(chars[root], 1)
    link_density = link_chars / np.maximum(chars, 1)
    subtree_features = [
        forest.depth,
        chars,
        n_text_nodes,
        text_fraction,
        link_density,
        chars / n_nodes,
        is_boilerplate,
    ]

    # A wrapper around the article is not boilerplate, even if it is named after the sidebar.
    n_landmarks = forest.subtree_sums(roles["main"] | roles["title"])
    in_boilerplate = forest.along_paths(
        is_boilerplate & (n_landmarks == 0) & (forest.depth > 1), np.logical_or
    )
    content_chars = forest.subtree_sums(non_link_chars * ~in_boilerplate)
    context_features = [
        in_boilerplate,
        content_chars,
        content_chars / np.maximum(content_chars[root], 1),
    ]
    for mask in (is_boilerplate, is_header, roles["form"]):
        context_features.append(
            forest.along_paths(np.where(mask, text_fraction, NO_ANCESTOR), np.minimum)
        )
    for name in ("article", "main", "content", "title"):
        mask = roles[name] & ~in_boilerplate
        subtree_count = forest.subtree_sums(mask)
        within_role = forest.along_paths(mask, np.logical_or)
        context_features += [
            within_role,
            subtree_count,
            (subtree_count[root] > 0) & (subtree_count == 0) & ~within_role,
        ]

    # The node whose direct child paragraphs have the most non-link text is likely the article.
    paragraph_chars = np.bincount(
        parent[parent], non_link_chars * ~in_boilerplate, len(forest)
    )
    page_max = np.maximum.reduceat(paragraph_chars, forest.roots)[
        np.cumsum(forest.depth == 0) - 1
    ]
    is_densest = (paragraph_chars == page_max) & (page_max > 0)
    context_features += [
        forest.along_paths(is_densest, np.logical_or),
        forest.subtree_sums(is_densest),
    ]
    context_features += [
        n_landmarks[parent],
        n_landmarks[parent[parent]],
        link_density[parent[parent]],
    ]

    sibling_features = _sibling_statistics(forest, chars, link_density)
    return np.array(
        [*roles.values(), *subtree_features, *context_features, *sibling_features],
        np.float32,
    )


def _tag_roles(forest: Forest) -> dict[str, np.ndarray]:
    codes, tags = pd.factorize(np.array(forest.tags, object))
    return {
        role: np.isin(tags, names.split())[codes] for role, names in TAG_ROLES.items()
    }


def _token_roles(forest: Forest) -> dict[str, np.ndarray]:
    codes, unique_attrs = pd.factorize(np.array(forest.attributes, object))
    tokens = [
        "\n".join(
            TOKEN_PATTERN.findall(" ".join(NAMING_ATTRIBUTE_PATTERN.findall(text)))
        ).lower()
        for text in unique_attrs
    ]
    roles = {"hidden": [HIDDEN_PATTERN.search(text) for text in unique_attrs]}
    for role, pattern in TOKEN_ROLES.items():
        roles[role] = list(
            map(re.compile(f"^(?:{pattern})$", re.MULTILINE).search, tokens)
        )
    return {
        role: np.array(list(map(bool, matches)))[codes]
        for role, matches in roles.items()
    }


def _sibling_statistics(
    forest: Forest, chars: np.ndarray, link_density: np.ndarray
) -> list:
    """Compute features for each node's sibling position, sibling sizes and adjacent siblings."""
    parent = forest.parent
    children = np.flatnonzero(forest.depth)
    children = children[np.argsort(parent[children], kind="stable")]
    n_siblings = np.maximum(
        np.bincount(parent[children], minlength=len(forest))[parent], 1
    )
    position = np.zeros(len(forest))
    position[children] = np.arange(len(children)) - np.searchsorted(
        parent[children], parent[children]
    )
    features = [
        n_siblings,
        position / n_siblings,
        chars[parent] / n_siblings,
        link_density[parent],
    ]
    features.append(chars / np.maximum(chars[parent], 1))

    same_parent = parent[children[1:]] == parent[children[:-1]]
    prev_siblings = children[:-1][same_parent]
    next_siblings = children[1:][same_parent]
    for nodes, neighbours in (
        (prev_siblings, next_siblings),
        (next_siblings, prev_siblings),
    ):
        for values in (chars, link_density):
            features.append(np.full(len(forest), -1.0))
            features[-1][nodes] = values[neighbours]
    return features
