"""Synthetic HTML pages with labelled main text, for training the extractor without labelled data.

Each page surrounds an article with menus, adverts, notices, sidebars and comments. Like real sites,
the pages vary in whether they use semantic tags, descriptive class names, both or neither.
"""

import random

# Labels an element's direct text as main text. Never used as a model feature.
MAIN_TEXT_ATTRIBUTE = "data-main-text"

# Maps each boilerplate type to its semantic tag and common class names.
BOILERPLATE = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs pagination tags"),
    "sidebar": ("aside", "sidebar widget related-posts trending side-content"),
    "footer": ("footer", "footer site-footer copyright post-footer"),
    "advert": ("div", "ad ads ad-slot advertisement sponsored-content promo banner"),
    "notice": ("div", "cookie-notice consent alert newsletter modal"),
    "comments": ("section", "comments comment-list discussion responses"),
    "extras": ("div", "share social-links byline post-meta"),
    "form": ("form", "search signup subscribe"),
}
ARTICLE_NAMES = "content post entry-content article-body story main"
WRAPPER_NAMES = "wrapper container page row inner site-content"
SIDEBAR_LAYOUT_NAMES = "has-sidebar content-sidebar-wrap with-nav"


class SyntheticPage:
    """A page generated deterministically from `seed`, with its markup in `html`."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.semantic, self.named = self.maybe(0.6), self.maybe(0.85)
        self.wordiness = self.random.choice([2, 8, 25, 50, 80])
        if not self.semantic and not self.named:
            self.wordiness += 40
        self.paragraph = "div" if self.maybe(0.12) else "p"
        self.wrappers = self.random.choice(
            [[]] * 12 + [["div"], ["section"], ["div", "section"]]
        )
        self.html = self.page()

    def maybe(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(self, generate, max_count: int) -> str:
        return "".join(generate() for _ in range(self.random.randint(1, max_count)))

    def words(self, mean_words: float) -> str:
        count = 1 + int(self.random.expovariate(1 / mean_words))
        return " ".join("x" * self.random.randint(1, 9) for _ in range(count))

    def link(self, mean_words: float = 2) -> str:
        return f'<a href="/">{self.words(mean_words)}</a>'

    def links(self, mean_words: float = 1) -> str:
        if self.maybe(0.3):
            return self.several(lambda: f"{self.link(mean_words)} | ", 6)
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(mean_words)}</li>', 6)}</ul>"
        )

    def blurb(self, mean_words: float) -> str:
        if self.maybe(0.5):
            return self.words(mean_words) + self.link() * self.maybe(0.3)
        return self.several(lambda: f"<p>{self.words(mean_words)}</p>", 2)

    def box(self, tag: str, names: str, content: str) -> str:
        tag = tag if self.semantic or tag == "form" else "div"
        is_named = self.named and (tag in ("div", "section") or self.maybe(0.5))
        name = (
            self.random.choice(names.split())
            if is_named
            else f"c{self.random.randrange(99)}"
        )
        return (
            f'<{tag} {self.random.choice(["class", "id"])}="{name}">{content}</{tag}>'
        )

    def comment(self) -> str:
        body = self.box("div", "comment-body text content", self.blurb(35))
        return self.box(
            self.random.choice(["article", "div"]), "comment item", self.link() + body
        )

    def clutter(self, probability: float, *kinds: str) -> str:
        heading = f"<h3>{self.words(1)}</h3>" * self.maybe(0.6)
        generators = {
            "header": lambda: self.random.choice(
                ["<h1>{}</h1>", "<div>{}</div>", "{}"]
            ).format(self.random.choice([self.link(), self.words(2)]))
            + self.clutter(0.5, "menu"),
            "menu": self.links,
            "sidebar": lambda: heading
            + self.links(5) * self.maybe(0.7)
            + self.blurb(25),
            "footer": lambda: self.blurb(12) + self.links() * self.maybe(0.4),
            "advert": lambda: self.blurb(12),
            "notice": lambda: self.blurb(20) + "<button>x</button>" * self.maybe(0.6),
            "comments": lambda: heading + self.several(self.comment, 5),
            "extras": lambda: self.links() if self.maybe(0.5) else self.blurb(4),
            "form": lambda: self.blurb(6)
            + "<label>xx</label><input><button>x</button>",
        }
        selected = [
            kind
            for kind in self.random.sample(kinds, len(kinds))
            if self.maybe(probability)
        ]
        return "".join(
            self.box(*BOILERPLATE[kind], generators[kind]()) for kind in selected
        )

    def main(self, tag: str, mean_words: float) -> str:
        text = self.words(
            mean_words
        ) + f" {self.link()} {self.words(mean_words / 2)}" * self.maybe(0.15)
        block = f"<{tag} {MAIN_TEXT_ATTRIBUTE}>{text}</{tag}>"
        for wrapper in self.wrappers * (tag == self.paragraph):
            block = f"<{wrapper}>{block}</{wrapper}>"
        return block

    def passage(self) -> str:
        def generate_table_row() -> str:
            return f"<tr>{self.several(lambda: self.main('td', 2), 3)}</tr>"

        generator_weights = {
            lambda: self.main(self.paragraph, self.wordiness): 24,
            lambda: self.main(self.paragraph, 1): 2,
            lambda: f"<blockquote>{self.main('p', self.wordiness)}</blockquote>": 0.5,
            lambda: f"<figure><img>{self.main('figcaption', 6)}</figure>": 0.5,
            lambda: self.main(self.random.choice(["h2", "h3"]), 4): 3,
            lambda: self.main(
                self.random.choice(["pre", "div", "blockquote"]), self.wordiness
            ): 2,
            lambda: f"<ul>{self.several(lambda: self.main('li', 6), 4)}</ul>": 2,
            lambda: f"<table>{self.several(generate_table_row, 3)}</table>": 1,
            lambda: f"<section>{self.several(self.passage, 4)}</section>": 1,
            lambda: f'<div style="display:none">{self.blurb(20)}</div>': 0.3,
            lambda: self.clutter(0.4, "advert", "sidebar", "notice", "form"): 2
            * self.named,
            lambda: f'<p class="sponsored">{self.words(12)}</p>': 0.3,
        }
        return self.random.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def article(self) -> str:
        title = self.main(self.random.choice(["h1"] * 5 + ["h2"]), 7) * self.maybe(0.85)
        if self.maybe(0.2):
            byline = self.clutter(0.5 * self.named, "extras")
            title = self.box("header", "entry-header", title + byline)
        passages = self.several(
            self.passage, self.random.choice([2, 8, 20])
        ) * self.maybe(0.9)
        body = self.main(self.paragraph, self.wordiness) + passages
        if self.maybe(0.3):
            body = self.box("div", ARTICLE_NAMES, body)
        body += self.clutter(
            0.12 * self.named, "extras", "footer", "menu", "comments", "sidebar"
        )
        tag = self.random.choice(["article"] * 4 + ["main", "div"])
        if self.maybe(0.05):
            lines = self.several(lambda: f"{self.words(self.wordiness)}<br>", 6)
            return self.box(tag, ARTICLE_NAMES, title + lines).replace(
                ">", f" {MAIN_TEXT_ATTRIBUTE}>", 1
            )
        return self.box(tag, ARTICLE_NAMES, title + body)

    def page(self) -> str:
        content = self.article() + self.clutter(0.35, "comments", "advert")
        if self.maybe(0.4):
            content = self.box(
                "main", ARTICLE_NAMES, self.clutter(0.15, "menu", "advert") + content
            )
        content = self.clutter(0.15, "sidebar") + content + self.clutter(0.4, "sidebar")
        while self.maybe(0.35):
            use_misleading_name = self.maybe(0.15) and "<h1" in content
            content = self.box(
                "div",
                SIDEBAR_LAYOUT_NAMES if use_misleading_name else WRAPPER_NAMES,
                content,
            )
        header = self.clutter(0.6, "header", "menu") + self.clutter(
            0.3, "notice", "advert", "form"
        )
        body = (
            header
            + content
            + self.clutter(0.15, "notice", "form")
            + self.clutter(0.85, "footer")
        )
        if self.maybe(0.04):
            body = self.several(lambda: self.main("p", self.wordiness), 5)
        elif self.maybe(0.03):
            body = f"<form>{body}</form>"
        return body if self.maybe(0.05) else f"<html><body>{body}</body></html>"
