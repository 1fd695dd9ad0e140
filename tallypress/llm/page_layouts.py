"""Generate training data for the block labeller, since input pages are unlabelled.

Pages that clearly mark their main content with ``<article>`` are weakly labelled from their markup. A sample may
cover only a few templates, so its text is also rendered into random synthetic layouts: with semantic tags, with
descriptive class names, with unknown or misleading names, and with no names. Layouts without reliable names
teach the labeller to rely on structure and context.
"""

import random
from collections.abc import Sequence
from html import escape

from tallypress.llm.html_blocks import (
    AMBIGUOUS_HINT_WORDS,
    BOILERPLATE_MASK,
    HEADING_MASK,
    HINT_WORDS,
    FLAGS,
    Block,
    extract_leaf_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

_HEADER_MASK = FLAGS["header"] | FLAGS["masthead"]
_BOILERPLATE_WORDS = " ".join(
    words for hint, words in HINT_WORDS.items() if hint not in ("content", "hidden")
).split()

# Common boilerplate phrases.
_LINK_TEXTS = "Home|About us|Contact|News|Log in|Privacy policy|Terms of use|Share|Read more|Next|Help|Shop".split(
    "|"
)
_NOTICES = (
    "We use cookies to improve your experience. By continuing you accept our privacy policy.",
    "Subscribe to our newsletter and never miss a story.",
    "Please enable JavaScript or update your browser.",
)

# Prefixes each block of a generated article, and is removed after the page is split into blocks.
_MAIN_TEXT_MARKER = "\ue000"


def self_labelled(blocks: list[Block]) -> LabelledPage | None:
    """Infer block labels from a page's markup, or return None if it is ambiguous.

    A heading inside a header can still count as main text.
    """
    if any(
        block.branch & (FLAGS["doubtful"] | FLAGS["replies"])
        for block in blocks
        if block.side == 0
    ):
        return None
    labels = [
        block.side == 0
        and not block.branch
        & BOILERPLATE_MASK
        & ~(_HEADER_MASK if block.own & HEADING_MASK else 0)
        for block in blocks
    ]
    return (
        (blocks, labels) if any(labels) and blocks[0].lead & FLAGS["article"] else None
    )


class SyntheticPageGenerator:
    """Embeds the given paragraphs in pages with random menus, notices, ads, sidebars, comments, forms and footers."""

    def __init__(self, paragraphs: Sequence[str], seed: int) -> None:
        self._paragraphs = [
            escape(text.replace(_MAIN_TEXT_MARKER, "?")).split()
            for text in [*paragraphs, *_NOTICES]
        ]
        self._random = random.Random(seed)
        self._style = "tags"
        self._unknown_names = 0.0

    def example(self) -> LabelledPage:
        """Generate a page and return its blocks, with labels marking those that are main text."""
        self._style = self._random.choice(
            ["tags", "tags", "tags", "classes", "classes", "bare"]
        )
        self._unknown_names = self._random.choice([0.0, 0.0, 0.4, 0.9])
        blocks = extract_leaf_blocks(self._page())
        labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *optional_parts) -> str:
        return "".join(
            make_part()
            for probability, make_part in optional_parts
            if self._chance(probability)
        )

    def _several(self, make_part, min_count: int, max_count: int) -> str:
        return "".join(
            make_part() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choice(self._paragraphs)[
                : self._random.randint(min_words, max_words)
            ]
        )

    def _sentence(self, max_words: int = 20) -> str:
        return self._words(4, max_words).rstrip(".,") + "."

    def _named(self, word: str) -> str:
        return self._random.choice(
            ['class="{}"'] * 4 + ['id="{}"', 'id="{}-box"', 'class="wide-{}"']
        ).format(word)

    def _region(self, hint: str, inner_html: str, tag: str = "div") -> str:
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if hint != "content" and self._chance(self._unknown_names):
            return "<{0}>{1}</{0}>".format(
                self._random.choice(["div", "section"]), inner_html
            )
        if self._style == "tags" and tag != "div" and self._chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = (
            tag
            if self._style == "tags" and tag != "div"
            else self._random.choice(["div", "div", "section"])
        )
        return f"<{tag} {self._named(self._random.choice(HINT_WORDS[hint].split()))}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str, probability: float) -> str:
        """Randomly wrap main content in an unnamed container, or in one with a misleading boilerplate class."""
        if not self._chance(probability) or _MAIN_TEXT_MARKER not in inner_html:
            return inner_html
        word = self._random.choice([self._random.choice(_BOILERPLATE_WORDS), "sidebar"])
        wrapper = self._random.choice(
            [
                "<div>{}</div>",
                "<form>{}</form>",
                f'<div class="{word}-right">{{}}</div>',
            ]
        )
        return wrapper.format(inner_html)

    def _loose(self, text: str) -> str:
        nested = (
            ['<div class="content"><p>{}</p></div>'] if self._style != "bare" else []
        )
        rare = "<{0}>{{}}</{0}>".format(
            self._random.choice(
                ["blockquote", "blockquote", "pre", "dd", "td", "figure"]
            )
        )
        return self._random.choice(
            ["{}", "{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", rare, *nested]
        ).format(text)

    def _link(self) -> str:
        return f'<a href="/">{self._random.choice(_LINK_TEXTS) if self._chance(0.3) else self._words(1, 5)}</a> '

    def _links(self) -> str:
        if self._chance(0.4):
            return self._several(self._link, 2, 8)
        return f"<ul>{self._several(lambda: f'<li>{self._link()}</li>', 2, 6)}</ul>"

    def _heading(self, text: str = "") -> str:
        return "<{0}>{1}</{0}>".format(
            self._random.choice(["h2", "h3", "h4"]), text or self._words(1, 4)
        )

    def _menu(self) -> str:
        return self._region("navigation", self._links(), "nav")

    def _masthead(self) -> str:
        site_name = "<{0}>{1}</{0}>".format(
            self._random.choice(["h1", "div", "p"]), self._words(1, 3)
        )
        tagline_and_menu = self._some(
            (0.3, lambda: self._loose(self._sentence(9))), (0.5, self._menu)
        )
        return self._region("masthead", site_name + tagline_and_menu, "header")

    def _notice(self) -> str:
        text = self._loose(
            self._random.choice(_NOTICES) if self._chance(0.5) else self._sentence(40)
        )
        button = self._some((0.6, lambda: "<button>Accept</button>"))
        return self._region(
            self._random.choice(["notice", "notice", "hidden"]),
            text + button,
            self._rarely("dialog"),
        )

    def _rarely(self, tag: str) -> str:
        return tag if self._chance(0.25) else "div"

    def _advert(self) -> str:
        text = self._sentence(30)
        if self._style != "bare" and self._chance(0.2):
            return self._random.choice(
                ['<p class="advert">{}</p>', '<div id="ad-unit-7">{}</div>']
            ).format(text)
        is_link = self._chance(0.7 if self._style == "bare" else 0.3)
        return self._region(
            "advert",
            self._loose(f'<a href="/">{text}</a>' if is_link else text),
            self._rarely("aside"),
        )

    def _sharing(self) -> str:
        has_links = self._style == "bare" or self._chance(0.7)
        return self._region(
            "sharing", self._links() if has_links else self._words(2, 8)
        )

    def _teaser(self) -> str:
        text = self._some((0.5, self._heading)) + self._loose(self._sentence(60))
        return (
            f"<article>{text}</article>"
            if self._style == "tags" and self._chance(0.3)
            else text
        )

    def _sidebar(self) -> str:
        inner_html = self._some(
            (0.6, self._heading), (0.6, self._teaser), (0.7, self._links)
        )
        return self._region("sidebar", inner_html, "aside")

    def _form(self) -> str:
        prompt = self._some(
            (0.3, self._heading), (0.5, lambda: f"<p>{self._sentence()}</p>")
        )
        field = (
            f"<label>{self._words(1, 3)}</label><select>{self._words(1, 9)}</select>"
        )
        return f"<form>{prompt}{field}<button>Send</button></form>"

    def _comment(self) -> str:
        author = self._some((0.6, lambda: f"<div>{self._words(1, 3)}</div>"))
        inner_html = (
            author
            + self._loose(self._sentence(120))
            + self._some((0.4, lambda: f"<div>{self._link()}</div>"))
        )
        if self._style == "tags" and self._chance(0.3):
            return f"<article>{inner_html}</article>"
        if self._chance(0.5):
            return self._region("discussion", inner_html)
        return self._random.choice(
            ["<div>{}</div>", "<ol><li>{}</ol>", "<p>{}</p>"]
        ).format(inner_html)

    def _comments(self) -> str:
        heading = self._random.choice(["", self._heading(), self._heading("Comments")])
        thread = self._several(self._comment, 1, self._random.choice([1, 1, 4, 12]))
        return self._region("discussion", heading + thread)

    def _imprint(self) -> str:
        return self._random.choice(["© {} All rights reserved.", "© {}", "{}"]).format(
            self._sentence(30)
        )

    def _footer(self) -> str:
        return self._region(
            "colophon",
            self._some((0.4, self._links)) + self._loose(self._imprint()),
            "footer",
        )

    def _paragraph(self) -> str:
        text = self._words(1, 8) if self._chance(0.15) else self._words(2000, 2000)
        return (
            _MAIN_TEXT_MARKER
            + text
            + self._some((0.15, lambda: f" {self._link()}{self._sentence()}"))
        )

    def _inset(self) -> str:
        item = _MAIN_TEXT_MARKER + "{}"
        template, min_rows, max_rows = self._random.choice(
            [
                ("<h2>#</h2>", 1, 1),
                ("<h3>#</h3>", 1, 1),
                ("<h4>#</h4>", 1, 1),
                ("<pre>#</pre>", 1, 1),
                ("<blockquote>#</blockquote>", 1, 1),
                ("<blockquote>|<p>#</p>|</blockquote>", 1, 2),
                ("<ul>|<li>#</li>|</ul>", 2, 5),
                ("<ol>|<li>#|</ol>", 2, 5),
                ("<dl>|<dt>#<dd>#|</dl>", 1, 2),
                ("<table>|<tr><th>#<td>#|</table>", 1, 3),
                ("<figure><figcaption>#</figcaption></figure>", 1, 1),
                ("<table><caption>#</table>", 1, 1),
                ("<details><summary>#</summary><p>#</details>", 1, 1),
                ("<h5>#</h5>", 1, 1),
                ("<h6>#</h6>", 1, 1),
                ("<header><h2>#</h2></header>", 1, 1),
                (
                    f"<h2 {self._named(self._random.choice(_BOILERPLATE_WORDS))}>#</h2>",
                    1,
                    1,
                ),
            ]
        )
        open_tag, row, close_tag = (
            template.split("|") if "|" in template else ("", template, "")
        )
        rows = self._several(
            lambda: row.replace("#", item).format(
                self._words(1, 14), self._words(1, 14)
            ),
            min_rows,
            max_rows,
        )
        return open_tag + rows + close_tag

    def _section(self) -> str:
        """Generate an article section whose id or class looks like boilerplate."""
        topic = self._random.choice([*AMBIGUOUS_HINT_WORDS, *["discussion"] * 4])
        id_attrs = [
            f'id="{topic}"',
            f'id="{topic}-work"',
            f'id="{self._random.choice(_BOILERPLATE_WORDS)}-matters"',
        ]
        paragraphs = self._several(
            lambda: f"<p>{self._paragraph()}</p>{self._some((0.15, self._inset))}", 1, 3
        )
        heading = self._heading(_MAIN_TEXT_MARKER + self._words(1, 4))
        if self._chance(0.2):
            return f"<div {self._random.choice(id_attrs)}>{heading}{paragraphs}</div>"
        attr = self._random.choice([*id_attrs, f'class="{topic}"'])
        return f"<section {attr}>{heading * self._chance(0.7)}{paragraphs}</section>"

    def _body(self) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 5
            + ["<div>{}</div>", "{}<br><br>", "<section><p>{}</p></section>"]
        )
        boilerplate = (
            (0.06, self._advert),
            (0.02, self._sidebar),
            (0.02, self._notice),
            (0.015, self._form),
        )
        extras = (
            (0.3, self._inset),
            (0.1 * (self._style != "bare"), self._section),
            (0.01, self._menu),
            *boilerplate,
        )
        max_paragraphs = self._random.choice([1, 3, 3, 6, 10, 20])
        body = self._several(
            lambda: template.format(self._paragraph()) + self._some(*extras),
            1,
            max_paragraphs,
        )
        return self._some((0.05, self._section)) + body

    def _headline(self, level: str) -> str:
        return self._some(
            (
                0.75,
                lambda: f"<{level}>{_MAIN_TEXT_MARKER}{self._words(1, 12)}</{level}>",
            )
        )

    def _article(self) -> str:
        """Generate an article. Nested boilerplate keeps descriptive names, as nothing else could distinguish it."""
        saved_unknown_names, self._unknown_names = self._unknown_names, 0.0
        level = self._random.choice(["h1", "h1", "h1", "h2"])
        headline = self._headline(level)
        if self._chance(0.15):
            headline = self._region("masthead", headline, "header")
        body = (
            self._body()
            if self._chance(0.7)
            else self._several(lambda: self._region("content", self._body()), 1, 2)
        )
        replies = (
            f"<section>{self._heading('Comments')}<p>{self._sentence(120)}</p></section>"
            * self._chance(0.04)
        )
        trailer = (
            self._some(
                (0.15, self._sharing), (0.08, self._footer), (0.12, self._comments)
            )
            + replies
        )
        self._unknown_names = saved_unknown_names
        if self._style == "tags" and self._chance(0.04):
            return f'<article class="post {self._random.choice(_BOILERPLATE_WORDS)}-on">{headline}{body}</article>'
        if self._style == "tags" and level == "h1" and self._chance(0.05):
            return f"<main>{self._headline(level)}<article>{body}{trailer}</article></main>"
        return self._region(
            "content",
            headline + body + trailer,
            self._random.choice(["article"] * 3 + ["main"]),
        )

    def _page(self) -> str:
        if self._chance(0.1):
            return (
                self._headline("h1") + self._body()
                if self._chance(0.5)
                else self._wrapped(self._article(), 0.3)
            )
        header = self._some(
            (0.3, self._notice),
            (0.5, self._masthead),
            (0.7, self._menu),
            (0.3, self._advert),
        )
        article = self._wrapped(self._some((0.95, self._article)), 0.1)
        main_column = (
            self._some((0.1, self._menu))
            + article
            + self._some((0.15, self._advert), (0.45, self._comments))
        )
        main_column = (
            self._region("content", main_column, "main")
            if self._chance(0.3)
            else main_column
        )
        columns = [
            self._some((0.2, self._sidebar)),
            main_column,
            self._some((0.35, self._sidebar), (0.2, self._form)),
        ]
        if self._chance(0.08):
            cells = (
                columns
                if self._chance(0.5)
                else [self._links(), self._headline("h1") + self._body()]
            )
            return f"<table><tr><td>{header}<tr><td>{'<td>'.join(cells)}<tr><td>{self._imprint()}</table>"
        page = (
            header
            + self._wrapped("".join(columns), 0.2)
            + self._some((0.8, self._footer), (0.15, self._notice))
        )
        return self._some((0.15, self._link)) + self._wrapped(page, 0.3)
