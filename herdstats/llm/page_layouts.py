"""Generate synthetic labelled training pages by embedding crawled paragraphs in random layouts with boilerplate."""

import html
import random
import string
from collections.abc import Callable, Sequence

from herdstats.llm.dom import MODIFIER_PREFIXES, AMBIGUOUS_WORDS, ROLE_TAGS, ROLE_WORDS

# Probabilities that a site marks an element's role with (a semantic tag, a descriptive class or id).
SITE_PROFILES = ((0.9, 0.3), (0.9, 0.9), (0.0, 0.95), (0.5, 0.6), (0.0, 0.0))
NEUTRAL_CLASSES = ("wrap", "container", "row", "col", "inner", "page", "box", "x1")


class PageLayout:
    """A random page built from ``paragraphs``. ``html`` is the markup and ``main`` lists the article's text blocks."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self.random = random.Random(seed)
        self.paragraphs = paragraphs
        self.words = [
            word for _ in range(20) for word in self.random.choice(paragraphs).split()
        ]
        self.tagging, self.naming = self.random.choice(SITE_PROFILES)
        self.main, self.filler = [], set()
        self.html = self._page()

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self._chance(probability) else ""

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def _other(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text that differs from every article block."""
        text = self._phrase(min_words, max_words)
        while text in self.main:
            text += "."
        self.filler.add(text)
        return html.escape(text)

    def _own(self, text: str) -> str:
        """Record ``text`` as an article block and render it, sometimes adding links, emphasis or inline boilerplate."""
        while text in self.filler:
            text += "."
        self.main.append(text)
        words = html.escape(text).split()
        for _ in range(self.random.choice((0, 0, 0, 1, 1, 3)) if len(words) > 5 else 0):
            i = self.random.randrange(len(words))
            tag = self.random.choice(("a", "a", "b", "em", "span"))
            words[i : i + 2] = [f"<{tag}>{' '.join(words[i : i + 2])}</{tag}>"]
        if self._chance(0.04):
            words.insert(self.random.randint(0, len(words)), self._intruder())
        return " ".join(words)

    def _coinage(self) -> str:
        """Generate a random site-specific identifier that carries no information about an element's role."""
        return "".join(self.random.choices(string.ascii_lowercase, k=7))

    def _role_word(self, *roles: str) -> str:
        return self.random.choice(
            " ".join(ROLE_WORDS[role] for role in roles or ROLE_WORDS).split()
        )

    def _intruder(self) -> str:
        """Render an advert or notice as an inline or custom element."""
        while (word := self._role_word("advert", "notice")) in AMBIGUOUS_WORDS:
            pass
        tag = self.random.choice(
            ("span", "span", "ins", "a", f"{self._coinage()}-{word}")
        )
        attrs = (
            ""
            if "-" in tag
            else self.random.choice((f' class="{word}"',) * 5 + (" hidden",))
        )
        return f"<{tag}{attrs}>{self._other(1, 25)} {self._coinage()}</{tag}>"

    def _section(self, render_body: Callable[[], str]) -> str:
        """Render an article section whose id resembles a boilerplate name."""
        anchor = self.random.choice(sorted(AMBIGUOUS_WORDS)) + self._maybe(
            0.6, lambda: f"-{self._coinage()}"
        )
        tag = self.random.choice(("section", "section", "div"))
        heading = self._maybe(0.8, lambda: f"<h2>{self._own(self._phrase(1, 4))}</h2>")
        return f'<{tag} id="{anchor}">{heading}{render_body()}</{tag}>'

    def _box(self, role: str | None, inner_html: str, named: bool = False) -> str:
        tag = (
            self.random.choice(ROLE_TAGS[role].split())
            if role in ROLE_TAGS and self._chance(self.tagging)
            else None
        )
        name = self.random.choice(NEUTRAL_CLASSES)
        if role and (
            named
            or self._chance(self.naming if tag else max(self.naming, self.tagging))
        ):
            name = self.random.choice(("", "", "", "site-", "post-")) + self._role_word(
                role
            )
        tag = tag or self.random.choice(("div", "div", "div", "section"))
        if not named and self._chance(0.15):
            return f'<{tag} id="{name}">{inner_html}</{tag}>'
        name += self._maybe(
            0.5, lambda: self._several(1, 4, lambda: f" {self._coinage()}")
        )
        if role == "content" and self._chance(0.3):
            name += self._several(
                1,
                2,
                lambda: f" {self.random.choice(MODIFIER_PREFIXES)}-{self._role_word()}",
            )
        return f'<{tag} class="{name}">{inner_html}</{tag}>'

    def _text(self, min_words: int, max_words: int) -> str:
        return self.random.choice(("{}", "<p>{}</p>", "<div>{}</div>")).format(
            self._other(min_words, max_words)
        )

    def _links(self, max_words: int = 2) -> str:
        item, wrapper = self.random.choice(
            (("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}"), ("<p>{}</p>", "{}"))
        )
        return wrapper.format(
            self._several(
                2, 7, lambda: item.format(f"<a>{self._other(1, max_words)}</a>")
            )
        )

    def _caption(self) -> str:
        return f"<h3>{self._other(1, 4)}</h3>"

    def _menu(self) -> str:
        return self._box(self.random.choice(("menu", "menu", "social")), self._links())

    def _header(self) -> str:
        brand = self.random.choice(
            ("<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>", "<p>{}</p>")
        ).format(self._other(1, 3))
        return self._box(
            "header",
            brand
            + self._maybe(0.3, lambda: self._text(3, 14))
            + self._maybe(0.6, self._menu),
        )

    def _footer(self) -> str:
        return self._box(
            "footer",
            self._maybe(0.4, self._links)
            + self._several(1, 2, lambda: self._text(3, 35)),
        )

    def _notice(self, named: bool = False) -> str:
        action = self.random.choice(
            ("", "<button></button>", f" <a>{self._other(1, 2)}</a>")
        )
        return self._box("notice", self._text(6, 50) + action, named)

    def _advert(self, named: bool = False) -> str:
        text = self.random.choice(
            (self._text(2, 45), self._text(2, 20), f"<a>{self._other(3, 15)}</a>")
        )
        return self._box("advert", text, named)

    def _form(self) -> str:
        fields = self._several(
            1, 2, lambda: f"<label>{self._other(1, 3)}</label><input>"
        )
        form = f"<form>{self._maybe(0.6, lambda: self._text(4, 30))}{fields}</form>"
        return self._box("form", self._caption() + form) if self._chance(0.4) else form

    def _sidebar(self, named: bool = False) -> str:
        renderers = (
            lambda: self._links(9),
            lambda: self._several(1, 2, lambda: self._text(10, 70)),
            self._advert,
        )
        widgets = self._several(
            1,
            3,
            lambda: self._maybe(0.6, self._caption) + self.random.choice(renderers)(),
        )
        return self._box("sidebar", widgets, named)

    def _comments(self, named: bool = False) -> str:
        byline = self.random.choice(
            ("<div><a>{}</a></div>", "<b>{}</b>", "<h4>{}</h4>", "<p>{}</p>", "")
        )
        role = self.random.choice(("comment", "comment", "content", None))

        def render_comment() -> str:
            body = self._several(1, 2, lambda: f"<p>{self._other(4, 90)}</p>")
            return self._box(role, byline.format(self._other(1, 4)) + body)

        inner_html = (
            self._maybe(0.7, self._caption)
            + self._several(1, 7, render_comment)
            + self._maybe(0.3, self._form)
        )
        return self._box("comment", inner_html, named)

    def _interruption(self) -> str:
        """Render in-article boilerplate that is identifiable only by its tag, attributes, links or form controls."""
        word = self._role_word("advert", "notice", "social")
        renderers = (
            lambda: self._advert(named=True),
            lambda: self._notice(named=True),
            lambda: self._sidebar(named=True),
            lambda: self._box(
                "sidebar", self._maybe(0.5, self._caption) + self._links(9)
            ),
            lambda: f"<aside>{self._text(5, 60)}</aside>",
            lambda: f"<footer>{self._text(3, 30)}</footer>",
            lambda: f'<p class="{word}">{self._other(3, 40)}</p>',
            lambda: f"<div hidden>{self._text(3, 40)}</div>",
            self._intruder,
            self._menu,
            self._form,
        )
        return self.random.choice(renderers)()

    def _passage(self, paragraph_template: str) -> str:
        def make_renderer(template: str, max_words: int) -> Callable[[], str]:
            return lambda: template.format(self._own(self._phrase(1, max_words)))

        def render_row() -> str:
            return f"<tr>{self._several(2, 3, make_renderer('<td>{}</td>', 4))}</tr>"

        extra_renderers = (
            make_renderer("<h2>{}</h2>", 8),
            make_renderer(f'<h2 id="{self._role_word()}">{{}}</h2>', 3),
            make_renderer(paragraph_template, 3),
            make_renderer("<blockquote><p>{}</p></blockquote>", 50),
            make_renderer("<pre>{}</pre>", 30),
            make_renderer("<figure><img><figcaption>{}</figcaption></figure>", 15),
            lambda: f"<ul>{self._several(2, 4, make_renderer('<li>{}</li>', 25))}</ul>",
            lambda: f"<table>{self._several(1, 2, render_row)}</table>",
        )
        text = paragraph_template.format(self._own(self.random.choice(self.paragraphs)))
        return (
            text
            + self._maybe(0.25, self.random.choice(extra_renderers))
            + self._maybe(0.12, self._interruption)
        )

    def _article(self) -> str:
        headlines = ("<h1>{}</h1>",) * 5 + (
            "<header><h1>{}</h1></header>",
            "<div><h1>{}</h1></div>",
            "<h2>{}</h2>",
        )
        headline = self._maybe(
            0.85,
            lambda: self.random.choice(headlines).format(
                self._own(self._phrase(1, 14))
            ),
        )
        paragraph_template = self.random.choice(
            ("<p>{}</p>",) * 5 + ("<div>{}</div>", "{}<br><br>")
        )
        max_passages = self.random.choice((1, 3, 6, 16))

        def render_passages() -> str:
            return self._several(
                1, max_passages, lambda: self._passage(paragraph_template)
            )

        role = self.random.choice(("content", None))
        body = (
            render_passages()
            if self._chance(0.6)
            else self._several(1, 3, lambda: self._box(role, render_passages()))
        )
        body += self._maybe(
            0.25, lambda: self._several(1, 3, lambda: self._section(render_passages))
        )
        body += self._maybe(0.15, lambda: self._comments(named=True))
        if self._chance(0.15):
            return headline + self._box("content", body)
        return (
            self._box("content", headline + body)
            if self._chance(0.93)
            else headline + body
        )

    def _page(self) -> str:
        before = [
            self._maybe(0.5, render)
            for render in (self._header, self._menu, self._notice, self._advert)
        ]
        after = [
            self._maybe(0.3, render)
            for render in (self._notice, self._advert, self._form, self._sidebar)
        ]
        self.random.shuffle(before)
        main_column = self._article() + self._maybe(0.5, self._comments)
        if self._chance(0.4):
            main_column = self._box(
                self.random.choice(("content", None)),
                self._maybe(0.3, self._menu) + main_column,
            )
        columns = self.random.sample([main_column, self._maybe(0.5, self._sidebar)], 2)
        layouts = (
            ("{}{}",) * 4
            + ("<div>{}{}</div>",) * 3
            + ('<div class="with-sidebar">{}{}</div>',)
        )
        middle = self.random.choice(
            (*layouts, "<table><tr><td>{}</td><td>{}</td></tr></table>")
        ).format(*columns)
        body = (
            "".join(before) + middle + "".join(after) + self._maybe(0.85, self._footer)
        )
        return self.random.choice(
            ("{}",) * 14 + ("<div>{}</div>",) * 5 + ("<form>{}</form>",)
        ).format(body)
