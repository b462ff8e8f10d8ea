"""Labelled pages for training: common page layouts filled with random words.

The layouts are made up for training and hold what surrounds articles on real sites: menus,
headers, notices, adverts, sidebars, forms, reader comments and footers. Which words fill them does
not matter, since the extractor looks at tags, names, links, lengths and punctuation only.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# {line} is a short label, {text} a paragraph, {link} a linked label.
_AROUND = ("<article>{}</article>", "<main>{}</main>", "<main><article class='post'>{}</article></main>", "<div class='content'>{}</div>",
           "<div id='main-content'><div class='entry'>{}</div></div>", "<section class='story'>{}</section>", "<div>{}</div>", "{}")
_ARTICLE = ("<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{text}", "<p><b>{text}<br>", "<p>{line}</p>", "<h2>{line}</h2>", "<ul><li>{line}</li><li>{text}</li></ul>", "<blockquote>{text}</blockquote>",
            "<blockquote><p>{text}</p></blockquote>", "<pre>{text}</pre>", "<table><tr><td>{line}</td><td>{line}</td></tr></table>", "<p>{text} {link} {text}</p>", "<div>{text}</div>", "<ol><li>{text}</li></ol>")
_INSIDE = ("<div class='ad'>{text}</div>", "<aside><p>{text}</p></aside>", "<div class='share'>{link}{link}</div>", "<div class='related'><p>{line}</p><ul><li>{link}</li></ul></div>",
           "<div class='newsletter'><form><p>{text}</p><label>{line}</label><button>{line}</button></form></div>", "<div class='notice'>{text}</div>")
_BEFORE = ("<nav><ul><li>{link}</li><li>{link}</li><li>{link}</li></ul></nav>", "<header><div class='logo'>{link}</div><p>{line}</p></header>", "<header><h1>{line}</h1><p>{text}</p></header>", "<div class='menu'>{link} {link} {link}</div>",
           "<div class='cookie-notice'><p>{text}</p><button>{line}</button></div>", "<div class='ad'>{text}</div>", "<div class='banner ads'><p>{text}</p></div>", "<ul class='breadcrumbs'><li>{link}</li></ul>",
           "<div role='alert'>{text}</div>", "<form><label>{line}</label><input><button>{line}</button></form>", "<aside class='sidebar'><h3>{line}</h3><p>{text}</p><ul><li>{link}</li></ul></aside>", "<div class='notice'><p>{text}</p></div>")
_AFTER = ("<footer>&copy; {line} &middot; {text}</footer>", "<footer><p>{text}</p><ul><li>{link}</li></ul></footer>", "<div id='footer'>{text} {link}</div>", "<section class='comments'><h2>{line}</h2><div class='comment'><p>{text}</p></div><div class='comment'><p>{text}</p><p>{text}</p></div></section>",
          "<ol class='commentlist'><li><p>{text}</p></li><li>{text}</li></ol>", "<div id='comments'><article class='comment'><p>{text}</p></article></div>", "<aside><h3>{line}</h3><p>{text}</p></aside>", "<div class='sidebar'><p>{text}</p></div>",
          "<div class='ad'>{text}</div>", "<div class='related'><h3>{line}</h3><ul><li>{link}</li><li>{link}</li></ul></div>", "<form class='subscribe'><p>{text}</p><button>{line}</button></form>", "<nav class='pagination'>{link}{link}</nav>")


class _Filler:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def words(self, least: int, most: int) -> str:
        words = ["".join(self.rng.choices("abcdefghilmnoprstu", k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(least, most))]
        return " ".join(words).capitalize()

    def fill(self, layout: str, kept: list[str] | None = None) -> str:
        """Fill the places of a layout one by one; texts of the article go to ``kept``."""
        while "{" in layout:
            at = layout.index("{")
            kind = layout[at + 1: at + 5]
            if kind == "text":
                value = self.words(2, self.rng.choice((8, 30, 120))) + self.rng.choice("....,!:?")
            else:
                value = self.words(1, 6) + self.rng.choice(("", "", "."))
            if kind == "link":
                value = f"<a href='/x'>{value}</a>"
            layout = layout[:at] + value + layout[at + 6:]
        if kept is not None:
            kept.append(layout)
        return layout


def labelled_pages(count: int = 500, seed: int = 7) -> Iterator[tuple[str, str]]:
    """Pairs of a page and the HTML of its article alone, without anything that stands inside it."""
    rng = random.Random(seed)
    filler = _Filler(rng)
    for _ in range(count):
        kept: list[str] = []
        article = [filler.fill(rng.choice(("<h1>{line}</h1>", "<header><h1>{line}</h1></header>", "<h1>{text}</h1>")), kept)] if rng.random() < 0.9 else []
        for _ in range(rng.choice((1, 3, 8, 20))):
            article.append(filler.fill(rng.choice(_ARTICLE), kept))
            if rng.random() < 0.06:
                article.append(filler.fill(rng.choice(_INSIDE)))
        before = "".join(filler.fill(x) for x in rng.sample(_BEFORE, rng.randint(0, 5)))
        after = "".join(filler.fill(x) for x in rng.sample(_AFTER, rng.randint(0, 5)))
        yield f"<html><body>{before}{rng.choice(_AROUND).format(''.join(article))}{after}</body></html>", "\n".join(kept)
