"""Labelled web pages to train the extraction of main text on.

The pages are made up for training: common layouts filled with invented words.  Elements of
the main text carry the attribute ``data-main``, which the features never look at.
"""

from __future__ import annotations

import random

_SYLLABLES = "ba co de fi gu la me no pi ra se ti vo an er in on st th qu ä é ñ".split()

# Elements around an article in common layouts.
_ARTICLE = [
    "article", "article", "main", 'div class="article-body"', 'div class="post-content"', 'div class="entry-content"',
    'div id="content"', 'section class="story"', 'div class="text"', "div", 'div role="main"', 'td class="content"',
]

# Blocks that aren't main text: opening and closing markup, what repeats in it, and how many words a piece has.
_AROUND = {
    "before": [
        ("<nav><ul>", '<li><a href="/x">{}</a></li>', "</ul></nav>", (1, 3)),
        ('<div class="menu">', '<a href="/x">{}</a> | ', "</div>", (1, 2)),
        ('<div id="navigation"><ul>', '<li><a href="/x">{}</a></li>', "</ul></div>", (1, 3)),
        ('<header><h1><a href="/">', "{} ", "</a></h1></header>", (1, 3)),
        ("<header>", "<p>{}</p>", "</header>", (3, 12)),
        ('<div class="header">', "<p>{}</p>", "</div>", (2, 9)),
        ('<div class="cookie-notice">', "<p>{}.</p>", "<button>Ok</button></div>", (8, 30)),
        ('<div class="notice">', "{}. ", "</div>", (5, 30)),
        ('<div class="alert banner">', "<p>{}.</p>", "</div>", (5, 25)),
        ('<div class="breadcrumbs">', '<a href="/x">{}</a> &gt; ', "</div>", (1, 2)),
        ('<div class="ad">', "{}. ", "</div>", (5, 40)),
        ('<form action="/search">', "<label>{}</label><input>", "</form>", (1, 4)),
    ],
    "inside": [
        ('<div class="ad">', "{}. ", "</div>", (5, 40)),
        ('<div class="advert">', "<p>{}.</p>", "</div>", (5, 30)),
        ('<aside class="related"><ul>', '<li><a href="/x">{}</a></li>', "</ul></aside>", (3, 9)),
        ('<div class="share">', '<a href="/x">{}</a> ', "</div>", (1, 2)),
        ('<form class="newsletter">', "<p>{}.</p>", "<input></form>", (5, 15)),
    ],
    "after": [
        ("<footer>", "<p>&copy; {}</p>", "</footer>", (3, 25)),
        ("<footer>&copy; www.example.org &middot; ", "{}. ", "</footer>", (4, 25)),
        ('<div class="footer">', "<p>{}</p>", "</div>", (3, 20)),
        ("<aside>", "<p>{}.</p>", "</aside>", (5, 40)),
        ('<div class="sidebar"><h3>Top</h3>', '<p><a href="/x">{}</a></p>', "</div>", (3, 12)),
        ('<div id="sidebar">', "<p>{}.</p>", "</div>", (5, 30)),
        ('<section class="comments"><h3>Comments</h3>', "<p>{}.</p>", "</section>", (5, 60)),
        ('<div id="comments">', '<div class="comment"><b>Ana</b><p>{}.</p></div>', "</div>", (5, 60)),
        ('<ol class="comment-list">', "<li><p>{}.</p></li>", "</ol>", (5, 50)),
        ('<div class="ad">', "{}. ", "</div>", (5, 40)),
        ('<form id="reply">', "<p>{}</p><textarea></textarea>", "</form>", (3, 9)),
        ('<div class="promo"><h4>', "{} ", "</h4></div>", (4, 12)),
    ],
}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _around(rng: random.Random, where: str) -> str:
    start, piece, end, (low, high) = rng.choice(_AROUND[where])
    return start + "".join(piece.format(_words(rng, low, high)) for _ in range(rng.randint(1, 6))) + end


def _article(rng: random.Random) -> str:
    parts = [f"<h1 data-main>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12])):
        kind = rng.random()
        text = ". ".join(_words(rng, 1, 25) for _ in range(rng.randint(1, 6))) + rng.choice([".", ".", ".", "", "!!", " &amp;&amp;"])
        if rng.random() < 0.15:
            text = text.upper()
        if kind < 0.75:
            parts.append(f"<p data-main>{rng.choice(['', '', '<b>'])}{text}{rng.choice(['</p>', '</p>', '<br>'])}")
        elif kind < 0.82:
            parts.append(f"<h2 data-main>{_words(rng, 2, 8)}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li data-main>{_words(rng, 2, 15)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote data-main>{text}</blockquote>")
        elif kind < 0.95:
            parts.append(f'<p data-main>{_words(rng, 3, 20)} <a href="/x">{_words(rng, 1, 4)}</a> {text}</p>')
        else:
            parts.append(_around(rng, "inside"))
    tag = rng.choice(_ARTICLE)
    return f"<{tag}>{''.join(parts)}</{tag.split()[0]}>"


def labelled_pages(n: int = 400, seed: int = 7) -> list[str]:
    """``n`` pages whose main elements carry ``data-main``."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        body = [_around(rng, "before") for _ in range(rng.randint(0, 4))]
        body += [_article(rng)] if rng.random() < 0.97 else []
        body += [_around(rng, "after") for _ in range(rng.randint(0, 4))]
        inner = "".join(body)
        if rng.random() < 0.4:
            inner = f'<div class="{rng.choice(["wrapper", "page", "container", "site"])}">{inner}</div>'
        pages.append(f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{inner}</body></html>")
    return pages
