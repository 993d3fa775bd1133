"""Labelled pages to train main-text extraction on.

Each layout is a page skeleton whose main text is marked with ``data-main``.
Its slots are filled with made-up words: ``{s}`` a short label, ``{l}`` a link,
``{t}`` a heading, ``{p}`` a paragraph, ``{n}`` a sentence or two, ``{c}`` a class name
that says nothing.  A slot in
``[[...]]`` is repeated a few times.  The text has no meaning on purpose; only
markup and the shape of the text can tell main text from the rest.
"""

from __future__ import annotations

import random
import re

LAYOUTS = (
    # News article with a banner advert.
    """<html><head><title>{t}</title></head><body><nav><ul>[[<li>{l}</li>]]</ul></nav><div class="ad">{n}</div>
    <article data-main><h1>{t}</h1>[[<p>{p}</p>]]</article><footer>&copy; {s} &middot; {n}</footer></body></html>""",
    """<body><header><h1>{s}</h1><p>{n}</p></header><nav>[[{l} ]]</nav><main><article data-main><h1>{t}</h1><p>{s}</p>[[<p>{p}</p>]]
    <h2>{t}</h2>[[<p>{p}</p>]]</article></main><aside><h3>{s}</h3><p>{n}</p>[[<p>{l}</p>]]</aside><footer><p>{n}</p></footer></body>""",
    # Blog built from named containers.
    """<body><div id="header"><a href="/">{s}</a> {n}</div><div id="menu">[[<div class="menu-item">{l}</div>]]</div>
    <div id="content"><div class="post" data-main><h2>{t}</h2>[[<p>{p}</p>]]<blockquote>{p}</blockquote><p>{n}</p></div>
    <div class="comments" id="comments"><h3>{s}</h3>[[<div class="comment"><b>{s}</b><p>{p}</p></div>]]</div></div>
    <div id="sidebar" class="sidebar widget">[[<p>{n}</p>]]</div><div id="footer">{n}</div></body>""",
    # Comments that are articles themselves, a consent notice and a newsletter form.
    """<body><div class="cookie-notice banner" role="alert"><p>{n}</p><button>{s}</button></div><nav>[[{l}]]</nav><main>
    <article><h1 data-main>{t}</h1><div class="entry-content" data-main>[[<p>{p}</p>]]<ul>[[<li>{n}</li>]]</ul>[[<p>{n}</p>]]</div>
    <div class="share social">[[{l} ]]</div></article><form class="newsletter subscribe"><p>{n}</p><label>{s}</label><button>{s}</button></form>
    <section class="comments">[[<article class="comment"><h4>{s}</h4><p>{p}</p></article>]]</section></main><footer>[[<p>{l}</p>]]{n}</footer></body>""",
    # Adverts, notices and related links inside the article.
    """<body><header class="site-header"><p>{s}</p></header><article><h1 data-main>{t}</h1>[[<p data-main>{p}</p>]]<div class="ad advert sponsored">{n}</div>
    <p data-main>{p}</p><aside class="related"><h3>{s}</h3><p>{n}</p></aside>[[<p data-main>{p}</p>]]<div class="notice"><p>{n}</p></div>
    <form><p>{n}</p><input name="q"><button>{s}</button></form><h2 data-main>{t}</h2><p data-main>{n}</p></article><footer>{s} {n}</footer></body>""",
    # Tables as page frame, and a table as part of the text.
    """<body><table><tr><td class="nav">[[{l}<br>]]</td><td class="text" data-main><h1>{t}</h1>[[<p>{p}</p>]]</td><td class="right ads">{n}</td></tr></table><div class="copyright">&copy; {n}</div></body>""",
    """<body><nav>[[{l}]]</nav><article data-main><h1>{t}</h1><p>{p}</p><table><tr><th>{s}</th><th>{s}</th></tr>[[<tr><td>{s}</td><td>{s}</td></tr>]]</table>
    <p>{p}</p><ol>[[<li>{p}</li>]]</ol><pre>{n}</pre><figure><figcaption>{n}</figcaption></figure><dl><dt>{s}</dt><dd>{n}</dd></dl></article><footer>{n}</footer></body>""",
    # Short article, long boilerplate.
    """<body><header><p>{p}</p></header><nav><ul>[[<li>{l}</li>]]</ul></nav><article data-main><h1>{t}</h1><p>{n}</p></article><aside class="sidebar">[[<p>{p}</p>]]</aside>
    <div class="disclaimer notice">{p}</div><footer><p>{p}</p>[[<p>{n}</p>]]</footer></body>""",
    """<body><div class="top-bar promo">{p}</div><div class="navbar"><ul>[[<li>{l}</li>]]</ul></div><div class="main"><div class="article-body story" data-main><h1>{t}</h1>[[<div>{p}</div>]]</div>
    <div class="popular recommended">[[<p>{n}</p>]]</div><div id="disqus_thread" class="reader-comments responses"><p>{p}</p><p>{p}</p></div></div><div class="bottom footer">{n}</div></body>""",
    # Sections with their own headers and footers.
    """<body><header>{s}</header><section class="breadcrumbs">[[{l} ]]</section><main data-main><h1>{t}</h1><section><h2>{t}</h2>[[<p>{p}</p>]]</section>
    <section><h3>{s}</h3>[[<p>{n}</p>]]</section></main><section class="ads advertisement">{p}</section><dialog class="popup modal"><p>{n}</p></dialog><footer>{n}</footer></body>""",
    # Plain containers, or ones whose names say nothing.
    """<body><div>[[{l} ]]</div><div data-main><h1>{t}</h1>[[<p>{p}</p>]]</div><div>&copy; {s}</div></body>""",
    """<head><title>{t}</title><h1 data-main>{t}</h1>[[<p data-main>{p}</p>]]""",
    """<ul>[[<li>{l}</li>]]</ul><div class="{c}" data-main><h2>{t}</h2>[[<p>{p}</p>]]<ul>[[<li>{n}</li>]]</ul></div><div class="footer">{n}</div>""",
    """<body><nav>[[{l}]]</nav><div id="{c}"><div class="{c} {c}" data-main>{p}<br><br>{p}</div></div><footer>{n}</footer></body>""",
    """<body><div class="{c}"><a href="/">{s}</a></div><section class="{c}" data-main><h1>{t}</h1>[[<div>{p}</div>]]</section><div class="comments">[[<p>{p}</p>]]</div></body>""",
    """<body><div class="{c}" data-main>{n}<br><br>{p}</div></body>""",
)

SYLLABLES = "ka lo mi ren tas ul ve dor in es pa qui sho be tra nu gel or wi fa".split()


def training_pages(each: int = 12, seed: int = 1) -> list[str]:
    """``each`` filled copies of every layout, the same ones for the same ``seed``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high)))

    def sentences(low: int, high: int) -> str:
        return " ".join(words(3, 14).capitalize() + "." for _ in range(rng.randint(low, high)))

    def paragraph() -> str:
        # Main text may hold separators too, as in a table copied as text.
        text = sentences(1, 12)
        return rng.choice(["", "<b>"]) + (text.replace(" ", " | ") if rng.random() < 0.1 else text)

    slots = {
        "s": lambda: words(1, 3), "t": lambda: words(2, 12).capitalize() + rng.choice(["", "", "."]),
        "l": lambda: f'<a href="/{words(1, 1)}">{words(1, 3)}</a>', "c": lambda: words(1, 1), "n": lambda: sentences(1, 3), "p": paragraph,
    }

    def fill(layout: str) -> str:
        repeated = re.sub(r"\[\[(.*?)\]\]", lambda m: m[1] * rng.randint(1, 7), layout, flags=re.S)
        return re.sub(r"\{(\w)\}", lambda m: slots[m[1]](), repeated)

    return [fill(layout) for _ in range(each) for layout in LAYOUTS]
