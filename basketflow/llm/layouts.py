"""Training pages for the main-text model: invented layouts whose parts are known.

Page parts are written in the ways that sites commonly use, with semantic tags or with class names
and ids. Elements of the article carry the marker attribute ``data-main``, which the features ignore.
"""

from __future__ import annotations

import random

#: Names that sites give to the parts of a page.
MAIN = ["article", "content", "main", "post", "entry", "story", "body", "text", "main-content", "post-body",
        "article-body", "entry-content", "page-content", "story-text"]
BOILERPLATE = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "breadcrumbs", "navigation", "top-menu", "pagination", "tabs"],
    "header": ["header", "masthead", "site-header", "logo", "branding", "topbar", "banner"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal", "colophon"],
    "aside": ["sidebar", "aside", "related", "widget", "tags", "trending", "recommended", "author-box", "social", "share"],
    "div": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad", "cookie", "cookie-notice",
            "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe"],
    "form": ["form", "search", "login", "signup", "search-form", "contact-form"],
    "section": ["comments", "comment", "comment-list", "replies", "reply", "disqus", "discussion", "reader-comments"],
}


def _words(rng: random.Random, most: int) -> str:
    """Invented words, with a sentence end now and then."""
    sizes = [rng.randint(1, 9) for _ in range(max(1, int(most ** rng.random())))]
    return " ".join("x" * n + "." * (rng.random() < 0.12) for n in sizes)


def _named(rng: random.Random, names: list[str]) -> str:
    name = rng.choice(names)
    return rng.choice([f' class="{name}"', f' id="{name}"', f' class="{name} c{rng.randint(1, 99)}"', f' class="col {name}"'])


def _part(rng: random.Random, kind: str) -> str:
    names = BOILERPLATE[kind]
    semantic = kind not in ("div", "section") and rng.random() < 0.5
    tag = kind if semantic else "form" if kind == "form" else rng.choice(["div", "div", "section", "ul" if kind == "nav" else "div"])
    attributes = "" if semantic and rng.random() < 0.6 else _named(rng, names)
    if kind in ("nav", "aside") and rng.random() < 0.8:
        items = "".join(f'<li><a href="#">{_words(rng, 5)}</a></li>' for _ in range(rng.randint(2, 12)))
        inner = items if tag == "ul" else f"<ul>{items}</ul>"
    elif kind == "section":
        inner = "".join(f'<div class="{rng.choice(names)}"><p>{_words(rng, 90)}</p></div>' for _ in range(rng.randint(1, 5)))
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<p>{}</p><p><a href='#'>more</a></p>", "<div>{}</div>"]).format(_words(rng, 40))
    return f"<{tag}{attributes}>{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    title = f"<h1 data-main>{_words(rng, 12)}</h1>"
    # Some articles have a header of their own around the headline.
    blocks = [f"<header data-main>{title}</header>" if rng.random() < 0.12 else title] * (rng.random() < 0.7)
    for _ in range(int(25 ** rng.random())):
        kind = rng.random()
        if kind < 0.08:
            blocks.append(_part(rng, rng.choice(["div", "aside"])))
        elif kind < 0.16:
            blocks.append("<ul data-main>" + "".join(f"<li data-main>{_words(rng, 20)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
        elif kind < 0.26:
            tag = rng.choice(["h2", "h3", "blockquote", "pre", "div", "table"])
            blocks.append(f"<{tag} data-main>{_words(rng, 25)}</{tag}>")
        else:
            link = f' <a href="#">{_words(rng, 4)}</a>' * (rng.random() < 0.2)
            blocks.append(f"<p data-main>{_words(rng, 160)}{link}</p>")
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    name = _named(rng, MAIN) if tag in ("div", "section") or rng.random() < 0.3 else ""
    if tag in ("div", "section") and rng.random() < 0.1:
        name = ""
    return f"<{tag}{name} data-main>{''.join(blocks)}</{tag}>"


def training_pages(count: int = 1_000, seed: int = 5) -> list[str]:
    """``count`` pages with the parts of a site around one article each; a few have no article."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_part(rng, rng.choice(["nav", "header", "div", "form", "nav"])) for _ in range(rng.randint(0, 4))]
        after = [_part(rng, rng.choice(["footer", "aside", "section", "div", "form", "footer"])) for _ in range(rng.randint(0, 5))]
        middle = "".join([*before, _article(rng) if rng.random() < 0.97 else "", *after])
        for _ in range(rng.randint(0, 2)):
            middle = f'<div class="{rng.choice(["wrapper", "container", "page", "row", "site"])}" data-main>{middle}</div>'
        pages.append(f"<html data-main><head><title>x</title></head><body data-main>{middle}</body></html>")
    return pages
