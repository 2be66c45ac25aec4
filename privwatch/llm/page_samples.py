"""Labelled pages to train the main-text extractor on.

The pages are made up by rules: an article in one of many usual containers,
among menus, headers, sidebars, notices, adverts, forms, comments and footers.
Their words are random letters, so that only mark-up and form can be learned.
"""

from __future__ import annotations

import random

ARTICLE = (
    '<article>', '<main>', '<main><article>', '<div class="content">', '<div id="main-content">', '<div class="post">',
    '<div class="entry-content">', '<div class="article-body">', '<section class="story">', '<div role="main">', '<div>',
)
ARTICLE_BLOCKS = ('<h1>', '<h2>', '<h3>', '<p>', '<p>', '<p>', '<p>', '<p>', '<blockquote>', '<ul><li>', '<ol><li>', '<pre>', '<table><tr><td>', '<figure><figcaption>')
#: Opening tags of each kind of boilerplate, and whether its text is links.
OUTSIDE = (
    ('<nav><ul><li>', True), ('<ul class="menu"><li>', True), ('<div class="nav-bar">', True), ('<div class="breadcrumb">', True),
    ('<header>', False), ('<header><h1>', False), ('<div id="header">', False), ('<div class="site-header"><p>', False),
    ('<aside>', False), ('<aside><ul><li>', True), ('<div class="sidebar"><p>', False), ('<div class="related"><ul><li>', True),
    ('<div class="cookie-notice"><p>', False), ('<div class="notice">', False), ('<div class="banner alert">', False), ('<div role="alert">', False),
    ('<div class="ad">', False), ('<div class="ads"><p>', False), ('<div class="advert"><p>', False), ('<div id="ad-top">', False), ('<div class="sponsored promo"><p>', False),
    ('<form><p>', False), ('<form><label>', False), ('<div class="newsletter subscribe"><p>', False), ('<div class="share social">', True),
    ('<div class="comments"><div class="comment"><p>', False), ('<section id="comments"><p>', False), ('<ol class="comment-list"><li><p>', False),
    ('<footer>', False), ('<footer><p>', False), ('<div class="footer">', False), ('<div class="copyright">', False),
)


def labelled_pages(count: int = 400, seed: int = 1) -> list[tuple[str, set[str]]]:
    """Pages as (html, texts of the blocks that belong to the article)."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = ["".join(r.choices("abcdefghijklmnopqrstuvwxyzéü", k=r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(made).capitalize()

    def element(tags: str, text: str) -> str:
        names = [t.split()[0].strip("<>") for t in tags.replace("><", ">|<").split("|")]
        return tags + text + "".join(f"</{n}>" for n in reversed(names))

    def boilerplate() -> str:
        tags, links = r.choice(OUTSIDE)
        parts = []
        for _ in range(r.choice((1, 1, 1, 2, 5))):
            text = words(1, 3) if links else words(1, 25) + r.choice((".", ".", "", "!"))
            if "foot" in tags and r.random() < 0.5:
                text = "© " + text
            parts.append(element(tags, f'<a href="/x">{text}</a>' if links or r.random() < 0.1 else text))
        return "".join(parts)

    pages = []
    for _ in range(count):
        article, texts = [], set()
        for i in range(r.choice((1, 2, 3, 5, 8, 13, 25))):
            tags = "<h1>" if i == 0 and r.random() < 0.7 else r.choice(ARTICLE_BLOCKS)
            text = words(1, 12) if tags[:2] == "<h" else words(1, 60) + r.choice((".", ".", ".", ""))
            texts.add(text)
            linked = f'{text[:-3]}<a href="/y">{text[-3:]}</a>' if r.random() < 0.1 else text
            article.append(element(tags, linked))
            if r.random() < 0.05:
                article.append(boilerplate())
        before, after = ("".join(boilerplate() for _ in range(r.randint(0, 5))) for _ in range(2))
        pages.append((f"<html><body>{before}{element(r.choice(ARTICLE), ''.join(article))}{after}</body></html>", texts))
    return pages
