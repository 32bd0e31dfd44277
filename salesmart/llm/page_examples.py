"""Labelled web pages for the main-text model.

Pages are put together from parts whose role is known by construction: a frame,
a body of text under one of several names, and menus, notices, adverts and so on
around and inside it. ``state`` attributes carry the labels.
"""

from __future__ import annotations

import random
import re

#: Elements and class names that hold the main text.
TEXT_PARTS = (
    "article", "main", "section", "div", "td", "article post", "main content", "section story",
    "div content", "div main", "div post content", "div entry content", "div article body",
    "div story text", "div page content", "div text", "div entry", "div post body",
)

#: Elements and class names of everything else on a page.
OTHER_PARTS = (
    "nav", "div menu", "ul nav", "ul menu", "div navigation", "div navbar", "div breadcrumb",
    "div breadcrumbs", "div pagination", "div pager", "header", "div header", "div site header",
    "div masthead", "div topbar", "footer", "div footer", "div site footer", "div copyright",
    "div legal", "aside", "div sidebar", "div side", "div aside", "div widget", "div ad", "div ads",
    "div advert", "div advertisement", "div adsense", "div banner", "div sponsor", "div sponsored",
    "div promo", "div promotion", "section ad", "p ad", "div notice", "div cookie", "div cookies",
    "div cookie banner", "div consent", "div gdpr", "div alert", "div popup", "div modal",
    "div overlay", "dialog", "form", "form search", "div form", "div search", "div login",
    "div newsletter", "div subscribe", "div signup", "div comments", "section comments",
    "div comment", "ol comments", "ul comment list", "article comment", "div replies", "div reply",
    "div disqus", "div respond", "div share", "div sharing", "div social", "div related",
    "section related", "div recommended", "div toolbar", "menu", "button", "select", "fieldset",
    "noscript", "template",
)

_PLAIN = "time people world water house story paper river music light garden letter".split()


def _sentence(draw: random.Random, most: int) -> str:
    return " ".join(draw.choices(_PLAIN, k=draw.randint(1, most))).capitalize() + "."


def _part(name: str, state: str, inside: str) -> str:
    tag, _, names = name.partition(" ")
    return f'<{tag} state="{state}" class="{names}">{inside}</{tag}>'


def _other(draw: random.Random) -> str:
    shape = draw.randrange(4)
    if shape == 0:
        inside = "<ul>" + "".join(f"<li><a>{_sentence(draw, 2)}</a></li>"
                                  for _ in range(draw.randint(2, 8))) + "</ul>"
    elif shape == 1:
        inside = "".join(f"<p>{_sentence(draw, 40)}</p>" for _ in range(draw.randint(1, 4)))
    elif shape == 2:
        inside = f"<h3>{_sentence(draw, 4)}</h3><div><p>{_sentence(draw, 30)}</p></div>"
    else:
        inside = _sentence(draw, 15)
    return _part(draw.choice(OTHER_PARTS), "other", inside)


def _text(draw: random.Random) -> list[str]:
    parts = [f"<h1>{_sentence(draw, 8)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.randint(1, 9)):
        line = _sentence(draw, 60)
        shape = draw.randrange(12)
        parts.append(
            f"<h2>{_sentence(draw, 6)}</h2>" if shape == 0 else
            f"<ul><li>{line}</li><li>{_sentence(draw, 9)}</li></ul>" if shape == 1 else
            f"<blockquote><p>{line}</p></blockquote>" if shape == 2 else
            f"<p>{line} <a>{_sentence(draw, 3)}</a> {_sentence(draw, 9)}</p>" if shape == 3 else
            f"<p><b>{line}</b> <em>{_sentence(draw, 3)}</em></p>" if shape == 4 else
            f"<table><tr><td>{_sentence(draw, 3)}</td><th>{_sentence(draw, 3)}</th></tr></table>"
            if shape == 5 else
            f"<div><p>{line}</p></div>" if shape == 6 else
            f"<pre><code>{_sentence(draw, 9)}</code></pre>" if shape == 7 else f"<p>{line}</p>")
        if draw.random() < 0.08:
            parts.append(_other(draw))
    return parts


def labelled_pages(number: int = 1500, seed: int = 11) -> list[str]:
    draw = random.Random(seed)
    pages = []
    for _ in range(number):
        text = _text(draw)
        if draw.random() < 0.1:  # without an element around the text
            middle = "".join(part if "state=" in part else part.replace(">", ' state="text">', 1)
                             for part in text)
        else:
            middle = _part(draw.choice(TEXT_PARTS), "text", "".join(text))
        for _ in range(draw.randrange(3)):  # frames around the text
            before = _other(draw) if draw.random() < 0.4 else ""
            middle = f'<div class="{draw.choice(("", "wrapper", "container", "page"))}">{before}{middle}</div>'
        before = "".join(_other(draw) for _ in range(draw.randint(1, 5)))
        after = "".join(_other(draw) for _ in range(draw.randint(1, 5)))
        page = f'<html state="frame"><body>{before}{middle}{after}</body></html>'
        # On half of the pages names say nothing, as on sites that generate them.
        pages.append(page if draw.random() < 0.5 else re.sub('class="[^"]*"', "", page))
    return pages
