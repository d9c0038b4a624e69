"""Invented, labelled pages that the block labeller learns from."""

from __future__ import annotations

import random

_SYLLABLES = "an be che der el fi go ha in jo ka lo mi no or pa qui re sa ti un ve wi xo yn zu".split()
#: Wrappers of article text, and of what is not part of an article.
_MAIN = ["article", "main", "div class=content", "div class='post body'", "div class=article-body", "section class=story",
         "div id=main-content", "div class=entry-content", "div class=text"]
_OTHER = {
    "menu": ["nav", "div class=menu", "ul class=navigation", "div class=breadcrumbs", "div id=nav"],
    "header": ["header", "div class=header", "div class=masthead", "div class=topbar", "div class=logo"],
    "footer": ["footer", "div class=footer", "div id=footer", "div class=copyright", "div class=legal"],
    "sidebar": ["aside", "div class=sidebar", "div class=related", "div class=widget", "section class=recommended"],
    "notice": ["div class='cookie notice'", "div class=banner", "div class=popup", "div role=alert", "div id=consent",
               "div class=newsletter", "div class=subscribe"],
    "advert": ["div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=promo",
               "aside class=advertisement"],
    "form": ["form", "form class=search", "form id=login", "div class=login"],
    "comments": ["div class=comments", "section id=comments", "div class=comment", "ol class=replies",
                 "div class=discussion"],
}


def _words(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _wrapped(rng: random.Random, wrapper: str, inner: str) -> str:
    tag = wrapper.split()[0]
    return f"<{wrapper}>{inner}</{tag}>"


def _boilerplate(rng: random.Random, kind: str) -> str:
    wrapper = rng.choice(_OTHER[kind])
    if kind == "menu" or rng.random() < 0.2:
        items = "".join(f"<li><a href=/>~{_words(rng, rng.randint(1, 2))}</a></li>" for _ in range(rng.randint(2, 7)))
        return _wrapped(rng, wrapper, f"<ul>{items}</ul>")
    texts = [f"~{_words(rng, rng.randint(2, 40))}" for _ in range(rng.randint(1, 4 if kind == "comments" else 2))]
    if kind == "form":
        return _wrapped(rng, wrapper, "".join(f"<label>{t}</label><input>" for t in texts) + "<button>~Go</button>")
    tag = rng.choice(["p", "div", "h3", "span"])
    return _wrapped(rng, wrapper, texts[0] if len(texts) == 1 else "".join(f"<{tag}>{t}</{tag}><br>" for t in texts))


def sample_page(rng: random.Random) -> str:
    """An invented page; every text block that is not part of the article starts with ``~``."""
    body = [f"<h1>{_words(rng, rng.randint(1, 9))}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.choice([1, 2, 3, 5, 8, 30])):
        text = _words(rng, rng.choice([1, 3, 12, 40, 90]))
        kind = rng.random()
        if kind < 0.75:
            body.append(f"<p>{text}</p>")
        elif kind < 0.85:
            body.append(f"<h2>{text}</h2>")
        elif kind < 0.92:
            body.append(f"<ul><li>{text}</li><li>{_words(rng, 4)}</li></ul>")
        else:
            body.append(f"<blockquote>{text}</blockquote>")
        if rng.random() < 0.08:
            body.append(_boilerplate(rng, rng.choice(["advert", "sidebar", "notice", "form"])))
    main = _wrapped(rng, rng.choice(_MAIN), "".join(body))
    if rng.random() < 0.3:
        main = _wrapped(rng, rng.choice(["div", "main", "div class=container", "div id=page"]), main)
    before = [k for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
    after = [k for k in ("comments", "sidebar", "advert", "notice", "footer", "menu") if rng.random() < 0.5]
    rng.shuffle(before)
    return "<body>" + "".join([*(_boilerplate(rng, k) for k in before), main, *(_boilerplate(rng, k) for k in after)]) + "</body>"
