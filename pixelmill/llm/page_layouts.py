"""Made-up web pages with known main text, to teach the page extractor what layouts look like."""

from __future__ import annotations

from random import Random

MAIN = "content post entry article story main body text page single prose markdown document blog news".split()
#: Element names and class or id names of what surrounds an article.
AROUND = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs toolbar tabs links"),
    "header": ("header div", "header masthead top logo branding site title"),
    "footer": ("footer div", "footer bottom copyright legal colophon credits"),
    "sidebar": ("aside div section", "sidebar widget related aside rail recommended popular trending secondary"),
    "advert": ("div ins aside section", "ad ads advert advertisement sponsor sponsored promo banner adsense commercial"),
    "notice": ("div section aside", "cookie consent notice popup modal newsletter subscribe alert gdpr overlay paywall"),
    "comments": ("section div ol", "comments comment reply replies respond discussion disqus thread"),
    "form": ("form", "search login signup form contact subscribe"),
    "share": ("div ul", "share social sharing follow buttons tags author meta pagination"),
}


def page(rng: Random) -> str:
    """One page; ``data-main`` marks where the main text starts and where something else is inside it."""
    def words(low: int, high: int) -> str:
        out = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice([".", ","]) if rng.random() < 0.12 else w for w in out).capitalize() + rng.choice([".", ""])

    def names(options: str) -> str:
        if rng.random() < 0.25:
            return ""
        chosen = rng.sample(options.split(), rng.choice([1, 1, 2]))
        return f' {rng.choice(["class", "class", "id"])}="{rng.choice(["-", " ", "_"]).join(chosen)}"'

    def marked(text: str) -> str:
        """Running text with links and emphasis on some of its words, or all of it."""
        if rng.random() < 0.5:
            return text
        parts = text.split(" ")
        for _ in range(rng.choice([1, 1, 2, 5])):
            at, tag = rng.randrange(len(parts)), rng.choice(["a href='/x'", "a href='/x'", "a href='/x'", "em", "b"])
            end = at + rng.choice([1, 2, 4, len(parts)])
            parts[at:end] = [f"<{tag}>{' '.join(parts[at:end])}</{tag.split()[0]}>"]
        return " ".join(parts)

    def around(kind: str) -> str:
        tags, options = AROUND[kind]
        tag = rng.choice(tags.split())
        label = names(options) if tag not in ("div", "section") else names(options) or f' class="{options.split()[0]}"'
        if kind in ("menu", "share") or kind in ("footer", "sidebar", "header") and rng.random() < 0.4:
            links = "".join(f"<li><a href='/x'>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 9)))
            inner = links if tag == "ul" else f"<ul>{links}</ul>"
        elif kind == "form":
            inner = f"<label>{words(1, 4)}</label><input name=q><button>{words(1, 2)}</button>"
        elif kind == "comments":
            inner = f"<h3>{words(1, 3)}</h3>" + "".join(
                f"<{t}{names('comment reply')}><p>{marked(words(3, 50))}</p></{t}>" for t in rng.choices(["div", "li", "article"], k=rng.randint(1, 5)))
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<span>{}</span>", "<h4>{}</h4>", "<p>{}</p><p>{}</p>"]).format(marked(words(2, 25)), marked(words(2, 15)))
        return f'<{tag}{label} data-main="0">{inner}</{tag}>'

    def linked(low: int, high: int) -> str:
        """References or further reading: items that are links, some with more text."""
        items = "".join(f"<li><a href='/x'>{words(1, 12)}</a>{rng.choice(['', ' ' + words(1, 12)])}</li>" for _ in range(rng.randint(low, high)))
        return f"<{(t := rng.choice(['ol', 'ul']))}>{items}</{t}>"

    blocks = [f"<h1>{marked(words(1, 12))}</h1>"] if rng.random() < 0.8 else []
    sizes = rng.choice([[(1, 3), (5, 30), (30, 120), (60, 250)], [(1, 3), (2, 8), (5, 20)]])  # some articles are short
    for _ in range(rng.randint(1, 14)):
        text = marked(words(*rng.choice(sizes)))
        if rng.random() < 0.12:
            caption = rng.choice(["<figcaption>{}</figcaption>", "<figcaption><p>{}</p></figcaption>"]).format(marked(words(2, 25)))
            blocks.append(rng.choice([f"<figure><img src='/x'>{caption}</figure>", f"<h2>{words(1, 3)}</h2>{linked(1, 9)}", linked(2, 5)]))
        blocks.append(rng.choices([f"<p>{text}</p>", f"<p><b>{words(1, 9)}<br><p>{text}</p>", f"<h2>{words(1, 6)}</h2>", f"<div>{text}</div>",
                                   f"<ul><li>{text}</li><li>{words(1, 20)}</li></ul>", f"<blockquote><p>{text}</p></blockquote>",
                                   f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>", f"<pre>{text}</pre>"],
                                  [60, 10, 8, 6, 6, 4, 3, 3])[0])
    if rng.random() < 0.3:
        blocks.insert(rng.randint(0, len(blocks)), around(rng.choice(["advert", "share", "notice", "sidebar"])))
    if rng.random() < 0.2:
        blocks.append(around("comments"))
    if rng.random() < 0.2 and blocks[0].startswith("<h1"):
        blocks[0] = f"<header>{blocks[0]}</header>"
    tag = rng.choice(["article", "article", "main", "div", "section"])
    label = names(" ".join(MAIN))
    if tag in ("div", "section"):
        label = label or f' class="{rng.choice(MAIN)}"'
    main = f'<{tag}{label} data-main="1">{"".join(blocks)}</{tag}>'
    before = [around(k) for k in ("menu", "header", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
    after = [around(k) for k in ("sidebar", "comments", "share", "advert", "footer", "notice", "menu") if rng.random() < 0.4]
    rng.shuffle(before)
    inner = "".join([*before, main, *after])
    if rng.random() < 0.4:
        inner = f'<div{names("wrapper container page site layout")}>{inner}</div>'
    return f"<html><head><title>{words(1, 8)}</title></head><body>{inner}</body></html>"
