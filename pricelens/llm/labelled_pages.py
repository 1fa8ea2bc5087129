"""Labelled web pages to train text extraction on.

The pages are put together by rule from parts that are common on the web, with
made-up words.  Elements of the main text have the attribute data-main.
"""

from __future__ import annotations

import random
import re

#: Names that sites give to the parts of a page around its main text.
OTHER_NAMES = {
    "menu": "menu nav navigation navbar topnav breadcrumb breadcrumbs pagination pager skip links categories",
    "header": "header masthead topbar branding logo tagline site",
    "footer": "footer copyright legal bottom colophon imprint credits",
    "sidebar": "sidebar widget related recommended popular trending rail aside more teaser",
    "notice": "cookie cookies consent gdpr privacy notice alert banner popup modal overlay newsletter subscribe paywall warning",
    "advert": "ad ads advert advertisement adsense sponsored sponsor promo promotion affiliate",
    "share": "share sharing social follow toolbar",
    "comments": "comments comment replies reply discussion responses disqus thread feedback reviews respond",
    "form": "form search login signup contact register",
}
#: Names of the elements that hold the main text.
MAIN_NAMES = "article content post entry story main body text page blog news"

#: {t}: running text, {s}: a few words, {l}: a link, {name}: a name of that kind.
OTHER = (
    ("menu", "<nav><ul><li>{l}</li><li>{l}</li><li>{l}</li></ul></nav>"),
    ("menu", '<div class="{name}"><ul><li>{l}</li><li>{l}</li></ul></div>'),
    ("menu", '<ul id="{name}"><li>{l}<li>{l}<li>{l}</ul>'),
    ("menu", '<div class="{name}">{l} | {l} | {l}</div>'),
    ("header", "<header><h1>{s}</h1><p>{t}</p></header>"),
    ("header", "<header>{l}<p>{s}</p></header>"),
    ("header", '<div id="{name}"><h2>{s}</h2><p>{t}</p></div>'),
    ("footer", "<footer>&copy; {s} &middot; {t}</footer>"),
    ("footer", "<footer><p>{t}</p><ul><li>{l}</li><li>{l}</li></ul></footer>"),
    ("footer", '<div class="{name}"><p>&copy; 2020 {s}</p>{l}</div>'),
    ("sidebar", "<aside><h3>{s}</h3><p>{t}</p></aside>"),
    ("sidebar", "<aside>{t}</aside>"),
    ("sidebar", '<div class="{name}"><h3>{s}</h3><p>{t}</p><ul><li>{l}</li></ul></div>'),
    ("notice", '<div class="{name}">{t}</div>'),
    ("notice", '<div id="{name}" role="alert"><p>{t}</p>{l}</div>'),
    ("notice", '<section class="{name}"><h2>{s}</h2><p>{t}</p></section>'),
    ("advert", '<div class="{name}">{t}</div>'),
    ("advert", '<div class="{name}"><p>{t}</p>{l}</div>'),
    ("advert", '<aside class="{name}"><a href="/x">{t}</a></aside>'),
    ("share", '<div class="{name}">{l} {l}</div>'),
    ("comments", '<div id="{name}"><h3>{s}</h3><div class="{name}"><p>{t}</p></div><div class="{name}"><p>{t}</p></div></div>'),
    ("comments", '<section class="{name}"><article class="{name}"><p>{t}</p></article><p>{t}</p></section>'),
    ("comments", '<ol class="{name}"><li><p>{s}</p><p>{t}</p></li><li>{t}</li></ol>'),
    ("form", "<form><label>{s}</label><input><p>{t}</p></form>"),
    ("form", '<form class="{name}"><h3>{s}</h3>{t}<input></form>'),
    ("form", '<div class="{name}"><p>{t}</p><label>{s}</label></div>'),
)
MAIN = ("<p>{t}</p>", "<p>{t}</p>", "<p>{t}</p>", "<p>{s}</p>", "<p>{t}<br>{t}</p>", "<p><b>{t}<br>", "<p>{t} {l} {t}</p>", "<h2>{s}</h2>",
        "<h3>{t}</h3>", "<blockquote><p>{t}</p></blockquote>", "<ul><li>{t}</li><li>{s}</li></ul>", "<ol><li>{t}<li>{t}</ol>",
        "<pre>{t}</pre>", "<table><tr><th>{s}</th><td>{s}</td></tr></table>", "<div>{t}</div>", "<section><h2>{s}</h2><p>{t}</p></section>",
        "<figure><figcaption>{t}</figcaption></figure>")
TITLES = ("<h1>{t}</h1>", "<h1>{s}</h1>", "<header><h1>{t}</h1></header>", "")
HOLDERS = ("<article data-main>{}</article>", "<article data-main>{}</article>", "<main data-main>{}</main>", "<main><article data-main>{}</article></main>",
           '<div class="{name}" data-main>{}</div>', '<div id="{name}" data-main>{}</div>', '<main><div class="{name}" data-main>{}</div></main>',
           '<section class="{name}" data-main>{}</section>', "<table><tr><td data-main>{}</td></tr></table>", "<div data-main>{}</div>")
_SYLLABLES = "an er ti lo ka re mu is to ve sha den pli or est ou gra ni".split()


def labelled_pages(count: int = 800, seed: int = 11) -> list[str]:
    """``count`` pages; the same ``seed`` gives the same ones."""
    rng = random.Random(seed)
    pick = rng.choice
    word = lambda: "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    def phrase(most: int) -> str:
        return " ".join(word() for _ in range(rng.randint(1, most))).capitalize()

    def fill(part: str, names: str) -> str:
        kinds = {"{t}": lambda: phrase(pick((8, 25, 60, 150))) + pick((".", ".", ".", "", "?")), "{s}": lambda: phrase(4),
                 "{l}": lambda: f'<a href="/{word()}">{phrase(4)}</a>',
                 "{name}": lambda: pick(names.split()) + pick(("", "", "-" + word(), " " + word())) if rng.random() < 0.95 else word()}
        return re.sub(r"\{(t|s|l|name)\}", lambda m: kinds[m[0]](), part)

    def others(most: int, mark: str = "") -> str:
        chosen = [pick(OTHER) for _ in range(rng.randint(0, most))]
        return "".join(re.sub(r"^<\w+", lambda m: m[0] + mark, fill(part, OTHER_NAMES[kind])) for kind, part in chosen)

    def page() -> str:
        text = fill(pick(TITLES), MAIN_NAMES)
        for _ in range(rng.randint(1, 11)):
            text += fill(pick(MAIN), MAIN_NAMES) + (others(1, " data-other") if rng.random() < 0.3 else "")
        text += others(1, " data-other") if rng.random() < 0.4 else ""
        holder = fill(pick(HOLDERS), MAIN_NAMES).replace("{}", text)
        wrapped = f'<div id="{word()}">{others(3)}{holder}{others(3)}</div>' if rng.random() < 0.3 else others(4) + holder + others(4)
        return f"<html><head><title>{phrase(6)}</title></head><body>{wrapped}</body></html>"

    return [page() for _ in range(count)]
