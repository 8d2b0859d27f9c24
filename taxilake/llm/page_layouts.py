"""Training pages for the block labeller, laid out anew from the texts of real pages.

A page that marks its article with the elements made for it shows which of its blocks are
wanted. Those texts are laid out again in many ways that real sites use, with menus,
notices, adverts, forms, sidebars and comments around them, so the labeller also learns to
find articles that nothing marks.
"""

from __future__ import annotations

import html
import random

from taxilake.llm.html_blocks import Block, blocks

MARK = ""  # a private character that marks wanted blocks while a page is laid out
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div class="post-body entry-content">{}</div>', '<div id="main"><div class="article-text">{}</div></div>',
    '<div class="story"><section>{}</section></div>', '<div id="content" role="main">{}</div>', "<div><div>{}</div></div>",
    '<table><tr><td class="body">{}</td></tr></table>', '<article class="post"><div class="text">{}</div></article>',
)
SURROUNDINGS = {
    "menu": ("<nav>{}</nav>", '<div class="menu">{}</div>', '<ul class="nav navbar">{}</ul>', '<div id="navigation" role="navigation">{}</div>', '<div class="breadcrumbs">{}</div>'),
    "header": ("<header>{}</header>", '<div class="header">{}</div>', '<div id="masthead" class="site-header">{}</div>', '<div class="topbar" role="banner">{}</div>'),
    "notice": ('<div class="cookie-notice">{}</div>', '<div id="consent" class="banner">{}</div>', '<div class="alert message" role="alert">{}</div>', '<div class="notice">{}</div>', '<div class="newsletter popup">{}</div>'),
    "advert": ('<div class="ad">{}</div>', '<div class="advert sponsored">{}</div>', '<aside class="promo">{}</aside>', '<div id="ads" class="ad-slot">{}</div>', '<div class="advertisement">{}</div>'),
    "sidebar": ("<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="sidebar" class="widget">{}</div>', '<div class="related">{}</div>', '<aside class="sidebar" role="complementary">{}</aside>'),
    "form": ("<form>{}</form>", '<form class="search"><label>{}</label></form>', '<form id="subscribe"><fieldset>{}</fieldset></form>', '<div class="login"><form>{}</form></div>'),
    "comments": ('<section class="comments"><div class="comment">{}</div></section>', '<div id="comments"><ul><li class="comment">{}</li></ul></div>', '<div class="comment-list"><article class="comment">{}</article></div>', '<div class="replies discussion"><div class="reply">{}</div></div>'),
    "footer": ("<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="footer" role="contentinfo">{}</div>', '<div class="copyright legal">{}</div>', '<div class="share social">{}</div>'),
}
BEFORE, INSIDE, AFTER = ("header", "menu", "notice", "advert", "form"), ("advert", "comments", "sidebar", "notice", "form"), ("comments", "sidebar", "advert", "form", "footer", "notice")
SHORT = (
    "Home", "About us", "Contact", "News", "Sign in", "Subscribe", "Search", "Read more", "Privacy policy", "Terms of use",
    "We use cookies to improve this site.", "Accept all", "Advertisement", "Share this page", "Related stories", "Your email",
    "Leave a comment", "Reply", "All rights reserved.", "Previous", "Next", "Menu", "Log in to comment",
)
FILLER = ("The committee met again on Tuesday and agreed on most points.", "Nobody had expected the river to rise so quickly, she said.", "It took three years, and the result is still being discussed.")
UNWANTED = {"nav", "aside", "footer", "form", "header"} | {f".{x}" for x in "ad ads advert comment comments sidebar menu nav notice footer related share promo cookie banner".split()}


def is_wanted(block: Block) -> bool | None:
    """Whether a block belongs to a marked article; None on pages that mark none."""
    names = {name for element in block.path for name in element.split()}
    return bool(names & {"article", "main"}) and not names & UNWANTED


def lay_out(wanted: list[str], other: list[str], choose: random.Random) -> str:
    """A page with the ``wanted`` texts as its article and ``other`` texts around it."""

    def around(kind: str) -> str:
        if kind == "menu" or kind == "footer" and choose.random() < 0.4:
            links = "".join(f'<li><a href="#">{html.escape(choose.choice(SHORT + tuple(other[:20])))}</a></li>' for _ in range(choose.randint(2, 8)))
            inner = f"<ul>{links}</ul>"
        else:
            pool = wanted if kind in ("comments", "sidebar", "advert") and choose.random() < 0.7 else [*other, *SHORT]
            inner = "".join(f"<p>{html.escape(choose.choice(pool))}</p>" for _ in range(choose.randint(1, 4)))
        return choose.choice(SURROUNDINGS[kind]).format(inner)

    some = lambda kinds, share: "".join(around(kind) for kind in kinds if choose.random() < share)
    parts = [f"<{t}>{MARK}{html.escape(text)}</{t}>" for text in wanted for t in [choose.choice(("p", "p", "p", "p", "h2", "li", "blockquote", "div"))]]
    if choose.random() < 0.6 and parts:
        parts.insert(0, f"<h1>{MARK}{html.escape(wanted[0][:60])}</h1>")
    if choose.random() < 0.4:
        parts.insert(choose.randint(0, len(parts)), around(choose.choice(INSIDE)))
    article = choose.choice(ARTICLES).format("".join(parts))
    page = some(BEFORE, 0.5) + article + some(AFTER, 0.5)
    return f"<body>{page if choose.random() < 0.6 else f'<div class=wrapper>{page}</div>'}</body>"


def training_pages(pages: list[str], variants: int = 4, seed: int = 7) -> list[tuple[list[Block], list[bool]]]:
    """Blocks with labels: each page as it is (if it marks an article) and laid out anew."""
    choose, found = random.Random(seed), []
    for page in pages or [""]:
        own = blocks(page)
        labels = [is_wanted(b) for b in own]
        wanted = [b.text for b, w in zip(own, labels, strict=True) if w]
        other = [b.text for b, w in zip(own, labels, strict=True) if not w]
        if wanted:
            found.append((own, labels))
        for _ in range(variants):
            texts = choose.sample(wanted, min(len(wanted), choose.randint(1, 25))) or list(FILLER)
            anew = blocks(lay_out(texts, other, choose))
            marks = [b.text.startswith(MARK) for b in anew]
            found.append(([Block(b.text.removeprefix(MARK), b.path, b.linked) for b in anew], marks))
    return found
