"""Main text of pages that the tests write out by hand."""

from __future__ import annotations

import random

import pytest

from almacen.llm.html_text import main_text, page_texts

LONG = "A long paragraph of the article with many words and no links at all, as articles have them."
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Menu {i}</a></li>" for i in range(8)) + "</ul>"

PAGES = {
    "article with everything around it": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav>{MENU}</nav><div class='ad'>{LONG} Buy!</div>"
        f"<article><header><h1>Title &amp;  more</h1></header><p><b>{LONG}<br><p>Second\n one.</p><script>var a='</p>'</script>"
        f"<form><p>Sign up</p></form><section id='comments'><p>{LONG} I disagree.</p></section></article><aside>{LONG}</aside><footer>{LONG}</footer></body></html>",
        f"Title & more\n{LONG}\nSecond one.",
    ),
    "no marked article": (
        f"<body><div id=top>{MENU}</div><div id='content'><h1>Title</h1><div><p>{LONG}</p><p>{LONG} Again, <a href='x'>linked</a>.</p><p>Short.</p></div></div>"
        f"<div>{MENU}</div></body>",
        f"Title\n{LONG}\n{LONG} Again, linked.\nShort.",
    ),
    "cut off in a tag": (f"<body><nav>{MENU}</nav><article><p>{LONG}</p><p>Last wor</artic", f"{LONG}\nLast wor"),
    "list and table": (f"<main><p>{LONG}<ul><li>one<li>two</ul><table><tr><td>a<td>b</table></main>", f"{LONG}\none\ntwo\na\nb"),
    "formulas and drawings": (
        f"<article><p>{LONG}<svg width='1'/> Then <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>x=2</annotation></semantics></math>"
        f" holds<math/>.</p><svg><text>Axis</text></svg><p>{LONG}</p></article>",
        f"{LONG} Then x=2 holds.\n{LONG}",
    ),
    "ids made from headings": (
        f"<article><p>{LONG}</p><h2 id='navigation'>Navigation</h2><p>One.</p><h2 id='comments'>Comments</h2><p>Two.</p>"
        f"<section id='related-work'><h2>Related work</h2><p>{LONG}</p></section><div id='related-posts'><p>{LONG}</p></div></article>",
        f"{LONG}\nNavigation\nOne.\nComments\nTwo.\nRelated work\n{LONG}",
    ),
    "head without an end": (f"<html><head><title>T</title><meta charset=utf-8><link rel=x><p>{LONG}</p><p>More.</p>", f"{LONG}\nMore."),
    "head before bare text": (f"<head><title>T</title>\n{LONG}", LONG),
    "apostrophe in a bare attribute": (f"<article><p title=don't>{LONG}</p><p title='a>b' data-x=\"it's>\">Isn't it?</p></article>", f"{LONG}\nIsn't it?"),
    "only a menu": (f"<body><nav>{MENU}</nav></body>", ""),
    "plain text": ("just  text &lt;b&gt;", "just text <b>"),
    "nothing": ("", ""),
}


PARTS = "".join(f"<p>{LONG} Part {i}.</p>" for i in range(4))
WRAPPERS = {
    "widget": "<div class='elementor-widget elementor-widget-post'>{}</div>",
    "beside a sidebar": f"<div class='content-sidebar-wrap'>{{}}<div class='sidebar'><p>{LONG}</p></div></div>",
    "has a sidebar": "<div class='has-sidebar comments-open'>{}</div>",
    "form around the page": f"<form id='aspnet'><nav>{MENU}</nav>{{}}<div class='newsletter'>Sign up</div></form>",
    "two wrappers": "<form><div id='sidebar-layout'>{}</div></form>",
}


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("name", WRAPPERS)
def test_wrappers_named_like_asides_keep_their_article(name, tag):
    comments = f"<section id='comments'><article class='comment'>{PARTS * 3}</article></section>"
    page = f"<body><header>Site</header>{WRAPPERS[name].format(f'<{tag}>{PARTS}</{tag}>')}{comments}<footer>{LONG}</footer></body>"
    assert main_text(page) == "\n".join(f"{LONG} Part {i}." for i in range(4))


@pytest.mark.parametrize("page", ["<nav>{0}</nav><div id=content>{1}</div>", "<div>{0}</div><div id=content>{1}</div><div>{0}</div>", "{1}", "<div id=page><div>{0}</div>{1}</div>"])
def test_unmarked_article_keeps_all_sections(page):
    sections = [["3 May"], [f"{LONG} {i}" * 3 for i in range(5)], [f"{LONG} {i}" * 4 for i in range(3)], ["The end."]]
    html = "".join(f"<p>{s[0]}</p>" if len(s) == 1 else f"<section>{''.join(f'<p>{p}</p>' for p in s)}</section>" for s in sections)
    assert main_text(f"<body>{page.format(MENU, html)}</body>") == "\n".join(p for s in sections for p in s)


def test_article_made_of_widgets_is_whole():
    widgets = "".join(f"<div class='widget widget-text'><p>{LONG} {i}</p></div>" for i in range(5))
    assert main_text(f"<body><nav>{MENU}</nav><main>{widgets}</main></body>") == "\n".join(f"{LONG} {i}" for i in range(5))


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_page_texts_keeps_every_page(spark):
    rows = [(i, html, "u", "x") for i, (html, _) in enumerate(PAGES.values())] + [(50, None, None, None), (50, None, None, None), (None, "<p>a", "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    found = page_texts(pages, "page_id", "html", "url").collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert page_texts(pages.limit(0)).count() == 0
    deep = "<div>" * 20_000 + LONG
    assert main_text(deep) == LONG
    assert main_text("<div></b></p>" * 50_000 + LONG) == LONG  # end tags without a start cost nothing


def test_texts_match_a_plain_reading_of_marked_articles():
    """Any mixture of blocks inside <article>, against the text they were written from."""
    chance = random.Random(3)
    for _ in range(200):
        blocks = [" ".join(chance.choices(["word", "text", "a", "longer-word", "&amp;", "1 &lt; 2"], k=chance.randrange(1, 60))) for _ in range(chance.randrange(1, 12))]
        tags = [chance.choice(["p", "h2", "li", "blockquote", "div", "td"]) for _ in blocks]
        inner = "".join(f"<{t} class=x{chance.randrange(9)}>{b.replace(' a ', ' <b>a</b> ')}{f'</{t}>' if t != 'p' else ''}" for t, b in zip(tags, blocks))
        page = f"<html><head><title>T</title></head><body><nav>{MENU}</nav><div class=ad>{LONG}</div><article>{inner}</article><footer>{LONG}</footer></body></html>"
        assert main_text(page) == "\n".join(b.replace("&amp;", "&").replace("&lt;", "<") for b in blocks)
