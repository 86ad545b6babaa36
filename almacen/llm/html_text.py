"""The main text of a web page by composite text density.

Article text is dense: many characters per tag, few of them in links. Every element gets its
characters per tag, lowered by its links; the element whose children add up to the highest sum
holds the article. From there the way up to the body decides how far the article reaches: parents
join if they hold another part as dense as the sparsest element on that way, or no menu. Short lines
between the parts belong to the article, menus don't.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import pairwise
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almacen.llm.shared import each_text

#: A tag's attributes: quotes count only after an equals sign.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|iframe|object|title|annotation|annotation-xml)(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<svg(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?:</svg\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})>"
    r"|<[/!?][^>]*(?:>|\Z)|<[a-z][^>]*\Z",
    re.I | re.S,
)
LABEL = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements that never hold article text, and words in the class, id or role of others that don't.
ASIDE_TAGS = frozenset("nav footer aside form button select textarea menu dialog head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus"
    " footer gdpr login menu modal nav navbar navigation newsletter notice popup promo promoted promotion related replies"
    " reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Those of them whose text is often longer than the article.
TALK_WORDS = frozenset("comment comments consent contentinfo cookie cookies disqus footer gdpr related replies reply".split())
#: Parts of a name that tell what an element has around or in it, not what it is.
TRAITS = re.compile(r"\b(?:has|with|without|no)[-_][a-z]+|\b[a-z]+[-_](?:open|closed)\b")
#: Words that go with those in names of a page's parts. An id with other words too, such as
#: ``related-work``, comes from a heading of the article.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container content form hide inner item items left link links list"
    " main message outer panel popular post posts right section show slot stories thread top wrap wrapper".split()
)
#: Words like these for page headers, which count as part of an article when they are inside it.
HEADER_WORDS = frozenset("header masthead banner".split())

#: Elements that are no asides, whatever their names.
UNMARKED = frozenset("html body article main".split())

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Formulas are text: their many tags say nothing about density.
MATH_TAGS = frozenset(
    "maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes, and the elements beyond which it closes nothing.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
HOLDS = frozenset("ul ol dl table select body article section div main".split())
#: What a page's head may hold beside what :data:`TOKEN` leaves out; anything else ends it.
HEAD_TAGS = frozenset("meta link base bgsound basefont".split())


class _Node:
    __slots__ = ("aside", "children", "density", "in_article", "link_chars", "link_tags", "marks", "parent", "plain", "tag", "tags", "text_chars", "total")

    def __init__(self, tag: str, parent: _Node | None, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.marks, self.aside, self.plain = tag, parent, marks, False, 0
        self.in_article = tag in ("article", "main") or parent is not None and parent.in_article
        self.children: list[_Node] = []
        self.text_chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _marks(tag: str, attributes: str, inside: bool) -> frozenset[str]:
    """What in an element's tag and names speaks against article text."""
    words: set[str] = set()
    for name, value in LABEL.findall(attributes):
        said = set(re.findall(r"[a-z]+", TRAITS.sub("", value.lower())))
        if name.lower() != "id" or not inside or tag not in HEADINGS and said <= ASIDE_WORDS | LAYOUT_WORDS:
            words |= said
    found = words & (ASIDE_WORDS if inside else ASIDE_WORDS | HEADER_WORDS)
    return frozenset(found | {f"<{tag}>"} if tag in ASIDE_TAGS or tag == "header" and not inside else found)


def _is_apart(n: _Node) -> bool:
    """Whether an element's marks hold however much text it has."""
    return any(m in TALK_WORDS or m[0] == "<" and m != "<form>" for m in n.marks)


def _set_asides(nodes: list[_Node]) -> None:
    """Make asides of the marked elements and all they hold, but for those around the page's body,
    <main> or <article> and those with most of the unlinked text: they only wrap the article."""
    apart = {id(n): _is_apart(n) for n in nodes}
    below: dict[int, bool] = {}
    for n in nodes:
        below[id(n)] = n.parent is not None and (below[id(n.parent)] or apart[id(n.parent)] and n.parent.tag not in UNMARKED)
        n.plain = n.text_chars
    for n in reversed(nodes):
        if n.parent and n.tag != "a" and not apart[id(n)]:
            n.parent.plain += n.plain
    # An article among comments or the like is the page's own only if it outweighs all else.
    articles = [n for n in nodes if n.tag == "article" and n.plain and (not below[id(n)] or not apart[id(n)] and n.plain > nodes[0].plain)]
    article = max(articles, key=lambda n: (not apart[id(n)], n.plain), default=None)
    whole = article or max((n for n in nodes if n.tag == "main"), key=lambda n: n.plain, default=nodes[0])

    around = {id(n.parent) for n in nodes if n is article or n.tag in ("body", "main")}
    for n in reversed(nodes):
        if id(n) in around:
            around.add(id(n.parent))
    within = {id(whole)}
    covered: Counter[str] = Counter()
    for n in nodes:
        if id(n.parent) in within:
            within.add(id(n))
        if n.tag in UNMARKED or id(n) in around or id(n) in within and not apart[id(n)] and 2 * n.plain > whole.plain:
            n.marks = frozenset()
        n.aside = bool(n.marks) or n.parent is not None and n.parent.aside
        if id(n) in within and n.marks and not apart[id(n)] and not n.parent.aside:
            covered.update(dict.fromkeys(n.marks, n.plain))
    # Where most of the text is in widgets, say, being one means nothing.
    if usual := {m for m, chars in covered.items() if 2 * chars > whole.plain}:
        for n in nodes:
            n.aside = bool(n.marks - usual if id(n) in within else n.marks) or n.parent is not None and n.parent.aside


def _read(html: str) -> tuple[list[_Node], list[tuple[_Node | None, str]]]:
    """A page's elements in order, and its text with the element around it; None starts a block."""
    nodes = [_Node("html", None)]
    at, texts, end = nodes[0], [], 0
    opened: Counter[str] = Counter()

    def leave(node: _Node) -> None:
        nonlocal at
        last = node.parent
        while at is not last:
            opened[at.tag] -= 1
            at = at.parent

    def add(text: str) -> None:
        if text:
            if at.tag == "head" and text.strip():
                leave(at)
            text = unescape(text)
            texts.append((at, text))
            at.text_chars += len("".join(text.split()))

    def open_above(tags: tuple[str, ...], until: frozenset[str]) -> _Node | None:
        if not any(opened[tag] > 0 for tag in tags):
            return None
        node = at
        while node.parent and node.tag not in tags and node.tag not in until:
            node = node.parent
        return node if node.tag in tags and node.parent else None

    for m in TOKEN.finditer(html):
        add(html[end : m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in MATH_TAGS:
            continue
        if tag in BLOCK_TAGS:
            texts.append((None, ""))
        elif tag == "br":
            texts.append((at, " "))
        if m[2]:
            if found := open_above((tag,), frozenset()):
                leave(found)
        else:
            if at.tag == "head" and tag not in HEAD_TAGS:
                leave(at)
            closes = CLOSES.get(tag, ()) + (("p",) if tag in BLOCK_TAGS else ())
            if closes and (found := open_above(closes, HOLDS)):
                leave(found)
            node = _Node(tag, at, _marks(tag, m[4], at.in_article))
            at.children.append(node)
            nodes.append(node)
            if tag not in VOID_TAGS and not m[4].endswith("/"):
                at = node
                opened[tag] += 1
    add(html[end:])
    _set_asides(nodes)
    return nodes, texts


def _way_up(node: _Node | None) -> list[_Node]:
    way = []
    while node:
        way.append(node)
        node = node.parent
    return way


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    """Characters per tag, lowered by the share that links have of both."""
    if not chars:
        return 0.0
    plain = max(chars - link_chars, 1)
    base = log(chars / plain * link_chars + page_links * chars + e)
    return chars / max(tags, 1) * log(max(chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1), 1)) / max(log(base), 0.1)


def _is_menu(n: _Node) -> bool:
    """Whether an element beside the article is a page's frame or mostly several links."""
    return n.tag in ("nav", "header", "footer") if n.aside else n.link_tags > 2 and 2 * n.link_chars > n.text_chars


def _article(nodes: list[_Node]) -> _Node | None:
    own = {id(n): n.text_chars for n in nodes}
    shown = [n for n in nodes if not n.aside]
    for n in reversed(shown):
        if n.tag == "a":
            n.link_chars, n.link_tags = n.text_chars, n.tags + 1
        if n.parent:
            for k, more in (("text_chars", n.text_chars), ("tags", n.tags + 1), ("link_chars", n.link_chars), ("link_tags", n.link_tags)):
                setattr(n.parent, k, getattr(n.parent, k) + more)
    links = nodes[0].link_chars / max(nodes[0].text_chars, 1)
    for n in shown:
        n.density = _density(n.text_chars, n.tags, n.link_chars, n.link_tags, links)
        n.total += _density(own[id(n)], 1, own[id(n)] * (n.tag == "a"), n.tag == "a", links)
        if n.parent:
            n.parent.total += n.density
    best = max(shown, key=lambda n: n.total)
    if not best.total:
        return None
    way = _way_up(best)
    if marked := [n for n in way if n.tag in ("article", "main")]:
        return next((n for n in marked if n.tag == "article"), marked[0])
    least = min((n.density for n in way if n.tag not in ("html", "body")), default=0)
    menus, unbroken = [], True
    for child, n in pairwise(way):
        others = [c for c in n.children if c is not child]
        dense = _density(own[id(n)], 1, 0, 0, links) >= least or any(c.density >= least for c in others if not c.aside and c.tag not in HEADINGS)
        listed = [c for c in others if _is_menu(c)]
        menus += [c for c in listed if c.density < least]
        unbroken = unbroken and not listed
        if dense or unbroken:
            best = n
    for n in menus:
        n.aside = True
    return best


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one to a line, without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts and reader comments."""
    nodes, texts = _read(html)
    root = _article(nodes)
    if root is None:
        return ""
    inside: dict[int, bool] = {}
    for n in nodes:
        inside[id(n)] = not n.aside and (n is root or inside.get(id(n.parent), False))
    blocks = [[]]
    for node, text in texts:
        if node is None:
            blocks.append([])
        elif inside[id(node)]:
            blocks[-1].append(text)
    return "\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def page_texts(pages: DataFrame, page_id: str = "page_id", html: str = "html", *more: str) -> DataFrame:
    """``page_id``, the columns ``more``, the main ``text`` and its length ``n_chars`` per page.

    A null page counts as empty and gives an empty text, as does one without any. Broken markup is
    read as far as it goes. Repeated rows give repeated results; an empty table an empty one.
    """
    found = pages.select(F.col(page_id).alias("page_id"), *more, each_text(StringType())(main_text)(html).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
