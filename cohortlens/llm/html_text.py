"""The main text of web pages, chosen by boosted trees over the page's elements.

Every block element gets the log-odds that it is kept if its parent is, from its
own words (tag, class, id, role), its depth, its text and link density and its
place among its siblings.  The tree is then decoded as
a whole: an element can only be kept inside kept ones, and of all such choices
the likeliest wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm import boosting

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.  All others, unknown ones included, stand in a line.
BLOCKS = frozenset("address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure footer "
                   "form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li listing main menu nav ol p plaintext pre search section summary "
                   "table tbody td tfoot th thead title tr ul xmp".split())
#: Blocks that may stand where a paragraph is open without ending it.
IN_PARAGRAPH = frozenset("body caption col colgroup frameset head html legend tbody td tfoot th thead title tr".split())
HIDDEN = frozenset("script style noscript template head title button select option textarea svg iframe object canvas audio video".split())
IN_HEAD = frozenset("title base link meta style script noscript template".split())
CLOSES_ITSELF = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

#: Hash buckets for the words of an element.
WORDS = 512

_WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The block elements of a page and its text in blocks.

    ``parent``, ``words`` and ``label`` are lists by element; ``blocks`` holds
    ``[element, text, link characters]`` in page order.  Element 0 is the page; text
    outside any block element counts as a paragraph of its own.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.words, self.label = [-1], [[]], [None]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.places: dict[str, list[int]] = defaultdict(list)  # of each tag among the open ones
        self.blocks: list[list] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            element = self.open[-1][1]
            if not element:
                self.parent.append(0)
                self.words.append(["<p>"])
                self.label.append(self.label[0])
                element = len(self.parent) - 1
            self.blocks.append([element, text, self.linked])
        self.text, self.linked = [], 0

    def pop(self, to: int) -> None:
        if any(tag in BLOCKS for tag, _ in self.open[to:]):
            self.end_block()
        for tag, _ in self.open[to:]:
            self.places[tag].pop()
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[to:]

    def last(self, tags: set[str]) -> int:
        """Place of the innermost open element with one of these tags; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close_open(self, tags: set[str], within: set[str]) -> None:
        at = self.last(tags)
        if at > self.last(within):
            self.pop(at)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:  # the end tag of a head may be left out
            self.close_open({"head"}, set())
        if tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS:
            if tag not in IN_PARAGRAPH:
                self.close_open({"p"}, {"button", "table", "td", "th"})
            if tag in CLOSES_ITSELF:
                self.close_open({"td", "th"} if tag in ("td", "th") else {"dt", "dd"} if tag in ("dt", "dd") else {tag}, CLOSES_ITSELF[tag])
            self.end_block()
        if tag in VOID:
            return
        element = self.open[-1][1]
        if tag in BLOCKS:
            found = dict(attrs)
            named = " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower()
            self.parent.append(element)
            self.words.append([f"<{tag}>", *_WORD.findall(named)])
            self.label.append(found.get("data-main", self.label[element]))
            element = len(self.parent) - 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, element))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self.places["svg"] or self.places["math"]:  # only drawings and formulas have elements that end at once
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if at := self.last({tag}):
            self.pop(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_open({"head"}, set())
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def _log(x: np.ndarray) -> np.ndarray:
    return np.log2(1 + x)


def element_features(page: Page) -> np.ndarray:
    """Binned features of every element of a page, parents before children."""
    n = len(page.parent)
    parent = np.array(page.parent)
    own = np.zeros((n, WORDS), bool)
    for i, words in enumerate(page.words):
        for w in words:
            own[i, xxhash.xxh32_intdigest(w) % WORDS] = True
    depth, chars, links, stops, inside, start = (np.zeros(n) for _ in range(6))
    seen = 0
    for element, text, linked in page.blocks:
        chars[element] += len(text)
        links[element] += linked
        stops[element] += text.count(".") + text.count(",")
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
        start[i] = i
    for i in range(n - 1, 0, -1):
        for total in (chars, links, stops):
            total[parent[i]] += total[i]
        inside[parent[i]] += inside[i] + 1
    siblings, rank = np.bincount(parent[1:], minlength=n) if n > 1 else np.zeros(1), np.zeros(n)
    counted = [0] * n
    for i in range(1, n):
        rank[i] = counted[parent[i]]
        counted[parent[i]] += 1
    around = siblings[np.maximum(parent, 0)]
    numbers = [depth, _log(chars), 10 * links / np.maximum(1, chars), _log(chars / (1 + inside)), 15 * chars / max(1, chars[0]),
               200 * stops / np.maximum(1, chars), _log(siblings), _log(around), 15 * rank / np.maximum(1, around), 15 * start / n]
    return np.hstack([own, np.clip(np.stack(numbers, 1), 0, boosting.BINS - 1)]).astype(np.uint8)


def decode(parent: list[int], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which none is kept outside a kept one.

    ``odds`` are log-odds that an element is kept if its parent is; what lies in a
    dropped element costs nothing more.  The page itself is always kept."""
    keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
    kept = np.zeros(len(parent), bool)
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and keep[i] > drop[i]
    return kept


#: Words that sites use for the parts of a page, by part.  The first line is the article's.
_PARTS = {
    "main": "article post content entry story main body text",
    "menu": "nav menu navigation navbar breadcrumb topbar links",
    "header": "header masthead branding banner logo",
    "footer": "footer copyright legal bottom colophon",
    "sidebar": "sidebar aside related widget recommended popular tags",
    "notice": "notice cookie consent alert newsletter subscribe popup",
    "advert": "ad ads advert advertisement sponsor sponsored promo",
    "form": "form search login signup contact",
    "comments": "comments comment reply replies discussion respond reader",
    "share": "share social follow buttons",
}
_TAGS = {"main": "article main div section", "menu": "nav div ul", "header": "header div", "footer": "footer div", "sidebar": "aside div section",
         "notice": "div section aside", "advert": "div aside section", "form": "form div", "comments": "section div ol", "share": "div ul"}


def layouts(texts: list[str], pages: int, seed: int = 0) -> list[str]:
    """Training pages: ``texts`` laid out with an article and other parts around, before, after
    and inside it, named the way sites name them.  ``data-main`` marks what is what."""
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t] or ["Text, and more text."]

    def pick(words: str) -> str:
        return str(rng.choice(words.split()))

    def text(most: int) -> str:
        return escape(str(texts[rng.integers(len(texts))])[: int(rng.integers(8, most))])

    def part(kind: str) -> str:
        tag = pick(_TAGS[kind])
        named = f' class="{pick(_PARTS[kind])}{rng.choice(["", "-box", "-" + pick(_PARTS[kind]), " wrap"])}"' if tag in ("div", "section", "ul", "ol") or rng.random() < 0.4 else ""
        if kind in ("menu", "share") or kind in ("footer", "sidebar") and rng.random() < 0.4:
            inner = "".join(f'<li><a href="/">{text(20)}</a></li>' for _ in range(rng.integers(2, 9)))
            inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "".join(f"<{'li' if tag == 'ol' else 'div'}><p>{text(400)}</p></{'li' if tag == 'ol' else 'div'}>" for _ in range(rng.integers(1, 6)))
        else:
            inner = rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>"]).replace("{}", text(200))
        return f'<{tag}{named} data-main="0">{inner}</{tag}>'

    def article() -> str:
        blocks = [f"<h1>{text(90)}</h1>"] if rng.random() < 0.8 else []
        longest = int(rng.choice([40, 200, 900]))
        for _ in range(int(rng.choice([1, 2, 5, 13]))):
            blocks.append(rng.choice(["<p>{}</p>"] * 8 + ["<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li><li>{}</li></ul>", "<pre>{}</pre>",
                                      "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>"]).replace("{}", text(longest)))
            if rng.random() < 0.05:
                blocks.append(part(str(rng.choice(["advert", "share", "sidebar", "notice"]))))
        if rng.random() < 0.15:
            blocks.append(part("comments"))
        tag = pick(_TAGS["main"])
        named = f' class="{pick(_PARTS["main"])}{rng.choice(["", "-" + pick(_PARTS["main"])])}"' if tag in ("div", "section") or rng.random() < 0.4 else ""
        whole = f'<{tag}{named} data-main="1">{"".join(blocks)}</{tag}>'
        return f'<div class="{rng.choice(["wrapper", "container", "page", "row"])}" data-main="1">{whole}</div>' if rng.random() < 0.3 else whole

    def page() -> str:
        before = [part(k) for k in ("header", "menu", "notice", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [part(k) for k in ("comments", "share", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
        whole = "".join([*before, article() if rng.random() < 0.88 else "", *after])
        return f'<html data-main="1"><body>{whole}</body></html>' if rng.random() < 0.8 else whole

    return [page() for _ in range(pages)]


def train(texts: list[str], pages: int = 600) -> boosting.Trees:
    """Trees fitted to ``pages`` laid-out training pages made of ``texts``: to those of their
    elements whose parent belongs to the article or holds it."""
    rows, labels = [], []
    for page in map(Page, layouts(texts, pages)):
        inside = [i for i in range(1, len(page.parent)) if page.label[page.parent[i]] != "0"]
        rows.append(element_features(page)[inside])
        labels += [page.label[i] == "1" for i in inside]
    return boosting.fit(np.vstack(rows), np.array(labels, float))


def main_texts(pages: list[str | None], trees: boosting.Trees) -> list[str]:
    """The article of each page: its blocks in page order, one line each."""
    parsed = [Page(html) for html in pages]
    odds = trees.score(np.vstack([element_features(p) for p in parsed])) if parsed else np.zeros(0)
    found, at = [], 0
    for page in parsed:
        kept = decode(page.parent, odds[at: at + len(page.parent)])
        at += len(page.parent)
        found.append("\n".join(text for element, text, _ in page.blocks if kept[element]))
    return found


def train_on(pages: DataFrame, html_col: str = "html", sample_pages: int = 200, id_col: str | None = None) -> boosting.Trees:
    """Trees for :func:`extract_main_text`; keep them to read later pages alike.

    The words of about ``sample_pages`` pages that are not empty fill the training layouts, at
    most twice as many and of each its first 20,000 characters.  With ``id_col``, copies of a
    page are drawn independently.
    """
    filled = pages.where(F.col(html_col).rlike(r"\S"))
    total = filled.count()
    drawn = filled.where(F.pmod(F.xxhash64(*[id_col] * (id_col is not None), html_col), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_pages / max(1, total))))
    sample = [r[0] for r in drawn.select(F.substring(html_col, 1, 20_000)).limit(2 * sample_pages).collect()]
    return train([text for html in sample for _, text, _ in Page(html).blocks])


def _by_size(pages: list[str | None], most: int = 1 << 21) -> Iterator[list[str | None]]:
    """Neighbouring pages together, up to ``most`` characters unless one page has more."""
    held, size = [], 0
    for html in pages:
        if held and size + len(html or "") > most:
            yield held
            held, size = [], 0
        held.append(html)
        size += len(html or "")
    yield held


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", trees: boosting.Trees | None = None, **training) -> DataFrame:
    """``pages`` with the main text of each in ``text_col``; null and empty pages give an
    empty text.  Without ``trees`` they are trained on these pages by :func:`train_on`,
    which gets the other options.
    """
    trees = trees or train_on(pages, html_col, **training)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([text for part in _by_size(list(html)) for text in main_texts(part, trees)], dtype=object)

    return pages.withColumn(text_col, extract(F.col(html_col)))
