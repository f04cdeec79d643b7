"""The main text of web pages, found by the density of text in the document tree."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from originlens.llm.batches import slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold the article's text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea input label "
    "iframe object embed svg canvas audio video menu dialog".split()
)
# These don't either, unless the whole page lies in one.
FORMS = frozenset(("form", "fieldset"))
# Words of a class, id or role that mark such parts on any element, unless it is a wrapper around the article.
DROPPED_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner "
    "sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs pagination toolbar search "
    "footer contentinfo masthead cookie cookies consent gdpr notice notices notification alert popup modal overlay "
    "newsletter subscribe subscription signup login social share sharing related recommended recommendations "
    "comment comments commentlist respond reply replies discussion disqus".split()
)
HEADER_NAMES = frozenset(("header",))
WHOLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2"))
# An open element of the first kind ends where one of the second begins.
_BLOCK_STARTS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "p pre section table ul".split()
)
ENDED_BY = {
    "p": _BLOCK_STARTS,
    "li": frozenset(("li",)),
    "dt": frozenset(("dt", "dd")),
    "dd": frozenset(("dt", "dd")),
    "option": frozenset(("option", "optgroup")),
    "td": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "th": frozenset(("td", "th", "tr", "tbody", "tfoot")),
    "tr": frozenset(("tr", "tbody", "tfoot")),
    "head": frozenset(("body",)),
}
# An element is not ended from within one of these.
_HOLDS = {
    "p": frozenset("table td th button object".split()),
    "li": frozenset(("ul", "ol")),
    "dt": frozenset(("dl",)),
    "dd": frozenset(("dl",)),
    "td": frozenset(("table",)),
    "th": frozenset(("table",)),
    "tr": frozenset(("table",)),
}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text is that of the densest part of the page (see ``main_text``), with
    character references decoded and white space reduced to single spaces. A
    page without html or without text has an empty one.
    """
    found = pages.select("page_id", "url", "html").mapInArrow(_texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.record_batch(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
        )


class PageTree(HTMLParser):
    """Elements of a page in document order, and its texts with the element each lies in.

    Element 0 stands for the page. Parts that never hold the article are left
    out with all they contain; a break is noted where a block begins or ends.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["body"], [-1]
        self.named: set[int] = set()  # elements whose names say that they don't hold the article
        self.shut: set[int] = set()  # forms and hidden elements, which mostly don't either
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("", 0)]  # -1 for elements that are left out
        self.count: Counter[str] = Counter()  # open elements by tag, so that deep pages need no search
        self.feed(html)
        self.close()
        if self.named or self.shut:
            self._leave_out_others()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_before(tag)
        parent = self.open[-1][1]
        if tag not in INLINE and parent >= 0:
            self.texts.append((parent, " "))
        if tag in ("html", "body"):
            return
        node = -1
        if parent >= 0 and not self._left_out(tag):
            node = len(self.tags)
            self.tags.append(tag)
            self.parents.append(parent)
            if self._is_named(tag, attrs):
                self.named.add(node)
            if tag in FORMS or (any(name == "hidden" for name, _ in attrs) and (tag not in WHOLE or self._within_whole())):
                self.shut.add(node)
        if tag not in VOID:
            self.open.append((tag, node))
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            self._close_to(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag))

    def handle_data(self, data: str) -> None:
        if self.open[-1][1] >= 0:
            self.texts.append((self.open[-1][1], data))

    def _close_to(self, k: int) -> None:
        closed = [tag for tag, _ in self.open[k:]]
        block = not INLINE.issuperset(closed)
        self.count.subtract(closed)
        del self.open[k:]
        if block and self.open[-1][1] >= 0:
            self.texts.append((self.open[-1][1], " "))

    def _end_before(self, tag: str) -> None:
        for ended, starts in ENDED_BY.items():
            if tag in starts and self.count[ended]:
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k][0] == ended:
                        self._close_to(k)
                        break
                    if self.open[k][0] in _HOLDS.get(ended, ()):
                        break

    def _left_out(self, tag: str) -> bool:
        if tag in DROPPED:
            return True
        return tag == "header" and not self._within_whole()

    def _is_named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        within = self._within_whole()
        if tag in WHOLE and not within:
            return False
        names: set[str] = set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
        return bool(names & DROPPED_NAMES) or (bool(names & HEADER_NAMES) and not within)

    def _within_whole(self) -> bool:
        return any(self.count[t] for t in WHOLE)

    def _leave_out_others(self) -> None:
        """Take out the named and shut elements but those around the article.

        Such a wrapper holds the page's longest article or main element or, on
        a page without article and main, most of the text. A named one may also
        hold a first heading; forms have headings of their own.
        """
        n = len(self.tags)
        chars, whole, heading = [0] * n, [False] * n, [tag == "h1" for tag in self.tags]
        for node, text in self.texts:
            chars[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            heading[self.parents[i]] |= heading[i]
        for i in range(1, n):
            whole[i] = self.tags[i] in WHOLE or whole[self.parents[i]]
        outermost = [i for i in range(1, n) if whole[i] and not whole[self.parents[i]]]
        around = set()
        if outermost:
            i = max(outermost, key=chars.__getitem__)
            while i:
                i = self.parents[i]
                around.add(i)
        new = [0] + [-1] * (n - 1)
        tags, parents = self.tags[:1], self.parents[:1]
        for i in range(1, n):
            most = not outermost and 2 * chars[i] > chars[0]
            wrapper = i in around or most
            out = (i in self.named and not wrapper and not heading[i]) or (i in self.shut and not wrapper)
            if new[self.parents[i]] >= 0 and not out:
                new[i] = len(tags)
                tags.append(self.tags[i])
                parents.append(new[self.parents[i]])
        self.tags, self.parents = tags, parents
        self.texts = [(new[node], text) for node, text in self.texts if new[node] >= 0]


def densities(tree: PageTree) -> list[float]:
    """Composite text density of each element: characters per tag, less where links hold them."""
    n = len(tree.tags)
    chars, tags, linked, links = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = tree.tags[i] == "a" or in_link[tree.parents[i]]
    for node, text in tree.texts:
        length = len(text.strip())
        chars[node] += length
        linked[node] += length * in_link[node]
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        chars[up] += chars[i]
        linked[up] += linked[i]
        tags[up] += tags[i] + 1
        links[up] += links[i] + (tree.tags[i] == "a")
    share = linked[0] / max(chars[0], 1)
    out = []
    for c, t, lc, lt in zip(chars, tags, linked, links):
        t, lc1, lt1 = max(t, 1), max(lc, 1), max(lt, 1)
        base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
        out.append(c / t * max(math.log(max(c / lc1 * t / lt1, 1)), 0) / base if c else 0.0)
    return out


def main_text(html: str | None) -> str:
    """Text of the element whose children are densest, and of what else is as dense as the way to it.

    The threshold is the least density between that element and the page's
    body. An article or main element around it counts whole, and so do
    headings beside the way to it.
    """
    tree = PageTree(html or "")
    density = densities(tree)
    n = len(density)
    sums = [0.0] * n
    for i in range(1, n):
        sums[tree.parents[i]] += density[i]
    sums = [s or d for s, d in zip(sums, density)]
    best = max(range(n), key=sums.__getitem__)
    way = [best]
    while way[-1]:
        way.append(tree.parents[way[-1]])
    threshold = min(density[i] for i in way)
    whole = [i for i in way if tree.tags[i] in WHOLE]
    chosen = {whole[-1] if whole else best}

    # The densest element below each; a child comes after its parent.
    top = list(range(n))
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        if sums[top[i]] > sums[top[up]]:
            top[up] = top[i]
    on_way = set(way)
    for i in range(1, n):
        if i not in on_way and density[i] >= threshold > 0:
            chosen.add(top[i])
        if tree.tags[i] in HEADINGS and tree.parents[i] in on_way:
            chosen.add(i)
    inside = [False] * n
    for i in range(n):
        inside[i] = i in chosen or (i > 0 and inside[tree.parents[i]])
    # A break between two elements belongs to their parent, which may lie outside.
    return " ".join("".join(t if inside[i] else " " for i, t in tree.texts).split())
